"""Path operations on Spark's configured file system: HDFS, an object store or local disk."""

import json
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_SCHEMA_FILE = "_schema.json"


@dataclass(frozen=True)
class Folder:
    """A minimal wrapper around a Hadoop path. No operation deletes or overwrites data."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @cached_property
    def _location(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._file_system.exists(self._location)

    def is_file(self) -> bool:
        return self._file_system.isFile(self._location)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        entries = self._file_system.listStatus(self._location)
        return sorted(entry.getPath().getName() for entry in entries)

    def size(self) -> int:
        """Return the total size in bytes of all files under this path."""
        return self._file_system.getContentSummary(self._location).getLength()

    def fingerprint(self) -> str:
        """Return a string that changes exactly when a file is added, removed or rewritten.

        Covers all files at or under this path. A folder's own modification time is not enough:
        it ignores changes in subfolders and is synthetic on object stores.
        """
        status = self._file_system.getFileStatus(self._location)
        if status.isFile():
            return f"{status.getLen()} bytes at {status.getModificationTime()}"
        files_df = self.spark.read.load(
            self.path, "binaryFile", recursiveFileLookup=True
        )
        checksum_expr = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
        n_files, checksum = files_df.agg(F.count("*"), checksum_expr).first()
        return f"{n_files} files stamped {checksum}"

    def touch(self, name: str) -> None:
        """Create a marker file. It is empty, so readers can never see a partial write."""
        self._file_system.createNewFile((self / name)._location)

    def write_json(self, name: str, document) -> None:
        stream = self._file_system.create((self / name)._location, False)
        try:
            stream.write(json.dumps(document).encode())
        finally:
            stream.close()

    def read_json(self, name: str):
        stream = self._file_system.open((self / name)._location)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write_rows(self, name: str, df: DataFrame) -> DataFrame:
        """Write a new Parquet table and return a DataFrame backed by the written files."""
        table = self / name
        df.write.parquet(table.path)
        table.write_json(_SCHEMA_FILE, df.schema.jsonValue())
        return self.spark.read.schema(df.schema).parquet(table.path)

    def read_rows(self, name: str) -> DataFrame:
        """Read a ``write_rows`` table with its saved schema, avoiding a schema inference job."""
        table = self / name
        schema = StructType.fromJson(table.read_json(_SCHEMA_FILE))
        return self.spark.read.schema(schema).parquet(table.path)
