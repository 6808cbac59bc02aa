"""Readers for input tables, each a ``NAME.parquet`` file or folder in the data folder."""

from pyspark.sql import DataFrame

from reelmill.schemas import INPUT_SCHEMAS
from reelmill.sources.folders import Folder


def input_table_exists(data_folder: Folder, name: str) -> bool:
    return (data_folder / f"{name}.parquet").exists()


def read_input_table(data_folder: Folder, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return data_folder.spark.read.schema(INPUT_SCHEMAS[name]).parquet(
        (data_folder / f"{name}.parquet").path
    )


def stream_input_table(
    data_folder: Folder, name: str, files_per_batch: int
) -> DataFrame:
    """Read an input table as a stream, picking up new files as they arrive."""
    source = data_folder / f"{name}.parquet"
    if source.is_file():
        # The streaming file source requires a folder or a glob, so match a single file by glob.
        source = data_folder / f"{{{name}.parquet}}"
    reader = data_folder.spark.readStream.schema(INPUT_SCHEMAS[name])
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(source.path)
