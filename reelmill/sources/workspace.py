"""Input and output locations for jobs."""

import logging
from functools import partial

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.schemas import INPUT_SCHEMAS
from reelmill.session import concurrently, create_local_dataframe, new_scratch_path
from reelmill.sources.delivered import input_table_exists, read_input_table
from reelmill.sources.folders import Folder
from reelmill.sources.published import VersionedArtifact, VersionedTable

log = logging.getLogger(__name__)

MAX_LOGGED_REPORT_ROWS = 50


class Workspace:
    """A read-only data directory, overlaid by a work directory that jobs publish to.

    The raw catalogue and the store default to the ``raw_movies`` and ``stored_movies`` inputs.
    Once a job publishes a version of either, all jobs sharing the work directory read it instead.
    Both include the ``response_id`` and ``fetched_at`` of each row's source response, which are
    null for rows from the input tables.
    """

    def __init__(self, spark: SparkSession, data_dir: str, work_dir: str | None = None):
        self.spark = spark
        self.data = Folder(spark, str(data_dir))
        self.work = Folder(spark, str(work_dir or new_scratch_path(spark, "work")))

    def delivered(self, name: str) -> DataFrame:
        return read_input_table(self.data, name)

    def table(self, name: str, key: str | None = None) -> VersionedTable:
        return VersionedTable(self.work / "tables" / name, key)

    def model(self, name: str) -> VersionedArtifact:
        return VersionedArtifact(self.work / "models" / name)

    def export(self, name: str) -> VersionedArtifact:
        return VersionedArtifact(self.work / "exports" / name)

    def report_table(self, name: str) -> VersionedTable:
        return VersionedTable(self.work / "reports" / name)

    @property
    def raw_catalog(self) -> VersionedTable:
        return self.table("raw_movies", key="id")

    @property
    def store(self) -> VersionedTable:
        return self.table("stored_movies", key="movie_id")

    def has_raw_movies(self) -> bool:
        return self.raw_catalog.exists() or input_table_exists(self.data, "raw_movies")

    def raw_movies(self, missing_ok: bool = False) -> DataFrame:
        """Return the current raw catalogue. ``streamed`` flags records added by a stream."""
        if self.raw_catalog.exists():
            return self.raw_catalog.read()
        return _as_raw_catalog(self._starting_rows("raw_movies", missing_ok))

    def adopt_raw_movies(self, records: DataFrame) -> DataFrame:
        """Overwrite the raw catalogue with records in the ``raw_movies`` input schema."""
        return self.raw_catalog.replace(_as_raw_catalog(records))

    def stored_movies(self, missing_ok: bool = False) -> DataFrame:
        """Return the current contents of the store."""
        if self.store.exists():
            return self.store.read()
        return _with_null_response_columns(
            self._starting_rows("stored_movies", missing_ok)
        )

    def store_version(self) -> str | None:
        """Return a version identifier for the store's contents, or None if there is no store.

        While the store is a copy of the clean table, it uses that table's version. Jobs call this
        before reading, so a concurrent update makes their results stale rather than incorrect.
        """
        if self.store.exists():
            return self.store.notes().get("source") or self.store.version()
        input_path = self.data / "stored_movies.parquet"
        return f"delivered, {input_path.fingerprint()}" if input_path.exists() else None

    def stop_words(self) -> DataFrame:
        """Return the ``stop_words`` input table, falling back to MLlib's English stop words."""
        if input_table_exists(self.data, "stop_words"):
            return self.delivered("stop_words")
        default_words = StopWordsRemover.loadDefaultStopWords("english")
        return create_local_dataframe(
            self.spark, zip(default_words), INPUT_SCHEMAS["stop_words"]
        )

    def _starting_rows(self, name: str, missing_ok: bool) -> DataFrame:
        if missing_ok and not input_table_exists(self.data, name):
            return create_local_dataframe(self.spark, [], INPUT_SCHEMAS[name])
        return self.delivered(name)

    def report(self, name: str, df: DataFrame, **metadata) -> DataFrame:
        """Publish a report, log its first rows, and return the published DataFrame."""
        published = self.report_table(name).replace(df, **metadata)
        if log.isEnabledFor(logging.INFO):
            preview = published.limit(MAX_LOGGED_REPORT_ROWS).toPandas()
            log.info("%s\n%s", name, preview.to_string(index=False, max_colwidth=100))
        return published

    def reports(self, **report_dfs: DataFrame) -> dict[str, DataFrame]:
        """Publish several reports concurrently."""
        actions = [partial(self.report, name, df) for name, df in report_dfs.items()]
        return dict(zip(report_dfs, concurrently(self.spark, actions)))


def _with_null_response_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*", "timestamp(null) AS fetched_at", "bigint(null) AS response_id"
    )


def _as_raw_catalog(records: DataFrame) -> DataFrame:
    return _with_null_response_columns(records).withColumn("streamed", F.lit(False))
