"""Spark session setup and execution helpers shared by all jobs."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SEED = 42
CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 8

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_staged_paths: ContextVar[list[str]] = ContextVar("staged_paths")


def build_session(
    app_name: str = "reelmill", settings: dict | None = None
) -> SparkSession:
    """Get or create a session. The deployment sets the master, memory and shuffle partitions."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
    }
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map=defaults | (settings or {})).getOrCreate()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared ``spark.checkpoint.dir`` folder.

    The setting is optional only in local mode: on a cluster, a temporary folder would be
    visible to just one node.
    """
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="reelmill-")
        spark.conf.set(CHECKPOINT_SETTING, root)
    return f"{root.rstrip('/')}/reelmill/{prefix}-{uuid.uuid4().hex}"


def new_staging_path(spark: SparkSession) -> str:
    """Return a ``new_scratch_path`` that any enclosing ``temporary_staging`` deletes on exit."""
    path = new_scratch_path(spark, "stage")
    _staged_paths.get([]).append(path)
    return path


@contextmanager
def temporary_staging(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the intermediate tables staged within this block.

    DataFrames created in the block may read those tables, so write results before it exits.
    """
    paths = []
    token = _staged_paths.set(paths)
    try:
        yield
    finally:
        _staged_paths.reset(token)
        for path in paths:
            hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
            hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
                hadoop_path, True
            )


def materialize(df: DataFrame, rows_per_file: int | None = None) -> DataFrame:
    """Truncate lineage by writing the DataFrame to shared storage, which survives executor loss.

    Parquet also gives the optimizer accurate sizes and lets later reads prune columns.
    Capping files at ``rows_per_file`` rows helps balance expensive work across tasks.
    """
    path = new_staging_path(df.sparkSession)
    options = {"maxRecordsPerFile": rows_per_file} if rows_per_file else {}
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stage(df: DataFrame) -> DataFrame:
    """Write the DataFrame to the shared checkpoint folder and clean up its shuffle files.

    The table survives executor loss, and a job's peak disk usage is that of its largest step
    rather than the sum of all steps.
    """
    spark = df.sparkSession
    path = new_staging_path(spark)
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


def materialize_and_aggregate(df: DataFrame, *aggregates: Column) -> tuple:
    """Materialize the DataFrame and return it, followed by the value of each aggregate."""
    materialized_df = materialize(df)
    return materialized_df, *materialized_df.agg(*aggregates).first()


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a scan of a few files to use all cores for expensive per-row work.

    A DataFrame with at least one partition per core is returned unchanged, avoiding a shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so Spark can read it without starting Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def concurrently(
    spark: SparkSession, actions: Iterable[Callable], at_once: int = MAX_CONCURRENT_JOBS
) -> list:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
