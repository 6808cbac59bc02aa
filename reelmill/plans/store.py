"""Jobs that load, validate and export the movie store."""

from pyspark.sql import DataFrame, SparkSession

from reelmill.operators import store
from reelmill.plans.cleaning import CLEAN_TABLE, freshly_cleaned
from reelmill.sources.workspace import Workspace


def load_store(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Overwrite the store with the clean table and report inserted and deleted row counts.

    If no clean table has been published, the raw catalogue is cleaned first. A load with
    duplicate movie ids is rejected and leaves the store unchanged.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    clean_table = workspace.table(CLEAN_TABLE)
    version = clean_table.version()
    clean_df = clean_table.read() if version else freshly_cleaned(workspace)
    before_df = workspace.stored_movies(missing_ok=True)
    load_df = store.nan_to_null(clean_df).withColumnRenamed("ingest_seq", "load_seq")
    after_df = workspace.store.replace(
        load_df.select(*before_df.columns),
        store.require_unique_ids,
        source=version,
        last_load=version,
    )
    return workspace.report("store_load", store.load_counts(before_df, after_df))


def store_key_violations(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Find the ids in the raw catalogue that would violate the store's unique key."""
    return store.find_key_violations(Workspace(spark, data_dir, work_dir).raw_movies())


def store_reload_changes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Preview a reload: which movies it would add, remove or change, and in which columns."""
    workspace = Workspace(spark, data_dir, work_dir)
    stored_df = workspace.stored_movies(missing_ok=True)
    return store.compute_reload_diff(stored_df, freshly_cleaned(workspace))


def export_store_documents(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Export the stored movies as JSON Lines for a document store, with explicit nulls."""
    workspace = Workspace(spark, data_dir, work_dir)
    documents_df = store.to_json_documents(workspace.stored_movies())
    with workspace.export("store_documents").new_version() as folder:
        documents_df.select("document").write.text(folder.path)
    return documents_df
