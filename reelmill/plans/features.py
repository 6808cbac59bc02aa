"""Feature engineering job and feature summaries."""

from pyspark.sql import DataFrame, SparkSession

from reelmill.operators import features
from reelmill.plans.cleaning import CLEAN_TABLE
from reelmill.schemas import FETCH_ORDER
from reelmill.session import materialize
from reelmill.sources.workspace import Workspace

FEATURE_TABLE = "movie_features"


def build_features(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    from_store: bool = False
) -> DataFrame:
    """Write the feature table: clean movies with date parts, counts, runtime category and flags.

    Reads the clean table if it has not been loaded into the store yet. Otherwise, or if
    ``from_store`` is set, reads the store. Also writes the feature summary and runtime category
    reports.
    """
    workspace = Workspace(spark, data_dir, work_dir)
    clean_table = workspace.table(CLEAN_TABLE)
    source_version = None if from_store else clean_table.version()
    if source_version and source_version != workspace.store.notes().get("last_load"):
        clean_df = clean_table.read().withColumnRenamed("ingest_seq", "load_seq")
    else:
        source_version = workspace.store_version()
        clean_df = workspace.stored_movies()
    features_df = workspace.table(FEATURE_TABLE).replace(
        features.with_features(clean_df), source=source_version
    )
    workspace.reports(
        feature_summary=features.summarize_features(features_df),
        runtime_classes=features.count_runtime_classes(features_df),
    )
    return features_df.drop("load_seq", *FETCH_ORDER)


def feature_summary(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Summarise release years, tag counts, overview length, and English and known-budget rates."""
    movies = Workspace(spark, data_dir, work_dir).stored_movies()
    # The exact median takes several passes, so materialize to avoid recomputing word counts.
    features_df = materialize(features.with_features(movies).drop(*movies.columns))
    return features.summarize_features(features_df)


def runtime_category_counts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count the stored movies in each of the four runtime categories."""
    movies = Workspace(spark, data_dir, work_dir).stored_movies()
    return features.count_runtime_classes(features.with_features(movies))


def get_movies_version(workspace: Workspace) -> str | None:
    """Return the source version of the data returned by ``load_movie_features``.

    This is the store version, or the feature table's source version if no store exists yet.
    """
    return workspace.store_version() or workspace.table(FEATURE_TABLE).notes().get(
        "source"
    )


def load_movie_features(workspace: Workspace) -> DataFrame:
    """Load the stored movies with their features, as input for the text and model jobs.

    Reads the feature table if it is up to date and recomputes the features otherwise. Results are
    keyed by movie id, so the one clean row that may have a null id is excluded.
    """
    table = workspace.table(FEATURE_TABLE)
    is_current = table.stems_from(get_movies_version(workspace))
    features_df = (
        table.read()
        if is_current
        else features.with_features(workspace.stored_movies())
    )
    return features_df.filter("movie_id IS NOT NULL")
