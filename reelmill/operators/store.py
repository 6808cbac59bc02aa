"""Validation, diff and export helpers for loading the movie store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmill.functions.lists import matching_condition_names
from reelmill.schemas import MOVIE_COLUMNS, MOVIE_FIELDS

_MAX_IDS_IN_ERROR = 5


class DuplicateMovieError(ValueError):
    """Raised when a load would insert duplicate movie ids into the store."""


def require_unique_ids(movies: DataFrame) -> None:
    """Raise ``DuplicateMovieError`` if any id, including null, is duplicated."""
    duplicates = (
        movies.groupBy("movie_id")
        .count()
        .filter(F.col("count") > 1)
        .take(_MAX_IDS_IN_ERROR)
    )
    if duplicates:
        examples = [row.movie_id for row in duplicates]
        raise DuplicateMovieError(
            f"Movie ids must be unique, but some repeat, such as {examples}"
        )


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all float and double columns."""
    float_cols = [name for name, dtype in df.dtypes if dtype in ("float", "double")]
    return df.withColumns(
        {name: F.when(~F.isnan(name), F.col(name)) for name in float_cols}
    )


def load_counts(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return one row of counts comparing the store's ids before and after a load."""
    old_ids = before_df.select("movie_id", F.lit(True).alias("old"))
    new_ids = after_df.select("movie_id", F.lit(True).alias("new"))
    return old_ids.join(new_ids, "movie_id", "full").agg(
        F.count("old").alias("n_deleted"),
        F.count("new").alias("n_inserted"),
        F.count_if(F.isnull("old")).alias("n_new"),
        F.count_if(F.isnull("new")).alias("n_gone"),
    )


def find_key_violations(raw_df: DataFrame) -> DataFrame:
    """Find duplicate ids in the nested raw records and flag those with conflicting values."""
    variants = raw_df.groupBy("id", *MOVIE_FIELDS, "adult").agg(
        F.min("ingest_seq").alias("first_seq"),
        F.max("ingest_seq").alias("last_seq"),
        F.count("*").alias("n_records"),
    )
    id_stats = variants.groupBy(F.col("id").alias("movie_id")).agg(
        F.min("first_seq").alias("first_seq"),
        F.max("last_seq").alias("last_seq"),
        F.sum("n_records").alias("n_records"),
        (F.count("*") > 1).alias("conflicting"),
    )
    duplicates = id_stats.filter(F.col("n_records") > 1)
    return duplicates.select(
        "first_seq", "last_seq", "movie_id", "n_records", "conflicting"
    )


def compute_reload_diff(stored_df: DataFrame, clean_df: DataFrame) -> DataFrame:
    """Diff stored against clean movies, returning the change type and changed columns per id."""

    def pack_fields(movies: DataFrame, alias: str) -> DataFrame:
        valid_df = movies.filter(F.col("movie_id").isNotNull())
        return valid_df.select("movie_id", F.struct(*MOVIE_FIELDS).alias(alias))

    old, new = F.col("old"), F.col("new")
    is_matched = old.isNotNull() & new.isNotNull()
    field_changed = {
        name: is_matched & ~old[name].eqNullSafe(new[name]) for name in MOVIE_FIELDS
    }
    change_kind = (
        F.when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(F.size("changed_columns") > 0, "changed")
        .otherwise("same")
    )
    return (
        pack_fields(stored_df, "old")
        .join(pack_fields(clean_df, "new"), "movie_id", "full")
        .withColumn("changed_columns", matching_condition_names(field_changed))
        .select("movie_id", change_kind.alias("change_kind"), "changed_columns")
    )


def to_json_documents(movies: DataFrame) -> DataFrame:
    """Serialize each movie to one line of JSON, writing missing values as explicit nulls."""
    options = {"ignoreNullFields": "false", "dateFormat": "yyyy-MM-dd"}
    return nan_to_null(movies).select(
        "movie_id",
        F.to_json(F.struct(*MOVIE_COLUMNS), options).alias("document"),
        matching_condition_names(
            {name: F.isnull(name) for name in MOVIE_COLUMNS}
        ).alias("null_fields"),
    )
