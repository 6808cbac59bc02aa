"""Data quality reports over flattened movie rows. Each report needs a single scan."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmill.functions.dates import exact_date
from reelmill.functions.text import null_to_empty
from reelmill.operators.cleaning import RATING_RANGE
from reelmill.schemas import COLUMN_GROUPS


def group_columns_by_kind(movies: DataFrame) -> dict[str, list[str]]:
    """Group the movie columns present in the DataFrame by kind."""
    present = set(movies.columns)
    return {
        kind: [n for n in names if n in present]
        for kind, names in COLUMN_GROUPS.items()
    }


def profile_columns(movies: DataFrame) -> DataFrame:
    """Return one row per movie column with its kind, data type, and null and placeholder counts."""
    placeholders = {
        "overview": null_to_empty("overview") == "",
        "budget": F.col("budget") == 0,
        "revenue": F.col("revenue") == 0,
    }
    dtypes = dict(movies.dtypes)

    def build_profile(name: str, kind: str) -> Column:
        n_placeholder = (
            F.count_if(placeholders[name]) if name in placeholders else F.lit(None)
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            F.lit(kind).alias("column_group"),
            F.lit(dtypes[name]).alias("column_type"),
            F.count("*").alias("n_rows"),
            F.count_if(F.isnull(name)).alias("n_missing"),
            n_placeholder.cast("bigint").alias("n_placeholder"),
        )

    profiles = [
        build_profile(n, kind)
        for kind, names in group_columns_by_kind(movies).items()
        for n in names
    ]
    return movies.agg(F.array(*profiles).alias("profiles")).select(F.inline("profiles"))


def summarize_missing_values(profile: DataFrame) -> DataFrame:
    """List columns with nulls from ``profile_columns`` output, with null rates rounded to 0.1%."""
    per_mille = F.rint(F.col("n_missing") * 1000.0 / F.col("n_rows"))
    incomplete = profile.filter(F.col("n_missing") > 0)
    return incomplete.select(
        "column_name", "n_missing", (per_mille / 10).alias("pct_missing")
    )


def duplicate_counts(movies: DataFrame) -> DataFrame:
    """Return one row counting duplicate ids and titles beyond the first. Nulls compare as equal."""
    key_counts = movies.groupingSets(
        [["movie_id"], ["title"]], "movie_id", "title"
    ).agg(F.count("*").alias("n"), (F.grouping("title") == 1).alias("by_id"))
    n, by_id = F.col("n"), F.col("by_id")
    return key_counts.agg(
        F.zeroifnull(F.sum(F.when(by_id, n))).alias("n_rows"),
        F.zeroifnull(F.sum(F.when(by_id, n - 1))).alias("duplicate_movie_id"),
        F.zeroifnull(F.sum(F.when(~by_id, n - 1))).alias("duplicate_title"),
    )


def build_inconsistency_checks(today: Column) -> dict[str, Column]:
    """Return the named conditions that flag suspect values in an uncleaned row as of ``today``."""
    release_date = exact_date("release_date")
    return {
        "budget_zero": F.col("budget") == 0,
        "revenue_zero": F.col("revenue") == 0,
        "runtime_zero_or_null": F.zeroifnull("runtime") == 0,
        "overview_empty": null_to_empty("overview") == "",
        "vote_average_out_of_range": ~F.col("vote_average").between(*RATING_RANGE),
        "release_date_in_future": release_date > today,
        "release_date_missing_or_invalid": release_date.isNull(),
    }


def inconsistency_counts(movies: DataFrame, run_date: str) -> DataFrame:
    """Return one row with the number of uncleaned rows flagged by each inconsistency check."""
    checks = build_inconsistency_checks(F.to_date(F.lit(run_date)))
    return movies.agg(
        *(F.count_if(condition).alias(name) for name, condition in checks.items())
    )


def preview_rows(movies: DataFrame, n_rows: int) -> DataFrame:
    """Return the first ``n_rows`` rows in ingestion order."""
    return movies.orderBy("ingest_seq").limit(n_rows)
