"""Row-level features derived from cleaned movies.

No feature depends on other rows or on ``vote_count``, which defines the engagement label.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmill.functions.dates import decade
from reelmill.functions.text import word_count
from reelmill.operators.summaries import exact_quantile

# Runtime classes in ascending order, as (exclusive lower, inclusive upper) bounds in minutes.
RUNTIME_CLASSES = {
    "short": (0, 90),
    "medium": (90, 120),
    "long": (120, 150),
    "very_long": (150, 10_000),
}


def runtime_class() -> Column:
    """Return the class of ``runtime``, or null if it is null or out of range."""
    minutes = F.col("runtime")
    return F.coalesce(
        *(
            F.when((minutes > lower) & (minutes <= upper), name)
            for name, (lower, upper) in RUNTIME_CLASSES.items()
        )
    )


def with_features(movies: DataFrame) -> DataFrame:
    """Add all features in one projection; Spark prunes those that a job does not use."""
    return movies.withColumns(
        {
            "release_year": F.year("release_date"),
            "release_month": F.month("release_date"),
            "release_decade": decade("release_date"),
            "n_genres": F.size("genres"),
            "n_keywords": F.size("keywords"),
            "runtime_category": runtime_class(),
            "overview_word_count": word_count("overview"),
            "is_english": F.col("original_language").eqNullSafe("en").cast("int"),
            "budget_known": F.isnotnull("budget").cast("int"),
            "revenue_known": F.isnotnull("revenue").cast("int"),
        }
    )


def summarize_features(features: DataFrame) -> DataFrame:
    """Return one row of summary statistics for a feature table."""
    median_words = exact_quantile(features, "overview_word_count", 0.5)
    return features.agg(
        F.count("*").alias("n_movies"),
        F.min("release_year").alias("first_year"),
        F.max("release_year").alias("last_year"),
        F.avg("n_genres").alias("mean_genres"),
        F.avg("n_keywords").alias("mean_keywords"),
        F.lit(median_words).cast("double").alias("median_overview_words"),
        (F.avg("is_english") * 100).alias("pct_english"),
        (F.avg("budget_known") * 100).alias("pct_budget_known"),
    )


def count_runtime_classes(features: DataFrame) -> DataFrame:
    """Count movies per runtime class, including empty classes."""
    classes = [
        F.struct(
            F.lit(name).alias("runtime_category"),
            F.lit(order).alias("category_order"),
            F.count_if(F.col("runtime_category") == name).alias("n_movies"),
        )
        for order, name in enumerate(RUNTIME_CLASSES, start=1)
    ]
    return features.agg(F.array(*classes).alias("classes")).select(F.inline("classes"))
