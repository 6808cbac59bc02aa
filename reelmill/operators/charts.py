"""Aggregations for the exploratory charts. Rendering is left to the plotting tool.

Functions that need a column's range or quartiles take its precomputed ``Summary``, so the same
scans can be reused across charts.
"""

import datetime
import math
from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmill.functions.lists import explode_non_null
from reelmill.functions.numbers import log_cell, pearson_correlation
from reelmill.operators.ranking import is_first, top_rows
from reelmill.operators.summaries import SKETCH_ACCURACY, Summary
from reelmill.session import create_local_dataframe

QUARTILES = (0.25, 0.5, 0.75)
WHISKER_IQR_MULTIPLIER = 1.5
NEGLIGIBLE_DENSITY = 1e-12


def compute_histogram(
    df: DataFrame, column: str, n_bins: int, summary: Summary
) -> DataFrame:
    """Return equal-width bins from min to max, including empty ones; no bins without values."""
    low, high = (summary.least, summary.greatest) if summary.count else (0.0, 0.0)
    if low == high:
        low, high = low - 0.5, high + 0.5
    span = high - low
    bin_of_value = F.least(
        F.floor((F.col(column) - low) * n_bins / span), F.lit(n_bins - 1)
    )
    binned = df.dropna(subset=column).select(
        bin_of_value.alias("id"), F.lit(1).alias("n")
    )
    all_bins = df.sparkSession.range(n_bins if summary.count else 0, numPartitions=1)
    bin_no = F.col("id").cast("int")
    return (
        binned.unionByName(all_bins.withColumn("n", F.lit(0)))
        .groupBy("id")
        .agg(F.sum("n").alias("n_movies"))
        .select(
            bin_no.alias("bin_no"),
            (low + bin_no * span / n_bins).alias("bin_low"),
            (low + (bin_no + 1) * span / n_bins).alias("bin_high"),
            "n_movies",
        )
    )


def estimate_kernel_density(
    df: DataFrame, column: str, n_points: int, summary: Summary
) -> DataFrame:
    """Estimate the Gaussian kernel density on an evenly spaced grid, using Scott's bandwidth.

    Values are pre-aggregated, so the kernel is evaluated once per distinct value and grid point.
    The result is empty if there are fewer than two distinct values.
    """
    if summary.least == summary.greatest:
        return create_local_dataframe(
            df.sparkSession, [], "point_no int, position double, density double"
        )
    n = summary.count
    bandwidth = math.sqrt(summary.variance * n / (n - 1)) * n**-0.2
    step = (summary.greatest - summary.least) / (n_points - 1)
    position = F.least(
        summary.least + F.col("point_no") * step, F.lit(summary.greatest)
    )
    distance = (position - F.col(column)) / bandwidth
    kernel_sum = F.sum(F.col("count") * F.exp(-distance * distance / 2))
    density = F.col("mass") / (n * bandwidth * math.sqrt(2 * math.pi))
    return (
        df.dropna(subset=column)
        .groupBy(column)
        .count()
        .withColumn("point_no", F.explode(F.sequence(F.lit(0), F.lit(n_points - 1))))
        .groupBy("point_no")
        .agg(kernel_sum.alias("mass"))
        .select(
            "point_no",
            position.alias("position"),
            F.when(density < NEGLIGIBLE_DENSITY, 0.0)
            .otherwise(density)
            .alias("density"),
        )
    )


def genre_counts(movies: DataFrame) -> DataFrame:
    """Count the occurrences of each genre."""
    genres = movies.select(explode_non_null("genres").alias("genre"))
    return genres.groupBy("genre").agg(F.count("*").alias("n_movies"))


def get_top_genres(movies: DataFrame, limit: int) -> DataFrame:
    """Return the most frequent genres with their ranks."""
    return top_rows(genre_counts(movies), [F.desc("n_movies"), "genre"], limit)


def year_counts(movies: DataFrame) -> DataFrame:
    """Count movies per release year, excluding null release dates."""
    dated = movies.filter(F.col("release_date").isNotNull())
    by_year = dated.groupBy(F.year("release_date").alias("release_year"))
    return by_year.agg(F.count("*").alias("n_movies"))


def count_releases_since(movies: DataFrame, start_year: int) -> DataFrame:
    """Count movies per year from ``start_year`` and flag the peak year (the earliest if tied)."""
    recent = movies.filter(F.col("release_date") >= datetime.date(start_year, 1, 1))
    return year_counts(recent).withColumn(
        "is_peak", is_first(F.desc("n_movies"), "release_year")
    )


def bin_log_scatter(df: DataFrame, axes: Mapping[str, str]) -> DataFrame:
    """Bin two columns into log-log cell counts, keeping the scatter data small at any scale.

    ``axes`` maps each input column to the name of its cell column. The correlation covers all
    non-null pairs, including non-positive values that a log axis cannot show.
    """
    x, y = axes
    pairs = df.select(x, y).dropna()
    overall = pairs.agg(
        F.struct(
            F.count("*").alias("n_pairs"),
            pearson_correlation(x, y).alias("correlation"),
        )
    )
    return (
        pairs.filter((F.col(x) > 0) & (F.col(y) > 0))
        .groupBy(*(log_cell(column).alias(cell) for column, cell in axes.items()))
        .agg(F.count("*").alias("n_movies"))
        .withColumn("overall", overall.scalar())
        .select(*axes.values(), "n_movies", "overall.*")
    )


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of every ordered column pair, dropping nulls pairwise.

    Uses a single scan. ``is_strongest`` flags the largest absolute value above the diagonal.
    """
    pairs = list(combinations_with_replacement(columns, 2))
    pair_structs = [
        F.expr(f"struct(double(`{a}`) AS a, double(`{b}`) AS b)") for a, b in pairs
    ]
    pair_stats = (
        df.select(F.posexplode(F.array(*pair_structs)).alias("pair_no", "pair"))
        .select("pair_no", "pair.*")
        .dropna()
        .groupBy("pair_no")
        .agg(F.count("*").alias("n_pairs"), pearson_correlation("a", "b").alias("r"))
    )
    cells = [(i, a, b, a != b) for i, (a, b) in enumerate(pairs)]
    cells += [(i, b, a, False) for i, (a, b) in enumerate(pairs) if a != b]
    schema = "pair_no int, column_a string, column_b string, above_diagonal boolean"
    matrix = create_local_dataframe(df.sparkSession, cells, schema).join(
        pair_stats, "pair_no", "left"
    )
    on_diagonal = (F.col("column_a") == F.col("column_b")) & F.col("r").isNotNull()
    abs_corr = F.when(F.col("above_diagonal"), F.abs("r"))
    return matrix.select(
        "column_a",
        "column_b",
        F.zeroifnull("n_pairs").alias("n_pairs"),
        F.when(on_diagonal, 1.0).otherwise(F.col("r")).alias("correlation"),
        (is_first(abs_corr.desc_nulls_last(), "pair_no") & abs_corr.isNotNull()).alias(
            "is_strongest"
        ),
    )


def approximate_quartiles(df: DataFrame, columns: Sequence[str]) -> dict[str, Sequence]:
    """Estimate each column's quartiles in a single scan, with accuracy ``SKETCH_ACCURACY``."""
    estimates = df.approxQuantile(list(columns), QUARTILES, 1 / SKETCH_ACCURACY)
    return {
        name: values or [None] * len(QUARTILES)
        for name, values in zip(columns, estimates)
    }


def _build_box_bounds(df: DataFrame, quartiles: Mapping[str, Sequence]) -> DataFrame:
    """Return one row per column with its quartiles and Tukey fences."""
    schema = "column_name string, q1 double, median double, q3 double"
    boxes = create_local_dataframe(
        df.sparkSession, [(n, *values) for n, values in quartiles.items()], schema
    )
    margin = WHISKER_IQR_MULTIPLIER * (F.col("q3") - F.col("q1"))
    return boxes.withColumns(
        {"low_fence": F.col("q1") - margin, "high_fence": F.col("q3") + margin}
    )


def _unpivot_with_bounds(
    df: DataFrame, quartiles: Mapping[str, Sequence], *id_columns: str
) -> DataFrame:
    unpivoted = df.unpivot(list(id_columns), list(quartiles), "column_name", "amount")
    return unpivoted.dropna(subset="amount").join(
        F.broadcast(_build_box_bounds(df, quartiles)), "column_name"
    )


def _is_outlier() -> Column:
    return ~F.col("amount").between(F.col("low_fence"), F.col("high_fence"))


def compute_box_plot_stats(
    df: DataFrame, quartiles: Mapping[str, Sequence]
) -> DataFrame:
    """Compute min, max, whiskers, and value and outlier counts per column, given its quartiles."""
    amount = F.col("amount")
    column_stats = (
        _unpivot_with_bounds(df, quartiles)
        .groupBy("column_name")
        .agg(
            F.count("*").alias("n_values"),
            F.min(amount).alias("min_value"),
            F.max(amount).alias("max_value"),
            F.min(F.when(amount >= F.col("low_fence"), amount)).alias("least_inside"),
            F.max(F.when(amount <= F.col("high_fence"), amount)).alias(
                "greatest_inside"
            ),
            F.count_if(_is_outlier()).alias("n_outliers"),
        )
    )
    boxes = _build_box_bounds(df, quartiles).join(column_stats, "column_name", "left")
    return boxes.select(
        "column_name",
        F.zeroifnull("n_values").alias("n_values"),
        "min_value",
        "max_value",
        "q1",
        "median",
        "q3",
        F.least("least_inside", "q1").alias("whisker_low"),
        F.greatest("greatest_inside", "q3").alias("whisker_high"),
        F.zeroifnull("n_outliers").alias("n_outliers"),
    )


def find_outlier_movies(
    movies: DataFrame, quartiles: Mapping[str, Sequence]
) -> DataFrame:
    """Return one row per column and movie whose value falls outside the Tukey fences."""
    is_low = F.col("amount") < F.col("low_fence")
    outliers = _unpivot_with_bounds(movies, quartiles, "movie_id", "title").filter(
        _is_outlier()
    )
    return outliers.select(
        "column_name",
        "movie_id",
        "title",
        "amount",
        F.when(is_low, "low").otherwise("high").alias("side"),
        F.when(is_low, F.col("low_fence"))
        .otherwise(F.col("high_fence"))
        .alias("fence"),
    )


def build_dashboard_metrics(movies: DataFrame) -> DataFrame:
    """Return summary metrics and counts per year and genre as (figure, item, amount) rows."""
    metrics = {
        "movies": F.count("*"),
        "avg_rating": F.avg("vote_average"),
        "avg_popularity": F.avg("popularity"),
        "first_year": F.year(F.min("release_date")),
        "last_year": F.year(F.max("release_date")),
    }
    totals = (
        movies.agg(
            *(value.cast("double").alias(name) for name, value in metrics.items())
        )
        .unpivot([], list(metrics), "figure", "amount")
        .select("figure", F.lit("").alias("item"), "amount")
    )

    def to_metric_rows(
        metric_name: str, counts: DataFrame, item_column: str
    ) -> DataFrame:
        return counts.select(
            F.lit(metric_name).alias("figure"),
            F.col(item_column).cast("string").alias("item"),
            F.col("n_movies").cast("double").alias("amount"),
        )

    per_year = to_metric_rows("movies_per_year", year_counts(movies), "release_year")
    per_genre = to_metric_rows("movies_per_genre", genre_counts(movies), "genre")
    return totals.unionByName(per_year).unionByName(per_genre)
