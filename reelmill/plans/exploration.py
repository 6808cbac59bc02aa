"""Exploratory analysis job, individual chart jobs and dashboard metrics."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.functions.numbers import strength
from reelmill.operators import charts
from reelmill.operators.summaries import Summary, summarize
from reelmill.schemas import COLUMN_GROUPS
from reelmill.session import concurrently
from reelmill.sources.workspace import Workspace

# Chart settings.
RATING_BINS = 30
POPULARITY_BINS = 40
RUNTIME_BINS = 30
DENSITY_POINTS = 200
TOP_GENRES = 15
FIRST_CHARTED_YEAR = 1960
BOX_COLUMNS = ("runtime", "budget", "revenue", "popularity")


def explore_catalog(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the nine chart tables and return a single row of summary metrics."""
    workspace = Workspace(spark, data_dir, work_dir)
    movies = workspace.stored_movies()
    summaries = summarize(movies, [*BOX_COLUMNS, "vote_average"], charts.QUARTILES)
    histogram = _build_rating_histogram(movies, summaries["vote_average"]).withColumn(
        "layer", F.lit("bars")
    )
    density = _build_rating_density(movies, summaries["vote_average"]).withColumn(
        "layer", F.lit("curve")
    )
    tables = {
        "ratings": histogram.unionByName(density, allowMissingColumns=True),
        "popularity": _build_popularity_histogram(movies, summaries["popularity"]),
        "runtimes": _build_runtime_histogram(movies, summaries["runtime"]),
        "genres": charts.get_top_genres(movies, TOP_GENRES),
        "releases": charts.count_releases_since(movies, FIRST_CHARTED_YEAR),
        "budget_vs_revenue": _build_budget_scatter(movies),
        "votes_vs_popularity": _build_votes_scatter(movies),
        "boxes": charts.compute_box_plot_stats(movies, _get_quartiles(summaries)),
        "correlations": charts.correlations(movies, COLUMN_GROUPS["numeric"]),
    }
    writes = [
        partial(workspace.table(f"chart_{name}").replace, df)
        for name, df in tables.items()
    ]
    return _build_summary_metrics(
        movies, summaries, dict(zip(tables, concurrently(spark, writes)))
    )


def dashboard_figures(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the dashboard's summary metrics and movie counts by year and genre in one table."""
    return charts.build_dashboard_metrics(
        Workspace(spark, data_dir, work_dir).stored_movies()
    )


def rating_histogram(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return an equal-width histogram of ratings, with the mean rating."""
    movies = Workspace(spark, data_dir, work_dir).stored_movies()
    return _build_rating_histogram(
        movies, summarize(movies, ["vote_average"])["vote_average"]
    )


def rating_density(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the kernel density estimate overlaid on the rating histogram."""
    movies = Workspace(spark, data_dir, work_dir).stored_movies()
    return _build_rating_density(
        movies, summarize(movies, ["vote_average"])["vote_average"]
    )


def popularity_histogram(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return an equal-width histogram of popularity, with the median and maximum."""
    movies = Workspace(spark, data_dir, work_dir).stored_movies()
    return _build_popularity_histogram(
        movies, summarize(movies, ["popularity"], [0.5])["popularity"]
    )


def runtime_histogram(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return an equal-width histogram of runtimes, with the median runtime."""
    movies = Workspace(spark, data_dir, work_dir).stored_movies()
    return _build_runtime_histogram(
        movies, summarize(movies, ["runtime"], [0.5])["runtime"]
    )


def top_genres(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    limit: int = TOP_GENRES,
) -> DataFrame:
    """Return the most common genres and their movie counts."""
    return charts.get_top_genres(
        Workspace(spark, data_dir, work_dir).stored_movies(), limit
    )


def releases_per_year(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    first_year: int = FIRST_CHARTED_YEAR,
) -> DataFrame:
    """Count releases per year from ``first_year`` onwards and flag the peak year."""
    return charts.count_releases_since(
        Workspace(spark, data_dir, work_dir).stored_movies(), first_year
    )


def budget_vs_revenue(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return binned log-log scatter counts of budget and revenue, with their correlation."""
    return _build_budget_scatter(Workspace(spark, data_dir, work_dir).stored_movies())


def votes_vs_popularity(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return binned log-log scatter counts of votes and popularity, with their correlation."""
    return _build_votes_scatter(Workspace(spark, data_dir, work_dir).stored_movies())


def correlation_matrix(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute pairwise correlations of the six numeric columns and flag the strongest pair."""
    movies = Workspace(spark, data_dir, work_dir).stored_movies()
    return charts.correlations(movies, COLUMN_GROUPS["numeric"])


def box_statistics(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute exact quartiles, whiskers and outlier counts for each of ``BOX_COLUMNS``."""
    movies = Workspace(spark, data_dir, work_dir).stored_movies()
    quartiles = _get_quartiles(summarize(movies, BOX_COLUMNS, charts.QUARTILES))
    return charts.compute_box_plot_stats(movies, quartiles).drop(
        "min_value", "max_value"
    )


def approx_box_statistics(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute approximate quartiles, exact min/max and outlier counts in two scans at any scale."""
    movies = Workspace(spark, data_dir, work_dir).stored_movies()
    quartiles = charts.approximate_quartiles(movies, BOX_COLUMNS)
    return charts.compute_box_plot_stats(movies, quartiles).drop(
        "whisker_low", "whisker_high"
    )


def box_outliers(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the box plot outliers, each with the IQR fence it falls outside."""
    movies = Workspace(spark, data_dir, work_dir).stored_movies()
    quartiles = _get_quartiles(summarize(movies, BOX_COLUMNS, charts.QUARTILES))
    return charts.find_outlier_movies(movies, quartiles)


def _double_literal(value: float | None) -> Column:
    return F.lit(value).cast("double")


def _get_quartiles(summaries: dict[str, Summary]) -> dict[str, list]:
    return {
        name: [summaries[name].quantiles[p] for p in charts.QUARTILES]
        for name in BOX_COLUMNS
    }


def _build_rating_histogram(movies: DataFrame, ratings: Summary) -> DataFrame:
    histogram = charts.compute_histogram(movies, "vote_average", RATING_BINS, ratings)
    return histogram.withColumn("mean_rating", _double_literal(ratings.mean))


def _build_rating_density(movies: DataFrame, ratings: Summary) -> DataFrame:
    density = charts.estimate_kernel_density(
        movies, "vote_average", DENSITY_POINTS, ratings
    )
    return density.withColumnRenamed("position", "rating")


def _build_popularity_histogram(movies: DataFrame, popularity: Summary) -> DataFrame:
    return charts.compute_histogram(
        movies, "popularity", POPULARITY_BINS, popularity
    ).withColumns(
        {
            "median_popularity": _double_literal(popularity.median),
            "max_popularity": _double_literal(popularity.greatest),
        }
    )


def _build_runtime_histogram(movies: DataFrame, runtimes: Summary) -> DataFrame:
    histogram = charts.compute_histogram(movies, "runtime", RUNTIME_BINS, runtimes)
    return histogram.withColumn("median_runtime", _double_literal(runtimes.median))


def _build_budget_scatter(movies: DataFrame) -> DataFrame:
    return charts.bin_log_scatter(
        movies, {"budget": "budget_cell", "revenue": "revenue_cell"}
    )


def _build_votes_scatter(movies: DataFrame) -> DataFrame:
    axes = {"vote_count": "votes_cell", "popularity": "popularity_cell"}
    return charts.bin_log_scatter(movies, axes).withColumn(
        "strength", strength("correlation")
    )


def _build_summary_metrics(
    movies: DataFrame, summaries: dict, tables: dict[str, DataFrame]
) -> DataFrame:
    """Build one row of metrics from the column summaries and the small, persisted chart tables."""
    top_genre = tables["genres"].filter("place = 1")
    strongest_pair = tables["correlations"].filter("is_strongest")

    def get_correlation(column_a: str, column_b: str) -> Column:
        matches_pair = (F.col("column_a") == column_a) & (F.col("column_b") == column_b)
        return (
            tables["correlations"].filter(matches_pair).select("correlation").scalar()
        )

    metrics = {
        "mean_rating": _double_literal(summaries["vote_average"].mean),
        "median_popularity": _double_literal(summaries["popularity"].median),
        "max_popularity": _double_literal(summaries["popularity"].greatest),
        "median_runtime": _double_literal(summaries["runtime"].median),
        "top_genre": top_genre.select("genre").scalar(),
        "top_genre_count": top_genre.select("n_movies").scalar(),
        "peak_year": tables["releases"]
        .filter("is_peak")
        .select("release_year")
        .scalar(),
        "budget_revenue_corr": get_correlation("budget", "revenue"),
        "votes_popularity_corr": get_correlation("vote_count", "popularity"),
        "strength": strength(get_correlation("vote_count", "popularity")),
        "strongest_a": strongest_pair.select("column_a").scalar(),
        "strongest_b": strongest_pair.select("column_b").scalar(),
        "strongest_corr": strongest_pair.select("correlation").scalar(),
    }
    return movies.agg(F.count("*").alias("n_movies")).withColumns(metrics)
