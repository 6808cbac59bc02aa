"""Read-only queries against the movie store. A ``limit`` of 0 means no limit."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmill.operators import lookups
from reelmill.sources.workspace import Workspace

# Default title for jobs that operate on a single movie.
SHOWCASE_TITLE = "The Velmorrow Signal"


def top_rated_movies(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    min_votes: int = lookups.HIGH_VOTE_THRESHOLD,
    limit: int = 10,
) -> DataFrame:
    """Return the top-rated movies with at least ``min_votes`` votes."""
    movies = Workspace(spark, data_dir, work_dir).stored_movies()
    return lookups.get_top_rated_movies(movies, min_votes, limit)


def movies_by_language(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    language: str = "fr",
    limit: int = 10,
) -> DataFrame:
    """Return the first movies, in load order, with the given original language."""
    movies = Workspace(spark, data_dir, work_dir).stored_movies()
    return lookups.get_movies_by_language(movies, language, limit)


def movies_released_after(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    year: int = 2000,
    limit: int = 10,
) -> DataFrame:
    """Return the most popular movies released in or after ``year``."""
    movies = Workspace(spark, data_dir, work_dir).stored_movies()
    return lookups.get_popular_movies_since(movies, year, limit)


def search_by_keyword(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    keyword: str = "love",
    limit: int = 10,
) -> DataFrame:
    """Return the first movies, in load order, tagged with ``keyword``."""
    movies = Workspace(spark, data_dir, work_dir).stored_movies()
    return lookups.get_movies_by_keyword(movies, keyword, limit)


def high_budget_movies(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    min_budget: float = lookups.HIGH_BUDGET_THRESHOLD,
    limit: int = 10,
) -> DataFrame:
    """Return movies with a budget of at least ``min_budget``, highest first."""
    movies = Workspace(spark, data_dir, work_dir).stored_movies()
    return lookups.get_highest_budget_movies(movies, min_budget, limit)


def avg_rating_by_genre(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    min_votes: int = lookups.MIN_VOTES_FOR_RATING,
) -> DataFrame:
    """Return the mean rating and movie count per genre, highest rating first.

    Only movies with at least ``min_votes`` votes are included.
    """
    ratings = lookups.genre_ratings(
        Workspace(spark, data_dir, work_dir).stored_movies(), min_votes
    )
    sorted_ratings = ratings.orderBy(F.desc_nulls_last("avg_rating"), "genre")
    return sorted_ratings.select(
        "genre", F.round("avg_rating", 2).alias("avg_rating"), "n_movies"
    )


def movie_count_by_decade(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count movies per release decade, in chronological order."""
    movies = Workspace(spark, data_dir, work_dir).stored_movies()
    return lookups.decade_counts(movies).orderBy("release_decade")


def keyword_index(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    per_keyword: int = 10,
) -> DataFrame:
    """Build an inverted index with each keyword's first movies in load order and total count."""
    return lookups.build_keyword_index(
        Workspace(spark, data_dir, work_dir).stored_movies(), per_keyword
    )


def top_rated_by_genre_and_decade(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    min_votes: int = lookups.HIGH_VOTE_THRESHOLD,
    per_group: int = 10,
) -> DataFrame:
    """Return the top-rated movies with at least ``min_votes`` votes for each genre and decade."""
    movies = Workspace(spark, data_dir, work_dir).stored_movies()
    return lookups.get_top_rated_per_genre_and_decade(movies, min_votes, per_group)


def title_picker(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return the sorted distinct titles, each with the movie id it resolves to."""
    return lookups.get_sorted_titles(
        Workspace(spark, data_dir, work_dir).stored_movies()
    )


def resolve_requested_titles(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Match requested titles to movies case-insensitively, keeping unmatched and ambiguous ones."""
    workspace = Workspace(spark, data_dir, work_dir)
    requests = workspace.delivered("title_requests").select("request_id", "title")
    return lookups.match_titles(requests, workspace.stored_movies())
