"""Lookup queries over the stored movies.

Every ordering uses the movie id as the final tiebreaker, so results are deterministic. Where a
``limit`` applies to the whole result, 0 means no limit.
"""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmill.functions.dates import decade
from reelmill.functions.lists import explode_distinct, explode_non_null
from reelmill.operators.ranking import (
    first_per_key,
    number_rows,
    top_per_group,
    top_rows,
)
from reelmill.operators.skew import salted_join
from reelmill.schemas import STORED_ORDER

# Minimum vote counts for top-rated lists and for genre average ratings, respectively.
HIGH_VOTE_THRESHOLD = 1000
MIN_VOTES_FOR_RATING = 50

HIGH_BUDGET_THRESHOLD = 100_000_000.0


class UnknownTitleError(ValueError):
    """Raised when no movie matches the requested title."""


def _get_top_movies_by(
    movies: DataFrame, sort_column: str, limit: int, columns: list[str]
) -> DataFrame:
    order_by = [F.desc_nulls_last(sort_column), "movie_id"]
    return top_rows(movies.select("movie_id", "title", *columns), order_by, limit)


def get_first_stored_movies(
    movies: DataFrame, limit: int, columns: list[str]
) -> DataFrame:
    """Return the first movies in stored order, with rank, id, title and the given ``columns``."""
    selected = movies.select("movie_id", "title", *columns, "load_seq")
    return top_rows(selected, STORED_ORDER, limit).drop("load_seq")


def get_top_rated_movies(
    movies: DataFrame, min_votes: int = HIGH_VOTE_THRESHOLD, limit: int = 10
) -> DataFrame:
    """Return the top-rated movies with at least ``min_votes`` votes."""
    eligible = movies.filter(F.col("vote_count") >= min_votes)
    return _get_top_movies_by(
        eligible, "vote_average", limit, ["vote_average", "vote_count"]
    )


def get_popular_movies_since(
    movies: DataFrame, year: int, limit: int = 10
) -> DataFrame:
    """Return the most popular movies released in or after ``year``."""
    recent = movies.filter(F.col("release_date") >= datetime.date(year, 1, 1))
    return _get_top_movies_by(
        recent, "popularity", limit, ["release_date", "popularity"]
    )


def get_highest_budget_movies(
    movies: DataFrame, min_budget: float = HIGH_BUDGET_THRESHOLD, limit: int = 10
) -> DataFrame:
    """Return the highest-budget movies with a budget of at least ``min_budget``."""
    eligible = movies.filter(F.col("budget") >= min_budget)
    return _get_top_movies_by(eligible, "budget", limit, ["budget", "revenue"])


def get_movies_by_language(
    movies: DataFrame, language: str, limit: int = 10
) -> DataFrame:
    """Return the first stored movies whose original language exactly matches ``language``."""
    matches = movies.filter(F.col("original_language") == language)
    return get_first_stored_movies(
        matches, limit, ["original_language", "vote_average"]
    )


def get_movies_by_keyword(
    movies: DataFrame, keyword: str, limit: int = 10
) -> DataFrame:
    """Return the first stored movies with an exact match for ``keyword``."""
    return get_first_stored_movies(
        movies.filter(F.array_contains("keywords", keyword)), limit, ["keywords"]
    )


def genre_ratings(
    movies: DataFrame, min_votes: int = MIN_VOTES_FOR_RATING
) -> DataFrame:
    """Return each genre's count and unrounded mean rating for movies meeting ``min_votes``."""
    return (
        movies.filter(F.col("vote_count") >= min_votes)
        .select(explode_non_null("genres").alias("genre"), "vote_average")
        .groupBy("genre")
        .agg(F.count("*").alias("n_movies"), F.avg("vote_average").alias("avg_rating"))
    )


def decade_counts(movies: DataFrame) -> DataFrame:
    """Count movies per release decade, excluding null release dates."""
    return (
        movies.filter(F.col("release_date").isNotNull())
        .groupBy(decade("release_date").alias("release_decade"))
        .agg(F.count("*").alias("n_movies"))
    )


def build_keyword_index(movies: DataFrame, limit_per_keyword: int = 10) -> DataFrame:
    """Return the first stored movies for each keyword, with the keyword's total movie count."""
    movie_keywords = movies.select(
        explode_distinct("keywords").alias("keyword"), "title", *STORED_ORDER
    )
    totals = movie_keywords.groupBy("keyword").agg(F.count("*").alias("n_movies"))
    first_movies = top_per_group(
        movie_keywords, ["keyword"], STORED_ORDER, limit_per_keyword
    )
    indexed = first_movies.join(totals, "keyword")
    return indexed.select("keyword", "place", "movie_id", "title", "n_movies")


def get_top_rated_per_genre_and_decade(
    movies: DataFrame, min_votes: int = HIGH_VOTE_THRESHOLD, limit_per_group: int = 10
) -> DataFrame:
    """Return the top-rated movies with at least ``min_votes`` votes per genre and decade."""
    keys = ["genre", "release_decade"]
    columns = ["movie_id", "title", "vote_average", "vote_count"]
    eligible = movies.filter(
        (F.col("vote_count") >= min_votes) & F.col("release_date").isNotNull()
    )
    movie_genres = eligible.select(
        explode_distinct("genres").alias("genre"),
        decade("release_date").alias("release_decade"),
        *columns,
    )
    order_by = [F.desc_nulls_last("vote_average"), "movie_id"]
    return top_per_group(movie_genres, keys, order_by, limit_per_group).select(
        *keys, "place", *columns
    )


def get_sorted_titles(movies: DataFrame) -> DataFrame:
    """Return the distinct titles in code-point order, each with its first stored movie."""
    movie_titles = movies.select("title", *STORED_ORDER)
    titles = first_per_key(
        movie_titles, ["title"], STORED_ORDER, F.count("*").alias("n_movies")
    )
    ranked = number_rows(titles.drop("load_seq"), ["title"], "place")
    return ranked.select("title", "place", "n_movies", "movie_id")


def find_movie_id_by_title(
    movies: DataFrame, title: str, ignore_case: bool = True
) -> int:
    """Return the id of the first stored movie with this title, or raise ``UnknownTitleError``."""
    is_match = (
        F.lower("title") == F.lower(F.lit(title))
        if ignore_case
        else F.col("title") == title
    )
    first_match = (
        movies.filter(is_match).orderBy(*STORED_ORDER).select("movie_id").first()
    )
    if first_match is None:
        raise UnknownTitleError(f"No movie is titled {title!r}")
    return first_match.movie_id


def match_titles(
    requests: DataFrame, movies: DataFrame, ignore_case: bool = True
) -> DataFrame:
    """Return distinct requests with ``n_matches`` and the first match's id and ``stored_title``.

    Movies are deduplicated by title first, and the join is salted to handle skewed request titles.
    """
    join_key = (F.lower("title") if ignore_case else F.col("title")).alias("title_key")
    movie_titles = movies.select(
        join_key, F.col("title").alias("stored_title"), *STORED_ORDER
    )
    titles = first_per_key(
        movie_titles, ["title_key"], STORED_ORDER, F.count("*").alias("n_matches")
    )
    distinct_requests = requests.distinct().select("*", join_key)
    matched = salted_join(
        distinct_requests, titles, ["title_key"], spread_by="request_id", how="left"
    )
    n_matches = F.zeroifnull("n_matches").alias("n_matches")
    return matched.select(*requests.columns, n_matches, "movie_id", "stored_title")
