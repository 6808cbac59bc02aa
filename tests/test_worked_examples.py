"""Tests for lookup and chart jobs against hand-computed results for five synthetic movies."""

import math
from datetime import date

import pytest

from reelmill.plans import exploration, lookups
from tests.builders import make_title_request, make_stored_movie, write_tables
from tests.expected import collect_sorted_rows

COLUMNS = "title release_date runtime budget revenue popularity vote_average vote_count".split()
MOVIE_VALUES = {
    1: ("Aa", date(1959, 12, 31), 60.0, 1e7, 2e7, 1.0, 4.0, 10),
    2: ("Bb", date(1999, 12, 31), 80.0, 1e8, 2e8, 5.0, 7.0, 50),
    3: ("Cc", date(2000, 1, 1), 90.0, None, 5e8, 100.0, 7.0, 1000),
    4: ("Bb", date(2000, 6, 1), 100.0, 1e9, 2e9, 401.0, 10.0, 4010),
    5: ("Ee", None, 360.0, None, None, None, None, None),
}
TAGS = {
    1: (["War"], ["love", "sea"], "fr"),
    2: (["War", "Noir"], ["Love"], "en"),
    3: (["Noir"], ["love"], "FR"),
    4: (["Noir"], [], "fr"),
    5: ([], [], None),
}
# Maps each job to (columns to select, row filter, expected rows).
EXAMPLES = {
    lookups.top_rated_movies: ("place, movie_id", "true", [(1, 4), (2, 3)]),
    lookups.movies_by_language: ("place, movie_id", "true", [(1, 1), (2, 4)]),
    lookups.movies_released_after: ("place, movie_id", "true", [(1, 4), (2, 3)]),
    lookups.search_by_keyword: ("place, movie_id", "true", [(1, 1), (2, 3)]),
    lookups.high_budget_movies: ("place, budget", "true", [(1, 1e9), (2, 1e8)]),
    lookups.avg_rating_by_genre: ("*", "true", [("Noir", 8.0, 3), ("War", 7.0, 1)]),
    lookups.movie_count_by_decade: ("*", "true", [(1950, 1), (1990, 1), (2000, 2)]),
    lookups.keyword_index: (
        "keyword, place, movie_id, n_movies",
        "true",
        [("Love", 1, 2, 1), ("love", 1, 1, 2), ("love", 2, 3, 2), ("sea", 1, 1, 1)],
    ),
    lookups.top_rated_by_genre_and_decade: (
        "genre, release_decade, place, movie_id",
        "true",
        [("Noir", 2000, 1, 4), ("Noir", 2000, 2, 3)],
    ),
    lookups.title_picker: (
        "*",
        "true",
        [("Aa", 1, 1, 1), ("Bb", 2, 2, 2), ("Cc", 3, 1, 3), ("Ee", 4, 1, 5)],
    ),
    lookups.resolve_requested_titles: (
        "request_id, n_matches, movie_id",
        "true",
        [(1, 2, 2), (2, 0, None)],
    ),
    exploration.rating_histogram: (
        "bin_no, n_movies, bin_low, mean_rating",
        "n_movies > 0",
        [(0, 1, 4.0, 7.0), (15, 2, 7.0, 7.0), (29, 1, 9.8, 7.0)],
    ),
    exploration.popularity_histogram: (
        "bin_no, n_movies, median_popularity, max_popularity",
        "n_movies > 0",
        [(0, 2, 52.5, 401), (39, 1, 52.5, 401), (9, 1, 52.5, 401)],
    ),
    exploration.runtime_histogram: (
        "bin_low, median_runtime",
        "n_movies > 0",
        [(60, 90), (80, 90), (90, 90), (100, 90), (350, 90)],
    ),
    exploration.rating_density: (
        "rating, round(density, 4)",
        "point_no = 0",
        [(4.0, 0.0831)],
    ),
    exploration.top_genres: ("*", "true", [(1, "Noir", 3), (2, "War", 2)]),
    exploration.releases_per_year: ("*", "true", [(1999, 1, False), (2000, 2, True)]),
    exploration.budget_vs_revenue: (
        "n_movies, n_pairs, correlation",
        "true",
        [(1, 3, 1.0)] * 3,
    ),
    exploration.votes_vs_popularity: (
        "n_pairs, strength",
        "true",
        [(4, "strongly related")] * 4,
    ),
    exploration.correlation_matrix: (
        "n_pairs, correlation",
        "column_a = 'runtime' AND column_b = 'vote_average'",
        [(4, 120 / math.sqrt(875 * 18))],
    ),
    exploration.box_statistics: (
        "q1, median, q3, whisker_low, whisker_high, n_outliers",
        "column_name = 'runtime'",
        [(80, 90, 100, 60, 100, 1)],
    ),
    exploration.box_outliers: (
        "column_name, movie_id, side, fence",
        "true",
        [("revenue", 4, "high", 1.955e9), ("runtime", 5, "high", 130)],
    ),
    exploration.dashboard_figures: (
        "figure, amount",
        "item = ''",
        [
            ("avg_popularity", 126.75),
            ("avg_rating", 7.0),
            ("first_year", 1959),
            ("last_year", 2000),
            ("movies", 5),
        ],
    ),
}


@pytest.fixture(scope="module")
def five_movies(spark, tmp_path_factory) -> str:
    column_names = [*COLUMNS, "genres", "keywords", "original_language"]
    movies = [
        make_stored_movie(
            movie_id, **dict(zip(column_names, MOVIE_VALUES[movie_id] + TAGS[movie_id]))
        )
        for movie_id in MOVIE_VALUES
    ]
    title_requests = [make_title_request(1, "bB"), make_title_request(2, "Bb ")]
    return write_tables(
        tmp_path_factory.mktemp("five"),
        stored_movies=movies,
        title_requests=title_requests,
    )


@pytest.mark.parametrize("job", EXAMPLES, ids=lambda job: job.__name__)
def test_job_output_matches_hand_computed_rows(spark, five_movies, job):
    columns, condition, expected = EXAMPLES[job]
    result_df = job(spark, five_movies)
    actual_df = spark.sql(
        f"SELECT {columns} FROM {{result}} WHERE {condition}", result=result_df
    )
    assert collect_sorted_rows(actual_df) == [pytest.approx(row) for row in expected]
