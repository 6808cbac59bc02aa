import random
import re
from itertools import product

import numpy as np
import pytest

from reelmill.operators import tfidf
from reelmill.plans import text, text_sql
from reelmill.sources.workspace import Workspace
from tests.builders import make_title_request, make_stored_movie, write_tables
from tests.expected import (
    assert_matches_sql,
    to_pandas_by_movie_id,
    overview_matrix,
    collect_sorted_rows,
)


def test_vectorize_overviews_saves_all_vectors_and_reports(spark, odd_tables, work):
    text.vectorize_overviews(spark, odd_tables, work)
    workspace = Workspace(spark, odd_tables, work)
    vectors_df, vocabulary = text.get_or_create_vectors(workspace)
    unigrams = ["crosses", "harbour", "pilot", "signal"]
    assert vocabulary.terms == sorted(
        [*unigrams, "crosses harbour", "pilot crosses", "signal signal"]
    )
    assert (
        sorted(round(row.vector.norm(2), 12) for row in vectors_df.collect())
        == [0] * 4 + [1] * 11
    )

    def read_report(name: str):
        return workspace.report_table(name).read()

    assert collect_sorted_rows(read_report("empty_overviews")) == [(15, 3, 20.0)]
    assert collect_sorted_rows(
        read_report("tfidf_shape").select("n_movies", "n_terms")
    ) == [(15, 7)]
    assert_matches_sql(
        read_report("tfidf_experiments"), text_sql.TFIDF_EXPERIMENTS, odd_tables
    )
    assert_matches_sql(
        read_report("tfidf_top_terms"), text_sql.TFIDF_TOP_TERMS, odd_tables
    )


def test_vocabulary_is_unchanged_when_stop_words_exceed_size_limit(
    spark, tiny_tables, monkeypatch
):
    monkeypatch.setattr(tfidf, "MAX_SHIPPED_STOP_WORDS", 10)
    vocabulary_df = text.tfidf_vocabulary(spark, tiny_tables)
    assert_matches_sql(vocabulary_df, text_sql.TFIDF_VOCABULARY, tiny_tables)


@pytest.mark.parametrize("tables", ["tiny_tables", "odd_tables"])
def test_projection_matches_top_components_of_full_svd(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    actual = to_pandas_by_movie_id(text.overview_projection(spark, data_dir)).to_numpy()
    left_vectors, singular_values, _ = np.linalg.svd(
        overview_matrix(data_dir), full_matrices=False
    )
    expected = left_vectors[:, :2] * singular_values[:2]
    np.testing.assert_allclose(
        actual, expected * np.sign((expected * actual).sum(axis=0)), atol=1e-5
    )


@pytest.mark.parametrize(
    "overview, x", [("", 0.0), ("ferry", 1.0), ("night ferry", 1.0)]
)
def test_projection_zero_fills_components_beyond_matrix_rank(
    spark, tmp_path, overview, x
):
    movies = [
        make_stored_movie(1, overview=overview),
        make_stored_movie(2, overview=overview),
        make_stored_movie(3, overview=""),
    ]
    data_dir = write_tables(tmp_path, stored_movies=movies, stop_words=[])
    actual = to_pandas_by_movie_id(text.overview_projection(spark, data_dir))
    np.testing.assert_allclose(actual, [[x, 0], [x, 0], [0, 0]], atol=1e-7)


def write_high_overlap_catalogue(output_dir, n_movies: int, n_words: int) -> str:
    """Write synthetic movies in groups of six with near-duplicate overviews.

    Overviews use a small vocabulary. Every tenth movie has a title request.
    """
    words = ["".join(letters) for letters in product("abcdefghijkl", repeat=3)][
        :n_words
    ]

    def make_overview(movie_id: int) -> str:
        shared_words = random.Random(movie_id // 6).sample(words, 10)
        extra_words = random.Random(-movie_id).sample(words, 2)
        return " ".join(shared_words + extra_words)

    return write_tables(
        output_dir / str(n_movies),
        stored_movies=[
            make_stored_movie(movie_id, overview=make_overview(movie_id))
            for movie_id in range(n_movies)
        ],
        title_requests=[
            make_title_request(movie_id, f"Movie {movie_id}")
            for movie_id in range(0, n_movies, 10)
        ],
        stop_words=[],
    )


def write_partial_overlap_catalogue(output_dir) -> str:
    """Write synthetic movie pairs sharing five of nine overview words from a small vocabulary."""
    words = ["".join(letters) for letters in product("abcdefghijkl", repeat=3)][:120]
    rng, overviews = random.Random(0), []
    for _ in range(1000):
        pair_words = rng.sample(words, 13)
        overviews += [" ".join(pair_words[:9]), " ".join(pair_words[4:])]
    movies = [
        make_stored_movie(movie_id, overview=overview)
        for movie_id, overview in enumerate(overviews)
    ]
    return write_tables(output_dir, stored_movies=movies, stop_words=[])
