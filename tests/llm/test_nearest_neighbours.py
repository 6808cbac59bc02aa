import math

import numpy as np
import pytest

from reelmill.llm.nearest_neighbours import IndexConfig, nearest_neighbours
from reelmill.llm.projection_forest import Forest
from reelmill.session import create_local_dataframe

SCHEMA = "vec_id long, embedding array<float>"


def test_search_starts_at_query_leaves_and_visits_every_leaf():
    sample = np.random.default_rng(0).normal(size=(300, 8))
    forest = Forest.grow(sample, n_trees=3, leaf_size=16, seed=1)
    visited = list(forest.search(sample[0]))
    assert visited[:3] == forest.leaves_of(sample[:1])[0].tolist()
    assert sorted(visited) == list(range(3 * 16))
    assert set(np.bincount(forest.leaves_of(sample).ravel())) == {18, 19}


def test_low_rank_vectors_need_few_probes():
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(8100, 5)) @ rng.normal(size=(5, 64))
    forest = Forest.grow(vectors[100:], n_trees=8, leaf_size=30, seed=1)
    assert (
        forest.probes_for_recall(vectors[:100], vectors[100:], 10, 0.95) * 32
        < 0.1 * 8000
    )


def test_recall_against_brute_force_when_most_rows_are_not_in_the_sample(spark):
    vectors = np.random.default_rng(0).normal(size=(6000, 32)).astype(np.float32)
    df = create_local_dataframe(spark, enumerate(vectors.tolist()), SCHEMA)
    config = IndexConfig(sample_size=1500, block_size=50)
    neighbours = nearest_neighbours(
        df, df.filter("vec_id % 50 = 0"), settings=config
    ).collect()

    n_hits, vectors_f64 = 0, vectors.astype(float)
    for query_id in range(0, 6000, 50):
        rows = sorted(row for row in neighbours if row.query_id == query_id)
        distances = np.linalg.norm(vectors_f64 - vectors_f64[query_id], axis=1)
        ids = [row.vec_id for row in rows]
        assert [row.rank for row in rows] == list(range(1, 11))
        assert [row.score for row in rows] == pytest.approx(
            sorted(distances[ids]), rel=1e-12
        )
        n_hits += len(set(ids) & set(np.argsort(distances)[1:11]))
    assert n_hits / 1200 >= 0.95


def test_results_are_independent_of_block_size(spark, monkeypatch):
    monkeypatch.setattr("reelmill.llm.nearest_neighbours._BLOCKS_PER_LANE", 2)
    vectors = np.random.default_rng(1).normal(size=(1500, 16)).astype(np.float32)
    df = create_local_dataframe(spark, enumerate(vectors.tolist()), SCHEMA)
    queries = df.filter("vec_id % 25 = 0")
    # With recall this low, any difference in the leaves probed would change the results.
    small_block_rows, large_block_rows = (
        nearest_neighbours(
            df, queries, settings=IndexConfig(recall=0.5, block_size=size)
        ).collect()
        for size in (20, 400)
    )
    assert sorted(small_block_rows) == sorted(large_block_rows)


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0] * 3,
    ]
    rows = [
        *enumerate(invalid_vectors),
        (None, [1.0, 1.0]),
        *((vec_id, [1.0, 1.0]) for vec_id in range(100, 400)),
        *[(20, [4.0, 5.0]), (20, [4.0, 5.0]), (20, [9.0, 9.0])],
    ]
    df = create_local_dataframe(spark, rows, SCHEMA).selectExpr(
        "*", "1 AS id", "2 AS vector", "3 AS rank"
    )
    queries = df.filter("vec_id < 50 OR vec_id IN (100, 399)")
    assert sorted(map(tuple, nearest_neighbours(df, queries, k=2).collect())) == [
        (20, 1, 100, 5.0),
        (20, 2, 101, 5.0),
        (100, 1, 101, 0.0),
        (100, 2, 102, 0.0),
        (399, 1, 100, 0.0),
        (399, 2, 101, 0.0),
    ]


@pytest.mark.parametrize("n_rows", [0, 1, 4])
def test_returns_all_candidates_when_fewer_than_k(spark, n_rows):
    df = create_local_dataframe(spark, [(i, [i + 1.0]) for i in range(n_rows)], SCHEMA)
    assert nearest_neighbours(df, df).count() == n_rows * (n_rows - 1)
