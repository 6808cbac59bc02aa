import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelmill.llm import near_dedup
from reelmill.llm.components import connected_components
from reelmill.llm.near_dedup import NearDedupConfig, cluster_near_duplicates
from reelmill.llm.prob_minhash import (
    Shingles,
    probability_jaccard,
    compute_signatures,
    find_spanning_edges,
)
from reelmill.session import create_local_dataframe
from tests.llm.corpora import EDGE_CASE_TEXTS, by_id, documents, prose, split


def shingle_counts(text, size=5):
    words = split((text or "").lower())
    return Counter(
        tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))
    )


def similarity(x: Counter, y: Counter) -> float:
    """Compute the probability Jaccard similarity directly from its definition."""
    xs, ys = (np.array([counts[key] for key in x | y]) for counts in (x, y))
    return sum(1 / np.maximum(xs / x[key], ys / y[key]).sum() for key in x & y)


def brute_force_classes(texts):
    counts, class_ids = [shingle_counts(text) for text in texts], list(
        range(len(texts))
    )
    for a, b in combinations(range(len(texts)), 2):
        if (
            class_ids[a] != class_ids[b]
            and similarity(counts[a], counts[b]) >= 0.8 - 1e-9
        ):
            low, high = sorted((class_ids[a], class_ids[b]))
            class_ids = [low if label == high else label for label in class_ids]
    return class_ids


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), split(text)
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


@settings(deadline=None)
@given(*[st.lists(st.sampled_from("abcde"), min_size=1, max_size=30).map(" ".join)] * 2)
def test_exact_similarity_and_bound_match_definition(text_a, text_b):
    shingles = Shingles.of(pa.array([text_a, text_b]), 1)
    expected = similarity(shingle_counts(text_a, 1), shingle_counts(text_b, 1))
    actual = probability_jaccard(shingles.texts(0, 1), shingles.texts(1, 2))
    assert actual == pytest.approx(expected)
    assert list(find_spanning_edges(shingles, expected)) == [(0, 1)]
    assert list(find_spanning_edges(shingles, expected + 1e-6)) == []


def test_signature_match_rate_estimates_probability_jaccard():
    texts = [
        "a " * 9 + "b c",
        "a b " * 3 + "d",
        prose(1, 400),
        prose(1, 300) + " a" * 80,
    ]
    signatures = compute_signatures(Shingles.of(pa.array(texts), 1), 4000)
    for a, b in combinations(range(4), 2):
        expected = similarity(shingle_counts(texts[a], 1), shingle_counts(texts[b], 1))
        assert np.mean(signatures[a] == signatures[b]) == pytest.approx(
            expected, abs=0.03
        )
    assert (
        compute_signatures(Shingles.of(pa.array(texts[2:3]), 1), 4000) == signatures[2]
    ).all()


@pytest.mark.parametrize("links_per_task", [15, 1000])
def test_connected_components_of_shuffled_path_and_star_graphs(spark, links_per_task):
    path_nodes = random.Random(0).sample(range(12), 12)
    edges = [*pairwise(path_nodes), *((900, leaf) for leaf in range(100, 140)), (7, 7)]
    edges_df = create_local_dataframe(spark, edges, "key long, root long")
    roots = dict(connected_components(edges_df, links_per_task).collect())
    assert roots == dict.fromkeys(range(1, 12), 0) | dict.fromkeys(
        [*range(101, 140), 900], 100
    )


@pytest.mark.parametrize("tile_bytes", [NearDedupConfig.tile_bytes, 20_000])
def test_clusters_match_brute_force(spark, tile_bytes):
    sliding_words = split(prose("drift", 300))
    unique_words = [f"w{i}" for i in range(104)]
    texts = [
        *EDGE_CASE_TEXTS,
        "ONE",
        *[prose("copy", 50)] * 12,
        *(
            apply_random_edits(prose("group", 150), seed, seed % 5)
            for seed in range(30)
        ),
        *(" ".join(sliding_words[start : start + 150]) for start in range(0, 60, 12)),
        *(f"{prose('passage', 100)} {prose(seed, 4 + 2 * seed)}" for seed in range(25)),
        " ".join(unique_words),
        " ".join(unique_words[:84]),
        " ".join(unique_words[21:]),
    ]
    result = cluster_near_duplicates(
        documents(spark, texts), NearDedupConfig(tile_bytes=tile_bytes)
    )
    rows = by_id(result)
    assert [row.class_id for row in rows] == brute_force_classes(texts)
    assert all(row.keep == (row.class_id == row.doc_id) for row in rows)


def test_prunes_candidates_sharing_only_a_passage_before_cross_tile_comparison(spark):
    texts = [f"{prose('passage', 100)} {prose(seed, 20)}" for seed in range(40)]
    members = create_local_dataframe(
        spark, [(0, i, 1) for i in range(40)], "leader long, key long, size int"
    )
    keyed_texts = documents(spark, texts).withColumnRenamed("doc_id", "key")
    assert near_dedup._prune_candidates(
        members, 1, keyed_texts, NearDedupConfig()
    ).isEmpty()
