import os
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reelmill.llm.bin_patterns import (
    best_fit_decreasing,
    pack_histogram,
    reduce_by_dominance,
)
from reelmill.llm.packing import (
    TOKEN_ID_DTYPE,
    assemble_sequences,
    tokenize_into_pieces,
    pack_pieces,
)
from reelmill.session import create_local_dataframe
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, prose


def expand_bin_patterns(patterns):
    return [
        [size for size, count in contents for _ in range(count)]
        for contents, n_bins in patterns
        for _ in range(n_bins)
    ]


def brute_force_min_bins(sizes, capacity):
    """Return the minimum number of bins, found by trying every bin for every item."""
    states = {()}
    for size in sizes:
        states = {
            tuple(sorted((*loads[:i], load + size, *loads[i + 1 :])))
            for loads in states
            for i, load in enumerate((*loads, 0))
            if load + size <= capacity
        }
    return min(map(len, states))


@settings(deadline=None, max_examples=400)
@given(st.lists(st.integers(1, 30) | st.integers(6, 16), max_size=9))
def test_dominance_reduction_preserves_optimal_bin_count(sizes):
    fixed_patterns, remaining_counts = reduce_by_dominance(Counter(sizes), 30)
    bins = expand_bin_patterns(fixed_patterns)
    remaining_sizes = list(Counter(remaining_counts).elements())
    assert sorted(sum(bins, remaining_sizes)) == sorted(sizes)
    assert all(sum(contents) <= 30 for contents in bins)
    assert len(bins) + brute_force_min_bins(
        remaining_sizes, 30
    ) == brute_force_min_bins(sizes, 30)


def test_dominance_reduction_fixes_singles_pairs_and_triples():
    fixed_patterns, remaining_counts = reduce_by_dominance(
        Counter([95, 70, 30, 50, 26, 22]), 100
    )
    assert (expand_bin_patterns(fixed_patterns), remaining_counts) == (
        [[95], [70, 30], [50, 26, 22]],
        {},
    )


@settings(deadline=None)
@given(st.lists(st.integers(1, 40), max_size=80))
def test_histogram_best_fit_matches_per_item_best_fit(sizes):
    loads = []
    for size in sorted(sizes, reverse=True):
        feasible_loads = [load for load in loads if load + size <= 40]
        if feasible_loads:
            loads[loads.index(max(feasible_loads))] += size
        else:
            loads.append(size)
    assert sorted(
        map(sum, expand_bin_patterns(best_fit_decreasing(Counter(sizes), 40)))
    ) == sorted(loads)


def test_packing_plan_stays_small_for_large_corpus():
    counts = {size: 10**12 // size for size in range(1, 2049)}
    patterns = pack_histogram(counts, 2048)
    assert len(patterns) < 4 * 2048
    n_tokens = sum(size * count for size, count in counts.items())
    assert sum(pattern.n_bins for pattern in patterns) < 1.0001 * n_tokens / 2048


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_documents_round_trip_through_packed_sequences(spark, name):
    path = str(Path(os.environ["TOKENIZER_DIR"], name))
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        *["same"] * 50,
        *(prose(i, i) for i in range(60)),
    ]
    packed = pack_pieces(tokenize_into_pieces(documents(spark, texts), path, 64), 64)
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, TOKEN_ID_DTYPE).tolist()
        for row in assemble_sequences(packed).collect()
    }

    restored = defaultdict(list)
    for piece in packed.orderBy("doc_id", "piece").collect():
        assert piece.start == 64 * piece.piece == len(restored[piece.doc_id])
        restored[piece.doc_id] += sequences[piece.sequence_id][piece.offset :][
            : piece.length
        ]
    tokenizer = Tokenizer.from_file(path)
    expected = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for text in texts
    ]
    assert list(restored.values()) == expected
    assert max(map(len, sequences.values())) <= 64
    assert len(sequences) <= sum(map(len, expected)) / 64 + 3


def test_rejects_oversized_pieces(spark):
    with pytest.raises(ValueError, match="between 1 and 8"):
        pack_pieces(
            create_local_dataframe(
                spark, [(1, 0, 9)], "doc_key long, piece int, length long"
            ),
            8,
        )
