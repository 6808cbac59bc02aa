from collections import Counter
from itertools import groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelmill.llm.suffix_buckets import compute_bucket_pointers
from reelmill.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.corpora import EDGE_CASE_TEXTS, by_id, documents, prose


def brute_force_dedup(texts, length):
    """Yield the removed spans and the remaining byte segments for each text."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[i : i + length] for data in encoded for i in range(len(data) - length + 1)
    )
    for data in encoded:
        removed_mask = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if counts[data[i : i + length]] > 1:
                removed_mask[i : i + length] = b"\1" * length
        spans, kept_parts, start = [], [], 0
        for is_removed, run in groupby(removed_mask):
            end = start + len(list(run))
            if is_removed:
                spans.append((start, end))
            else:
                kept_parts.append(data[start:end])
            start = end
        yield spans, kept_parts


def assert_matches_brute_force(spark, texts, length, **options):
    rows = by_id(remove_repeated_bytes(documents(spark, texts), length, **options))
    for row, text, (spans, kept_parts) in zip(
        rows, texts, brute_force_dedup(texts, length), strict=True
    ):
        assert [tuple(span) for span in row.removed_spans] == spans
        assert row.kept_bytes == b"".join(kept_parts)
        assert row.n_bytes - row.n_removed == len(row.kept_bytes)
        assert row.text == (
            text and "".join(part.decode(errors="ignore") for part in kept_parts)
        )


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([b"a", b"b", b"\0", b"abab" * 3]), max_size=60),
    st.integers(8, 40),
)
def test_bucket_pointers_order_suffixes_by_prefix(parts, depth):
    data = b"".join(parts)
    prefixes = [data[i : i + depth].ljust(depth, b"\0") for i in range(len(data))]
    pointers = compute_bucket_pointers(data, depth).tolist()
    dense_ranks = [
        [sorted(set(keys)).index(key) for key in keys] for keys in (prefixes, pointers)
    ]
    assert dense_ranks[0] == dense_ranks[1]


def test_dedup_matches_brute_force_across_duplicate_patterns(spark):
    passage = prose("passage", 80)
    ascii_text = "".join(f"{i:03}-" for i in range(100))
    long_text = prose("long", 30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *[prose("copy", 100)] * 3,
        *(f"{prose(i, 5 * i)} {passage} {prose(-i, 40)}" for i in range(6)),
        f"{prose('twice', 50)} | {prose('twice', 50)}",
        f"<{ascii_text[:199]}>",
        f"[{ascii_text[:199]}]",
        f"<{ascii_text[200:]}>",
        f"[{ascii_text[200:]}]",
        f"xé{prose('edge', 50)}éx",
        f"yĩ{prose('edge', 50)}èy",
        long_text,
        long_text[55_000:62_000],
    ]
    assert_matches_brute_force(spark, texts, 200)


def test_matches_do_not_cross_document_boundaries(spark):
    text = "".join(f"{i:03}-" for i in range(75))
    result_df = remove_repeated_bytes(
        documents(spark, [text[:150], text[150:], text]).coalesce(1)
    )
    assert [row.n_removed for row in result_df.collect()] == [0, 0, 0]


def test_oversized_buckets_are_split_without_changing_the_result(spark):
    common = prose("common", 6)
    texts = [
        f"{prose(i % 40, 6)} {common} {prose(i % 70 + 100, 6)}" for i in range(150)
    ]
    assert_matches_brute_force(
        spark, [*texts, "z" * 700, "z" * 90], 50, max_bucket_bytes=300
    )


def test_rejects_min_length_below_eight_bytes(spark):
    with pytest.raises(ValueError, match="at least 8"):
        remove_repeated_bytes(documents(spark, []), 7)
