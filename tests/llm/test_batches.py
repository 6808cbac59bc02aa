import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from reelmill.llm.batches import rabin_karp, split_words, rebatch_by_group
from tests.llm.corpora import EDGE_CASE_TEXTS, split


def test_splits_words_on_ascii_whitespace_only():
    words = split_words(pa.array(["skipped", *EDGE_CASE_TEXTS])[1:])
    actual = np.split(
        np.array(words.distinct.to_pylist(), object)[words.codes], words.offsets[1:-1]
    )
    assert [list(doc_words) for doc_words in actual] == [
        split(text) for text in EDGE_CASE_TEXTS
    ]


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([3, 2**63 + 12345, 0x9E3779B9]), min_size=4, max_size=40)
)
def test_rolling_hashes_match_iff_windows_are_equal(tokens):
    starts = np.arange(len(tokens) - 3)
    hashes = rabin_karp(np.array(tokens, np.uint64), starts, starts + 4).tolist()
    windows = [tuple(tokens[start : start + 4]) for start in starts]
    assert (
        len(set(hashes))
        == len(set(windows))
        == len(set(zip(hashes, windows, strict=True)))
    )


def test_rebatch_keeps_groups_intact_and_separates_oversized_groups():
    groups = [1, 2, 2, 2, 3, 4, 4]
    input_batch = pa.record_batch({"group": groups, "text": ["x" * 1000] * len(groups)})
    batches = rebatch_by_group(
        [input_batch[:2], input_batch[2:]], "group", "text", max_bytes=500
    )
    assert [batch["group"].to_pylist() for batch in batches] == [
        [1],
        [2, 2, 2],
        [3],
        [4, 4],
    ]
