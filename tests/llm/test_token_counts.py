import os
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from reelmill.llm import word_memo
from reelmill.llm.pre_tokens import read_tokenizer
from reelmill.llm.token_counts import TokenCounter, count_merges, count_tokens
from tests.llm.corpora import EDGE_CASE_TEXTS, by_id, documents, prose


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def counter_and_library(request):
    tokenizer_json = read_tokenizer(
        str(Path(os.environ["TOKENIZER_DIR"], request.param))
    )
    return TokenCounter(tokenizer_json, {}, {}), Tokenizer.from_str(tokenizer_json)


def reference_token_counts(tokenizer, texts):
    return [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]


def test_merges_lowest_rank_first_and_skips_stale_pairs():
    assert count_merges(list("abc"), {("b", "c"): 0, ("a", "b"): 1}) == 1
    assert (
        count_merges(list("abc"), {("b", "c"): 0, ("a", "b"): 1, ("a", "bc"): 2}) == 2
    )
    assert count_merges(list("aaaaa"), {("a", "a"): 0, ("aa", "aa"): 1}) == 3


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text() | st.text(st.characters(max_codepoint=0x330)), min_size=1))
def test_counts_match_reference_for_arbitrary_text(counter_and_library, texts):
    counter, tokenizer = counter_and_library
    assert counter.count_all(pa.array(texts)).tolist() == reference_token_counts(
        tokenizer, texts
    )


def test_counts_match_reference_for_latin_characters(counter_and_library):
    counter, tokenizer = counter_and_library
    texts = [f"a{chr(code)}b !{chr(code)}? '{chr(code)}" for code in range(0x400)]
    assert counter.count_all(pa.array(texts)).tolist() == reference_token_counts(
        tokenizer, texts
    )


def test_counts_match_reference_for_edge_case_and_long_texts(spark):
    texts = [*EDGE_CASE_TEXTS, prose(1, 20_000), prose(2, 5_000).replace(" ", "")]
    counts = [row.n_tokens for row in by_id(count_tokens(documents(spark, texts)))]
    assert counts == reference_token_counts(Tokenizer.from_str(read_tokenizer()), texts)


def test_full_cache_stops_growing_and_returns_correct_values(monkeypatch):
    monkeypatch.setattr(word_memo, "MAX_WORDS", 3)
    cache, cache_misses = {}, []

    def compute_lengths(words):
        cache_misses.extend(words.to_pylist())
        return pa.array(map(len, words.to_pylist()), pa.int32())

    for words in (["a", "bb"], ["ccc", "a", "dddd"], ["dddd", "bb"], ["bb"]):
        actual = word_memo.get_or_compute(cache, pa.array(words), compute_lengths)
        assert actual.to_pylist() == list(map(len, words))
    assert cache_misses == ["a", "bb", "ccc", "dddd", "dddd"]


def test_rejects_unsupported_tokenizer(spark, tmp_path):
    path = str(tmp_path / "words.json")
    Tokenizer(models.WordLevel({"a": 0}, "a")).save(path)
    with pytest.raises(ValueError, match="byte-level BPE"):
        count_tokens(documents(spark, []), path)
