"""Count byte-pair encoding (BPE) tokens without materializing token ids.

A pre-token's token count is its initial symbol count minus the number of merges applied.
Counting takes one pass with no shuffle, and each worker caches the count per distinct pre-token.
"""

import heapq
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmill.llm.batches import counts_to_offsets, slice_by_bytes, split_words
from reelmill.llm.pre_tokens import (
    SPECIAL,
    PreTokenizer,
    drops_white_space,
    is_byte_level_bpe,
    read_tokenizer,
)
from reelmill.llm.word_memo import get_or_compute

_SLICE_BYTES = 6 << 20


def count_merges(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """Apply all BPE merges, lowest rank first and leftmost on ties, and return the merge count.

    Symbols are stored as a linked list and candidate pairs in a heap. Pairs invalidated by a
    merge stay in the heap and are skipped when popped. Modifies ``symbols`` in place.
    """
    pair_ranks = map(ranks.get, zip(symbols, symbols[1:], strict=False))
    heap = [(rank, left) for left, rank in enumerate(pair_ranks) if rank is not None]
    heapq.heapify(heap)
    # The empty symbol is a sentinel for both the tail and, via index -1, the head of the list.
    symbols.append("")
    next_links = list(range(1, len(symbols) + 1))
    prev_links = list(range(-1, len(symbols) - 1))
    n_merges = 0
    while heap:
        rank, left = heapq.heappop(heap)
        right = next_links[left]
        if ranks.get((symbols[left], symbols[right])) != rank:
            continue
        merged = symbols[left] = symbols[left] + symbols[right]
        symbols[right] = ""
        prev_idx = prev_links[left]
        next_idx = next_links[right]
        next_links[left], prev_links[next_idx] = next_idx, left
        n_merges += 1
        if (rank := ranks.get((symbols[prev_idx], merged))) is not None:
            heapq.heappush(heap, (rank, prev_idx))
        if (rank := ranks.get((merged, symbols[next_idx]))) is not None:
            heapq.heappush(heap, (rank, left))
    return n_merges


class TokenCounter:
    """Counts tokens as the byte-level BPE of a ``tokenizers`` file would give them."""

    def __init__(self, tokenizer_json: str, word_memo: dict, pre_token_memo: dict):
        self._word_memo = word_memo
        self._pre_token_memo = pre_token_memo
        config = json.loads(tokenizer_json)
        model = config["model"]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._ranks = {tuple(pair): rank for rank, pair in enumerate(pairs)}
        self._word_end = model.get("end_of_word_suffix") or ""
        self._splitter = PreTokenizer(config)
        self._by_word = drops_white_space(config)

    def count_all(self, texts: pa.Array) -> np.ndarray:
        if not self._by_word:
            return self._count_each(texts.fill_null("")).to_numpy()
        words = split_words(texts)
        counts = get_or_compute(
            self._word_memo, words.distinct, self._count_each
        ).to_numpy()
        return np.diff(counts_to_offsets(counts[words.codes])[words.offsets])

    def _count_each(self, texts: pa.Array) -> pa.Array:
        pre_tokens = self._splitter.split_each(texts)
        encoded = pre_tokens.values.dictionary_encode()
        counts = get_or_compute(
            self._pre_token_memo, encoded.dictionary, self._merge_each
        )
        cumulative_counts = counts_to_offsets(counts.take(encoded.indices).to_numpy())
        return pa.array(np.diff(cumulative_counts[pre_tokens.offsets.to_numpy()]))

    def _merge_each(self, pre_tokens: pa.Array) -> pa.Array:
        def count_subwords(pre_token: str) -> int:
            if pre_token.startswith(SPECIAL):
                return 1
            return len(pre_token) - count_merges(
                [*pre_token[:-1], pre_token[-1] + self._word_end], self._ranks
            )

        return pa.array(
            map(count_subwords, pre_tokens.to_numpy(zero_copy_only=False)), pa.int32()
        )


def count_tokens(documents: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Add or replace ``n_tokens``, the token count of the full ``text``.

    The tokenizer must be a byte-level BPE. No BOS or EOS token is added, and a special token
    appearing in the text counts as one token. Null and empty texts have 0 tokens. Rows are
    processed independently, so ids may be null or duplicated and the input may be empty. A very
    long word takes O(n log n) time.
    """
    tokenizer_json = read_tokenizer(tokenizer_path)
    if not is_byte_level_bpe(json.loads(tokenizer_json)):
        raise ValueError("Tokens can be counted only for a byte-level BPE tokenizer")
    broadcast_state = documents.sparkSession.sparkContext.broadcast(
        (tokenizer_json, {}, {})
    )

    @F.arrow_udf("long")
    def count_tokens_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = None
        for texts in batches:
            counter = counter or TokenCounter(*broadcast_state.value)
            for row_slice in slice_by_bytes(texts, _SLICE_BYTES):
                yield pa.array(counter.count_all(texts[row_slice]))

    return documents.withColumn("n_tokens", count_tokens_udf("text"))
