"""Executor-side helpers for the corpus operators: batching, tokenization and rolling hashes."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from reelmill.functions.arrays import find_run_starts

# Assumed per-row overhead on top of the text, so the byte limit also bounds a slice's row count.
ROW_BYTES = 256
_HASH_BASE = 0x9E3779B97F4A7C15


def slice_by_bytes(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Return consecutive row slices, each exceeding ``max_bytes`` by at most one text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + ROW_BYTES
    starts = find_run_starts((np.cumsum(sizes) - sizes) // max_bytes)
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    )


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], group_col: str, payload_col: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by ``group_col`` to about ``max_bytes`` without splitting a group."""
    buffer = []
    for batch in batches:
        for row_slice in slice_by_bytes(batch[payload_col], max_bytes):
            chunk = batch[row_slice]
            last_group_start = find_run_starts(chunk[group_col].to_numpy())[-1]
            if last_group_start or (
                buffer and buffer[0][group_col][0] != chunk[group_col][0]
            ):
                yield pa.concat_batches([*buffer, chunk[:last_group_start]])
                buffer = []
            buffer.append(chunk[last_group_start:])
    if buffer:
        yield pa.concat_batches(buffer)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to cumulative offsets starting at 0."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def enumerate_runs(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given run lengths, return each element's run index and its position within that run."""
    run_ids = np.repeat(np.arange(len(counts)), counts)
    return run_ids, np.arange(len(run_ids)) - np.repeat(
        counts_to_offsets(counts)[:-1], counts
    )


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words: text ``i`` is ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of every word, in text order."""
        vocabulary = self.distinct.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
            self.codes
        ]


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace. A null text has no words."""
    tokens = pc.ascii_split_whitespace(texts.fill_null(""))
    encoded = tokens.values.dictionary_encode()
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    offsets = counts_to_offsets(is_word)[tokens.offsets.to_numpy()]
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy()[is_word], offsets
    )


def rabin_karp(tokens: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute the polynomial hash modulo 2**64 of each window ``tokens[start:end]``.

    The rolling hash equals a difference of prefix sums divided by the power of the base at the
    window start, so it can be vectorized.
    """
    sums = np.zeros(len(tokens) + 1, np.uint64)
    np.cumsum(tokens * _powers(_HASH_BASE, len(tokens)), out=sums[1:])
    return (sums[ends] - sums[starts]) * _powers(
        pow(_HASH_BASE, -1, 2**64), len(sums)
    )[starts]


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
