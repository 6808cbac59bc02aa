"""Executor-side feature hashing of character n-grams."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from reelmill.functions.arrays import find_run_starts
from reelmill.llm.batches import counts_to_offsets

SHORTEST, LONGEST = 4, 7
HASH_BITS = 22
N_BUCKETS = 1 << HASH_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def _hash_ngrams(
    texts: pa.Array,
) -> tuple[np.ndarray, Iterator[tuple[int, np.ndarray]]]:
    """Return offsets into the concatenated texts and, per n-gram size, each position's bucket.

    Texts are lowercased and padded with a space, and control characters are treated as spaces.
    """
    padded = [
        f" {text or ''} ".lower() for text in texts.to_numpy(zero_copy_only=False)
    ]
    code_points = np.maximum(
        np.frombuffer("".join(padded).encode("utf-32-le"), "<u4"), ord(" ")
    )

    def iter_buckets_by_size():
        hashes = code_points * _HASH_MULTIPLIER
        for size in range(2, LONGEST + 1):
            hashes = (hashes[:-1] + code_points[size - 1 :]) * _HASH_MULTIPLIER
            if size >= SHORTEST:
                yield size, hashes >> (32 - HASH_BITS)

    return counts_to_offsets([len(text) for text in padded]), iter_buckets_by_size()


def count_ngrams(
    texts: pa.Array, bucket_mask: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return sorted parallel arrays of text index, bucket and count, plus padded text lengths.

    ``bucket_mask`` selects the buckets to count; by default all are counted.
    """
    offsets, buckets_by_size = _hash_ngrams(texts)
    lengths = np.diff(offsets)
    text_ids = np.repeat(np.arange(len(texts), dtype=np.int32), lengths)
    packed_pairs = []
    for size, buckets in buckets_by_size:
        is_valid = text_ids[: len(buckets)] == text_ids[size - 1 :]
        if bucket_mask is not None:
            is_valid &= bucket_mask.take(buckets)
        ngram_text_ids = text_ids[: len(buckets)][is_valid].astype(np.int64)
        packed_pairs.append(ngram_text_ids << HASH_BITS | buckets[is_valid])
    pairs = np.sort(np.concatenate(packed_pairs))
    run_starts = find_run_starts(pairs)
    counts = np.diff(run_starts, append=len(pairs))
    return (
        pairs[run_starts] >> HASH_BITS,
        pairs[run_starts] & (N_BUCKETS - 1),
        counts,
        lengths,
    )
