"""Task-local suffix bucketing and sorting for a single block of bytes."""

from typing import NamedTuple

import numpy as np

from reelmill.functions.arrays import find_run_starts
from reelmill.llm.batches import enumerate_runs

GRAM_BYTES = 8
MAX_RUN = 256
_HASH_MULTIPLIER = 0xD6E8FEB86659FD93
_POSITION_MASK = np.uint64(0xFFFFFFFF)


class SuffixRuns(NamedTuple):
    """Runs of consecutive suffixes assigned to the same q-gram bucket."""

    piece: np.ndarray
    start: np.ndarray
    n_suffixes: np.ndarray
    bucket: np.ndarray
    n_grams: np.ndarray


def compute_bucket_runs(
    data: bytes, offsets: np.ndarray, depth: int, q: int
) -> SuffixRuns:
    """Bucket each suffix by its minimizer, the lowest-hash q-gram in its first ``depth`` bytes.

    ``offsets`` delimits chunks of at least ``depth`` bytes. Only suffixes with ``depth`` bytes
    inside their chunk are included. Suffixes that match on those bytes get the same bucket.
    Adjacent suffixes usually share a bucket too, so they can share one copy of their bytes.
    ``n_grams`` exceeds 1 when the q-gram recurs within a run, so the run may contain repeats.
    """
    hashes = _gram_hashes(data, q)
    minimizers = (hashes & ~_POSITION_MASK) | np.arange(len(hashes), dtype=np.uint64)
    for shift in _doubling_shifts(1, depth - q + 1):
        minimizers = np.minimum(minimizers[:-shift], minimizers[shift:])

    chunk_ends = offsets[1:] - depth + 1
    starts = np.union1d(find_run_starts(minimizers), offsets[:-1])
    chunk_ids = np.searchsorted(offsets, starts, "right") - 1
    ends = np.minimum(np.append(starts[1:], len(minimizers)), chunk_ends[chunk_ids])
    starts, ends, chunk_ids = (
        column[starts < ends] for column in (starts, ends, chunk_ids)
    )
    buckets = hashes[minimizers[starts] & _POSITION_MASK].view(np.int64)

    first_idx = np.union1d(find_run_starts(buckets), find_run_starts(chunk_ids))
    n_grams = np.diff(first_idx, append=len(starts))
    lengths = np.add.reduceat(ends - starts, first_idx)
    run_ids, split_idx = enumerate_runs(-(-lengths // MAX_RUN))
    first_idx = first_idx[run_ids]
    split_offsets = split_idx * MAX_RUN
    n_suffixes = np.minimum(lengths[run_ids] - split_offsets, MAX_RUN)
    return SuffixRuns(
        chunk_ids[first_idx],
        starts[first_idx] + split_offsets,
        n_suffixes,
        buckets[first_idx],
        n_grams[run_ids],
    )


def compute_bucket_pointers(data: bytes, depth: int) -> np.ndarray:
    """Sort all suffixes by their first ``depth`` bytes using bucket-pointer refinement.

    Returns each suffix's bucket pointer: the start index of its bucket in the suffix array. Two
    suffixes have the same pointer if and only if their first ``depth`` bytes match, treating the
    data as zero-padded. Based on Schürmann and Stoye (2007).
    """
    padded = data + bytes(depth + GRAM_BYTES)
    grams = _grams(padded, ">u8").astype(np.uint64)
    pointers = np.zeros(len(grams), np.int64)
    unsorted = _split_buckets(pointers, np.arange(len(grams)), grams)
    _refine_buckets(pointers, unsorted, GRAM_BYTES, depth)
    return pointers[: len(data)]


def _refine_buckets(
    pointers: np.ndarray, unsorted: np.ndarray, sorted_depth: int, depth: int
) -> None:
    """Sort non-singleton buckets by the pointers at a later offset.

    The pointers are updated in place, so each recursion level doubles the sorted depth.
    """
    if sorted_depth == depth or not len(unsorted):
        return
    offset = min(sorted_depth, depth - sorted_depth)
    keys = pointers[unsorted] * len(pointers) + pointers.take(
        unsorted + offset, mode="clip"
    )
    _refine_buckets(
        pointers, _split_buckets(pointers, unsorted, keys), sorted_depth + offset, depth
    )


def _split_buckets(
    pointers: np.ndarray, suffixes: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Split complete buckets by ``keys`` and return the suffixes still in non-singleton buckets."""
    order = np.argsort(keys)
    suffixes = suffixes[order]
    new_starts = find_run_starts(keys[order])
    sizes = np.diff(new_starts, append=len(suffixes))
    old_pointers = pointers[suffixes[new_starts]]
    old_starts = find_run_starts(old_pointers)
    parent_starts = np.repeat(
        new_starts[old_starts], np.diff(old_starts, append=len(old_pointers))
    )
    pointers[suffixes] = np.repeat(old_pointers + new_starts - parent_starts, sizes)
    return suffixes[np.repeat(sizes > 1, sizes)]


def _grams(data: bytes, dtype: str) -> np.ndarray:
    """Return a strided view of ``data`` with one overlapping 8-byte integer per position."""
    return np.ndarray(len(data) - GRAM_BYTES + 1, dtype, data, strides=1)


def _gram_hashes(data: bytes, q: int) -> np.ndarray:
    hashes = _grams(data, "<u8") * np.uint64(_HASH_MULTIPLIER)
    hashes ^= hashes >> 32
    for shift in _doubling_shifts(GRAM_BYTES, q):
        hashes = (
            hashes[:-shift] * np.uint64(_HASH_MULTIPLIER + 2 * shift) + hashes[shift:]
        )
    return hashes


def _doubling_shifts(width: int, target_width: int) -> list[int]:
    """Return the shifts that grow a window to ``target_width`` by combining shifted copies."""
    shifts = []
    while width < target_width:
        shifts.append(min(width, target_width - width))
        width += shifts[-1]
    return shifts
