"""Bin packing on a histogram of item sizes.

Items of the same size are interchangeable, so each step assigns as many as possible in bulk.
Runtime and output size depend on the bin capacity, not on the number of items.
"""

from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np


class Pattern(NamedTuple):
    """``n_bins`` identical bins, with ``contents`` listed as ``(size, count)`` pairs."""

    contents: tuple[tuple[int, int], ...]
    n_bins: int


def pack_histogram(counts: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Fix bins known to be in an optimal packing, then pack the rest with best-fit decreasing."""
    fixed, remaining = reduce_by_dominance(counts, capacity)
    return fixed + best_fit_decreasing(remaining, capacity)


def reduce_by_dominance(
    counts: Mapping[int, int], capacity: int
) -> tuple[list[Pattern], dict[int, int]]:
    """Apply the Martello and Toth (1990) reduction; return the fixed bins and remaining counts.

    A bin of up to three items is fixed when it dominates every other feasible bin containing its
    first item. Removing items only removes alternatives, so the bin stays dominant while items of
    its sizes remain. Passes repeat until no more bins are fixed.
    """
    remaining = np.zeros(capacity + 1, np.int64)
    remaining[list(counts)] = list(counts.values())
    fixed, n_fixed_before = [], -1
    while len(fixed) > n_fixed_before:
        n_fixed_before = len(fixed)
        for size in np.flatnonzero(remaining)[::-1].tolist():
            while remaining[size] and (
                sizes := _find_dominant_bin(size, remaining, capacity)
            ):
                contents = tuple(Counter(sizes).items())
                n_bins = min(
                    int(remaining[item_size]) // count for item_size, count in contents
                )
                for item_size, count in contents:
                    remaining[item_size] -= count * n_bins
                fixed.append(Pattern(contents, n_bins))
    return fixed, {
        size: int(remaining[size]) for size in np.flatnonzero(remaining).tolist()
    }


def _find_dominant_bin(
    size: int, remaining: np.ndarray, capacity: int
) -> tuple[int, ...] | None:
    """Return the item sizes of a dominant bin with an item of ``size``, or None if not found."""
    residual = capacity - size
    available = remaining[: residual + 1] - (np.arange(residual + 1) == size)
    # The dominance checks use at most three other items, so three of each size are enough.
    others = np.repeat(np.arange(residual + 1), np.minimum(available, 3))
    if not len(others):
        return (size,)
    largest = int(others[-1])
    if largest == residual:
        return size, largest
    if len(others) >= 3 and others[:3].sum() <= residual:
        return None

    n_pairs = np.minimum(
        np.searchsorted(others, residual - others, "right"), np.arange(len(others))
    )
    pair_sums = (others + others[n_pairs - 1])[n_pairs > 0]
    if pair_sums.max(initial=0) <= largest:
        return size, largest
    if not n_pairs[-1]:
        return None
    second = int(others[n_pairs[-1] - 1])
    next_larger = others[others > second][:2]
    return (
        (size, largest, second)
        if len(next_larger) < 2 or next_larger.sum() > residual
        else None
    )


def best_fit_decreasing(counts: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Place each item, largest first, in the fullest bin with enough residual capacity."""
    by_residual: list[list[Pattern]] = [[] for _ in range(capacity + 1)]
    by_residual[capacity].append(Pattern((), sum(counts.values())))
    for size, n_items in sorted(counts.items(), reverse=True):
        residual = size
        while n_items:
            while not by_residual[residual]:
                residual += 1
            contents, n_bins = by_residual[residual].pop()
            # Adding an item makes the bin fuller, so it stays the best fit until no more items fit.
            count = min(residual // size, n_items)
            n_filled = min(n_bins, n_items // count)
            by_residual[residual - count * size].append(
                Pattern((*contents, (size, count)), n_filled)
            )
            if n_bins > n_filled:
                by_residual[residual].append(Pattern(contents, n_bins - n_filled))
            n_items -= n_filled * count
    return [pattern for patterns in by_residual[:capacity] for pattern in patterns]
