"""Weighted shingles, their ProbMinHash signatures and their exact similarity, inside a task.

The probability Jaccard similarity (Moulton and Jiang, 2018) extends Jaccard's to weighted sets,
and equals it where no shingle repeats. Two ProbMinHash signatures (Ertl, 2020) agree in each
register with exactly that probability.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelmill.functions.arrays import find_run_starts, splitmix64
from reelmill.llm.batches import enumerate_runs, rabin_karp, split_words

_SHINGLE_BITS = 48
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)
_MAX_DENSE_CELLS = 1 << 21
# Upper bounds are summed in single precision, and must not fall short by rounding.
BOUND_SLACK = 1e-3


class Shingles(NamedTuple):
    """The distinct shingles of some texts, sorted by text and hash, and how often each occurs."""

    hashes: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, n_words: int) -> "Shingles":
        """Shingle up to 65,536 lower-cased texts. A shorter text is one shingle, even if empty."""
        split = split_words(pc.utf8_lower(texts))
        owners, places = enumerate_runs(
            np.maximum(np.diff(split.offsets) - n_words + 1, 1)
        )
        starts = split.offsets[owners] + places
        ends = np.minimum(starts + n_words, split.offsets[owners + 1])
        hashes = rabin_karp(split.hashes(), starts, ends) >> (64 - _SHINGLE_BITS)
        owned = np.sort(owners.astype(np.uint64) << _SHINGLE_BITS | hashes)
        first = find_run_starts(owned)
        offsets = np.append(find_run_starts(owned[first] >> _SHINGLE_BITS), len(first))
        hashes = owned[first] & np.uint64((1 << _SHINGLE_BITS) - 1)
        return cls(hashes, np.diff(first, append=len(owned)), offsets)

    @property
    def n_texts(self) -> int:
        return len(self.offsets) - 1

    def texts(self, start: int, end: int) -> "Shingles":
        part = slice(self.offsets[start], self.offsets[end])
        offsets = self.offsets[start : end + 1] - part.start
        return Shingles(self.hashes[part], self.weights[part], offsets)

    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(self.n_texts), np.diff(self.offsets))

    def shares(self) -> np.ndarray:
        """Each shingle's share of its text's weight."""
        totals = np.add.reduceat(self.weights, self.offsets[:-1])
        return self.weights / np.repeat(totals, np.diff(self.offsets))


def compute_signatures(shingles: Shingles, n_registers: int) -> np.ndarray:
    """Per text and register, 32 bits of the shingle that arrives there first.

    Each shingle seeds a Poisson process whose rate is its weight, and each arrival goes to a
    random register. A shingle stops as soon as its clock passes the latest time in its text's
    registers, since no later arrival can win. So a text costs about its shingles plus
    ``n log n`` arrivals for ``n`` registers, in place of their product.
    """
    # A register packs time and shingle; positive floats order as their bits do.
    registers = np.full(
        (shingles.n_texts, n_registers), np.iinfo(np.uint64).max, np.uint64
    )
    owners = shingles.owners()
    hashes = shingles.hashes
    rates = shingles.weights.astype(np.float32)
    clocks = np.zeros(len(hashes), np.float32)
    n_drawn = 0
    while len(hashes):
        draws = np.arange(n_drawn, n_drawn + 1 + n_drawn // 2, dtype=np.uint64)
        random = splitmix64(hashes ^ splitmix64(draws)[:, None])
        uniform = ((random >> 40).astype(np.float32) + 0.5) / np.float32(1 << 24)
        times = clocks - np.cumsum(np.log(uniform), axis=0) / rates
        arrivals = (
            times.view(np.uint32).astype(np.uint64) << 32 | hashes & _LOW_32_BITS_MASK
        )
        chosen = ((random & _LOW_32_BITS_MASK) * np.uint64(n_registers) >> 32).view(
            np.int64
        )
        np.minimum.at(
            registers.ravel(), (owners * n_registers + chosen).ravel(), arrivals.ravel()
        )

        going = np.flatnonzero(arrivals[-1] < registers.max(axis=1)[owners])
        owners = owners[going]
        hashes = hashes[going]
        rates = rates[going]
        clocks = times[-1, going]
        n_drawn += len(draws)
    return registers & _LOW_32_BITS_MASK


def compute_band_buckets(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Per text, one hash for each band of registers."""
    buckets = splitmix64(np.arange(n_bands))
    for registers in np.split(signatures, signatures.shape[1] // n_bands, axis=1):
        buckets = splitmix64(buckets ^ registers)
    return buckets.view(np.int64)


def probability_jaccard(one: Shingles, other: Shingles) -> float:
    """The sum over common shingles ``i`` of ``1 / sum_j max(x_j / x_i, y_j / y_i)``.

    In the order of ``x / y``, the inner maximum switches sides once, so prefix sums give it.
    """
    places = np.searchsorted(other.hashes, one.hashes)
    common = other.hashes.take(places, mode="clip") == one.hashes
    x = one.weights[common]
    y = other.weights[places[common]]
    order = np.argsort(x / y)
    x, y = x[order], y[order]
    x_after = one.weights.sum() - np.cumsum(x)
    y_until = other.weights.sum() - y.sum() + np.cumsum(y)
    return float(np.sum(1 / (x_after / x + y_until / y)))


def find_spanning_edges(
    shingles: Shingles, threshold: float
) -> Iterator[tuple[int, int]]:
    """Link each text to the first one that a chain of similar pairs joins it with.

    The exact similarity is computed only for pairs that are not yet joined and whose upper bound
    reaches the threshold, so a group of near copies costs about one comparison per text.
    """
    possible = _similarity_upper_bounds(shingles) >= threshold - BOUND_SLACK
    waiting = possible.any(axis=1)
    for first in np.flatnonzero(waiting).tolist():
        reached = [first] if waiting[first] else []
        waiting[first] = False
        for member in reached:
            own = shingles.texts(member, member + 1)
            for other in np.flatnonzero(possible[member] & waiting).tolist():
                if (
                    probability_jaccard(own, shingles.texts(other, other + 1))
                    >= threshold - 1e-9
                ):
                    waiting[other] = False
                    reached.append(other)
                    yield first, other


def _similarity_upper_bounds(shingles: Shingles) -> np.ndarray:
    """``1 / (1/a + 1/b - 1)`` for texts that have the shares a and b of their weight in common."""
    n_texts = shingles.n_texts
    order = np.argsort(shingles.hashes)
    counts = np.diff(find_run_starts(shingles.hashes[order]), append=len(order))
    shared = order[np.repeat(counts > 1, counts)]
    columns, _ = enumerate_runs(counts[counts > 1])
    owners = shingles.owners()[shared]
    shares = shingles.shares()[shared]

    common = np.zeros((n_texts, n_texts), np.float32)
    n_columns = np.count_nonzero(counts > 1)
    width = _MAX_DENSE_CELLS // n_texts
    for start in range(0, n_columns, width):
        part = slice(*np.searchsorted(columns, [start, start + width]))
        dense = np.zeros((n_texts, min(width, n_columns - start)), np.float32)
        dense[owners[part], columns[part] - start] = shares[part]
        common += dense @ np.sign(dense).T
    np.fill_diagonal(common, 0)
    inverse = 1 / np.maximum(common, 1e-9, out=common)
    return 1 / (inverse + inverse.T - 1)
