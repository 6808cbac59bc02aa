"""Per-word result cache that a Python worker reuses across the tasks of a job."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_WORDS = 1_500_000
MAX_BYTES = 96 << 20


def get_or_compute(
    cache: dict, words: pa.Array, compute: Callable[[pa.Array], pa.Array]
) -> pa.Array:
    """Return ``compute(words)`` for distinct ``words``, computing only the cache misses.

    ``cache`` starts empty. When broadcast, it persists in each worker for the lifetime of the job.
    It stops growing at its size limits, by which point it holds the most common words. Losing the
    cache or a worker only affects performance.
    """
    cached_words = cache.get("words", words[:0])
    results = cache.get("results")
    # Build the hash table on the smaller side, the requested words.
    match_indices = pc.index_in(cached_words, words).fill_null(-1).to_numpy()
    result_indices = np.full(len(words), -1)
    result_indices[match_indices[match_indices >= 0]] = np.flatnonzero(
        match_indices >= 0
    )
    uncached_words = words.filter(result_indices < 0)
    result_indices[result_indices < 0] = len(cached_words) + np.arange(
        len(uncached_words)
    )
    results = (
        compute(uncached_words)
        if results is None
        else pa.concat_arrays([results, compute(uncached_words)])
    )
    if (
        len(results) <= MAX_WORDS
        and cached_words.nbytes + uncached_words.nbytes + results.nbytes <= MAX_BYTES
    ):
        cache.update(
            words=pa.concat_arrays([cached_words, uncached_words]), results=results
        )
    return results.take(result_indices)
