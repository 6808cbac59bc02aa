"""Pack word windows into binary rows (packets) that shuffle at about ten bytes per window.

Windows are stored as the columns of a 2D array. The last two rows hold their positions (document
key and first word index), optionally preceded by a row of hashes.

Packing is only efficient with many windows per packet, so each map task's fan-out must be limited.
A large corpus has millions of shards, so partitioning has two levels: windows are shuffled to a
bounded number of tasks, and each task splits them into its own shards. Spark's external sort then
groups the packets by shard.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from reelmill.functions.arrays import find_run_starts, splitmix64

PACKET_SCHEMA = "shard int, hashes binary, places binary"
MAX_TASKS = 8192
WINDOWS_PER_BATCH = 1 << 19


class Shards(NamedTuple):
    """Shard layout: the number of tasks and the number of shards per task."""

    n_tasks: int
    per_task: int

    @classmethod
    def of(cls, n_shards: int, cores: int, max_tasks: int = MAX_TASKS) -> "Shards":
        n_tasks = max(cores, min(n_shards, max_tasks))
        return cls(n_tasks, max(1, math.ceil(n_shards / n_tasks)))

    def packets(self, windows: np.ndarray, routes: np.ndarray) -> pa.RecordBatch:
        """Encode one packet per target task, using the 64-bit partition keys in ``routes``."""
        return _encode_packets(windows, routes, self.n_tasks)

    def deliver(self, packets: DataFrame) -> DataFrame:
        """Shuffle packets to their tasks and order them by shard for ``group_by_shard``.

        Within a task, windows with the same value in their first row go to the same shard.
        """

        def reshard(batches):
            for windows in coalesce_windows(
                windows for _, windows in _decode_packets(batches)
            ):
                # Use a different hash: the first row, or its hash, may have selected the task.
                yield _encode_packets(windows, splitmix64(~windows[0]), self.per_task)

        partitioned = packets.repartitionById(self.n_tasks, "shard")
        if self.per_task == 1:
            return partitioned
        return partitioned.mapInArrow(reshard, PACKET_SCHEMA).sortWithinPartitions(
            "shard"
        )


def has_hashes(windows: np.ndarray) -> bool:
    return len(windows) > 2


def group_by_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[Iterator[np.ndarray]]:
    """Yield an iterator of decoded packets for each shard. The input must be ordered by shard."""
    return (
        map(itemgetter(1), packets)
        for _, packets in groupby(_decode_packets(batches), itemgetter(0))
    )


def coalesce_windows(
    chunks: Iterable[np.ndarray], size: int = WINDOWS_PER_BATCH
) -> Iterator[np.ndarray]:
    """Concatenate small chunks into batches of at least ``size`` windows.

    Chunks with and without hashes are batched separately. The last batch of each may be smaller.
    """
    buffers = defaultdict(list)
    buffer_sizes = Counter()
    for chunk in chunks:
        is_hashed = has_hashes(chunk)
        buffers[is_hashed].append(chunk)
        buffer_sizes[is_hashed] += chunk.shape[1]
        if buffer_sizes[is_hashed] >= size:
            buffer_sizes[is_hashed] = 0
            yield np.hstack(buffers.pop(is_hashed))
    yield from map(np.hstack, buffers.values())


def _encode_packets(
    windows: np.ndarray, routes: np.ndarray, n_shards: int
) -> pa.RecordBatch:
    shard_ids = ((routes.view(np.uint64) >> 32) * np.uint64(n_shards)) >> 32
    order = np.argsort(shard_ids.astype(np.min_scalar_type(n_shards)), kind="stable")
    starts = find_run_starts(shard_ids[order])
    chunks = np.split(windows.take(order, axis=1), starts, axis=1)[1:]
    hashes = [chunk[0].tobytes() if has_hashes(chunk) else None for chunk in chunks]
    return pa.record_batch(
        {
            "shard": shard_ids[order[starts]].astype(np.int32),
            "hashes": pa.array(hashes, pa.binary()),
            "places": pa.array(
                [_compress_positions(chunk[-2:]) for chunk in chunks], pa.binary()
            ),
        }
    )


def _decode_packets(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        for shard, hashes, positions in zip(*batch.columns, strict=True):
            windows = _decompress_positions(positions.as_py())
            if hashes.is_valid:
                windows = np.vstack([np.frombuffer(hashes.as_py(), np.int64), windows])
            yield shard.as_py(), windows


def _compress_positions(positions: np.ndarray) -> bytes:
    """Delta-encode and compress positions. They are in text order, so each takes 1-2 bytes."""
    return zstandard.compress(np.diff(positions, prepend=0).tobytes(), 1)


def _decompress_positions(compressed: bytes) -> np.ndarray:
    return (
        np.frombuffer(zstandard.decompress(compressed), np.int64)
        .reshape(2, -1)
        .cumsum(axis=1)
    )
