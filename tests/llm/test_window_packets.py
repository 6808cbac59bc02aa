import numpy as np

from reelmill.functions.arrays import splitmix64
from reelmill.llm.substring_dedup import SHARD_TEXT_BYTES
from reelmill.llm.window_packets import Shards, group_by_shard, coalesce_windows


def test_packets_stay_compact_and_round_trip_with_millions_of_shards():
    n_shards = 10**14 // SHARD_TEXT_BYTES
    shards = Shards.of(n_shards, cores=4000)
    assert shards.n_tasks * shards.per_task >= n_shards

    positions = np.arange(600_000)
    windows = np.stack(
        [splitmix64(positions).view(np.int64), *np.divmod(positions, 500)]
    )
    packets = shards.packets(windows, routes=windows[0])
    assert packets.nbytes < 13 * len(positions)

    decoded = np.hstack([part for shard in group_by_shard([packets]) for part in shard])
    assert np.array_equal(decoded[:, np.lexsort(decoded[:0:-1])], windows)


def test_empty_input_produces_no_packets():
    empty = np.zeros((2, 0), np.int64)
    assert (
        list(group_by_shard([Shards.of(0, cores=4).packets(empty, routes=empty[0])]))
        == []
    )


def test_coalesces_hashed_and_unhashed_windows_separately():
    parts = [np.zeros((n_rows, 2), np.int64) for n_rows in (2, 3, 2, 2, 3, 2)]
    assert sorted(batch.shape for batch in coalesce_windows(parts, size=5)) == [
        (2, 2),
        (2, 6),
        (3, 4),
    ]
