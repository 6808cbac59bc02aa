"""Map an Arrow function over a large table, with a much smaller table as a broadcast side input."""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmill.session import materialize, materialize_and_aggregate

MAX_BROADCAST_BYTES = 64 << 20

Task = Callable[[pa.Table, Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


@dataclass(frozen=True)
class SideInput:
    """A lookup table for tasks, hash-partitioned by ``keys`` into broadcast-sized chunks."""

    rows: DataFrame
    keys: Sequence[str]
    n_bytes: int

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], row_bytes: Column) -> "SideInput":
        """Materialize ``df`` and compute its size from ``row_bytes``, the task memory per row."""
        materialized_df, n_bytes = materialize_and_aggregate(df, F.sum(row_bytes))
        return cls(materialized_df, keys, n_bytes or 0)

    @property
    def n_pieces(self) -> int:
        return max(1, math.ceil(self.n_bytes / MAX_BROADCAST_BYTES))

    @property
    def is_split(self) -> bool:
        """Whether ``apply`` returns one partial result per chunk, which the caller must merge."""
        return self.n_pieces > 1

    def apply(
        self,
        task: Task,
        df: DataFrame,
        schema: str,
        combiner: Callable[[DataFrame], DataFrame] = lambda results: results,
    ) -> DataFrame:
        """Call ``task(chunk, batches)`` in one scan of ``df`` per chunk, without a shuffle.

        Only one chunk is broadcast at a time, and it is released once its results are materialized.
        ``combiner`` can pre-aggregate the results before they are materialized.
        """

        def process_chunk(chunk_id: int) -> DataFrame:
            chunk = self.rows.filter(
                F.pmod(F.xxhash64(*self.keys), F.lit(self.n_pieces)) == chunk_id
            )
            broadcast_chunk = df.sparkSession.sparkContext.broadcast(chunk.toArrow())
            try:
                results = df.mapInArrow(
                    lambda batches: task(broadcast_chunk.value, batches), schema
                )
                return materialize(combiner(results))
            finally:
                broadcast_chunk.destroy()

        return reduce(DataFrame.unionByName, map(process_chunk, range(self.n_pieces)))
