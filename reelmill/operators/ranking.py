"""Skew-safe deduplication, top-N and row numbering that never send a large group to one task."""

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmill.operators.skew import salted_join
from reelmill.session import SEED, materialize

Ordering = Sequence[Column | str]

# Largest top-N result that is merged and ranked in a single task.
MAX_SINGLE_TASK_LIMIT = 10_000

# monotonically_increasing_id stores the row number in these low bits and the partition id above.
_ROW_BITS = 33


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Ordering, *extra_aggs: Column
) -> DataFrame:
    """Return the first row per key in sort order, plus any ``extra_aggs`` over the key's rows.

    Partial aggregation means each map task emits one row per key, regardless of skew.
    """
    return _pick_per_key(df, keys, order_by, F.min_by, extra_aggs)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Ordering, *extra_aggs: Column
) -> DataFrame:
    """Return the last row per key in sort order. See ``first_per_key``."""
    return _pick_per_key(df, keys, order_by, F.max_by, extra_aggs)


def _pick_per_key(df, keys, order_by, agg_func, extra_aggs) -> DataFrame:
    payload = F.struct(*(name for name in df.columns if name not in keys))
    aggregated = df.groupBy(*keys).agg(
        agg_func(payload, F.struct(*order_by)).alias("_picked"), *extra_aggs
    )
    return aggregated.select("*", "_picked.*").drop("_picked")


def number_rows(df: DataFrame, order_by: Ordering, output_column: str) -> DataFrame:
    """Add consecutive, 1-based row numbers following a total ordering.

    Rows are range-sorted, numbered within each partition and materialized, so a task retry cannot
    change the numbering. Each partition is then offset by the number of preceding rows, which
    requires collecting one count per partition.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn("_id", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("_id", _ROW_BITS).cast("int")
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=0
    )
    offset = F.from_json(F.lit(json.dumps(list(offsets))), "array<bigint>")[
        partition_id
    ]
    row_number = offset + F.col("_id").bitwiseAND((1 << _ROW_BITS) - 1) + 1
    return sorted_df.select(*df.columns, row_number.alias(output_column))


def sample_rows(df: DataFrame, key: str, n_rows: int, sample_size: int) -> DataFrame:
    """Sample up to ``sample_size`` of the ``n_rows`` rows by hashing a unique key.

    A map-side filter keeps roughly twice the sample size before the final sort and limit.
    """
    hash_bucket = F.pmod(
        F.xxhash64(key, F.lit("draw"), F.lit(SEED)), F.lit(max(1, n_rows))
    )
    return (
        df.filter(hash_bucket < 2 * sample_size)
        .orderBy(hash_bucket, key)
        .limit(sample_size)
    )


def top_rows(df: DataFrame, order_by: Ordering, limit: int) -> DataFrame:
    """Return the top ``limit`` rows (all if 0) with their 1-based rank in ``place``."""
    if limit < 0:
        raise ValueError(f"limit must not be negative, got {limit}")
    if 0 < limit <= MAX_SINGLE_TASK_LIMIT:
        rank = F.row_number().over(Window.orderBy(*order_by))
        return (
            df.orderBy(*order_by).limit(limit).select(rank.alias("place"), *df.columns)
        )
    ranked = number_rows(df, order_by, "place")
    if limit:
        ranked = ranked.filter(F.col("place") <= limit)
    return ranked.select(F.col("place").cast("int"), *df.columns)


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Ordering, limit: int
) -> DataFrame:
    """Return the top ``limit`` rows per group of non-null keys, with a 1-based rank in ``place``.

    For small limits, Spark applies the window group limit map-side, before the shuffle. Larger
    limits miss that optimization, so they use a range sort that spreads skewed groups across tasks.
    """
    pushdown_threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if limit <= pushdown_threshold:
        rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        return df.withColumn("place", rank).filter(F.col("place") <= limit)
    numbered = number_rows(df, [*keys, *order_by], "_number")
    group_starts = numbered.groupBy(*keys).agg(F.min("_number").alias("_start"))
    rank = F.col("_number") - F.col("_start") + 1
    ranked = salted_join(numbered, group_starts, keys, spread_by="_number").filter(
        rank <= limit
    )
    return ranked.select(*df.columns, rank.cast("int").alias("place"))


def is_first(*order_by: Column | str) -> Column:
    """Flag the first row in sort order. Unpartitioned, so only for small, fixed-size summaries."""
    return F.row_number().over(Window.orderBy(*order_by)) == 1
