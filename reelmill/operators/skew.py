"""Join and aggregation helpers for skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_KEYS = 2_000_000
MAX_BROADCAST_ROWS = 200_000


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join ``facts`` to ``lookup`` (inner, left or anti), salting each key across partitions.

    Adaptive query execution cannot split a skewed key when the other side comes directly from an
    aggregation, so the facts are salted by the ``spread_by`` column. A lookup row is replicated
    only for the salts that occur with its key, so a rare key needs just one copy.
    """
    n_salts = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_facts = facts.withColumn(
        "_salt", F.pmod(F.xxhash64(spread_by), F.lit(n_salts))
    )
    salted_lookup = (
        salted_facts.select(*keys, "_salt").distinct().join(lookup, list(keys))
    )
    return salted_facts.join(salted_lookup, [*keys, "_salt"], how).drop("_salt")


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    n_lookup_rows: int,
    keys: Sequence[str],
    spread_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join to a narrow ``lookup``, using a broadcast join if it is small or a salted join if not."""
    if n_lookup_rows <= MAX_BROADCAST_ROWS:
        return facts.join(F.broadcast(lookup), list(keys), how)
    if facts.isStreaming:
        # Salting would require a stream self-join, and each micro-batch is bounded anyway.
        return facts.join(lookup, list(keys), how)
    return salted_join(facts, lookup, keys, spread_by, how)


def prefilter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop unmatched rows ahead of a join with ``keys``, a materialized table of numeric keys.

    A small key table is applied as a broadcast semi join, so unmatched rows are never shuffled.
    Otherwise ``df`` is returned unchanged, so it can be reduced to one row per key before the join.
    """
    if keys.count() > MAX_BROADCAST_KEYS:
        return df
    return df.join(F.broadcast(keys), keys.columns, "left_semi")
