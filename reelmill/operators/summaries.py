"""Counts, moments and exact quantiles for numeric columns of any size.

Spark's exact ``percentile`` collects every distinct value in one task, so it is used only up to
``MAX_SORTED_VALUES`` across all series. Beyond that, a histogram gives an initial interval around
the target rank. While the interval has too many values to sort, a quantile sketch narrows it by
about 300x per scan, and exact counts locate the rank within it. Ties never have to be collected,
because values at the interval bounds are only counted. All series share the same scans.
"""

import math
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmill.session import create_local_dataframe

MAX_SORTED_VALUES = 2_000_000

# Approximate quantiles have a relative rank error of at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 5_000

# Unpivoting many more series than this in one projection is several times slower per value.
_STACKED_AT_ONCE = 13
_STEPS = 1_000
# The histogram extends this many standard deviations from the mean, plus one bin for each tail.
_REACH = 4


@dataclass(frozen=True)
class Summary:
    """Statistics of a series' non-null values. If there are none, all but the count are None."""

    count: int = 0
    least: float | None = None
    greatest: float | None = None
    mean: float | None = None
    variance: float | None = None
    quantiles: dict[float, float | None] = field(default_factory=dict)

    @property
    def median(self) -> float | None:
        return self.quantiles[0.5]


class _Interval(NamedTuple):
    """Lower and upper bounds on the value at a given rank of a series."""

    series: int
    low: float = -math.inf
    high: float = math.inf


class _RankSearch(NamedTuple):
    """Search state for one rank, with an upper bound on the count strictly inside its interval."""

    rank: int
    interval: _Interval
    n_inside: int


def summarize(
    df: DataFrame,
    series: Sequence[str] | Mapping[Hashable, Column],
    probabilities: Sequence[float] = (),
) -> dict[Hashable, Summary]:
    """Compute statistics and linearly interpolated quantiles for columns or named expressions.

    The reported variance is the population variance.
    """
    if not isinstance(series, Mapping):
        series = {name: F.col(name) for name in series}
    values = _unpivot_series(df, list(series.values()))
    agg_exprs = [
        agg_fn("value") for agg_fn in (F.count, F.min, F.max, F.avg, F.var_pop)
    ]
    max_sorted = MAX_SORTED_VALUES // len(series)
    if probabilities and df.count() <= max_sorted:
        percentile_expr = F.percentile("value", list(map(float, probabilities)))
        stats_rows = values.groupBy("series").agg(*agg_exprs, percentile_expr).collect()
        moments = {idx: stats for idx, *stats, _ in stats_rows}
        quantiles = {idx: stats for idx, *_, stats in stats_rows}
    else:
        moments = {
            idx: stats
            for idx, *stats in values.groupBy("series").agg(*agg_exprs).collect()
        }
        summaries = {idx: Summary(*stats) for idx, stats in moments.items()}
        quantiles = _search_quantiles(values, summaries, probabilities, max_sorted)
    return {
        name: (
            Summary(*moments[idx], dict(zip(probabilities, quantiles[idx])))
            if idx in moments
            else Summary(quantiles=dict.fromkeys(probabilities))
        )
        for idx, name in enumerate(series)
    }


def exact_quantile(df: DataFrame, column: str, probability: float) -> float | None:
    """Return one linearly interpolated quantile of a column's non-null values."""
    return summarize(df, [column], [probability])[column].quantiles[probability]


def _unpivot_series(df: DataFrame, series: list[Column]) -> DataFrame:
    """Unpivot to one row per non-missing ``value``, tagged with its ``series`` index."""

    def unpivot_batch(start: int) -> DataFrame:
        array_col = F.array(*series[start : start + _STACKED_AT_ONCE]).cast(
            "array<double>"
        )
        values = df.select(F.posexplode(array_col).alias("series", "value")).dropna()
        return values.withColumn("series", F.col("series") + start)

    return reduce(
        DataFrame.union, map(unpivot_batch, range(0, len(series), _STACKED_AT_ONCE))
    )


def _search_quantiles(
    values: DataFrame,
    summaries: dict[int, Summary],
    probabilities: Sequence[float],
    max_sorted: int,
) -> dict[int, list[float]]:
    positions = {
        idx: [p * (stats.count - 1) for p in probabilities]
        for idx, stats in summaries.items()
    }
    bins = _compute_histograms(values, summaries) if any(positions.values()) else {}
    searches = {
        _start(idx, round_fn(pos), bins[idx])
        for idx, targets in positions.items()
        for pos in targets
        for round_fn in (math.floor, math.ceil)
    }
    while oversized := {
        s for s in searches if s.n_inside > max(max_sorted, SKETCH_ACCURACY)
    }:
        interval_stats = _measure(
            values, list({search.interval for search in oversized})
        )
        searches = searches - oversized | {
            _narrow_search(s, *interval_stats[s.interval]) for s in oversized
        }
    values_by_rank = _select_values_at_ranks(values, searches) if searches else {}

    def interpolate(idx: int, pos: float) -> float:
        lower = values_by_rank[idx, math.floor(pos)]
        upper = values_by_rank[idx, math.ceil(pos)]
        return lower + (upper - lower) * (pos - math.floor(pos))

    return {
        idx: [interpolate(idx, pos) for pos in targets]
        for idx, targets in positions.items()
    }


def _compute_histograms(
    values: DataFrame, summaries: dict[int, Summary]
) -> dict[int, list[tuple]]:
    """Return each series' non-empty bins as (min, max, count) tuples in ascending order."""
    extents = (
        (idx, stats.mean, _REACH * math.sqrt(stats.variance))
        for idx, stats in summaries.items()
    )
    intervals = [
        _Interval(idx, mean - radius, mean + radius) for idx, mean, radius in extents
    ]
    binned = _join_intervals(values, intervals).groupBy(
        "series", F.width_bucket("value", "low", "high", _STEPS)
    )
    bins = defaultdict(list)
    for idx, _, *bin_stats in binned.agg(
        F.min("value"), F.max("value"), F.count("*")
    ).collect():
        bins[idx].append(tuple(bin_stats))
    return {idx: sorted(series_bins) for idx, series_bins in bins.items()}


def _start(series: int, rank: int, bins: list[tuple]) -> _RankSearch:
    bin_min, bin_max, count = bins[
        bisect_right(list(accumulate(n for *_, n in bins)), rank)
    ]
    return _RankSearch(
        rank, _Interval(series, bin_min, bin_max), count if bin_min < bin_max else 0
    )


def _narrow_search(
    search: _RankSearch, n_up_to_low: int, n_inside: int, splits: list[float]
) -> _RankSearch:
    series, low, high = search.interval
    offset = search.rank - n_up_to_low
    if not 0 <= offset < n_inside:
        bound = low if offset < 0 else high
        return _RankSearch(search.rank, _Interval(series, bound, bound), 0)
    # A margin of one bucket on each side covers the sketch's approximation error.
    bucket = offset * _STEPS // n_inside
    interval = _Interval(
        series, splits[max(bucket - 1, 0)], splits[min(bucket + 2, _STEPS)]
    )
    return _RankSearch(search.rank, interval, math.ceil(4 * n_inside / _STEPS))


def _join_intervals(values: DataFrame, intervals: Sequence[_Interval]) -> DataFrame:
    """Join values to their series' intervals. There are at most two intervals per quantile."""
    interval_rows = [(idx, *interval) for idx, interval in enumerate(intervals)]
    schema = "no int, series int, low double, high double"
    bounds_df = create_local_dataframe(values.sparkSession, interval_rows, schema)
    joined_df = values.join(F.broadcast(bounds_df), "series")
    return joined_df.withColumn(
        "inside", F.expr("if(value > low AND value < high, value, null)")
    )


def _measure(values: DataFrame, intervals: Sequence[_Interval]) -> dict:
    """Map each interval to (count up to ``low``, count inside, approximate quantile splits)."""
    fractions = F.expr(
        f"array({', '.join(f'{step / _STEPS}D' for step in range(1, _STEPS))})"
    )
    stats_df = (
        _join_intervals(values, intervals)
        .groupBy("no")
        .agg(
            F.count_if(F.col("value") <= F.col("low")),
            F.count("inside"),
            F.min("inside"),
            F.percentile_approx("inside", fractions, SKETCH_ACCURACY),
            F.max("inside"),
        )
    )
    return {
        intervals[idx]: (
            n_up_to_low,
            n_inside,
            [min_value, *(quantiles or ()), max_value],
        )
        for idx, n_up_to_low, n_inside, min_value, quantiles, max_value in stats_df.collect()
    }


def _select_values_at_ranks(
    values: DataFrame, searches: set[_RankSearch]
) -> dict[tuple[int, int], float]:
    """Sort the values inside each narrowed interval and map each (series, rank) to its value."""
    intervals = list({search.interval for search in searches})
    ranks = [(intervals.index(search.interval), search.rank) for search in searches]
    ranks_df = create_local_dataframe(values.sparkSession, ranks, "no int, rank bigint")
    aggregated_df = (
        _join_intervals(values, intervals)
        .groupBy("no", "low", "high")
        .agg(
            F.count_if(F.col("value") <= F.col("low")).alias("n_up_to_low"),
            F.sort_array(F.collect_list("inside")).alias("in_order"),
        )
    )
    offset = F.col("rank") - F.col("n_up_to_low")
    value_expr = (
        F.when(offset < 0, F.col("low"))
        .when(offset < F.size("in_order"), F.get("in_order", offset.cast("int")))
        .otherwise(F.col("high"))
    )
    result_df = aggregated_df.join(F.broadcast(ranks_df), "no").select(
        "no", "rank", value_expr
    )
    return {
        (intervals[idx].series, rank): value for idx, rank, value in result_df.collect()
    }
