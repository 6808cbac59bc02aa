"""Numeric expressions that handle empty and constant input safely."""

from pyspark.sql import Column
from pyspark.sql import functions as F

BINS_PER_DECADE = 4


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return numerator / denominator, or 0 if the denominator is 0."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def percentage(numerator: Column, denominator: Column) -> Column:
    """Return 100 * numerator / denominator, or null if the denominator is 0."""
    return F.try_divide(numerator * 100.0, denominator)


def log_cell(value: Column | str) -> Column:
    """Return the bin index of a positive value on a log-scale axis."""
    return F.floor(BINS_PER_DECADE * F.log10(value)).cast("int")


def pearson_correlation(a: Column | str, b: Column | str) -> Column:
    """Aggregate non-null pairs into their correlation, or null if either column is constant.

    Constant columns are detected with min and max, as a merged variance can have rounding error.
    """
    both_vary = (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
    return F.when(
        both_vary, F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b))
    )


def strength(correlation: Column | str) -> Column:
    """Return a label describing the strength of a correlation."""
    magnitude = F.abs(correlation)
    return (
        F.when(magnitude < 0.2, "barely related")
        .when(magnitude < 0.5, "weakly related")
        .when(magnitude.isNotNull(), "strongly related")
    )
