"""Column expressions for the genre and keyword arrays."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def names(column: str) -> Column:
    """Extract the names from an array of (id, name) structs, in order. Null becomes empty."""
    return F.coalesce(F.col(f"{column}.name"), F.array().cast("array<string>"))


def explode_non_null(items: Column | str) -> Column:
    """Explode an array into one row per non-null element, keeping duplicates."""
    return F.explode(F.array_compact(items))


def explode_distinct(items: Column | str) -> Column:
    """Explode an array into one row per distinct non-null element."""
    return explode_non_null(F.array_distinct(items))


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in the order given."""
    return F.array_compact(
        F.array(*(F.when(cond, name) for name, cond in conditions.items()))
    )
