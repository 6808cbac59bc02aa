"""Strict validation of JSON strings.

Spark stops parsing after the first JSON value and ignores trailing content. To detect it, the text
is parsed as the first element of an array whose second element holds a sentinel derived from the
text's hash. The sentinel appears at that position only if everything before it is well-formed.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_OBJECT_START_PATTERN = r'\A[ \t\r\n]*\{[ \t\r\n]*"'


def is_filled_object(text: Column) -> Column:
    """Check that the text is exactly one JSON object with at least one key. False for null."""
    return _has_valid_sentinel(text, _parse_with_sentinel(text, "_seal bigint"))


def is_object_matching(
    text: Column, fields: str, predicate: Callable[[Column], Column]
) -> Column:
    """Check ``is_filled_object`` and a predicate on the given ``fields`` in a single parse."""

    def is_match(parsed: Column) -> Column:
        return _has_valid_sentinel(text, parsed) & predicate(F.get(parsed, 0))

    return F.exists(
        F.array(_parse_with_sentinel(text, f"_seal bigint, {fields}")), is_match
    )


def _parse_with_sentinel(text: Column, fields: str) -> Column:
    sentinel = F.xxhash64(text).cast("string")
    wrapped = F.concat(F.lit("["), text, F.lit(',{"_seal":'), sentinel, F.lit("}]"))
    return F.from_json(wrapped, f"array<struct<{fields}>>", STRICT_JSON)


def _has_valid_sentinel(text: Column, parsed: Column) -> Column:
    return text.rlike(_OBJECT_START_PATTERN) & F.get(parsed, 1)["_seal"].eqNullSafe(
        F.xxhash64(text)
    )
