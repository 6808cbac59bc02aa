"""Date expressions that are independent of the session time zone and ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain cast would also accept '2009' or a trailing time. Year 0000 is not a valid year.
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_MICROS_PER_DAY = 86_400_000_000


def exact_date(text: Column | str) -> Column:
    """Parse a date in strict yyyy-MM-dd format, returning null if it is malformed or invalid."""
    return F.when(F.rlike(text, F.lit(_ISO_DATE_PATTERN)), F.try_to_date(text))


def decade(date: Column | str) -> Column:
    """Return the year rounded down to the start of its decade."""
    return F.year(date) - F.pmod(F.year(date), F.lit(10))


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(timestamp) / _MICROS_PER_DAY).cast("int")
    )
