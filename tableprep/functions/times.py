"""Column expressions for timestamps exported as strings.

All timestamps are ``timestamp_ntz``: wall-clock time without a time zone. Spark's ``date_trunc``, ``unix_micros``
and ``timestampdiff`` use the session time zone and shift values around daylight-saving transitions,
so this module computes differences as intervals.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-dd HH:mm:ss[.fraction][ UTC], excluding year 0000.
_EXPORT_LAYOUT = r"^(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(?:\.\d+)?(?: UTC)?\z"


def parse_time(text: Column | str) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss[.fraction][ UTC]``, truncating to microseconds. Return null for other input.

    The format is validated first because a cast alone accepts dates without a time and ignores zone offsets.
    """
    timestamp = F.substring_index(text, " UTC", 1).try_cast("timestamp_ntz")
    return F.when(F.regexp_like(text, F.lit(_EXPORT_LAYOUT)), timestamp)


def elapsed_seconds(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end``, truncating the difference to a whole number."""
    return (end - start).cast("long")


def elapsed_micros(start: Column, end: Column) -> Column:
    """Return the microseconds from ``start`` to ``end``."""
    return ((end - start).cast("decimal(18,6)") * 1_000_000).cast("long")


def epoch_seconds_diff(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end`` after truncating both to whole seconds: 00.9 to 01.1 gives 1."""
    epoch = F.expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'")
    return elapsed_seconds(epoch, end) - elapsed_seconds(epoch, start)


def truncate_to_month(timestamp: Column) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(timestamp.cast("date"), "month")


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar months from ``start`` to ``end``, ignoring the day of the month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)
