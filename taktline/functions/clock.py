"""Arithmetic on timezone-naive (``TIMESTAMP_NTZ``) timestamps.

``date_trunc``, ``date_format`` and ``timestampdiff`` convert these through the session time zone, which shifts
readings around daylight saving transitions. These helpers avoid that by using only interval arithmetic.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import call_function, col, expr, lit, substring

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def _epoch() -> Column:
    return expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'")


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def interval_seconds(seconds: int) -> Column:
    """Return an interval literal that can be added to a timestamp."""
    return lit(seconds).cast("interval second")


def calendar_day(ts: Column | str = "ts") -> Column:
    """Return the date of a timestamp."""
    return _to_column(ts).cast("date")


def reading_day(readings: DataFrame) -> Column:
    """Return each reading's ``day``, preferring the stored column because only filters on it allow file pruning."""
    return col("day") if "day" in readings.columns else calendar_day().alias("day")


def timestamp_ntz_literal(value: datetime) -> Column:
    """Return a ``TIMESTAMP_NTZ`` literal that is independent of the session time zone."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def period_index(ts: Column | str, seconds: Column | int) -> Column:
    """Return the index of the fixed-length period, such as a minute or hour, that contains a timestamp."""
    return call_function(
        "div", (_to_column(ts) - _epoch()).cast("bigint"), lit(seconds)
    )


def period_start(index: Column | str, seconds: int) -> Column:
    """Return the start timestamp of the period with the given :func:`period_index`."""
    return _epoch() + (_to_column(index) * seconds).cast("interval second")


def to_microseconds(ts: Column | str) -> Column:
    """Convert a timestamp to a non-negative integer count of microseconds since 0001-01-01."""
    return ((_to_column(ts) - _epoch()).cast("decimal(18, 6)") * 10**6).cast("bigint")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the wall-clock time from ``start`` to ``end`` in fractional seconds."""
    return (_to_column(end) - _to_column(start)).cast("decimal(18, 6)").cast("double")


def format_hour(hour_index: Column | str) -> Column:
    """Format an hour index as ``yyyy-MM-dd HH:00``."""
    return substring(period_start(hour_index, HOUR).cast("string"), 1, 16)
