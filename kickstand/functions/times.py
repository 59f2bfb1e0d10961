"""Parsing and arithmetic for timezone-naive timestamps."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_US = 1_000_000
MINUTE_US = 60 * SECOND_US
HOUR_US = 60 * MINUTE_US
DAY_US = 24 * HOUR_US

_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?Z?\z"


def _to_column(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column


def time_literal(time: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal, which is unaffected by the session time zone."""
    return F.expr(f"timestamp_ntz '{time.isoformat(sep=' ')}'")


def interval_literal(micros: int) -> Column:
    """Build an interval literal that can be added to a timestamp."""
    return F.expr(f"interval {micros} microseconds")


def parse_time(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` with an optional ``T``, fraction and ``Z``; null if invalid."""
    return F.when(text.rlike(_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from ``start`` to ``end``.

    ``timestampdiff`` would interpret both timestamps in the session time zone and be off by an
    hour across daylight saving time transitions.
    """
    return F.call_function(
        "div", _to_column(end) - _to_column(start), interval_literal(1)
    )


def whole_minutes(micros: Column) -> Column:
    """Round a duration to the nearest second, then truncate it to whole minutes."""
    return F.call_function("div", micros + SECOND_US // 2, F.lit(MINUTE_US)).cast("int")


def time_bucket(time: Column | str, width_us: int) -> Column:
    """Return the index of the fixed-width time bucket that contains a timestamp."""
    return F.call_function(
        "div", _to_column(time) - time_literal(datetime.min), interval_literal(width_us)
    )


def time_bucket_start(time: Column | str, width_us: int) -> Column:
    """Truncate a timestamp to the start of its ``time_bucket``."""
    offset_us = micros_between(time_literal(datetime.min), time) % width_us
    return _to_column(time) - interval_literal(1) * offset_us


def date_of(time: Column | str) -> Column:
    """Return the calendar date of a timestamp."""
    return _to_column(time).cast("date")


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return an array of the dates from ``start`` to ``end``, inclusive."""
    return F.sequence(date_of(start), date_of(end))


def week_of(time: Column | str) -> Column:
    """Return the Monday on or before a timestamp."""
    return F.date_sub(date_of(time), F.weekday(date_of(time)))


def is_weekend(time: Column | str) -> Column:
    """Check whether a timestamp falls on a Saturday or a Sunday."""
    return F.weekday(date_of(time)) >= 5


def time_of_week(time: Column | str) -> Column:
    """Label a timestamp with its day type and three-hour bucket, such as 'weekday 06'."""
    day_type = F.when(is_weekend(time), "weekend").otherwise("weekday")
    return F.concat_ws(
        " ", day_type, F.lpad((F.hour(time) - F.hour(time) % 3).cast("string"), 2, "0")
    )
