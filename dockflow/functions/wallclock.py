"""Arithmetic on wall-clock times (``timestamp_ntz``) that ignores the session time zone.

``date_trunc``, ``date_format`` and ``timestampdiff`` convert to the session time zone first, which
shifts timestamps that fall in a daylight-saving gap. These helpers avoid that conversion.
"""

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from dockflow.functions.columns import ColumnOrName, as_column

MICROS_PER_HOUR = 3_600_000_000

_DATETIME_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def wall_clock_literal(value: date) -> Column:
    """Convert a date or naive datetime to a ``timestamp_ntz`` literal."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def parse_wall_clock(text: ColumnOrName) -> Column:
    """Parse a ``YYYY-MM-DD HH:MM:SS`` timestamp, returning null if it is invalid."""
    text = as_column(text)
    return F.when(text.rlike(_DATETIME_PATTERN), text.try_cast("timestamp_ntz"))


def fetch_time(page_name: ColumnOrName) -> Column:
    """Parse the timestamp in a ``YYYYMMDD?HHMMSS...`` page name, returning null if invalid."""
    pattern = r"(?s)\A(.{4})(..)(..).(..)(..)(..).*"
    return parse_wall_clock(F.regexp_replace(page_name, pattern, "$1-$2-$3 $4:$5:$6"))


def to_calendar_day(time: ColumnOrName) -> Column:
    """Return the date part of a timestamp."""
    return as_column(time).cast("date")


def timestamp_at_hour(day: ColumnOrName, hour: ColumnOrName) -> Column:
    """Return the timestamp at the start of ``hour`` on ``day``."""
    return F.timestamp_add("HOUR", hour, as_column(day).cast("timestamp_ntz"))


def floor_hour(time: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour."""
    return timestamp_at_hour(to_calendar_day(time), F.hour(time))


def month_key(time: ColumnOrName) -> Column:
    """Format a timestamp or date as ``YYYYMM``."""
    return F.lpad((F.year(time) * 100 + F.month(time)).cast("string"), 6, "0")


def in_months(time: ColumnOrName, months: Iterable[str]) -> Column:
    """Match timestamps in the given ``YYYYMM`` months, using ranges to allow predicate pushdown."""
    time, predicate = as_column(time), F.lit(False)
    for month in months:
        month_start = date(int(month[:4]), int(month[4:]), 1)
        next_month_start = (month_start + timedelta(days=31)).replace(day=1)
        predicate |= (time >= wall_clock_literal(month_start)) & (
            time < wall_clock_literal(next_month_start)
        )
    return predicate


def is_weekend(time: ColumnOrName) -> Column:
    """Return whether a timestamp or date falls on a Saturday or Sunday."""
    return F.weekday(time) >= 5


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return (as_column(end) - as_column(start)).cast("bigint")


def gap_exceeds(start: ColumnOrName, end: ColumnOrName, threshold: timedelta) -> Column:
    """Return whether ``end`` is strictly more than ``threshold`` after ``start``."""
    return as_column(end) - as_column(start) > F.lit(threshold)


def epoch_micros(time: ColumnOrName) -> Column:
    """Return microseconds since 1970-01-01 00:00, as a numeric sort key for range window frames."""
    seconds = (as_column(time) - wall_clock_literal(date(1970, 1, 1))).cast(
        "decimal(18,6)"
    )
    return (seconds * 1_000_000).cast("bigint")
