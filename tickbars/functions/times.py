"""Epoch-aligned time arithmetic, and UTC formatting and parsing of bar bounds."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_from_unix_date,
    expr,
    lit,
    pmod,
    replace,
    shiftright,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    try_mod,
    unix_micros,
    unix_seconds,
    when,
)

from tickbars.functions.columns import ColumnOrName, as_column

MINUTE = 60
HOUR = 3_600
DAY = 86_400
WEEK = 7 * DAY
MICROS_PER_SECOND = 1_000_000

# The string format of a bar bound, such as 2024-03-06T00:01:00.
_UTC_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\z"


def floor_div(value: Column, divisor: int | Column) -> Column:
    """Divide by a positive integer using integer arithmetic, rounding towards negative infinity."""
    divisor = lit(divisor)
    # The shift turns a negative remainder into -1 and any other into 0.
    return call_function("div", value, divisor) + shiftright(
        try_mod(value, divisor), 63
    )


def time_bucket_index(timestamp: ColumnOrName, width_s: int | Column) -> Column:
    """Return the index of the half-open, epoch-aligned bucket of ``width_s`` seconds containing ``timestamp``."""
    return floor_div(unix_seconds(timestamp), width_s)


def floor_time(timestamp: ColumnOrName, width_s: int | Column) -> Column:
    """Return the start of the half-open, epoch-aligned bucket of ``width_s`` seconds containing ``timestamp``."""
    seconds = unix_seconds(timestamp)
    return timestamp_seconds(seconds - pmod(seconds, lit(width_s)))


def shift_time(timestamp: ColumnOrName, seconds: int) -> Column:
    """Add ``seconds`` of elapsed time to a timestamp, regardless of daylight saving transitions."""
    return timestamp_micros(unix_micros(timestamp) + seconds * MICROS_PER_SECOND)


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_bucket_index(timestamp, DAY))


def prune_day_partitions(
    paths: Sequence[str], start: datetime | None, end: datetime | None
) -> list[str]:
    """Return the ``day=<UTC date>`` partition paths that overlap the range. A ``None`` bound is open-ended."""
    start_day, end_day = (
        bound and bound.astimezone(UTC).date().isoformat() for bound in (start, end)
    )
    days = (path.rpartition("day=")[2] for path in paths)
    return [
        path
        for path, day in zip(paths, days)
        if (start_day or day) <= day <= (end_day or day)
    ]


def utc_hour_of_day(timestamp: ColumnOrName) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return pmod(time_bucket_index(timestamp, HOUR), lit(24)).cast("int")


def format_utc_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as a UTC string with second precision, such as ``2024-03-06T00:01:00``."""
    utc_ntz = timestamp_add(
        "SECOND", unix_seconds(timestamp), expr("timestamp_ntz'1970-01-01'")
    )
    return replace(utc_ntz.cast("string"), lit(" "), lit("T"))


def parse_utc_timestamp(text: ColumnOrName) -> Column:
    """Parse a string in the exact format of :func:`format_utc_timestamp`, or return null if it is invalid."""
    text = as_column(text)
    return when(
        text.rlike(_UTC_TIMESTAMP_PATTERN),
        concat(text, lit("Z")).try_cast("timestamp_ltz"),
    )
