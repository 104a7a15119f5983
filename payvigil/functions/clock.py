"""UTC timestamp arithmetic on epoch microseconds, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    expr,
    floor,
    lit,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    unix_date,
    unix_micros,
    unix_seconds,
)

MINUTE = 60
HOUR = 3_600
DAY = 86_400
MICROS_PER_SECOND = 1_000_000
_MICROS_PER_TICK = 50_000


def _seconds_to_micros(seconds: int | Column) -> Column:
    return lit(seconds).cast("bigint") * MICROS_PER_SECOND


def micros_to_timestamp(micros: int | None) -> Column:
    """Convert epoch microseconds to a timestamp."""
    return timestamp_micros(lit(micros).cast("bigint"))


def period_start(timestamp: Column | str, seconds: int | Column) -> Column:
    """Return the start of the epoch-aligned, half-open period containing the timestamp."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, _seconds_to_micros(seconds)))


def period_end(timestamp: Column | str, seconds: int | Column) -> Column:
    """Return the exclusive end of the half-open period containing the timestamp."""
    return add_seconds(period_start(timestamp, seconds), seconds)


def tick(timestamp: Column | str) -> Column:
    """Return the 50 ms bucket index, sized to limit buckets per minute and timestamps per bucket."""
    return floor(unix_micros(timestamp) / _MICROS_PER_TICK)


def add_seconds(timestamp: Column | str, seconds: int | Column) -> Column:
    """Add a whole number of seconds to a timestamp."""
    return timestamp_micros(unix_micros(timestamp) + _seconds_to_micros(seconds))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the signed difference ``end - start`` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / DAY).cast("int"))


def day_start(day: Column | str) -> Column:
    """Return midnight UTC at the start of the given date."""
    return timestamp_seconds(unix_date(day).cast("bigint") * DAY)


def ntz_to_utc(timestamp: Column) -> Column:
    """Convert a TIMESTAMP_NTZ to a TIMESTAMP, interpreting it as UTC."""
    since_epoch = timestamp - expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return timestamp_seconds(since_epoch.cast("decimal(18, 6)"))
