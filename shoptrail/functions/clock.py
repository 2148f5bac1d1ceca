"""Date and time arithmetic on epoch values, independent of session and system time zones."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    from_utc_timestamp,
    lit,
    pmod,
    timestamp_micros,
    timestamp_millis,
    unix_micros,
    unix_millis,
    when,
)

from shoptrail.functions.arithmetic import floor_div

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
MICROS_PER_MS = 1_000

_MAX_TIMESTAMP_MS = (2**63 - 1) // MICROS_PER_MS - DAY_MS


def event_time(ts: Column) -> Column:
    """Convert epoch milliseconds to a timestamp, or null if out of range."""
    in_range = ts.between(-_MAX_TIMESTAMP_MS, _MAX_TIMESTAMP_MS)
    return timestamp_millis(when(in_range, ts))


def resolve_event_ts(ts: Column, server_time: Column) -> Column:
    """Return the client ``ts``, falling back to server time in milliseconds if it is null or 0."""
    return when(ts != 0, ts).otherwise(unix_millis(server_time))


def period_index(timestamp: Column, period_ms: int) -> Column:
    """Return the number of whole periods between the epoch and a timestamp."""
    return floor_div(unix_micros(timestamp), period_ms * MICROS_PER_MS)


def period_start(timestamp: Column, period_ms: int) -> Column:
    """Truncate a timestamp to the start of its UTC minute, hour, day or other fixed period."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(period_ms * MICROS_PER_MS)))


def add_milliseconds(timestamp: Column, offset_ms: int) -> Column:
    """Add a fixed number of milliseconds to a timestamp."""
    return timestamp_micros(unix_micros(timestamp) + offset_ms * MICROS_PER_MS)


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_index(timestamp, DAY_MS).cast("int"))


def hour_of_day(ts: Column, time_zone: str = "UTC") -> Column:
    """Extract the hour (0-23) from epoch milliseconds in the given time zone."""
    if time_zone != "UTC":
        ts = unix_millis(from_utc_timestamp(event_time(ts), time_zone))
    return (pmod(ts, lit(DAY_MS)) / HOUR_MS).cast("int")


def day_of_week(ts: Column) -> Column:
    """Extract the UTC weekday (Mon=1, Sun=7) from epoch milliseconds. The epoch was a Thursday."""
    return (pmod(floor_div(ts, DAY_MS) + 3, lit(7)) + 1).cast("int")


def seconds_between_ts(start: Column, end: Column) -> Column:
    """Return the seconds between epoch-millisecond values, without overflow on extreme inputs."""
    return (end.cast("double") - start.cast("double")) / SECOND_MS


def seconds_between(start: Column, end: Column) -> Column:
    """Return the difference between two timestamps in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / (SECOND_MS * MICROS_PER_MS)
