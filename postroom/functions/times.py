"""UTC date and time arithmetic that is independent of the session time zone."""

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    unix_seconds,
)

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def to_micros(length: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return length // timedelta(microseconds=1)


def timestamp_literal(dt: datetime) -> Column:
    """Return a timestamp literal for a timezone-aware datetime."""
    return timestamp_micros(lit(to_micros(dt - EPOCH)))


def utc_midnight(day: date) -> Column:
    """Return a timestamp literal for the start of a UTC date."""
    return timestamp_literal(datetime.combine(day, time(), timezone.utc))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in microseconds. The result can be negative if a clock moved backwards."""
    return unix_micros(end) - unix_micros(start)


def add_duration(ts: Column | str, length: timedelta) -> Column:
    """Add the duration ``length`` to the timestamp ``ts``."""
    return timestamp_micros(unix_micros(ts) + to_micros(length))


def period_start(ts: Column | str, length: timedelta) -> Column:
    """Truncate ``ts`` to the start of its UTC-aligned period of the given length."""
    return timestamp_micros(
        unix_micros(ts) - pmod(unix_micros(ts), lit(to_micros(length)))
    )


def utc_date(ts: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(ts) / DAY.total_seconds()).cast("int")
    )


def utc_hour_of_day(ts: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return pmod(floor(unix_seconds(ts) / HOUR.total_seconds()), lit(24)).cast("int")


def to_interval_string(length: timedelta) -> str:
    """Format a duration as an interval string for watermarks."""
    return f"{to_micros(length)} microseconds"
