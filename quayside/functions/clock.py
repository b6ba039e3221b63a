"""UTC date, week and time bucket helpers that are independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    date_sub,
    floor,
    lit,
    pmod,
    try_subtract,
    unix_millis,
    weekday,
)

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
WEEK_MS = 7 * DAY_MS
MICROS_PER_MS = 1000

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def epoch_millis(iso_timestamp: str) -> int:
    """Convert an ISO 8601 date or timestamp to epoch milliseconds, defaulting to UTC."""
    parsed = datetime.fromisoformat(iso_timestamp)
    since_epoch = parsed.replace(tzinfo=parsed.tzinfo or timezone.utc) - _EPOCH
    return since_epoch // timedelta(milliseconds=1)


def is_plausible_epoch_millis(millis: Column) -> Column:
    """Check that epoch milliseconds fall in 2000-2099, ruling out seconds and nanoseconds."""
    return (millis >= epoch_millis("2000-01-01")) & (
        millis < epoch_millis("2100-01-01")
    )


def floor_to(value: Column, step: int) -> Column:
    """Round ``value`` down to a multiple of ``step``."""
    return try_subtract(value, pmod(value, lit(step)))


def ntz_to_epoch_millis(timestamp: Column) -> Column:
    """Convert a ``timestamp_ntz``, interpreted as UTC, to epoch milliseconds, rounding down."""
    since_epoch = timestamp - lit("1970-01-01").cast("timestamp_ntz")
    return floor(since_epoch.cast("decimal(20, 6)") * SECOND_MS).cast("long")


def millis_to_utc_date(millis: Column) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return date_from_unix_date((floor_to(millis, DAY_MS) / DAY_MS).try_cast("int"))


def timestamp_to_utc_date(timestamp: Column | str) -> Column:
    """Convert a timestamp to a UTC date."""
    return millis_to_utc_date(unix_millis(timestamp))


def week_start(date: Column) -> Column:
    """Return the Monday that starts the week containing ``date``."""
    return date_sub(date, weekday(date))
