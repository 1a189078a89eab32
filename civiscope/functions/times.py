"""UTC calendar arithmetic on epoch milliseconds, independent of the session's time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    expr,
    lit,
    pmod,
    timestamp_millis,
    trunc,
    unix_millis,
    unix_seconds,
    weekday,
    when,
)

from civiscope.functions.columns import ColumnOrName, as_column, int_divide

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# Timestamps are 64-bit microseconds; this bound leaves headroom for window and timeout arithmetic.
_MAX_EPOCH_MS = 9_000_000_000_000_000


def epoch_ms(dt: datetime) -> int:
    """Convert a timezone-aware datetime to epoch milliseconds."""
    return (dt - EPOCH) // timedelta(milliseconds=1)


def duration(ms: int) -> str:
    """Format milliseconds as an interval string for ``window`` and ``withWatermark``."""
    return f"{ms} milliseconds"


def arrived_ms() -> Column:
    return unix_millis("arrived_at")


def floor_to(ms: ColumnOrName, period_ms: int) -> Column:
    """Round ``ms`` down to the start of its epoch-aligned period, including before 1970."""
    return as_column(ms) - pmod(ms, lit(period_ms))


def period_index(ms: ColumnOrName, period_ms: int) -> Column:
    """Return the index of the epoch-aligned period containing ``ms``."""
    return int_divide(floor_to(ms, period_ms), period_ms)


def valid_epoch_ms(ms: ColumnOrName) -> Column:
    """Return a device's epoch milliseconds, or null if outside the supported timestamp range."""
    ms = as_column(ms)
    return when(ms.between(-_MAX_EPOCH_MS, _MAX_EPOCH_MS), ms)


def ms_to_timestamp(ms: ColumnOrName) -> Column:
    """Convert epoch milliseconds to a timestamp, or null if out of range."""
    return timestamp_millis(valid_epoch_ms(ms))


def utc_date(ms: ColumnOrName) -> Column:
    return date_from_unix_date(period_index(ms, DAY_MS).try_cast("int"))


def arrival_date() -> Column:
    return utc_date(arrived_ms()).alias("arrival_date")


def utc_month(ms: ColumnOrName) -> Column:
    """Return the first day of the UTC month containing ``ms``."""
    return trunc(utc_date(ms), "month")


def hour_of_day(ms: ColumnOrName) -> Column:
    return int_divide(pmod(ms, lit(DAY_MS)), HOUR_MS).cast("int")


def iso_weekday(ms: ColumnOrName) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return weekday(utc_date(ms)) + 1


def is_weekend(ms: ColumnOrName) -> Column:
    return iso_weekday(ms) >= 6


def format_utc(timestamp: ColumnOrName) -> Column:
    """Format a whole-second timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC."""
    since_epoch = unix_seconds(timestamp) * expr("INTERVAL '1' SECOND")
    return (expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + since_epoch).cast("string")
