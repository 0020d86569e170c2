"""Date and time helpers. Stored timestamps are UTC and the session time zone is never used."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_from_unix_date,
    datediff,
    expr,
    lit,
    replace,
    substring_index,
    to_date,
    unix_micros,
    when,
)

from dwellmap.functions.base import ColumnOrName, to_column, floor_divide

EPOCH = datetime(1970, 1, 1)

# Device epoch timestamps below this threshold are in seconds; all others are in milliseconds.
MIN_EPOCH_MILLIS = 15_000_000_000

# Epoch values for 0001-01-01 00:00:00 (seconds) and 9999-12-31 23:59:59.999 (milliseconds).
VALID_EPOCH_RANGE = (-62_135_596_800, 253_402_300_799_999)

SECONDS_PER_DAY = 86_400
MILLIS_PER_DAY = 1000 * SECONDS_PER_DAY
MILLIS_PER_MONTH = 30 * MILLIS_PER_DAY


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive inputs are assumed to be UTC already."""
    if dt.tzinfo is None:
        return dt
    return dt.astimezone(timezone.utc).replace(tzinfo=None)


def to_epoch_millis(dt: datetime) -> int:
    """Convert a datetime to milliseconds since the Unix epoch."""
    return (as_utc(dt) - EPOCH) // timedelta(milliseconds=1)


def time_literal(dt: datetime) -> Column:
    """Build a TIMESTAMP_NTZ literal. ``lit`` would shift the value by the system time zone."""
    return expr(f"TIMESTAMP_NTZ '{as_utc(dt).isoformat()}'")


def epoch_micros(timestamp: ColumnOrName) -> Column:
    """Convert a TIMESTAMP_NTZ to microseconds since the Unix epoch."""
    seconds = (to_column(timestamp) - time_literal(EPOCH)).cast("decimal(18, 6)")
    return (seconds * 1_000_000).cast("long")


def from_instant(instant: ColumnOrName) -> Column:
    """Convert a TIMESTAMP, such as a file modification time, to a TIMESTAMP_NTZ in UTC."""
    return time_literal(EPOCH) + expr("INTERVAL 1 MICROSECOND") * unix_micros(instant)


def epoch_to_date(epoch: ColumnOrName) -> Column:
    """Convert epoch seconds or milliseconds to a UTC date, or null outside years 1 to 9999."""
    epoch = to_column(epoch)
    days = when(
        epoch < MIN_EPOCH_MILLIS, floor_divide(epoch, SECONDS_PER_DAY)
    ).otherwise(floor_divide(epoch, MILLIS_PER_DAY))
    return date_from_unix_date(
        when(epoch.between(*VALID_EPOCH_RANGE), days).cast("int")
    )


def day_text(day: ColumnOrName) -> Column:
    """Format a date as ``yyyy/MM/dd``, the format used in directory paths and reports."""
    return replace(to_column(day).cast("string"), lit("-"), lit("/"))


def epoch_to_day(epoch: ColumnOrName) -> Column:
    """Format an epoch timestamp as ``yyyy/MM/dd``, defaulting to 1970/01/01 if null or invalid."""
    return day_text(coalesce(epoch_to_date(epoch), lit(EPOCH.date())))


def month_of_day(day: ColumnOrName) -> Column:
    """Extract ``yyyy/MM`` from a ``yyyy/MM/dd`` date string."""
    return substring_index(day, "/", 2)


def epoch_to_month(epoch: ColumnOrName) -> Column:
    """Format an epoch timestamp as ``yyyy/MM``, defaulting to 1970/01 if null or invalid."""
    return month_of_day(epoch_to_day(epoch))


def day_diff(
    end: ColumnOrName, start: ColumnOrName, pattern: str = "yyyy/MM/dd"
) -> Column:
    """Return the signed number of calendar days between two date strings."""
    return datediff(to_date(end, pattern), to_date(start, pattern))


def month_diff(end_millis: ColumnOrName, start_millis: ColumnOrName) -> Column:
    """Return the signed, fractional number of 30-day months between two epoch-millis values."""
    return (to_column(end_millis) - to_column(start_millis)) / MILLIS_PER_MONTH
