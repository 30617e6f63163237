"""Date and time arithmetic. Timestamps are interpreted in UTC regardless of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    concat,
    date_add,
    datediff,
    least,
    lit,
    lpad,
    pmod,
    substring_index,
    timestamp_add,
    timestamp_micros,
    unix_micros,
    when,
    year,
)

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def to_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(timezone.utc) if dt.tzinfo else dt.replace(tzinfo=timezone.utc)


def to_microseconds(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def timestamp_literal(dt: datetime) -> Column:
    """Convert a datetime to a timestamp literal."""
    return timestamp_micros(lit(to_microseconds(to_utc(dt) - _EPOCH)))


def age_hours(time: Column, as_of: datetime) -> Column:
    """Return the hours elapsed from `time` to `as_of`, negative for future timestamps."""
    return (
        unix_micros(timestamp_literal(as_of)) - unix_micros(time)
    ) / to_microseconds(HOUR)


def floor_time(time: Column, interval: timedelta) -> Column:
    """Truncate a timestamp to the start of its UTC hour, day or other `interval`."""
    epoch_micros = unix_micros(time)
    return timestamp_micros(
        epoch_micros - pmod(epoch_micros, lit(to_microseconds(interval)))
    )


def to_utc_timestamp_ntz(time: Column) -> Column:
    """Convert a timestamp to its UTC wall-clock time as a `timestamp_ntz`."""
    return timestamp_add(
        "MICROSECOND", unix_micros(time), lit("1970-01-01").cast("timestamp_ntz")
    )


def to_utc_date(time: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return to_utc_timestamp_ntz(time).cast("date")


def utc_text(time: Column) -> Column:
    """Format a timestamp in UTC as yyyy-MM-dd HH:mm:ss with exactly six fractional digits."""
    seconds = substring_index(to_utc_timestamp_ntz(time).cast("string"), ".", 1)
    fraction = pmod(unix_micros(time), lit(1_000_000)).cast("string")
    return concat(seconds, lit("."), lpad(fraction, 6, "0"))


def days_between(start: Column, end: Column) -> Column:
    """Return the number of days from `start` to `end`, which may be zero or negative."""
    return datediff(end, start).cast("long")


def add_years(date_col: Column, years: int = 1) -> Column:
    """Add years to a date. February 29 becomes February 28 in non-leap years; results after year 9999 are null."""
    shifted_date = add_months(date_col, 12 * years)
    return when(year(shifted_date) <= date.max.year, shifted_date)


def add_days_capped(date_col: Column, days: int, today: date) -> Column:
    """Add days to a date, capping the result at `today`. A null date stays null."""
    return when(date_col.isNotNull(), least(date_add(date_col, days), lit(today)))
