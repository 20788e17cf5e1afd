"""UTC date and time helpers, independent of the session and system time zones."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_add,
    date_from_unix_date,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    timestamp_seconds,
    unix_date,
    unix_micros,
    unix_seconds,
)

from churnmill.functions.stats import integer_divide

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MINUTES_PER_DAY = 1_440
MICROS_PER_MINUTE = 60_000_000


def utc_now() -> datetime:
    return datetime.now(UTC)


def days_before(day: date, days: int) -> date:
    return day - timedelta(days=days)


def start_of_day(day: date) -> datetime:
    return datetime.combine(day, time.min, UTC)


def end_of_day(day: date) -> datetime:
    """Return the exclusive end of `day`: midnight at the start of the next day."""
    return start_of_day(day) + timedelta(days=1)


def last_instant(day: date) -> datetime:
    return end_of_day(day) - timedelta.resolution


def start_of_month(day: date) -> datetime:
    return start_of_day(day.replace(day=1))


def month_ends(as_of: date, num_months: int) -> list[date]:
    """Return the last `num_months` month-end dates on or before `as_of`, oldest first."""
    end_dates, cursor = [], as_of + timedelta(days=1)
    for _ in range(num_months):
        cursor = days_before(cursor.replace(day=1), 1)
        end_dates.append(cursor)
    return end_dates[::-1]


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def end_of_day_column(day: Column | str) -> Column:
    """Return the equivalent of `end_of_day` for a date column."""
    return timestamp_seconds((unix_date(day).cast("bigint") + 1) * SECONDS_PER_DAY)


def utc_hour(timestamp: Column | str) -> Column:
    return (pmod(unix_seconds(timestamp), SECONDS_PER_DAY) / SECONDS_PER_HOUR).cast(
        "int"
    )


def floor_to_minutes(timestamp: Column | str, minutes: int) -> Column:
    """Round a timestamp down to the start of its epoch-aligned tumbling window of length `minutes`."""
    seconds = unix_seconds(timestamp)
    return timestamp_seconds(seconds - pmod(seconds, minutes * 60))


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Return the minutes from `start` to `end`, truncated toward zero."""
    return integer_divide(unix_micros(end) - unix_micros(start), MICROS_PER_MINUTE)


def bounded_date_sequence(
    start: Column, days: int, min_date: date, max_date: date
) -> Column:
    """Return the dates from `start` to `days` later, clipped to [`min_date`, `max_date`]. The ranges must overlap."""
    return sequence(
        greatest(start, lit(min_date)), least(date_add(start, days), lit(max_date))
    )
