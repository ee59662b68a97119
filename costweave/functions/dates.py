"""Date and timestamp arithmetic in UTC, independent of the session time zone."""

from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F

from costweave.functions.columns import ColumnOrName

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000
SATURDAY = 5


def usage_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def month_start(day: ColumnOrName) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(day, "month")


def utc_day_start(day: ColumnOrName) -> Column:
    """Return the timestamp of midnight UTC on the given date."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * SECONDS_PER_DAY)


def shift_timestamp(
    timestamp: ColumnOrName, seconds: int = 0, micros: int = 0
) -> Column:
    """Shift a timestamp by a fixed duration, unaffected by daylight saving time."""
    return F.timestamp_micros(
        F.unix_micros(timestamp) + (seconds * MICROS_PER_SECOND + micros)
    )


def is_weekend(day: ColumnOrName) -> Column:
    """Check whether a date is a Saturday or Sunday."""
    return F.weekday(day) >= SATURDAY


def weekend_days(start_date: ColumnOrName, end_date: ColumnOrName) -> Column:
    """Count the Saturdays and Sundays between two dates, inclusive."""

    def count_weekend_days(days_from_monday: Column) -> Column:
        partial_week_count = F.greatest(days_from_monday % 7 - SATURDAY, F.lit(0))
        return 2 * F.floor(days_from_monday / 7) + partial_week_count

    start_weekday = F.weekday(start_date)
    return count_weekend_days(
        start_weekday + F.datediff(end_date, start_date) + 1
    ) - count_weekend_days(start_weekday)


def as_utc(value: date | datetime) -> datetime:
    """Convert a date or datetime to a UTC datetime. Naive datetimes are treated as UTC."""
    if not isinstance(value, datetime):
        value = datetime.combine(value, time())
    return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
