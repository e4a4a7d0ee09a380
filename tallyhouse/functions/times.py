"""Date and timestamp helpers. All use UTC, regardless of the session time zone."""

from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000

_UTC_TIMESTAMP_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,9})?Z\z"


def parse_utc_timestamp(text: Column) -> Column:
    """Parse ``YYYY-MM-DDTHH:MM:SS[.fraction]Z``, returning null for offsets, date-only strings and invalid times."""
    return F.when(text.rlike(_UTC_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def time_bucket(timestamp: Column | str, seconds: int = HOUR) -> Column:
    """Return a timestamp's bucket index since the Unix epoch, using a bucket width of ``seconds``."""
    return F.floor(F.unix_seconds(timestamp) / seconds)


def to_utc_date(timestamp: Column | str) -> Column:
    """Convert a timestamp to its UTC date."""
    return F.date_from_unix_date(time_bucket(timestamp, DAY).cast("int"))


def day_start(day: Column | str) -> Column:
    """Convert a date to a timestamp at midnight UTC."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * DAY)


def add_seconds(timestamp: Column | str, seconds: int) -> Column:
    """Add elapsed seconds to a timestamp, independent of daylight saving time."""
    return F.timestamp_micros(F.unix_micros(timestamp) + seconds * MICROS_PER_SECOND)


def truncate_to_month(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(day, "month")


def calendar_months_between(end: Column | str, start: Column | str) -> Column:
    """Return the number of calendar months from ``start`` to ``end``, ignoring the day of the month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def utc_midnight(day: date) -> datetime:
    """Convert a Python date to a datetime at midnight UTC, for use as a job argument."""
    return datetime.combine(day, time.min, UTC)


def utc_now() -> datetime:
    """Return the current UTC time. Call once per run so that all rows share the same timestamp."""
    return datetime.now(UTC)
