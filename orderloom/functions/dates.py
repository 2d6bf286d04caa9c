"""Arithmetic on timezone-naive timestamps, independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1)
SECONDS_PER_HOUR = 3600


def utc_now() -> datetime:
    """Return the current UTC time, timezone-naive like all stored timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp_literal(value: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def truncate_to_day(name: str) -> Column:
    """Cast a timestamp column to a date."""
    return F.col(name).cast("date")


def truncate_to_month(name: str) -> Column:
    """Truncate a date or timestamp column to the first day of the month."""
    return F.trunc(truncate_to_day(name), "month")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the fractional seconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return (end - start).cast("decimal(18, 6)").cast("double")
