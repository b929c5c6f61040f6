"""Date arithmetic. Source timestamps are timezone-naive and treated as UTC in every session."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    expr,
    month,
    timestamp_micros,
    unix_date,
    weekday,
    year,
)

from tramlake.functions import ColumnOrName, as_column

SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

MONTH_KEY = ["year", "month"]


def year_and_month(date: ColumnOrName) -> dict[str, Column]:
    """Extract ``year`` and ``month`` from a date or timestamp, for use with ``withColumns``."""
    return {"year": year(date), "month": month(date)}


def month_number() -> Column:
    """Compute a sequential month index from the ``year`` and ``month`` columns."""
    return col("year") * 12 + col("month")


def day_of_week(date: ColumnOrName) -> Column:
    """Return the ISO day of week, from 1 (Monday) to 7 (Sunday)."""
    return weekday(date) + 1


def is_weekend(date: ColumnOrName) -> Column:
    """Check whether the date is a Saturday or Sunday."""
    return weekday(date) >= 5


def midnight_seconds(date: ColumnOrName) -> Column:
    """Return the start of the date in epoch seconds."""
    return unix_date(date).cast("bigint") * SECONDS_PER_DAY


def epoch_seconds(timestamp: ColumnOrName) -> Column:
    """Convert a timezone-naive timestamp to epoch seconds as an exact decimal."""
    since_epoch = as_column(timestamp) - expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return since_epoch.cast("decimal(18,6)")


def epoch_micros(timestamp: ColumnOrName) -> Column:
    """Convert a timezone-naive timestamp to epoch microseconds."""
    return (epoch_seconds(timestamp) * MICROS_PER_SECOND).cast("bigint")


def as_utc(timestamp: ColumnOrName) -> Column:
    """Interpret a timezone-naive timestamp as a UTC instant."""
    return timestamp_micros(epoch_micros(timestamp))
