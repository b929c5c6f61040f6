"""Column expressions for clock times, dates, raw strings and measures. All run in the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, pmod

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def bucket_start(value: ColumnOrName, width: Column | int) -> Column:
    """Round ``value`` down to a multiple of ``width`` using exact arithmetic."""
    return as_column(value) - pmod(value, lit(width))
