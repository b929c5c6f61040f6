"""Measures of the delay cube.

Base measures are additive columns, so detail rows and summary tables are aggregated in the same
way. Minutes are never summed in floating point, so totals are exact and independent of row order.
Ratios are computed from the totals after aggregation.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    expr,
    lit,
    try_divide,
    when,
)

from tramlake.functions import ColumnOrName, as_column

DELAY_MEASURES = ("operations", "delay_minutes")
ROW_MINUTES_TYPE = "decimal(9,2)"
TOTAL_MINUTES_TYPE = "decimal(22,2)"

# The operator's KPI goals: reduce delay by 2% and malfunctions by 3% month over month.
DELAY_GOAL = Decimal("0.98")
MALFUNCTION_GOAL = Decimal("0.97")

LATE_THRESHOLD_MINUTES = 5


def call_measures(tolerance_minutes: float = 0) -> dict[str, Column]:
    """Return the per-call measure expressions, for use with ``withColumns``.

    A call with a null delay counts as an operation, but adds no minutes and is not on time.
    """
    delay = col("delay_minutes")
    return {
        "operations": lit(1),
        "measured": one_if(delay.isNotNull()),
        "on_time": one_if(delay <= tolerance_minutes),
        "delay_minutes": zero_if_null(delay),
    }


def one_if(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def zero_if_null(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0).cast("tinyint"))


def is_late(threshold_minutes: float = LATE_THRESHOLD_MINUTES) -> Column:
    """Check whether a call's delay exceeds the threshold."""
    return col("delay_minutes") > threshold_minutes


def to_hundredths(minutes_col: str) -> Column:
    """Convert row-level minutes to integer hundredths, which sum exactly and faster than decimals."""
    return expr(f"BIGINT(RINT(DOUBLE(`{minutes_col}`) * 100))")


def from_hundredths(hundredths: ColumnOrName) -> Column:
    """Convert integer hundredths to exact decimal minutes."""
    return (as_column(hundredths) * lit(Decimal("0.01"))).cast("decimal(18,2)")


def as_double(col_name: str) -> Column:
    """Cast an exact total to double for reporting, keeping the column name."""
    return col(col_name).cast("double").alias(col_name)


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide two columns, returning null if the denominator is zero."""
    return try_divide(as_column(numerator).cast("double"), denominator)


def exact_mean(value: ColumnOrName) -> Column:
    """Return an aggregate that computes the mean of non-null values from their exact sum."""
    return ratio(F.sum(value), count(value))


def average_delay() -> Column:
    """Compute the average delay per operation, including operations without a measured delay."""
    return ratio("delay_minutes", "operations").alias("average_delay")


def punctuality() -> Column:
    """Compute the fraction of operations that were on time."""
    return ratio("on_time", "operations").alias("punctuality")


def format_percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Format a ratio as a percentage such as ``7.50%``, rounding half away from zero."""
    fraction = try_divide(
        as_column(numerator).cast(TOTAL_MINUTES_TYPE),
        as_column(denominator).cast(TOTAL_MINUTES_TYPE),
    )
    return concat(
        (F.round(fraction, 4) * 100).cast("decimal(28,2)").cast("string"), lit("%")
    )


def kpi_status(value: ColumnOrName, previous: Column, goal_factor: Decimal) -> Column:
    """Return 1 if the goal is met, else 0 if the value did not rise, else -1; null if unknown."""
    value = as_column(value)
    return (
        when(value <= previous * lit(goal_factor), 1)
        .when(value <= previous, 0)
        .when(value > previous, -1)
    )
