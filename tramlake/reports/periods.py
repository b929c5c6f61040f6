"""Delay and traffic by calendar period: rankings, drill-downs, shares, trends and the delay KPI.

Each report aggregates either all calls in a source directory or all facts in a loaded warehouse
directory. Dates outside the calendar are ignored. The calendar defaults to the warehouse's own,
or otherwise 2023 to 2026. A period without operations has null measures, while one whose operations
have no measured delay has a total of 0.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dayofmonth, explode, lit

from tramlake.cube.star import Cube
from tramlake.functions.dates import MONTH_KEY
from tramlake.functions.measures import (
    DELAY_GOAL,
    as_double,
    average_delay,
    format_percent,
    ratio,
)
from tramlake.operators.olap import (
    CALENDAR_HIERARCHY,
    axis_total,
    bottom_members,
    hierarchy_totals,
    member_position,
    top_members,
    aggregate_measures,
    with_kpi,
)
from tramlake.sources.tables import Sources
from tramlake.storage.store import Store
from tramlake.warehouse.calendar import CALENDAR, Calendar, read_stored_calendar
from tramlake.warehouse.schema import DATE_DIM, OPERATIONS_FACT


def default_calendar(spark: SparkSession, source_dir: str) -> Calendar:
    """Return a warehouse's stored calendar, or the standard calendar for a source directory."""
    store = Store(spark, source_dir)
    return read_stored_calendar(store) if DATE_DIM.name in store else CALENDAR


def calendar_cells(
    spark: SparkSession, source_dir: str, calendar: Calendar | None
) -> DataFrame:
    """Return the calls or facts within a calendar, with ``service_date`` and additive measures."""
    calendar = calendar or default_calendar(spark, source_dir)
    sources = Sources(spark, source_dir)
    if OPERATIONS_FACT.name in sources.landed:
        facts = Cube(sources.landed).cells(
            [*MONTH_KEY, "full_date"], where={"year": calendar.years}
        )
        cells = facts.withColumnRenamed("full_date", "service_date")
    else:
        cells = sources.call_cells()
    return cells.filter(calendar.holds("service_date"))


def period_axis(
    spark: SparkSession,
    source_dir: str,
    calendar: Calendar | None,
    level: Sequence[str] = MONTH_KEY,
) -> DataFrame:
    """Aggregate operations and delay by calendar month or year, including empty periods."""
    calendar = calendar or default_calendar(spark, source_dir)
    cells = calendar_cells(spark, source_dir, calendar)
    return aggregate_measures(cells, level, members=calendar.months(spark))


def top_months_by_delay(
    spark: SparkSession,
    source_dir: str,
    count: int = 5,
    calendar: Calendar | None = None,
) -> DataFrame:
    """Return the months with the highest total delay, breaking ties by earliest month."""
    top_months = top_members(
        period_axis(spark, source_dir, calendar), count, "delay_minutes", MONTH_KEY
    )
    return top_months.select("position", *MONTH_KEY, as_double("delay_minutes"))


def average_delay_per_operation(
    spark: SparkSession, source_dir: str, year: int = 2024
) -> DataFrame:
    """Return total delay and average delay per operation for each month of a year."""
    months = period_axis(spark, source_dir, Calendar.of_year(year))
    return months.select(
        *MONTH_KEY, as_double("delay_minutes"), average_delay()
    ).orderBy(*MONTH_KEY)


def operations_per_month(
    spark: SparkSession, source_dir: str, year: int = 2025
) -> DataFrame:
    """Count the operations in each month of a year."""
    months = period_axis(spark, source_dir, Calendar.of_year(year))
    return months.select(*MONTH_KEY, "operations").orderBy(*MONTH_KEY)


def month_vs_previous_member(
    spark: SparkSession,
    source_dir: str,
    position: int = 4,
    calendar: Calendar | None = None,
) -> DataFrame:
    """Return delay for the calendar month at zero-based ``position`` and the previous month."""
    return (
        period_axis(spark, source_dir, calendar)
        .select(
            member_position(MONTH_KEY).alias("member_position"),
            *MONTH_KEY,
            as_double("delay_minutes"),
        )
        .filter(col("member_position").isin(position - 1, position))
    )


def months_of_third_year(
    spark: SparkSession,
    source_dir: str,
    position: int = 2,
    calendar: Calendar | None = None,
) -> DataFrame:
    """Drill down to monthly delay for the calendar year at zero-based ``position``."""
    calendar = calendar or default_calendar(spark, source_dir)
    months = period_axis(spark, source_dir, calendar.year_at(position))
    return months.select(*MONTH_KEY, as_double("delay_minutes")).orderBy(*MONTH_KEY)


def bottom_years_by_operations(
    spark: SparkSession,
    source_dir: str,
    count: int = 3,
    calendar: Calendar | None = None,
) -> DataFrame:
    """Return the years with the fewest operations. Empty years are included and rank first."""
    years = period_axis(spark, source_dir, calendar, ["year"])
    return bottom_members(years, count, "operations", ["year"]).drop("delay_minutes")


def yearly_delay_share(
    spark: SparkSession, source_dir: str, calendar: Calendar | None = None
) -> DataFrame:
    """Return each year's delay and share of the calendar total, as a fraction and percent label."""
    years = period_axis(spark, source_dir, calendar, ["year"])
    total_delay = axis_total("delay_minutes")
    return years.select(
        "year",
        as_double("delay_minutes"),
        ratio("delay_minutes", total_delay).alias("share"),
        format_percent("delay_minutes", total_delay).alias("share_label"),
    ).orderBy("year")


def delay_kpi_by_month(
    spark: SparkSession,
    source_dir: str,
    goal_factor: Decimal = DELAY_GOAL,
    calendar: Calendar | None = None,
) -> DataFrame:
    """Compare each month's total delay with its month-over-month reduction goal."""
    kpi = with_kpi(
        period_axis(spark, source_dir, calendar),
        "delay_minutes",
        MONTH_KEY,
        goal_factor,
    )
    return kpi.withColumn("kpi_value", as_double("kpi_value"))


def months_above_delay_threshold(
    spark: SparkSession,
    source_dir: str,
    thresholds: Sequence[int] = (200_000, 1_000),
    calendar: Calendar | None = None,
) -> DataFrame:
    """Return the months whose total delay exceeds each threshold, given in minutes."""
    return (
        aggregate_measures(calendar_cells(spark, source_dir, calendar), MONTH_KEY)
        .withColumn("threshold", explode(lit(list(thresholds))))
        .filter(col("delay_minutes") > col("threshold"))
        .select("threshold", *MONTH_KEY, as_double("delay_minutes"))
        .orderBy("threshold", *MONTH_KEY)
    )


def non_empty_month_measures(
    spark: SparkSession, source_dir: str, calendar: Calendar | None = None
) -> DataFrame:
    """Return total delay and operation count for months with at least one operation."""
    months = aggregate_measures(calendar_cells(spark, source_dir, calendar), MONTH_KEY)
    return months.select(*MONTH_KEY, as_double("delay_minutes"), "operations").orderBy(
        *MONTH_KEY
    )


def calendar_rollup(
    spark: SparkSession, source_dir: str, calendar: Calendar | None = None
) -> DataFrame:
    """Roll up operations and delay by day, month and year, with a grand total."""
    cells = calendar_cells(spark, source_dir, calendar)
    days = cells.withColumn("day_of_month", dayofmonth("service_date"))
    return hierarchy_totals(days, CALENDAR_HIERARCHY).withColumns(
        {"delay_minutes": as_double("delay_minutes"), "average_delay": average_delay()}
    )


def month_attribute_vs_level(
    spark: SparkSession, source_dir: str, calendar: Calendar | None = None
) -> DataFrame:
    """Measure seasonality by comparing each month with that month's totals across all years.

    ``seasonal_index`` is above 1 when that month of the year has more delay per operation than the
    calendar as a whole.
    """
    seasonal_operations = axis_total("operations", within=["month"])
    seasonal_delay = axis_total("delay_minutes", within=["month"])
    overall_average = ratio(axis_total("delay_minutes"), axis_total("operations"))
    return period_axis(spark, source_dir, calendar).select(
        *MONTH_KEY,
        as_double("delay_minutes"),
        seasonal_operations.alias("all_years_operations"),
        seasonal_delay.cast("double").alias("all_years_delay"),
        ratio(ratio(seasonal_delay, seasonal_operations), overall_average).alias(
            "seasonal_index"
        ),
    )


def daily_delay_trend(
    spark: SparkSession,
    source_dir: str,
    spans: Sequence[int] = (7, 28),
    calendar: Calendar | None = None,
) -> DataFrame:
    """Return daily operations and delay, with average delay per operation over trailing windows."""

    def trailing_average(days: int) -> Column:
        window = Window.orderBy("full_date").rowsBetween(1 - days, 0)
        average = ratio(
            F.sum("delay_minutes").over(window), F.sum("operations").over(window)
        )
        return average.alias(f"average_{days}d")

    calendar = calendar or default_calendar(spark, source_dir)
    cells = calendar_cells(spark, source_dir, calendar)
    cells = cells.withColumnRenamed("service_date", "full_date")
    return aggregate_measures(
        cells, ["full_date"], members=calendar.days(spark)
    ).select(
        "full_date",
        "operations",
        as_double("delay_minutes"),
        *map(trailing_average, spans),
    )
