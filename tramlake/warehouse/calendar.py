"""Generated date and time dimensions, with one row per calendar day and per minute of the day."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    date_format,
    dayofmonth,
    expr,
    format_string,
    lit,
    month,
    substring,
)

from tramlake.functions.clock import (
    HOUR_CATEGORIES,
    HourCategories,
    minute_of_day,
    time_of_day_category,
)
from tramlake.functions.dates import day_of_week, is_weekend, year_and_month
from tramlake.functions.measures import zero_if_null
from tramlake.sources.tables import Sources
from tramlake.storage.store import Store
from tramlake.warehouse.schema import DATE_DIM, TIME_DIM

MINUTES_PER_DAY = 1440


@dataclass(frozen=True)
class Calendar:
    """The inclusive date range covered by the warehouse."""

    first_day: date
    last_day: date

    def __post_init__(self) -> None:
        if self.last_day < self.first_day:
            raise ValueError(f"the calendar ends on {self.last_day}, before it starts")

    @classmethod
    def of_year(cls, year: int) -> Calendar:
        """Create a calendar covering one full year."""
        return cls(date(year, 1, 1), date(year, 12, 31))

    @property
    def years(self) -> list[int]:
        """The years that the calendar overlaps."""
        return list(range(self.first_day.year, self.last_day.year + 1))

    def year_at(self, index: int) -> Calendar:
        """Return the calendar restricted to the year at the zero-based ``index``."""
        if not 0 <= index < len(self.years):
            raise ValueError(f"the calendar has no year at position {index}")
        full_year = Calendar.of_year(self.years[index])
        return Calendar(
            max(full_year.first_day, self.first_day),
            min(full_year.last_day, self.last_day),
        )

    def holds(self, date_column: str) -> Column:
        """Return a predicate for dates within the calendar. Supports Parquet predicate pushdown."""
        return col(date_column).between(self.first_day, self.last_day)

    def days(self, spark: SparkSession) -> DataFrame:
        """Generate one ``full_date`` row per day."""
        offsets = spark.range(
            (self.last_day - self.first_day).days + 1, numPartitions=1
        )
        day = date_add(lit(self.first_day), col("id").cast("int"))
        return offsets.select(day.alias("full_date"))

    def month_starts(self) -> Column:
        """Return an array column containing the first day of each month."""
        first = self.first_day.replace(day=1)
        last = self.last_day
        return expr(f"SEQUENCE(DATE '{first}', DATE '{last}', INTERVAL 1 MONTH)")

    def months(self, spark: SparkSession) -> DataFrame:
        """Generate one row per month, with ``year`` and ``month`` columns."""
        first, last = (
            day.year * 12 + day.month - 1 for day in (self.first_day, self.last_day)
        )
        month_indexes = spark.range(first, last + 1, numPartitions=1)
        return month_indexes.selectExpr(
            "INT(id DIV 12) AS year", "INT(id % 12 + 1) AS month"
        )


CALENDAR = Calendar(date(2023, 1, 1), date(2026, 12, 31))


def build_date_dimension(
    holidays: DataFrame, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Build the date dimension with one row per day. ``id_date`` is the date as a yyyymmdd integer.

    Every date in ``holidays`` is a non-working day, even if the holiday has no name. If a date has
    several names, the first in sort order is used.
    """
    holiday_name = substring(
        F.min("holiday_name"), 1, DATE_DIM.max_length("holiday_name")
    )
    unique_holidays = holidays.groupBy("holiday_date").agg(
        holiday_name.alias("holiday_name")
    )
    day = col("full_date")
    days = calendar.days(holidays.sparkSession).join(
        unique_holidays, day == col("holiday_date"), "left"
    )
    attributes = {
        **year_and_month(day),
        "id_date": F.year(day) * 10_000 + month(day) * 100 + dayofmonth(day),
        "day_of_month": dayofmonth(day),
        "month_name": date_format(day, "MMMM"),
        "day_of_week": day_of_week(day),
        "day_of_week_name": date_format(day, "EEEE"),
        "is_working_day": ~is_weekend(day) & col("holiday_date").isNull(),
    }
    return DATE_DIM.conform(days.withColumns(attributes))


def build_time_dimension(
    spark: SparkSession, categories: HourCategories = HOUR_CATEGORIES
) -> DataFrame:
    """Build the time dimension with one row per minute. ``id_time`` is the minute of the day."""
    hour = expr("id DIV 60")
    minute = expr("id % 60")
    attributes = {
        "id_time": col("id"),
        "full_time": format_string("%02d:%02d", hour, minute),
        "hour": hour,
        "minute": minute,
        "time_of_day_category": time_of_day_category(hour, categories),
    }
    return TIME_DIM.conform(
        spark.range(MINUTES_PER_DAY, numPartitions=1).withColumns(attributes)
    )


def load_dates(
    sources: Sources, store: Store, calendar: Calendar = CALENDAR
) -> DataFrame:
    """Generate and commit the date dimension, preserving existing dates outside ``calendar``."""
    retained_days = DATE_DIM.stored_or_empty(store).filter(~calendar.holds("full_date"))
    days = build_date_dimension(sources.table("holidays"), calendar)
    return store.save(DATE_DIM.name, days.unionByName(retained_days))


def read_stored_calendar(store: Store) -> Calendar:
    """Return the date range spanned by the stored date dimension."""
    return Calendar(
        *store.read(DATE_DIM.name).agg(F.min("full_date"), F.max("full_date")).first()
    )


def load_times(store: Store, categories: HourCategories | None = None) -> DataFrame:
    """Generate and commit the time dimension, or reuse an existing one if ``categories`` is None."""
    if categories is None and TIME_DIM.name in store:
        return store.read(TIME_DIM.name)
    time_dim = build_time_dimension(
        store.spark, HOUR_CATEGORIES if categories is None else categories
    )
    return store.save(TIME_DIM.name, time_dim)


def load_date_dim(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    first_day: date = CALENDAR.first_day,
    last_day: date = CALENDAR.last_day,
) -> DataFrame:
    """Load the date dimension for the given date range and return the stored rows."""
    store = Store(spark, warehouse_dir)
    return load_dates(Sources(spark, source_dir), store, Calendar(first_day, last_day))


def load_time_dim(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    categories: HourCategories | None = None,
) -> DataFrame:
    """Load the time dimension and return it with the number of calls planned in each minute."""
    time_dim = load_times(Store(spark, warehouse_dir), categories)
    calls = Sources(spark, source_dir).planned_calls()
    call_counts = calls.groupBy(
        minute_of_day("planned_arrival").alias("id_time")
    ).count()
    return time_dim.join(call_counts, "id_time", "left").select(
        *TIME_DIM.columns, zero_if_null("count").alias("planned_calls")
    )
