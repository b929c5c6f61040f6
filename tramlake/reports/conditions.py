"""Delay reports by time of day, day type, weather and arbitrary call attributes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from tramlake.functions.clock import clock_seconds, time_of_day_category
from tramlake.functions.dates import midnight_seconds
from tramlake.functions.measures import (
    DELAY_MEASURES,
    as_double,
    average_delay,
    punctuality,
)
from tramlake.operators.olap import (
    CLOCK_HIERARCHY,
    cube_totals,
    hierarchy_totals,
    sums,
    aggregate_measures,
)
from tramlake.sources.attributes import described_cells, with_day_type
from tramlake.sources.tables import Sources
from tramlake.sources.weather import with_weather

CUBE_ATTRIBUTES = ("route_short_name", "district", "direction_id", "day_of_week")


def time_of_day_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roll up operations and delay by hour, time of day and overall, skipping unparseable times."""
    cells = described_cells(Sources(spark, source_dir), ["hour"]).dropna(subset="hour")
    hourly_totals = aggregate_measures(cells, ["hour"]).withColumn(
        "time_of_day_category", time_of_day_category("hour")
    )
    return hierarchy_totals(hourly_totals, CLOCK_HIERARCHY).withColumns(
        {"delay_minutes": as_double("delay_minutes"), "average_delay": average_delay()}
    )


def attribute_cube(
    spark: SparkSession, source_dir: str, attributes: Sequence[str] = CUBE_ATTRIBUTES
) -> DataFrame:
    """Aggregate operations and delay for every combination of the given call attributes.

    ``rolled_up`` is a bitmask of rolled-up attributes, with the first attribute as the highest bit.
    """
    cells = described_cells(Sources(spark, source_dir), attributes)
    int_casts = {
        name: col(name).cast("int")
        for name, dtype in cells.dtypes
        if dtype == "smallint"
    }
    cube = cube_totals(cells.withColumns(int_casts), attributes)
    return cube.select(
        "rolled_up", *attributes, "operations", as_double("delay_minutes")
    )


def delay_by_day_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the hourly delay profile for working days, weekends and holidays.

    Calls after midnight count towards their service day. Unparseable times get a null hour.
    """
    sources = Sources(spark, source_dir)
    hourly_totals = aggregate_measures(
        described_cells(sources, ["hour"]), ["service_date", "hour"]
    )
    return (
        with_day_type(hourly_totals, sources)
        .groupBy("day_type", "hour")
        .agg(count("*").alias("days"), *sums())
        .select("day_type", "hour", "days", "operations", average_delay())
    )


def delay_by_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return delay and punctuality by the weather at scheduled arrival (null if unknown)."""
    sources = Sources(spark, source_dir)
    scheduled_arrival = midnight_seconds("service_date") + clock_seconds("arrival_time")
    cells = with_weather(
        sources.call_cells(), sources.table("weather"), scheduled_arrival
    )
    by_weather = aggregate_measures(cells, ["conditions"], [*DELAY_MEASURES, "on_time"])
    return by_weather.select("conditions", "operations", average_delay(), punctuality())
