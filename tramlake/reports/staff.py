"""Workload and delay reports by driver and experience category."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, when, year

from tramlake.functions.measures import average_delay, zero_if_null
from tramlake.operators.history import (
    CURRENT,
    EFFECTIVE,
    EXPIRATION,
    join_effective_version,
)
from tramlake.operators.olap import sums, aggregate_measures
from tramlake.sources.schemas import RUN_KEY
from tramlake.sources.tables import Sources
from tramlake.warehouse.drivers import build_driver_versions

SHIFT_KEY = ["driver_pesel", "service_date"]


def delay_by_driver_experience(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate delay by year and the driver's experience category as of the service date."""
    sources = Sources(spark, source_dir)
    history = build_driver_versions(sources).select(
        "driver_pesel", "experience_category", EFFECTIVE, EXPIRATION
    )
    shifts = aggregate_measures(sources.call_cells(), SHIFT_KEY)
    return (
        join_effective_version(shifts, history, "driver_pesel", "service_date", "inner")
        .groupBy(year("service_date").alias("year"), "experience_category")
        .agg(count_distinct("driver_pesel").alias("drivers"), *sums())
        .select("year", "experience_category", "drivers", "operations", average_delay())
    )


def current_driver_workload(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each driver's current version with all-time calls, runs, days worked and mean delay.

    ``current_operations`` counts only the calls since the current version took effect.
    """
    sources = Sources(spark, source_dir)
    version_cols = ["driver_pesel", "experience_category", EFFECTIVE]
    shifts = (
        aggregate_measures(sources.call_cells(), ["driver_pesel", *RUN_KEY])
        .groupBy(*SHIFT_KEY)
        .agg(count("*").alias("runs"), *sums())
    )
    current_operations = when(col("service_date") >= col(EFFECTIVE), col("operations"))
    return (
        build_driver_versions(sources)
        .filter(CURRENT)
        .join(shifts, "driver_pesel", "left")
        .groupBy(*version_cols)
        .agg(
            zero_if_null(F.sum("operations")).alias("operations"),
            zero_if_null(F.sum("runs")).alias("runs"),
            count("service_date").alias("days_worked"),
            zero_if_null(F.sum(current_operations)).alias("current_operations"),
            *sums(["delay_minutes"]),
        )
        .withColumn("average_delay", average_delay())
        .drop("delay_minutes")
    )
