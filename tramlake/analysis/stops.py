"""Passenger impact of delays at stops: irregular headways and missed transfers.

Calls are first aggregated to one row per planned second. Clock times cannot exceed 99:59:59, so each
route has at most 360,000 rows per stop and day, which bounds window partitions even at busy stops.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    lag,
    max_by,
    min_by,
    struct,
)

from tramlake.functions.clock import is_valid_clock_time, clock_seconds_unchecked
from tramlake.functions.measures import exact_mean, ratio
from tramlake.operators.joins import range_join
from tramlake.sources.tables import Sources

STOP_DAY_KEY = ["stop_id", "service_date"]
ROUTE_STOP_DAY_KEY = ["route_id", *STOP_DAY_KEY]

# Range join bin sizes for routes with headways of a few seconds and a few minutes, respectively.
GRID_SECONDS = (16, 512)


def headway_bunching(
    spark: SparkSession, source_dir: str, max_gap_minutes: int = 30
) -> DataFrame:
    """Measure the deviation of actual from planned headways per route and stop.

    Two consecutive trams are bunched if their actual headway is less than half the planned headway.
    """
    arrival_window = Window.partitionBy(*ROUTE_STOP_DAY_KEY).orderBy("planned_arrival")
    planned_gap = col("planned_gap")
    gap_error = col("gap_error")
    return (
        Sources(spark, source_dir)
        .measured_calls()
        .groupBy(*ROUTE_STOP_DAY_KEY, "planned_arrival")
        .agg(
            min_by("delay_minutes", _tie_breaker()).alias("first_delay"),
            max_by("delay_minutes", _tie_breaker()).alias("last_delay"),
        )
        .withColumns(
            {
                "planned_gap": col("planned_arrival")
                - lag("planned_arrival").over(arrival_window),
                "gap_error": (
                    col("first_delay") - lag("last_delay").over(arrival_window)
                )
                * 60,
            }
        )
        .filter(planned_gap <= max_gap_minutes * 60)
        .groupBy("route_id", "stop_id")
        .agg(
            count("*").alias("pairs"),
            count_if((planned_gap + gap_error) * 2 < planned_gap).alias(
                "bunched_pairs"
            ),
            (exact_mean(planned_gap) / 60).alias("mean_planned_gap"),
            (exact_mean(F.abs(gap_error)) / 60).alias("mean_gap_error"),
        )
    )


def missed_transfers(
    spark: SparkSession,
    source_dir: str,
    min_wait_minutes: int = 2,
    max_wait_minutes: int = 10,
) -> DataFrame:
    """Count planned transfers at shared stops, and those missed due to delays, per route pair.

    Each arrival matches every other route's first departure within the allowed wait time. Each
    departure therefore covers an arrival interval that overlaps no other on its route, so the
    range join returns the transfers directly without generating all nearby pairs of calls.
    """
    min_wait = min_wait_minutes * 60
    max_wait = max_wait_minutes * 60
    calls_df = (
        Sources(spark, source_dir)
        .measured_calls()
        .filter(is_valid_clock_time("departure_time"))
    )
    departure = col("departure")
    previous_departure = lag(departure).over(
        Window.partitionBy(*ROUTE_STOP_DAY_KEY).orderBy(departure)
    )
    departures_df = (
        calls_df.groupBy(
            *ROUTE_STOP_DAY_KEY,
            clock_seconds_unchecked("departure_time").alias("departure"),
        )
        .agg(min_by("delay_minutes", _tie_breaker()).alias("delay_minutes"))
        .select(
            *STOP_DAY_KEY,
            col("route_id").alias("to_route_id"),
            (departure + col("delay_minutes") * 60).alias("actual_departure"),
            greatest(departure - max_wait, previous_departure - min_wait + 1).alias(
                "span_first"
            ),
            (departure - min_wait).alias("span_last"),
        )
    )
    arrivals_df = calls_df.selectExpr(
        *STOP_DAY_KEY, "route_id AS from_route_id", "planned_arrival", "actual_arrival"
    )
    return (
        range_join(
            arrivals_df, departures_df, STOP_DAY_KEY, "planned_arrival", GRID_SECONDS
        )
        .filter("from_route_id <> to_route_id")
        .groupBy("from_route_id", "to_route_id")
        .agg(
            count("*").alias("connections"),
            count_if(col("actual_departure") < col("actual_arrival")).alias("missed"),
        )
        .withColumn("missed_share", ratio("missed", "connections"))
    )


def _tie_breaker() -> Column:
    return struct("trip_id", "stop_sequence")
