"""Data quality checks on recorded calls: late-arriving rows and conflicting records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    greatest,
    last_day,
    least,
    struct,
    when,
)

from tramlake.functions.dates import MONTH_KEY, midnight_seconds
from tramlake.functions.measures import zero_if_null
from tramlake.operators.joins import range_join
from tramlake.sources.schemas import RUN_KEY
from tramlake.sources.tables import Sources

PROMPT_RECORDING_DAYS = 1
WEEK_DAYS = 7

# Range join bin sizes for bookings that last seconds, minutes and hours.
BOOKING_GRID_SECONDS = (32, 512, 8192)


def late_row_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report recording lag and the calls recorded after month end for each service month.

    ``after_close_delay`` is how much late-arriving rows would change a month-end report's delay.
    """
    recorded_date = col("recorded_at").cast("date")
    lag_days = datediff(recorded_date, "service_date")
    is_after_close = recorded_date > last_day("service_date")
    after_close_delay = zero_if_null(F.sum(when(is_after_close, col("delay_minutes"))))
    calls_by_month = Sources(spark, source_dir).call_cells().groupBy(*MONTH_KEY)
    return calls_by_month.agg(
        count("*").alias("operations"),
        count_if(lag_days <= PROMPT_RECORDING_DAYS).alias("prompt_rows"),
        count_if(lag_days.between(PROMPT_RECORDING_DAYS + 1, WEEK_DAYS)).alias(
            "week_rows"
        ),
        count_if(lag_days > WEEK_DAYS).alias("late_rows"),
        F.max(lag_days).alias("max_lag_days"),
        count_if(is_after_close).alias("after_close_rows"),
        after_close_delay.cast("double").alias("after_close_delay"),
    )


def tram_double_bookings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find pairs of runs that use the same tram at the same time, including across midnight.

    Two bookings overlap if and only if one starts during the other, so a range join matches each
    start time to the intervals containing it and avoids comparing all of a tram's bookings.
    """
    arrival = midnight_seconds("service_date") + col("planned_arrival")
    bookings = (
        Sources(spark, source_dir)
        .planned_calls()
        .filter(col("tram_id").isNotNull())
        .groupBy("tram_id", *RUN_KEY)
        .agg(F.min(arrival).alias("start"), F.max(arrival).alias("end"))
        .filter("start < end")
        .select(
            "tram_id",
            struct("start", "service_date", "trip_id", "end").alias("booking"),
        )
    )
    start_times = bookings.selectExpr("tram_id", "booking AS starting", "booking.start")
    intervals = bookings.selectExpr(
        "tram_id",
        "booking",
        "booking.start AS span_first",
        "booking.end - 1 AS span_last",
    )
    run_keys = [
        col(side).dropFields("start", "end") for side in ("booking", "starting")
    ]
    first_run = least(*run_keys)
    second_run = greatest(*run_keys)
    return (
        range_join(start_times, intervals, ["tram_id"], "start", BOOKING_GRID_SECONDS)
        .filter(col("booking") < col("starting"))
        .select(
            "tram_id",
            first_run["service_date"].alias("first_date"),
            first_run["trip_id"].alias("first_trip_id"),
            second_run["service_date"].alias("second_date"),
            second_run["trip_id"].alias("second_trip_id"),
            (least("booking.end", "starting.end") - col("start")).alias(
                "overlap_seconds"
            ),
        )
    )
