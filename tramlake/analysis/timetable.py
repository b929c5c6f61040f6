"""Timetable analysis: planned versus actual running times."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from tramlake.analysis.runs import consecutive_calls
from tramlake.functions.clock import clock_hour, clock_seconds, time_of_day_category
from tramlake.functions.measures import ratio
from tramlake.operators.ordered import quantile_picks, ranked_histogram
from tramlake.sources.tables import Sources
from tramlake.storage.workspace import materialize


def running_time_review(
    spark: SparkSession, source_dir: str, percentile: int = 85
) -> DataFrame:
    """Compute planned travel time and required schedule padding per segment and time of day.

    ``padding_minutes`` is the extra time needed for ``percentile`` percent of passes to gain no
    delay on the segment. Negative values indicate slack that could be removed from the timetable.
    """
    calls_df = Sources(spark, source_dir).measured_calls()
    calls_df = calls_df.withColumn("departure", clock_seconds("departure_time"))
    group_cols = ["from_stop_id", "to_stop_id", "time_of_day_category"]
    histogram_df = materialize(
        consecutive_calls(calls_df, ["stop_id", "departure", "delay_minutes"])
        .filter("from_departure IS NOT NULL")
        .groupBy(
            "from_stop_id",
            col("stop_id").alias("to_stop_id"),
            time_of_day_category(clock_hour("arrival_time")).alias(
                "time_of_day_category"
            ),
            expr("delay_minutes - from_delay_minutes AS gain"),
        )
        .agg(
            count("*").alias("count"),
            expr("SUM(planned_arrival - from_departure) AS planned"),
        )
    )
    return (
        ranked_histogram(histogram_df, group_cols, "gain")
        .groupBy(*group_cols)
        .agg(
            F.sum("count").alias("passes"),
            (ratio(F.sum("planned"), F.sum("count")) / 60).alias(
                "mean_planned_minutes"
            ),
            *quantile_picks("gain", {"padding_minutes": Fraction(percentile, 100)}),
        )
    )
