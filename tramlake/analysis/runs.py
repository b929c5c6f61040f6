"""Delay propagation within a run and between consecutive runs of the same tram."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    floor,
    lag,
    lit,
    max_by,
    min_by,
)

from tramlake.functions.measures import exact_mean, ratio
from tramlake.operators.ordered import with_previous
from tramlake.sources.schemas import RUN_KEY
from tramlake.sources.tables import Sources


def at_first_call(column: str) -> Column:
    """Return an aggregate expression for the value of ``column`` at a run's first call."""
    return min_by(column, "stop_sequence").alias(column)


def final_delay() -> Column:
    """Return an aggregate expression for a run's last non-null delay."""
    return expr("MAX_BY(delay_minutes, IF(delay_minutes IS NULL, NULL, stop_sequence))")


def consecutive_calls(calls_df: DataFrame, lag_cols: Sequence[str]) -> DataFrame:
    """Return calls that directly follow another in the same run, with no gap in stop sequence.

    The previous call's ``lag_cols`` are added as ``from_<column>``.
    """
    run_window = Window.partitionBy(*RUN_KEY).orderBy("stop_sequence")
    lag_exprs = {
        f"from_{name}": lag(name).over(run_window)
        for name in ["stop_sequence", *lag_cols]
    }
    return calls_df.withColumns(lag_exprs).filter(
        "stop_sequence = INT(from_stop_sequence) + 1"
    )


def with_malfunction_flag(runs_df: DataFrame, reports_df: DataFrame) -> DataFrame:
    """Add a ``has_malfunction`` column that is true if any report references the run."""
    reported_runs_df = (
        reports_df.select(*RUN_KEY).distinct().withColumn("has_malfunction", lit(True))
    )
    return runs_df.join(reported_runs_df, RUN_KEY, "left").fillna(
        False, ["has_malfunction"]
    )


def turnarounds(measured_calls_df: DataFrame) -> DataFrame:
    """Return the first call of each run that follows another run by the same tram on the same day.

    Each row includes the planned ``layover_seconds`` between the runs, the previous run's
    ``end_delay`` and the current run's ``start_delay``.
    """
    runs_df = measured_calls_df.groupBy(*RUN_KEY).agg(
        at_first_call("tram_id"),
        at_first_call("stop_sequence"),
        at_first_call("planned_arrival").alias("start"),
        at_first_call("delay_minutes").alias("start_delay"),
        max_by("planned_arrival", "stop_sequence").alias("end"),
        max_by("delay_minutes", "stop_sequence").alias("end_delay"),
    )
    tram_day_key = ["tram_id", "service_date"]
    with_previous_df = with_previous(
        runs_df.dropna(subset=tram_day_key),
        tram_day_key,
        order=["start", "trip_id"],
        carry=["end", "end_delay"],
    )
    return with_previous_df.dropna(subset="previous").select(
        *RUN_KEY,
        "stop_sequence",
        (col("start") - col("previous.end")).alias("layover_seconds"),
        "previous.end_delay",
        "start_delay",
    )


def segment_delay_gain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the delay gained or recovered between each pair of consecutive stops."""
    calls_df = Sources(spark, source_dir).calls().dropna(subset="delay_minutes")
    gain = col("gain")
    return (
        consecutive_calls(calls_df, ["stop_id", "delay_minutes"])
        .withColumn("gain", col("delay_minutes") - col("from_delay_minutes"))
        .groupBy("from_stop_id", col("stop_id").alias("to_stop_id"))
        .agg(
            count("*").alias("passes"),
            F.sum(gain).cast("double").alias("total_gain"),
            exact_mean(gain).alias("mean_gain"),
            F.max(gain).cast("double").alias("max_gain"),
            ratio(count_if(gain > 0), count("*")).alias("worsening_share"),
        )
    )


def turnaround_delay_carryover(
    spark: SparkSession, source_dir: str, max_layover_minutes: int = 30
) -> DataFrame:
    """Compute mean delay before and after a turnaround, grouped by planned layover duration.

    An overrun occurs when a tram ends a run after the planned start of its next run.
    """
    layover = col("layover_seconds")
    return (
        turnarounds(Sources(spark, source_dir).measured_calls())
        .filter(layover.between(0, max_layover_minutes * 60))
        .groupBy(floor(layover / 60).cast("int").alias("layover_minutes"))
        .agg(
            count("*").alias("turnarounds"),
            exact_mean("end_delay").alias("mean_end_delay"),
            exact_mean("start_delay").alias("mean_start_delay"),
            count_if(col("end_delay") * 60 > layover).alias("overruns"),
        )
    )


def malfunction_effect_on_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare the final delay of runs with and without a malfunction report for each route."""
    sources = Sources(spark, source_dir)
    by_run = sources.calls().groupBy(*RUN_KEY)
    runs_df = by_run.agg(at_first_call("route_id"), final_delay().alias("final"))
    return (
        with_malfunction_flag(runs_df.dropna(subset="final"), sources.reports())
        .groupBy("route_id", "has_malfunction")
        .agg(
            count("*").alias("runs"),
            exact_mean("final").alias("mean_final_delay"),
            F.max("final").cast("double").alias("max_final_delay"),
        )
    )
