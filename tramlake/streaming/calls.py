"""Streaming jobs for stop calls: ingestion, the monthly KPI, sliding windows and delay alerts."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    floor,
    isnull,
    lit,
    timestamp_seconds,
)

from tramlake.functions import bucket_start
from tramlake.functions.dates import MONTH_KEY, midnight_seconds, month_number
from tramlake.functions.measures import (
    DELAY_GOAL,
    TOTAL_MINUTES_TYPE,
    as_double,
    is_late,
    kpi_status,
    one_if,
    ratio,
)
from tramlake.operators.constraints import (
    REASON_COLUMN,
    filter_accepted,
    first_violation_reason,
    rejected,
)
from tramlake.operators.frames import get_latest_records
from tramlake.operators.joins import lookup, sift
from tramlake.operators.olap import sums, aggregate_measures
from tramlake.operators.ordered import merge_intervals
from tramlake.session import run_concurrently
from tramlake.sources.schemas import CALL_KEY, RUN_KEY
from tramlake.sources.tables import Sources, as_cells, with_actual_arrival
from tramlake.storage.store import Store, TableVersion
from tramlake.streaming.job import StreamJob
from tramlake.streaming.replay import replay
from tramlake.streaming.state import RUN_STATE_KEY, StateKey, AffectedKeyRanges
from tramlake.warehouse.calendar import CALENDAR, Calendar

ACCEPTED_CALLS = "accepted_calls"
REJECTED_CALLS = "call_quarantine"
MONTHLY_KPI = "monthly_kpi"
DELAY_WINDOWS = "delay_windows"
LATE_STRETCHES = "late_stretches"
DELAY_ALERTS = "delay_alerts"

WINDOW_STATE_KEY = StateKey(["window_start"], "UNIX_SECONDS(window_start)")


def call_ingest_job(
    spark: SparkSession, timetable_dir: str, calendar: Calendar = CALENDAR
) -> StreamJob:
    """Build a job that enriches valid calls from the timetable and quarantines invalid ones.

    Each call is appended exactly once, with a reason if it is rejected. The timetable is reloaded
    for every batch to pick up new routes, stops and trips. Trips are filtered at the scan to those
    referenced by the batch.
    """

    def update(calls: DataFrame, store: Store) -> list[TableVersion]:
        timetable = Sources(spark, timetable_dir)
        trips = sift(timetable.table("trips"), calls, ["trip_id"])
        enriched, rules = calls, {}
        for join_key, reference_df, attribute in [
            ("route_id", timetable.routes(), "route_short_name"),
            ("stop_id", timetable.stops(), "district"),
            (
                "trip_id",
                get_latest_records(trips, ["trip_id"], "snapshot_no"),
                "trip_headsign",
            ),
        ]:
            lookup_df = reference_df.selectExpr(
                join_key, attribute, f"TRUE AS known_{join_key}"
            )
            enriched = lookup(enriched, lookup_df, [join_key])
            rules[f"unknown_{join_key}"] = isnull(f"known_{join_key}")
        rules["outside_calendar"] = ~calendar.holds("service_date").eqNullSafe(True)
        validated = store.scratch(
            enriched.withColumn(REASON_COLUMN, first_violation_reason(rules))
        )
        output_columns = [
            *CALL_KEY,
            "route_short_name",
            "district",
            "trip_headsign",
            "delay_minutes",
        ]
        return run_concurrently(
            store.spark,
            lambda: store.append(
                ACCEPTED_CALLS, filter_accepted(validated).select(*output_columns)
            ),
            lambda: store.append(
                REJECTED_CALLS,
                rejected(validated).select(*calls.columns, REASON_COLUMN),
            ),
        )

    append_tables = (ACCEPTED_CALLS, REJECTED_CALLS)
    return StreamJob(
        ("stop_times",), lambda calls: calls, update, ACCEPTED_CALLS, append_tables
    )


def monthly_kpi_job(goal_factor: Decimal = DELAY_GOAL) -> StreamJob:
    """Build a job that maintains monthly totals and KPI status per route.

    The totals are a streaming aggregation with one state row per route and month. A late-arriving
    call can change the status of both its own month and the next, so the small result table is
    fully overwritten.
    """

    def prepare(calls: DataFrame) -> DataFrame:
        return aggregate_measures(as_cells(calls), ["route_id", *MONTH_KEY])

    def update(monthly_totals: DataFrame, store: Store) -> list[TableVersion]:
        delay = col("delay_minutes")
        previous_month = (
            Window.partitionBy("route_id").orderBy(month_number()).rangeBetween(-1, -1)
        )
        status = kpi_status(delay, F.max(delay).over(previous_month), goal_factor)
        return [
            store.write(MONTHLY_KPI, monthly_totals.withColumn("kpi_status", status))
        ]

    return StreamJob(
        ("stop_times",), prepare, update, MONTHLY_KPI, output_mode="complete"
    )


def delay_windows_job(slide_minutes: int = 15, slides_per_window: int = 4) -> StreamJob:
    """Build a job that maintains delay metrics per route in sliding windows of actual arrival time.

    Calls are pre-aggregated per slide interval, so only the partial aggregates are exploded into
    the overlapping windows.
    """
    slide_seconds = slide_minutes * 60

    def aggregate_delays(df: DataFrame, *group_columns: str) -> DataFrame:
        return df.groupBy(*group_columns).agg(
            *sums(["operations", "late_operations"]),
            F.sum("delay_minutes").cast(TOTAL_MINUTES_TYPE).alias("delay_minutes"),
            F.max("max_delay").alias("max_delay"),
        )

    def prepare(calls: DataFrame) -> DataFrame:
        arrival_seconds = midnight_seconds("service_date") + floor(
            "actual_arrival"
        ).cast("bigint")
        return with_actual_arrival(calls).select(
            "route_id",
            bucket_start(arrival_seconds, slide_seconds).alias("slide_start"),
            lit(1).alias("operations"),
            one_if(is_late()).alias("late_operations"),
            "delay_minutes",
            col("delay_minutes").alias("max_delay"),
        )

    def update(batch: DataFrame, store: Store) -> list[TableVersion]:
        window_starts = [
            col("slide_start") - offset * slide_seconds
            for offset in range(slides_per_window)
        ]
        increments = (
            aggregate_delays(batch, "route_id", "slide_start")
            .withColumn("start", explode(array(*window_starts)))
            .withColumn("window_start", timestamp_seconds("start"))
            .drop("slide_start", "start")
        )
        affected = AffectedKeyRanges(store, DELAY_WINDOWS, WINDOW_STATE_KEY, increments)
        windows = aggregate_delays(
            affected.with_stored(increments), "route_id", "window_start"
        )
        mean_delay = ratio("delay_minutes", "operations")
        return [affected.write(windows.withColumn("mean_delay", mean_delay))]

    return StreamJob(("stop_times",), prepare, update, DELAY_WINDOWS)


def delay_alerts_job(min_calls: int = 3) -> StreamJob:
    """Build a job that maintains one alert per streak of ``min_calls`` or more delayed calls.

    A streak consists of consecutive calls in one run. Shorter streaks are also stored, because a
    late-arriving call may extend or merge them.
    """

    def prepare(calls: DataFrame) -> DataFrame:
        return calls.filter(is_late()).selectExpr(
            *RUN_KEY,
            "INT(stop_sequence) AS first",
            "INT(stop_sequence) AS last",
            "delay_minutes AS max_delay",
        )

    def update(batch: DataFrame, store: Store) -> list[TableVersion]:
        affected = AffectedKeyRanges(store, LATE_STRETCHES, RUN_STATE_KEY, batch)
        intervals = affected.with_stored(batch, "semi")
        merged = merge_intervals(
            intervals, RUN_KEY, 1, F.max("max_delay").alias("max_delay")
        )
        state_version = affected.write_keys(merged)
        alert_streaks = affected.read_keys(state_version).filter(
            expr("last - first + 1") >= min_calls
        )
        alerts = alert_streaks.selectExpr(
            *RUN_KEY,
            "SMALLINT(first) AS first_sequence",
            "SMALLINT(last) AS last_sequence",
            "max_delay",
        )
        return [
            state_version,
            AffectedKeyRanges(store, DELAY_ALERTS, RUN_STATE_KEY, batch).write_keys(
                alerts
            ),
        ]

    return StreamJob(("stop_times",), prepare, update, DELAY_ALERTS)


def stream_call_ingest(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay all calls through the ingest job and return the accepted calls."""
    return replay(call_ingest_job(spark, source_dir), spark, source_dir, output_dir)


def stream_monthly_kpi(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay all calls through the KPI job and return the monthly KPIs per route."""
    monthly_kpis = replay(monthly_kpi_job(), spark, source_dir, output_dir)
    return monthly_kpis.withColumn("delay_minutes", as_double("delay_minutes"))


def stream_route_delay_windows(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay all calls through the window job and return the one-hour windows per route."""
    windows = replay(delay_windows_job(), spark, source_dir, output_dir)
    count_columns = ["operations", "late_operations"]
    return windows.select(
        "route_id", "window_start", *count_columns, "mean_delay", as_double("max_delay")
    )


def stream_delay_alerts(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay all calls through the alert job and return the final alerts."""
    return replay(delay_alerts_job(), spark, source_dir, output_dir)
