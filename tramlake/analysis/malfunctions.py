"""Malfunction analysis: knock-on delay to other trams, recurrence and repair workload."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    isnull,
    lag,
    least,
    lit,
    make_date,
    max_by,
    sequence,
    struct,
)

from tramlake.functions import bucket_start
from tramlake.functions.dates import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    MICROS_PER_SECOND,
    MONTH_KEY,
    epoch_micros,
    epoch_seconds,
    midnight_seconds,
    year_and_month,
)
from tramlake.functions.measures import DELAY_MEASURES, one_if, ratio
from tramlake.operators.frames import get_latest_records, union_by_name
from tramlake.operators.joins import lookup, lookup_in_large_table
from tramlake.operators.olap import sums, aggregate_measures
from tramlake.operators.ordered import (
    sessionize_events,
    sum_events_before_and_after,
    with_previous,
)
from tramlake.sources.schemas import CALL_KEY, RUN_KEY
from tramlake.sources.tables import Sources, as_cells, with_actual_arrival
from tramlake.storage.workspace import materialize
from tramlake.warehouse.calendar import Calendar


def malfunction_knock_on(
    spark: SparkSession, source_dir: str, span_minutes: int = 30
) -> DataFrame:
    """Compare other runs' delay at the stop before and after each report that matches a call.

    Running sums give the totals around the report for all runs and for the reported run, which is
    then subtracted. This avoids joining each report to its neighbouring calls.
    """
    sources = Sources(spark, source_dir)
    # Planned times are whole seconds, so rounding the report time up preserves the before/after split.
    report_time = ceil(epoch_seconds("reported_at")).cast("bigint")
    reports_df = sources.reports()
    reported_runs_df = reports_df.select(*RUN_KEY).distinct()
    run_calls_df = sources.calls().select(
        *CALL_KEY, "stop_id", "arrival_time", "delay_minutes"
    )
    run_calls_df = materialize(run_calls_df.join(reported_runs_df, RUN_KEY, "semi"))
    incidents_df = lookup_in_large_table(
        reports_df, run_calls_df.select(*CALL_KEY, "stop_id"), CALL_KEY, "inner"
    )
    incidents_df = materialize(
        incidents_df.select("report_id", *RUN_KEY, "stop_id", report_time.alias("at"))
    )
    planned_time = midnight_seconds("service_date") + col("planned_arrival")

    enriched_df = incidents_df
    for scope, calls_df, keys in [
        ("everyone", sources.calls(), ["stop_id"]),
        ("own_run", run_calls_df, [*RUN_KEY, "stop_id"]),
    ]:
        cells_df = as_cells(with_actual_arrival(calls_df)).withColumn(
            "at", planned_time
        )
        totals_df = sum_events_before_and_after(
            incidents_df, cells_df, keys, "at", span_minutes * 60, DELAY_MEASURES
        )
        totals_df = totals_df.select(*keys, "at", struct("*").alias(scope))
        enriched_df = lookup(
            enriched_df, totals_df, [*keys, "at"], no_larger_than=incidents_df
        )

    def other_runs_total(measure: str) -> Column:
        return col(f"everyone.{measure}") - col(f"own_run.{measure}")

    calls_before = other_runs_total("operations_before")
    calls_after = other_runs_total("operations_after")
    return enriched_df.select(
        "report_id",
        "stop_id",
        calls_before.alias("calls_before"),
        calls_after.alias("calls_after"),
        ratio(other_runs_total("delay_minutes_before"), calls_before).alias(
            "mean_delay_before"
        ),
        ratio(other_runs_total("delay_minutes_after"), calls_after).alias(
            "mean_delay_after"
        ),
    )


def time_between_malfunctions(
    spark: SparkSession, source_dir: str, repeat_within_hours: int = 168
) -> DataFrame:
    """Compute the mean and maximum time between reports and the repeat fault count per tram."""
    reports_df = Sources(spark, source_dir).reports().dropna(subset="tram_id")
    reports_df = reports_df.select(
        "tram_id",
        "malfunction_id",
        "report_id",
        epoch_micros("reported_at").alias("at"),
    )
    gap_hours = (col("at") - col("previous.at")) / MICROS_PER_HOUR
    gaps_df = (
        with_previous(reports_df, ["tram_id"], ["at", "report_id"])
        .groupBy("tram_id")
        .agg(
            count("*").alias("reports"),
            avg(gap_hours).alias("mean_gap_hours"),
            F.max(gap_hours).alias("max_gap_hours"),
        )
    )
    fault_key = ["tram_id", "malfunction_id"]
    repeats_df = (
        sessionize_events(
            reports_df.dropna(subset=fault_key),
            fault_key,
            "at",
            repeat_within_hours * MICROS_PER_HOUR,
        )
        .groupBy("tram_id")
        .agg(F.sum(col("events") - 1).alias("repeat_faults"))
    )
    return gaps_df.join(repeats_df, "tram_id", "left").fillna(0, ["repeat_faults"])


def repair_backlog_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count open repairs at each month end, using the report revisions recorded as of that time.

    ``added`` and ``cleared`` give the month-over-month change in ``backlog``. Repairs opened and
    closed in the same month count towards neither. The result includes every month from the first
    record to the last.
    """
    revisions_df = Sources(spark, source_dir).table("malfunction_reports")
    revisions_df = revisions_df.withColumns(year_and_month("recorded_at")).select(
        "report_id",
        *MONTH_KEY,
        "revision",
        one_if(isnull("repair_duration_minutes")).alias("open"),
    )
    report_window = Window.partitionBy("report_id").orderBy(*MONTH_KEY)
    change = col("change")
    month_start = make_date("year", "month", lit(1))
    first_month, last_month = revisions_df.agg(
        F.min(month_start), F.max(month_start)
    ).first()
    changes_df = (
        get_latest_records(revisions_df, ["report_id", *MONTH_KEY], "revision")
        .withColumn("open", max_by("open", "revision").over(report_window))
        .withColumn("change", col("open") - lag("open", default=0).over(report_window))
    )
    return (
        union_by_name(
            [changes_df, Calendar(first_month, last_month).months(spark)]
            if first_month
            else [changes_df]
        )
        .groupBy(*MONTH_KEY)
        .agg(count_if(change > 0).alias("added"), count_if(change < 0).alias("cleared"))
        .withColumn(
            "backlog", F.sum(expr("added - cleared")).over(Window.orderBy(*MONTH_KEY))
        )
    )


def peak_open_repairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the active repair count, peak concurrent repairs and repair minutes per day.

    Repair intervals are split at midnight so that days are independent. The running count of open
    repairs is computed within each second, then across the day's seconds, which bounds the
    partition size of both windows.
    """
    repairs_df = (
        Sources(spark, source_dir)
        .reports()
        .filter("repair_duration_minutes > 0")
        .withColumn("start", epoch_micros("reported_at"))
        .withColumn(
            "end",
            expr(f"start + BIGINT(repair_duration_minutes) * {MICROS_PER_MINUTE}"),
        )
    )
    first_day = bucket_start("start", MICROS_PER_DAY)
    day_starts = sequence(first_day, col("end") - 1, lit(MICROS_PER_DAY))
    intervals_df = repairs_df.withColumn("day", explode(day_starts)).select(
        "day",
        greatest("start", "day").alias("start"),
        least("end", col("day") + MICROS_PER_DAY).alias("end"),
    )
    boundary_events = array(
        expr("STRUCT(start AS at, 1 AS change, 1 AS repairs, end - start AS micros)"),
        expr("STRUCT(end AS at, -1 AS change, 0 AS repairs, 0L AS micros)"),
    )
    measures = ["change", "repairs", "micros"]
    events_df = aggregate_measures(
        intervals_df.select("day", inline(boundary_events)), ["day", "at"], measures
    )

    def running_change(*partition_cols: str, order_col: str) -> Column:
        return F.sum("change").over(
            Window.partitionBy(*partition_cols).orderBy(order_col)
        )

    return (
        events_df.withColumn("second", bucket_start("at", MICROS_PER_SECOND))
        .withColumn("rise", running_change("day", "second", order_col="at"))
        .groupBy("day", "second")
        .agg(F.max("rise").alias("rise"), *sums(measures))
        .withColumn(
            "open",
            running_change("day", order_col="second") - col("change") + col("rise"),
        )
        .groupBy("day")
        .agg(F.max("open").alias("peak_open"), *sums(["repairs", "micros"]))
        .selectExpr(
            f"DATE_FROM_UNIX_DATE(INT(day DIV {MICROS_PER_DAY})) AS repair_date",
            "repairs",
            "peak_open",
            f"micros / {MICROS_PER_MINUTE} AS repair_minutes",
        )
    )
