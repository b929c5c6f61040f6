"""Streaming jobs for malfunction reports, which include duplicates and out-of-order revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, lit

from tramlake.functions.dates import MICROS_PER_HOUR, as_utc, epoch_micros
from tramlake.operators.frames import get_latest_records, union_by_name
from tramlake.operators.joins import lookup_in_large_table
from tramlake.operators.ordered import sessionize_events
from tramlake.sources.schemas import CALL_KEY
from tramlake.storage.store import Store, TableVersion
from tramlake.streaming.job import StreamJob
from tramlake.streaming.replay import replay
from tramlake.streaming.state import (
    REPORT_STATE_KEY,
    RUN_STATE_KEY,
    StateKey,
    AffectedKeyRanges,
    append_and_recompute,
)

CURRENT_REPORTS = "current_reports"
ARRIVALS = "arrivals"
REPORT_MATCHES = "report_matches"
OPENINGS = "report_openings"
FAULT_BURSTS = "fault_bursts"

REVISION_KEY = ["report_id", "revision"]
CALL_ATTRIBUTES = ["route_id", "stop_id", "delay_minutes"]
IS_REPORT = "side = 'report'"
IS_CALL = "side = 'call'"


def report_upsert_job() -> StreamJob:
    """Build a job that upserts the latest revision of each report and flags open repairs."""

    def prepare(revisions: DataFrame) -> DataFrame:
        return revisions.select(
            "report_id",
            "revision",
            "tram_id",
            "malfunction_id",
            as_utc("reported_at").alias("reported_at"),
            "delay_caused_minutes",
            "repair_duration_minutes",
            "is_on_site_repair",
            isnull("repair_duration_minutes").alias("is_open"),
        )

    def update(revisions: DataFrame, store: Store) -> list[TableVersion]:
        affected = AffectedKeyRanges(
            store, CURRENT_REPORTS, REPORT_STATE_KEY, revisions
        )
        return [
            affected.write(
                get_latest_records(
                    affected.with_stored(revisions), ["report_id"], "revision"
                )
            )
        ]

    return StreamJob(("malfunction_reports",), prepare, update, CURRENT_REPORTS)


def report_matching_job(max_hours_apart: int = 24) -> StreamJob:
    """Build a job that joins each report revision to its call if recorded within ``max_hours_apart``.

    Either side may arrive first. A revision is stored as unmatched immediately and updated when its
    call arrives, so output never waits for a watermark. Every new match involves a row from the
    current batch, so earlier revisions are only rejoined for the runs in that batch.
    """
    max_gap_micros = max_hours_apart * MICROS_PER_HOUR

    def prepare(revisions: DataFrame, calls: DataFrame) -> DataFrame:
        recorded_micros = epoch_micros("recorded_at").alias("recorded")
        return union_by_name(
            df.select(*CALL_KEY, recorded_micros, *columns, lit(side).alias("side"))
            for side, df, columns in [
                ("report", revisions, REVISION_KEY),
                ("call", calls, CALL_ATTRIBUTES),
            ]
        )

    def match_reports_to_calls(reports: DataFrame, events: DataFrame) -> DataFrame:
        revisions = reports.select(*REVISION_KEY, *CALL_KEY, "recorded")
        calls = events.filter(IS_CALL).selectExpr(
            *CALL_KEY, "recorded AS call_recorded", *CALL_ATTRIBUTES
        )
        return (
            lookup_in_large_table(revisions, calls, CALL_KEY, "inner")
            .filter(expr("ABS(recorded - call_recorded)") <= max_gap_micros)
            .selectExpr(*REVISION_KEY, "TRUE AS matched", *CALL_ATTRIBUTES)
        )

    def update(batch: DataFrame, store: Store) -> list[TableVersion]:
        keyed_events = batch.dropna(subset=CALL_KEY)
        log_ranges = AffectedKeyRanges(store, ARRIVALS, RUN_STATE_KEY, keyed_events)
        log_version = log_ranges.append(keyed_events)
        unmatched = batch.filter(IS_REPORT).selectExpr(
            *REVISION_KEY, "FALSE AS matched"
        )
        # Materialize the reports: they are used twice, and their actual size determines the join strategy.
        reports = store.scratch(log_ranges.read_keys(log_version).filter(IS_REPORT))
        matched = match_reports_to_calls(reports, log_ranges.read(log_version))
        updates = store.scratch(union_by_name([unmatched, matched]))
        affected = AffectedKeyRanges(store, REPORT_MATCHES, REPORT_STATE_KEY, updates)
        return [
            log_version,
            affected.write(
                get_latest_records(
                    affected.with_stored(updates), REVISION_KEY, "matched"
                )
            ),
        ]

    inputs = ("malfunction_reports", "stop_times")
    return StreamJob(inputs, prepare, update, REPORT_MATCHES)


def fault_bursts_job(quiet_hours: int = 72, min_reports: int = 2) -> StreamJob:
    """Build a job that sessionizes each tram's newly opened reports into bursts.

    A burst ends after ``quiet_hours`` without a new report.
    """

    def prepare(revisions: DataFrame) -> DataFrame:
        return revisions.filter("revision = 1 AND tram_id IS NOT NULL").select(
            "report_id", "tram_id", epoch_micros("reported_at").alias("at")
        )

    def detect_bursts(reports: DataFrame) -> DataFrame:
        sessions = sessionize_events(
            reports.distinct(), ["tram_id"], "at", quiet_hours * MICROS_PER_HOUR - 1
        )
        return sessions.filter(col("events") >= min_reports).selectExpr(
            "tram_id",
            "TIMESTAMP_MICROS(first) AS first_reported_at",
            "TIMESTAMP_MICROS(last) AS last_reported_at",
            "events AS reports",
        )

    def update(new_reports: DataFrame, store: Store) -> list[TableVersion]:
        tram_key = StateKey.hashed("tram_id")
        return append_and_recompute(
            store, new_reports, tram_key, OPENINGS, FAULT_BURSTS, detect_bursts
        )

    return StreamJob(("malfunction_reports",), prepare, update, FAULT_BURSTS)


def stream_report_upsert(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay all revisions through the upsert job and return each report's current state."""
    return replay(report_upsert_job(), spark, source_dir, output_dir)


def stream_calls_with_reports(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay all revisions and calls through the matching job and return each revision's match."""
    matches = replay(report_matching_job(), spark, source_dir, output_dir)
    return matches.select(*REVISION_KEY, "matched", *CALL_ATTRIBUTES)


def stream_tram_fault_bursts(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay all revisions through the burst job and return the bursts."""
    return replay(fault_bursts_job(), spark, source_dir, output_dir)
