"""Data quality checks on source deliveries: rejected lines, key violations and snapshot diffs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tramlake.functions.text import parse_id
from tramlake.operators.constraints import REASON_COLUMN, KeyViolationError, key_counts
from tramlake.operators.frames import union_by_name
from tramlake.operators.merge import UNCHANGED, diff_tables
from tramlake.sources.csv_files import MALFUNCTION_FILES, TRAM_FILES
from tramlake.sources.tables import Sources
from tramlake.storage.store import Store
from tramlake.warehouse.depot_files import MALFUNCTION_LOADER, TRAM_LOADER

REJECTED_LINES = "csv_quarantine"
KEY_VALIDATION_REPORT = "key_gate_report"
TRIP_CHANGES = "trip_changes"


def csv_rejected_lines(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save and return the lines rejected by the tram and malfunction loaders, with the reason."""
    sources = Sources(spark, source_dir)
    rejected_lines = union_by_name(
        loader.refused(sources).select(
            lit(loader.layout.name).alias("source"),
            "file_name",
            "line_no",
            "line_text",
            REASON_COLUMN,
        )
        for loader in (TRAM_LOADER, MALFUNCTION_LOADER)
    )
    return Store(spark, output_dir).save(REJECTED_LINES, rejected_lines)


def validate_dimension_keys(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Count null and duplicate keys in each dimension delivery, and save the report.

    In ``strict`` mode a failed delivery raises KeyViolationError after the report is saved.
    """
    keys = _get_delivered_keys(Sources(spark, source_dir))
    passed = (col("null_keys") == 0) & (col("duplicate_keys") == 0)
    counts = key_counts(keys, ["source", "delivery"]).drop("distinct_keys")
    store = Store(spark, output_dir)
    report = store.save(KEY_VALIDATION_REPORT, counts.withColumn("passed", passed))
    if strict and (failed_count := report.filter("NOT passed").count()):
        raise KeyViolationError(
            f"{failed_count} deliveries have null or duplicate keys"
        )
    return report


def trip_snapshot_diff(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    earlier: int = 1,
    later: int = 2,
) -> DataFrame:
    """Classify every trip as added, removed, changed or unchanged between two snapshots.

    Added, removed and changed trips are also saved as a change set with before and after values.
    """
    trips = Sources(spark, source_dir).table("trips")
    before, after = (
        trips.filter(col("snapshot_no") == n).drop("snapshot_no")
        for n in (earlier, later)
    )
    changes = diff_tables(before, after, ["trip_id"])
    Store(spark, output_dir).save(
        TRIP_CHANGES, changes.filter(col("change_type") != UNCHANGED)
    )
    return changes.select("trip_id", "change_type", "changed_columns")


def _get_delivered_keys(sources: Sources) -> DataFrame:
    def select_keys(
        name: str, df: DataFrame, key: Column, delivery_col: str = "snapshot_no"
    ) -> DataFrame:
        return df.select(
            lit(name).alias("source"),
            col(delivery_col).cast("string").alias("delivery"),
            key.cast("string").alias("key"),
        )

    timetable_keys = [
        select_keys(name, sources.table(name), col(key))
        for name, key in [
            ("routes", "route_id"),
            ("stops", "stop_id"),
            ("trips", "trip_id"),
        ]
    ]
    csv_keys = [
        select_keys(
            csv.source_table,
            csv.split(sources.table(csv.source_table)),
            parse_id(csv.fields[0]),
        )
        for csv in (TRAM_FILES, MALFUNCTION_FILES)
    ]
    exports = sources.table("driver_exports")
    driver_keys = select_keys(
        "driver_exports", exports, col("driver_pesel"), "export_date"
    )
    return union_by_name([*timetable_keys, *csv_keys, driver_keys])
