"""SCD Type 2 driver dimension that tracks changes in experience category."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, struct, when

from tramlake.functions.text import strip_carriage_returns
from tramlake.operators.constraints import (
    REASON_COLUMN,
    filter_accepted,
    build_violation_conditions,
    first_violation_reason,
    rejected,
)
from tramlake.operators.frames import get_latest_records
from tramlake.operators.history import (
    CURRENT,
    EFFECTIVE,
    EXPIRATION,
    apply_scd2_changes,
    versions,
)
from tramlake.operators.merge import diff_tables, insert_missing
from tramlake.session import run_concurrently
from tramlake.sources.tables import FIRST_SNAPSHOT, Snapshot, Sources
from tramlake.storage.store import Store
from tramlake.warehouse.schema import DRIVER_DIM

PESEL_PATTERN = r"\A[0-9]{11}\z"
TRACKED_COLUMNS = ["experience_category"]


def validate_exports(exports: DataFrame) -> DataFrame:
    """Add the cleaned ``member`` struct and a rejection ``reason`` to raw export rows."""
    category = strip_carriage_returns("experience_category").alias(
        "experience_category"
    )
    member = struct("driver_pesel", "driver_name", "driver_surname", category)
    rules = {"bad_driver_pesel": ~col("driver_pesel").rlike(PESEL_PATTERN)}
    rules |= build_violation_conditions(DRIVER_DIM.text_fields, prefix="member.")
    return exports.withColumn("member", member).withColumn(
        REASON_COLUMN, first_violation_reason(rules)
    )


def valid_exports(exports: DataFrame) -> DataFrame:
    """The cleaned rows that keep the dimension's rules, dated by ``row_effective_date``."""
    valid_df = filter_accepted(validate_exports(exports))
    return valid_df.select(
        "export_row_id", col("export_date").alias(EFFECTIVE), "member.*"
    )


def get_invalid_exports(exports: DataFrame) -> DataFrame:
    """Return the raw rows that fail validation, with their rejection ``reason``."""
    return rejected(validate_exports(exports)).drop("member")


def deduplicate_daily_exports(valid_df: DataFrame) -> DataFrame:
    """Keep the most recently staged row for each driver and export date."""
    return get_latest_records(valid_df, ["driver_pesel", EFFECTIVE], "export_row_id")


def build_driver_versions(sources: Sources) -> DataFrame:
    """Build all driver versions without surrogate keys, for reports that run without a warehouse."""
    daily_exports = deduplicate_daily_exports(
        valid_exports(sources.table("driver_exports"))
    )
    return versions(
        daily_exports.drop("export_row_id"), "driver_pesel", TRACKED_COLUMNS
    )


def load_drivers(exports: DataFrame, store: Store) -> DataFrame:
    """Merge export rows into the stored dimension and return it.

    ``exports`` may be the full history, or only rows dated after those already applied.
    Expirations, inserts and rejected rows are published in one commit.
    """
    daily_exports = deduplicate_daily_exports(valid_exports(exports)).drop(
        "export_row_id"
    )
    stored = DRIVER_DIM.stored_or_empty(store)
    history = apply_scd2_changes(
        stored, daily_exports, "driver_pesel", TRACKED_COLUMNS, DRIVER_DIM.key
    )
    rejected_df = get_invalid_exports(exports)
    if DRIVER_DIM.quarantine in store:
        rejected_df = insert_missing(
            store.read(DRIVER_DIM.quarantine), rejected_df, ["export_row_id"]
        )
    table_versions = run_concurrently(
        store.spark,
        lambda: store.write(DRIVER_DIM.name, DRIVER_DIM.conform(history)),
        lambda: store.write(DRIVER_DIM.quarantine, rejected_df),
    )
    store.publish(*table_versions)
    return store.read(DRIVER_DIM.name)


def load_driver_dim(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the SCD2 driver dimension from all exports and return the stored rows."""
    exports = Sources(spark, source_dir).table("driver_exports")
    return load_drivers(exports, Store(spark, warehouse_dir))


def load_driver_dim_incremental(
    spark: SparkSession, source_dir: str, first_snapshot: Snapshot = FIRST_SNAPSHOT
) -> DataFrame:
    """Load the exports in ``first_snapshot``, then apply later exports incrementally.

    Returns the final versions with the incremental load's ``outcome``: inserted, expired or kept.
    """
    exports = Sources(spark, source_dir).table("driver_exports")
    store = Store(spark)
    before = load_drivers(exports.filter(first_snapshot.holds(exports)), store)
    after = load_drivers(exports.filter(~first_snapshot.holds(exports)), store)
    outcome = (
        when(isnull("before"), "inserted")
        .when(col("before.is_current") & ~col("after.is_current"), "expired")
        .otherwise("kept")
    )
    output_cols = [
        DRIVER_DIM.key,
        "driver_pesel",
        EFFECTIVE,
        EXPIRATION,
        *TRACKED_COLUMNS,
        CURRENT,
    ]
    changes = diff_tables(before, after, [DRIVER_DIM.key])
    return changes.select(
        *(f"after.{name}" for name in output_cols), outcome.alias("outcome")
    )
