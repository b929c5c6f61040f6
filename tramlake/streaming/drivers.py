"""Streaming SCD Type 2 driver history that handles out-of-order export rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tramlake.operators.history import CURRENT, EFFECTIVE, EXPIRATION, versions
from tramlake.storage.store import Store, TableVersion
from tramlake.streaming.job import StreamJob
from tramlake.streaming.replay import replay
from tramlake.streaming.state import StateKey, append_and_recompute
from tramlake.warehouse.drivers import (
    TRACKED_COLUMNS,
    deduplicate_daily_exports,
    get_invalid_exports,
    valid_exports,
)

VALID_EXPORTS = "valid_exports"
DRIVER_HISTORY = "driver_history"
REJECTED_EXPORTS = "export_quarantine"


def driver_history_job() -> StreamJob:
    """Build a job that maintains the SCD Type 2 driver history and quarantines invalid export rows.

    A late-arriving row can split, shift or remove existing versions. The job therefore retains all
    valid rows and uses them to recompute the history of each driver in the batch.
    """
    state_columns = ["driver_pesel", EFFECTIVE, *TRACKED_COLUMNS]
    driver_key = StateKey.hashed("driver_pesel")

    def build_history(exports: DataFrame) -> DataFrame:
        history = versions(
            deduplicate_daily_exports(exports).select(*state_columns),
            "driver_pesel",
            TRACKED_COLUMNS,
        )
        return history.select(
            "driver_pesel", EFFECTIVE, EXPIRATION, *TRACKED_COLUMNS, CURRENT
        )

    def update(exports: DataFrame, store: Store) -> list[TableVersion]:
        valid_rows = valid_exports(exports).select(*state_columns, "export_row_id")
        return [
            *append_and_recompute(
                store,
                valid_rows,
                driver_key,
                VALID_EXPORTS,
                DRIVER_HISTORY,
                build_history,
            ),
            store.append(REJECTED_EXPORTS, get_invalid_exports(exports)),
        ]

    append_tables = (REJECTED_EXPORTS,)
    return StreamJob(
        ("driver_exports",),
        lambda exports: exports,
        update,
        DRIVER_HISTORY,
        append_tables,
    )


def stream_driver_history(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay all export rows through the history job and return the final versions."""
    return replay(driver_history_job(), spark, source_dir, output_dir)
