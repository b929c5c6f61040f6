"""Change detection for the fact table's month partitions.

Sources supply their full history on every load, but most of it never changes. A month is loaded
only if its inputs have changed since the last load, if new dimension members change the validation
result of one of its quarantined calls, or if a member that its facts reference has been deleted.
Detecting this does not shuffle the calls.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tramlake.functions.dates import MONTH_KEY
from tramlake.operators.constraints import REASON_COLUMN
from tramlake.operators.frames import union_by_name
from tramlake.operators.history import EFFECTIVE
from tramlake.operators.partitions import (
    Checksum,
    Month,
    in_months,
    month_checksums,
    get_months,
    get_partitions,
)
from tramlake.session import run_concurrently
from tramlake.storage.store import Store
from tramlake.warehouse.call_keys import REQUIRED_KEYS, CallKeys
from tramlake.warehouse.key_totals import KEY_TOTALS
from tramlake.warehouse.schema import DIMENSIONS, DRIVER_DIM, OPERATIONS_FACT
from tramlake.warehouse.snapshots import DIMENSIONS_RESTATED

LOADED_MONTHS = f"{OPERATIONS_FACT.name}.months"


class MonthInput(NamedTuple):
    """Fingerprint of a month's calls and their context (malfunctions and driver versions)."""

    year: int
    month: int
    calls: int
    calls_hash: int
    context_hash: int


@dataclass(frozen=True)
class Backlog:
    """The number of ``calls`` in each month to load, and all ``inputs`` to record afterwards."""

    calls: dict[Month, int]
    inputs: list[MonthInput]


def find_backlog(
    calls: DataFrame,
    malfunctions: DataFrame,
    store: Store,
    recorded_since: date | None = None,
) -> Backlog:
    """Find months to load by comparing calls, malfunctions and driver versions with the last load.

    All calls are scanned by default. By passing ``recorded_since``, the caller guarantees that
    calls recorded earlier are loaded and unchanged, so only months with newer calls are scanned.
    """
    saved_entries = store.notes[LOADED_MONTHS] if OPERATIONS_FACT.name in store else []
    loaded_inputs = {
        (entry.year, entry.month): entry
        for entry in map(MonthInput._make, saved_entries)
    }
    driver_versions = store.read(DRIVER_DIM.name).select(
        DRIVER_DIM.key, *DRIVER_DIM.identity
    )
    call_checksums, malfunction_checksums, driver_checksums, months_with_orphans = (
        run_concurrently(
            store.spark,
            lambda: _compute_call_checksums(calls, loaded_inputs, recorded_since),
            lambda: month_checksums(malfunctions, "service_date"),
            lambda: month_checksums(driver_versions, EFFECTIVE),
            lambda: _find_months_with_orphaned_facts(store) if loaded_inputs else set(),
        )
    )
    current_inputs = {}
    # A driver version can apply to calls in its effective month and in any later month.
    cumulative_driver_hash = 0
    for month in sorted({*call_checksums, *driver_checksums}):
        cumulative_driver_hash ^= driver_checksums.get(month, Checksum()).hash
        if month in call_checksums:
            context_hash = (
                cumulative_driver_hash
                ^ malfunction_checksums.get(month, Checksum()).hash
            )
            current_inputs[month] = MonthInput(
                *month, *call_checksums[month], context_hash
            )
    unchanged_months = {
        month
        for month in current_inputs
        if current_inputs[month] == loaded_inputs.get(month)
    } - months_with_orphans
    if unchanged_months:
        unchanged_months -= _find_months_to_retry(store, unchanged_months)
    pending_counts = {
        month: entry.calls
        for month, entry in current_inputs.items()
        if month not in unchanged_months
    }
    return Backlog(pending_counts, sorted((loaded_inputs | current_inputs).values()))


def _compute_call_checksums(
    calls: DataFrame,
    loaded_inputs: dict[Month, MonthInput],
    recorded_since: date | None,
) -> dict[Month, Checksum]:
    if not (loaded_inputs and recorded_since):
        return month_checksums(calls, "service_date")
    recent_calls = calls.filter(
        col("recorded_at") >= lit(recorded_since).cast("timestamp_ntz")
    )
    calls_to_scan = calls.filter(
        in_months(get_months(recent_calls, "service_date"), "service_date")
    )
    saved_checksums = {
        month: Checksum(entry.calls, entry.calls_hash)
        for month, entry in loaded_inputs.items()
    }
    return saved_checksums | month_checksums(calls_to_scan, "service_date")


def _find_months_to_retry(store: Store, months: set[Month]) -> set[Month]:
    """Return the ``months`` with a quarantined call whose set of unresolved keys has changed."""
    quarantine = store.version(OPERATIONS_FACT.quarantine).only(months)
    quarantined = store.read(quarantine).drop(*REQUIRED_KEYS.values())
    revalidated = CallKeys(
        quarantined.withColumnRenamed(REASON_COLUMN, "old_reason"), store
    ).flagged()
    return get_months(
        revalidated.filter(f"{REASON_COLUMN} IS DISTINCT FROM old_reason"),
        "service_date",
    )


def _find_months_with_orphaned_facts(store: Store) -> set[Month]:
    """Return the months whose facts reference a member removed from a restated dimension."""
    if DIMENSIONS_RESTATED not in store.notes:
        return set()
    dim_keys = union_by_name(
        store.read(dim.name).selectExpr(
            f"'{dim.name}' AS dimension", f"BIGINT({dim.key}) AS key"
        )
        for dim in DIMENSIONS
    )
    return get_partitions(
        store.read(KEY_TOTALS).join(dim_keys, dim_keys.columns, "anti"), MONTH_KEY
    )
