"""Load the fact table, its quarantine and its key totals, all partitioned by year and month."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tramlake.functions.dates import MONTH_KEY, year_and_month
from tramlake.operators.partitions import in_months
from tramlake.session import run_concurrently
from tramlake.sources.tables import Sources
from tramlake.storage.pending import Commit, write_once
from tramlake.storage.store import Store, TableVersion
from tramlake.storage.workspace import materialize
from tramlake.warehouse.call_keys import CallKeys
from tramlake.warehouse.fact_merge import (
    RUN_CHECKSUMS,
    FactMerger,
    find_changed_runs,
    run_checksums,
)
from tramlake.warehouse.fact_months import LOADED_MONTHS, Backlog, find_backlog
from tramlake.warehouse.fact_rows import (
    fact_rows,
    get_first_malfunction_per_call,
    select_facts,
)
from tramlake.warehouse.integrity import KEY_REPORT, validate_key_integrity
from tramlake.warehouse.key_totals import KEY_TOTALS, key_totals
from tramlake.warehouse.lanes import CallBuckets
from tramlake.warehouse.schema import OPERATIONS_FACT, STAR_SCHEMA_TABLES
from tramlake.warehouse.snapshots import DIMENSIONS_RESTATED

HIGHEST_ID = f"{OPERATIONS_FACT.name}.highest_id"
FACT_COUNT = f"{OPERATIONS_FACT.name}.rows"
UNPUBLISHED = f"{OPERATIONS_FACT.name}.unpublished"


def load_facts(
    sources: Sources,
    store: Store,
    recorded_since: date | None = None,
    before_publishing: Callable[[], None] = lambda: None,
) -> DataFrame:
    """Incrementally load the fact table against the stored dimensions and return it.

    Only the months returned by ``find_backlog`` are read, validated and written, and quarantined
    calls are retried. Stored facts keep their surrogate keys; new facts get keys above the highest
    ever assigned. Facts, quarantine and key totals are written and validated first, then published
    in one commit, so a failed or interrupted load leaves them unchanged and is safe to rerun. If
    that load passed validation, and neither the sources nor the star schema tables have changed
    since, the rerun publishes the output already written.
    """
    # Materialize so that the join strategy is based on the actual size.
    malfunctions = materialize(get_first_malfunction_per_call(sources.reports(), store))
    all_calls = sources.calls()
    backlog = find_backlog(all_calls, malfunctions, store, recorded_since)
    table_folders = [
        store.version(table.name).folders
        for table in STAR_SCHEMA_TABLES
        if table.name in store
    ]
    fingerprint = [
        backlog.inputs,
        sorted(backlog.calls),
        table_folders,
        _get_derived_folders(store),
    ]
    write_fn = partial(_write_backlog, all_calls, malfunctions, backlog, store)
    table_versions, load_state = write_once(store, UNPUBLISHED, fingerprint, write_fn)
    before_publishing()
    store.publish(*table_versions, notes=load_state)
    return store.read(OPERATIONS_FACT.name)


def _get_derived_folders(store: Store) -> list[list[str]]:
    derived_tables = (OPERATIONS_FACT.quarantine, RUN_CHECKSUMS, KEY_TOTALS)
    return [store.version(name).folders for name in derived_tables if name in store]


def _write_backlog(
    all_calls: DataFrame, malfunctions: DataFrame, backlog: Backlog, store: Store
) -> Commit:
    """Write and validate the facts, quarantine and key totals for the months in ``backlog``."""
    months = set(backlog.calls)
    calls = CallKeys(all_calls.filter(in_months(months, "service_date")), store)
    buckets = CallBuckets(store.spark, backlog.calls)
    highest_id, unaffected_count = 0, 0

    def write_quarantine() -> TableVersion:
        rejected_df = calls.unresolved(buckets).withColumns(
            year_and_month("service_date")
        )
        return store.write_partitions(
            OPERATIONS_FACT.quarantine, rejected_df, MONTH_KEY, months
        )

    def write_initial_facts() -> TableVersion:
        incoming = fact_rows(calls, malfunctions, buckets, highest_id)
        return store.write(OPERATIONS_FACT.name, select_facts(incoming), MONTH_KEY)

    def write_checksums() -> TableVersion:
        checksums_df = buckets.arrange(run_checksums(calls, malfunctions)).drop("lane")
        return store.write_partitions(RUN_CHECKSUMS, checksums_df, MONTH_KEY, months)

    if OPERATIONS_FACT.name in store:
        stored = store.read(store.version(OPERATIONS_FACT.name).only(months))
        highest_id, unaffected_count = (
            store.notes[HIGHEST_ID],
            store.notes[FACT_COUNT] - stored.count(),
        )
        quarantine, checksums = run_concurrently(
            store.spark, write_quarantine, write_checksums
        )
        changed_runs = materialize(find_changed_runs(store, checksums, months))
        merger = FactMerger(
            store, calls, malfunctions, changed_runs, backlog.calls, highest_id
        )
        facts = merger.write(quarantine)
    else:
        facts, quarantine, checksums = run_concurrently(
            store.spark, write_initial_facts, write_quarantine, write_checksums
        )
        checksums = checksums.only(months)
    loaded_facts = store.read(facts.only(months))
    totals, (loaded_count, highest_loaded_id) = run_concurrently(
        store.spark,
        lambda: store.write_partitions(
            KEY_TOTALS, key_totals(loaded_facts), MONTH_KEY, months
        ),
        loaded_facts.agg(count("*"), F.max(OPERATIONS_FACT.key)).first,
    )
    totals_to_validate = (
        totals if DIMENSIONS_RESTATED in store.notes else totals.only(months)
    )
    validate_key_integrity(
        store, loaded_facts, store.read(totals_to_validate), unaffected_count
    )
    load_state = {
        LOADED_MONTHS: backlog.inputs,
        HIGHEST_ID: max(highest_id, highest_loaded_id or 0),
        FACT_COUNT: unaffected_count + loaded_count,
        DIMENSIONS_RESTATED: None,
    }
    return [facts, quarantine, checksums, totals, store.version(KEY_REPORT)], load_state
