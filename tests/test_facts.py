"""Tests for incremental fact loads: updated rows, stable keys and untouched partitions."""

from __future__ import annotations

import re
import shutil
from collections import Counter
from datetime import date, datetime

import pytest

from tests.support import (
    DAY,
    call,
    export,
    make_file_line_rows,
    minutes,
    measure_max_shuffle_rows,
    make_minimal_sources,
    get_physical_plan,
    report,
    collect_sorted_rows,
    write_sources,
)
from tramlake.operators.constraints import KeyViolationError
from tramlake.plans.load import DIMENSION_STAGES, load_warehouse
from tramlake.sources.tables import Sources
from tramlake.storage.store import Store
from tramlake.storage.workspace import materialize
from tramlake.warehouse.call_keys import CallKeys
from tramlake.warehouse.depot_files import MALFUNCTION_LOADER, TRAM_LOADER
from tramlake.warehouse.drivers import load_drivers
from tramlake.warehouse.fact_merge import RUN_CHECKSUMS
from tramlake.warehouse.fact_months import find_backlog
from tramlake.warehouse.fact_rows import fact_rows, get_first_malfunction_per_call
from tramlake.warehouse.facts import load_facts
from tramlake.warehouse.integrity import KEY_REPORT
from tramlake.warehouse.key_totals import KEY_TOTALS, key_totals
from tramlake.warehouse.lanes import CallBuckets
from tramlake.warehouse.schema import OPERATIONS_FACT

JANUARY = date(2024, 1, 15)
MAY = date(2024, 5, 15)
THREE_MONTH_CALLS = [call(service_date=day) for day in (JANUARY, DAY, MAY)]


@pytest.fixture(scope="module")
def dimensions_dir(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("dimensions")
    source_dir = write_sources(base_dir / "source", **make_minimal_sources())
    load_warehouse(
        spark, source_dir, str(base_dir / "warehouse"), stages=DIMENSION_STAGES
    )
    return base_dir / "warehouse"


@pytest.fixture
def warehouse(spark, dimensions_dir, tmp_path) -> Store:
    """Return a warehouse with one member in each dimension and no facts."""
    return Store(spark, str(shutil.copytree(dimensions_dir, tmp_path / "warehouse")))


def get_months_to_load(
    sources: Sources, warehouse: Store, since: date | None = None
) -> list[int]:
    malfunctions_df = get_first_malfunction_per_call(sources.reports(), warehouse)
    backlog = find_backlog(sources.calls(), malfunctions_df, warehouse, since)
    return [month for _, month in backlog.calls]


def test_late_rows_update_their_month_and_preserve_keys_and_other_partitions(
    spark, source_with, warehouse
):
    out_of_range_call = call(service_date=date(2004, 3, 4))
    calls = [*THREE_MONTH_CALLS, call(sequence=3), out_of_range_call]
    before_df = load_facts(Sources(spark, source_with(stop_times=calls)), warehouse)
    late_calls = [call(sequence=2, departure_time="8:02:40"), call(2, service_date=MAY)]
    reports = [report(malfunction_id="7", delay_caused_minutes=minutes(4))]
    sources = Sources(
        spark, source_with(stop_times=calls + late_calls, malfunction_reports=reports)
    )
    assert get_months_to_load(sources, warehouse) == [3, 5]
    after_df = load_facts(sources, warehouse)

    columns = ["stop_sequence", "planned_travel_time_minutes", "id_malfunction"]
    assert collect_sorted_rows(before_df.filter("month = 3"), *columns) == [
        (1, None, -1),
        (3, minutes(2), -1),
    ]
    assert collect_sorted_rows(after_df.filter("month = 3"), *columns) == [
        (1, None, 7),
        (2, minutes(1), -1),
        (3, minutes("0.33"), -1),
    ]
    key_columns = [OPERATIONS_FACT.key, *OPERATIONS_FACT.identity]
    assert collect_sorted_rows(after_df, *key_columns)[:-1] == collect_sorted_rows(
        before_df, *key_columns
    )
    rewritten_files = set(after_df.inputFiles()) - set(before_df.inputFiles())
    assert rewritten_files and all("month=3" in file for file in rewritten_files)
    quarantined_rows = collect_sorted_rows(
        warehouse.read(OPERATIONS_FACT.quarantine), "trip_id", "reason"
    )
    assert quarantined_rows == [(1, "no_driver,no_date"), (2, "no_trip")]
    assert collect_sorted_rows(warehouse.read(KEY_TOTALS)) == collect_sorted_rows(
        key_totals(after_df)
    )

    assert get_months_to_load(sources, warehouse) == []
    assert set(load_facts(sources, warehouse).inputFiles()) == set(
        after_df.inputFiles()
    )
    assert (
        collect_sorted_rows(
            warehouse.read(OPERATIONS_FACT.quarantine), "trip_id", "reason"
        )
        == quarantined_rows
    )


def test_load_rewrites_only_partitions_with_late_calls(spark, source_with, warehouse):
    def load_and_list_written_partitions(calls: list[dict]) -> list[str]:
        tables = [OPERATIONS_FACT.name, OPERATIONS_FACT.quarantine, KEY_TOTALS]
        folders_before = [
            f for name in warehouse.tables for f in warehouse.version(name).folders
        ]
        load_facts(Sources(spark, source_with(stop_times=calls)), warehouse)
        folders_after = [
            folder for name in tables for folder in warehouse.version(name).folders
        ]
        return [
            folder.split("/")[-1]
            for folder in folders_after
            if folder not in folders_before
        ]

    calls = [*THREE_MONTH_CALLS, *(row | {"trip_id": 404} for row in THREE_MONTH_CALLS)]
    assert len(load_and_list_written_partitions(calls)) == 9
    assert load_and_list_written_partitions(calls) == []
    assert (
        load_and_list_written_partitions([*calls, call(sequence=2)]) == ["month=3"] * 3
    )
    counts = collect_sorted_rows(
        warehouse.read(KEY_REPORT), "table_name", "row_count", "distinct_keys"
    )
    assert (OPERATIONS_FACT.name, 4, 4) in counts


def test_late_fleet_file_loads_quarantined_calls_and_quarantines_tram_conflicts(
    spark, source_with, warehouse
):
    calls = [call(service_date=JANUARY), call(service_date=MAY, tram_id="2")]
    late_lines = make_file_line_rows(
        1, "2,Beta,2010-01-01,", "1,Other,2010-01-01,", name="late.csv"
    )
    lines = make_minimal_sources()["trams_csv"] + late_lines
    sources = Sources(spark, source_with(stop_times=calls, trams_csv=lines))
    ((first_id, first_month),) = collect_sorted_rows(
        load_facts(sources, warehouse), OPERATIONS_FACT.key, "month"
    )
    TRAM_LOADER.load(sources, warehouse)
    ((second_id, second_month),) = collect_sorted_rows(
        load_facts(sources, warehouse), OPERATIONS_FACT.key, "month"
    )
    assert (first_month, second_month) == (1, 5) and second_id > first_id
    quarantine_df = warehouse.read(OPERATIONS_FACT.quarantine)
    assert collect_sorted_rows(quarantine_df, "month", "reason") == [(1, "no_tram")]


def test_dimension_changes_reload_only_affected_months(spark, source_with, warehouse):
    base_tables = make_minimal_sources()
    source_dir = source_with(
        stop_times=[
            *THREE_MONTH_CALLS,
            call(sequence=2, service_date=JANUARY, tram_id="2"),
        ],
        malfunction_reports=[report(malfunction_id="8")],
        trams_csv=base_tables["trams_csv"]
        + make_file_line_rows(2, "2,Beta,2010-01-01,"),
        malfunctions_csv=base_tables["malfunctions_csv"]
        + make_file_line_rows(2, "8,brakes,"),
        driver_exports=[export(2, date(2024, 4, 1), "senior")],
    )
    sources = Sources(spark, source_dir)
    assert load_facts(sources, warehouse).count() == 3
    load_drivers(sources.table("driver_exports"), warehouse)
    assert get_months_to_load(sources, warehouse) == [5]
    MALFUNCTION_LOADER.load(sources, warehouse)
    assert get_months_to_load(sources, warehouse) == [3, 5]
    TRAM_LOADER.load(sources, warehouse)
    assert get_months_to_load(sources, warehouse) == [1, 3, 5]

    facts_df = load_facts(sources, warehouse).join(
        warehouse.read("driver_dim"), "id_driver"
    )
    assert collect_sorted_rows(
        facts_df, "month", "id_tram", "id_malfunction", "experience_category"
    ) == [
        (1, 1, -1, "junior"),
        (1, 2, -1, "junior"),
        (3, 1, 8, "junior"),
        (5, 1, -1, "senior"),
    ]
    assert warehouse.read(OPERATIONS_FACT.quarantine).isEmpty()


def test_edited_calls_are_detected_unless_recorded_before_watermark(
    spark, source_with, warehouse
):
    initial_sources = Sources(spark, source_with(stop_times=THREE_MONTH_CALLS))
    watermark = date(2024, 6, 1)
    assert load_facts(initial_sources, warehouse, recorded_since=watermark).count() == 3
    edited_call = call(delay=9, service_date=JANUARY)
    late_call = call(sequence=2, recorded_at=datetime(2024, 6, 1))
    sources = Sources(
        spark, source_with(stop_times=[edited_call, late_call, *THREE_MONTH_CALLS[1:]])
    )
    assert get_months_to_load(sources, warehouse) == [1, 3]
    assert get_months_to_load(sources, warehouse, since=watermark) == [3]


def test_calls_invalidated_by_edit_are_quarantined(spark, source_with, warehouse):
    load_facts(
        Sources(spark, source_with(stop_times=[*THREE_MONTH_CALLS, call(sequence=2)])),
        warehouse,
    )
    invalid_calls = [row | {"tram_id": "404"} for row in THREE_MONTH_CALLS[:2]]
    edited_dir = source_with(
        stop_times=[*invalid_calls, THREE_MONTH_CALLS[2], call(sequence=2)]
    )
    facts_df = load_facts(Sources(spark, edited_dir), warehouse)
    assert collect_sorted_rows(facts_df, "month", "stop_sequence") == [(3, 2), (5, 1)]
    assert (
        collect_sorted_rows(warehouse.read(OPERATIONS_FACT.quarantine), "reason")
        == [("no_tram",)] * 2
    )


def test_interrupted_batch_publishes_no_facts_and_can_be_retried(
    spark, source_with, warehouse
):
    def interrupt() -> None:
        raise InterruptedError

    load_facts(Sources(spark, source_with(stop_times=THREE_MONTH_CALLS[:1])), warehouse)
    sources = Sources(spark, source_with(stop_times=THREE_MONTH_CALLS))
    with pytest.raises(InterruptedError):
        load_facts(sources, warehouse, before_publishing=interrupt)
    reopened = Store(spark, warehouse.path)
    assert reopened.read(OPERATIONS_FACT.name).count() == 1
    assert collect_sorted_rows(load_facts(sources, reopened), "month") == [
        (1,),
        (3,),
        (5,),
    ]


def test_duplicate_dimension_key_fails_load_before_publishing(
    spark, source_with, warehouse
):
    routes_df = warehouse.read("route_dim")
    warehouse.save("route_dim", routes_df.union(routes_df))
    with pytest.raises(KeyViolationError, match="route_dim: 1 duplicate_rows"):
        load_facts(Sources(spark, source_with(stop_times=[call()])), warehouse)
    assert OPERATIONS_FACT.name not in warehouse and KEY_REPORT in warehouse


def test_calls_are_shuffled_once_when_lookup_tables_are_too_large_to_broadcast(
    spark, source_with, warehouse, monkeypatch
):
    for module in ("call_keys", "lanes"):
        monkeypatch.setattr(
            f"tramlake.warehouse.{module}.fits_broadcast", lambda df: False
        )
    sources = Sources(
        spark, source_with(stop_times=[call()], malfunction_reports=[report()])
    )
    malfunctions_df = materialize(
        get_first_malfunction_per_call(sources.reports(), warehouse)
    )
    buckets = CallBuckets(spark, {(2024, 3): 1})
    facts_df = fact_rows(
        CallKeys(sources.calls(), warehouse), malfunctions_df, buckets, highest_id=0
    )
    for operator in ("Exchange", "Sort"):
        inputs = re.findall(rf"\) {operator}\nInput .*", get_physical_plan(facts_df))
        assert sum("pickup_type" in columns for columns in inputs) == 1
    assert facts_df.count() == 1


def test_larger_month_gets_more_buckets_without_splitting_runs(spark):
    calls_df = spark.range(24_000).selectExpr(
        "id DIV 4 AS trip_id",
        "MAKE_DATE(2024, IF(id < 21000, 1, 2), 1) AS service_date",
    )
    bucketed_df = CallBuckets(spark, {(2024, 1): 21_000, (2024, 2): 3000}).arrange(
        calls_df
    )
    rows = collect_sorted_rows(bucketed_df, "lane", "month", "trip_id")
    bucket_sizes = Counter((bucket, month) for bucket, month, _ in rows)
    assert sorted(bucket_sizes) == [
        (bucket, 1 if bucket < 14 else 2) for bucket in range(16)
    ]
    assert max(bucket_sizes.values()) < 1.25 * 24_000 / 16
    assert len(set(rows)) == 6000


def test_incremental_load_shuffles_only_changed_runs(
    spark, source_with, warehouse, monkeypatch
):
    monkeypatch.setattr("tramlake.warehouse.call_keys.fits_broadcast", lambda df: False)
    days = [DAY.replace(day=day) for day in range(1, 21)]
    calls = [call(sequence=n, service_date=day) for day in days for n in range(200)]
    initial_dir = source_with(
        stop_times=calls, malfunction_reports=[report(malfunction_id="7")]
    )
    before_df = load_facts(Sources(spark, initial_dir), warehouse)
    edited_calls = [calls[0] | {"delay_minutes": minutes(9)}, *calls[1:-1]]
    sources = Sources(
        spark,
        source_with(stop_times=[*edited_calls, call(sequence=200, tram_id="404")]),
    )
    assert (
        measure_max_shuffle_rows(spark, lambda: load_facts(sources, warehouse))
        <= 3 * 200
    )

    after_df = warehouse.read(OPERATIONS_FACT.name)
    key_columns = [OPERATIONS_FACT.key, *OPERATIONS_FACT.identity]
    assert collect_sorted_rows(after_df, *key_columns) == collect_sorted_rows(
        before_df, *key_columns
    )
    updated_rows = collect_sorted_rows(
        after_df.subtract(before_df), "id_date", "delay_minutes", "id_malfunction"
    )
    assert updated_rows == [(20240301, minutes(9), -1), (20240304, minutes(0), -1)]
    assert collect_sorted_rows(
        warehouse.read(OPERATIONS_FACT.quarantine), "reason"
    ) == [("no_tram",)]


def test_warehouse_without_run_checksums_is_still_updated(
    spark, source_with, warehouse
):
    before_df = load_facts(Sources(spark, source_with(stop_times=[call()])), warehouse)
    warehouse.publish(drop=[RUN_CHECKSUMS])
    after_df = load_facts(
        Sources(spark, source_with(stop_times=[call(delay=2)])), warehouse
    )
    ((key,),) = collect_sorted_rows(before_df, OPERATIONS_FACT.key)
    assert collect_sorted_rows(after_df, OPERATIONS_FACT.key, "delay_minutes") == [
        (key, minutes(2))
    ]


@pytest.mark.parametrize(
    "meanwhile", ["nothing", "edited_call", "lost_member", "lost_files"]
)
def test_restart_publishes_staged_facts_unless_stale(
    spark, source_with, warehouse, tmp_path, meanwhile
):
    def interrupt() -> None:
        raise InterruptedError

    with pytest.raises(InterruptedError):
        load_facts(
            Sources(spark, source_with(stop_times=[call()])), warehouse, None, interrupt
        )
    ignore_files = (
        shutil.ignore_patterns(KEY_TOTALS) if meanwhile == "lost_files" else None
    )
    restart_dir = shutil.copytree(
        tmp_path / "warehouse", tmp_path / "restarted", ignore=ignore_files
    )
    reopened = Store(spark, str(restart_dir))
    delay = 5 if meanwhile == "edited_call" else 0
    if meanwhile == "lost_member":
        reopened.save("stop_dim", reopened.read("stop_dim").limit(0))
    facts_df = load_facts(
        Sources(spark, source_with(stop_times=[call(delay=delay)])), reopened
    )

    expected = [] if meanwhile == "lost_member" else [(minutes(delay),)]
    assert collect_sorted_rows(facts_df, "delay_minutes") == expected
    assert collect_sorted_rows(reopened.read(KEY_TOTALS)) == collect_sorted_rows(
        key_totals(facts_df)
    )
    write_dirs = reopened.folder.matches(f"{OPERATIONS_FACT.name}/write=*")
    assert len(write_dirs) == (1 if meanwhile == "nothing" else 2)
