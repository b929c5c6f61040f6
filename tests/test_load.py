"""End-to-end load tests: stage order, restarts, and dropping and rebuilding tables."""

from __future__ import annotations

from functools import partial

import pytest
from pyspark.errors import AnalysisException, PySparkException

from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    call,
    make_minimal_sources,
    collect_sorted_rows,
    write_table,
)
from tramlake.cube.processing import CUBE_SUMMARY
from tramlake.operators.frames import literal_frame
from tramlake.plans.end_to_end import LoadStopped, load_operations_fact, stop_at
from tramlake.plans.load import (
    FINISHED,
    INCREMENTAL,
    SKIPPED,
    STAGES,
    STARTED,
    WRITTEN,
    drop_facts,
    drop_warehouse,
    load_warehouse,
    rebuild_facts,
)
from tramlake.reports.periods import top_months_by_delay
from tramlake.sources.schemas import CALL_KEY, SOURCE_SCHEMAS, SchemaMismatchError
from tramlake.sources.tables import Sources
from tramlake.storage.store import Store
from tramlake.warehouse.call_keys import REQUIRED_KEYS
from tramlake.warehouse.schema import DIMENSIONS, OPERATIONS_FACT, STAR_SCHEMA_TABLES

FACT_TABLE_NAME = OPERATIONS_FACT.name
CALLS = [call(sequence=1), call(sequence=2), call(sequence=3, stop_id=404)]


def get_dimension_versions(warehouse: Store) -> dict:
    return {
        d.name: warehouse.version(d.name) for d in DIMENSIONS if d.name in warehouse
    }


def test_resumed_load_skips_finished_tasks_and_hides_unpublished_facts(
    spark, source_with, store
):
    load_args = (spark, source_with(stop_times=CALLS), store.path)
    with pytest.raises(LoadStopped):
        load_warehouse(*load_args, observer=stop_at("driver_dim", STARTED))
    published_versions = get_dimension_versions(Store(spark, store.path))
    assert len(published_versions) == 7 and FACT_TABLE_NAME not in Store(
        spark, store.path
    )

    with pytest.raises(LoadStopped):
        load_warehouse(*load_args, observer=stop_at(FACT_TABLE_NAME, WRITTEN))
    assert store.folder.matches(
        f"{FACT_TABLE_NAME}/write=*"
    ) and FACT_TABLE_NAME not in Store(spark, store.path)

    events = []
    warehouse = load_warehouse(*load_args, observer=lambda *event: events.append(event))
    assert {task for task, event in events if event == SKIPPED} == {
        d.name for d in DIMENSIONS
    }
    assert published_versions.items() <= get_dimension_versions(warehouse).items()
    assert collect_sorted_rows(warehouse.read(FACT_TABLE_NAME), "stop_sequence") == [
        (1,),
        (2,),
    ]
    assert collect_sorted_rows(
        warehouse.read(OPERATIONS_FACT.quarantine), "reason"
    ) == [("no_stop",)]


def test_tables_load_in_stages_with_declared_schemas_and_can_be_rebuilt_or_dropped(
    spark, source_with
):
    events = []
    source_dir = source_with(stop_times=CALLS)
    warehouse = load_warehouse(
        spark, source_dir, observer=lambda *event: events.append(event)
    )
    stage_by_task = {
        task: index for index, stage in enumerate(STAGES) for task in stage
    }
    stages = [stage_by_task[task] for task, _ in events]
    assert stages == sorted(stages) and events[-1] == (CUBE_SUMMARY, FINISHED)
    for table in STAR_SCHEMA_TABLES:
        assert warehouse.read(table.name).dtypes == [
            (f.name, f.type) for f in table.fields
        ]

    dimension_versions = get_dimension_versions(warehouse)
    expected_facts = collect_sorted_rows(warehouse.read(FACT_TABLE_NAME))
    drop_facts(warehouse)
    assert not {FACT_TABLE_NAME, OPERATIONS_FACT.quarantine, CUBE_SUMMARY} & set(
        warehouse.tables
    )
    rebuild_facts(Sources(spark, source_with(stop_times=CALLS[::-1])), warehouse)
    assert collect_sorted_rows(warehouse.read(FACT_TABLE_NAME)) == expected_facts
    assert get_dimension_versions(warehouse) == dimension_versions

    drop_warehouse(warehouse)
    reopened = Store(spark, warehouse.path)
    assert (reopened.tables, reopened.notes) == ([], {})


def test_incremental_loads_of_out_of_order_rows_match_full_load(
    spark, source_with, store
):
    tables = generate_edge_case_tables(seed=3)

    def get_rows_up_to_batch(name: str, batch: int) -> list[dict]:
        rows = tables[name]
        if "snapshot_no" in rows[0]:
            return [row for row in rows if row["snapshot_no"] <= batch]
        if name == "stop_times":
            # Older months are complete before the last batch, so only other tables can trigger their reload.
            return [
                row
                for row in rows
                if row["recorded_at"].year <= 2022 + batch or batch == 3
            ]
        return rows[: len(rows) * batch // 3]

    ids = set()
    for batch in (1, 2, 3):
        source_dir = source_with(
            **{name: get_rows_up_to_batch(name, batch) for name in tables}
        )
        facts_df = load_operations_fact(spark, source_dir, store.path)
        assert_matches_sql(
            facts_df, "FROM {load_operations_fact}", source_dir, [OPERATIONS_FACT.key]
        )
        previous_ids = ids
        ids = set(collect_sorted_rows(facts_df, *facts_df.columns[:4]))
        assert previous_ids < ids and sorted(ids)[: len(previous_ids)] == sorted(
            previous_ids
        )
    quarantine_df = Store(spark, store.path).read(OPERATIONS_FACT.quarantine)
    flags_df = quarantine_df.select(*CALL_KEY, *REQUIRED_KEYS.values())
    assert_matches_sql(flags_df, "FROM {fact_rejected_calls}", source_dir)


def test_fact_load_does_not_start_when_dimension_load_fails(spark, source_with):
    duplicate_stops_dir = source_with(
        stop_times=CALLS, stops=make_minimal_sources()["stops"] * 2
    )
    events = []
    with pytest.raises(PySparkException, match="repeated merge key"):
        load_warehouse(
            spark, duplicate_stops_dir, observer=lambda *event: events.append(event)
        )
    assert ("trip_dim", FINISHED) in events and (FACT_TABLE_NAME, STARTED) not in events


def test_missing_table_or_column_fails_before_any_commit(spark, store, tmp_path):
    tables = make_minimal_sources() | {"stop_times": CALLS}
    for name in SOURCE_SCHEMAS.keys() - {"stop_times"}:
        write_table(tmp_path / f"{name}.parquet", name, tables.get(name, []))
    with pytest.raises(AnalysisException, match="stop_times.parquet"):
        load_warehouse(spark, str(tmp_path), store.path)
    calls_df = literal_frame(spark, CALLS, SOURCE_SCHEMAS["stop_times"])
    calls_df = calls_df.withColumnRenamed("delay_minutes", "delay")
    calls_df.write.parquet(f"{tmp_path}/stop_times.parquet")
    for job in (partial(load_warehouse, warehouse_dir=store.path), top_months_by_delay):
        with pytest.raises(SchemaMismatchError, match="delay_minutes is missing"):
            job(spark, str(tmp_path))
    assert Store(spark, store.path).commit_number == 0


def test_reload_is_atomic_and_preserves_hour_categories(
    spark, source_with, store, tmp_path
):
    old_warehouse = load_warehouse(
        spark,
        source_with(stop_times=CALLS[:1]),
        store.path,
        hour_categories={"day": (6, 17)},
    )
    load_args = (spark, source_with(stop_times=CALLS), store.path)
    with pytest.raises(AnalysisException):
        rebuild_facts(Sources(spark, str(tmp_path / "mistyped")), old_warehouse)
    with pytest.raises(LoadStopped):
        load_warehouse(*load_args, observer=stop_at(FACT_TABLE_NAME, WRITTEN))
    assert Store(spark, store.path).commit_number == old_warehouse.commit_number
    assert old_warehouse.read(FACT_TABLE_NAME).count() == 1

    events = []
    assert (
        load_warehouse(*load_args, observer=lambda *e: events.append(e))
        .read(FACT_TABLE_NAME)
        .count()
        == 2
    )
    assert ("trip_dim", SKIPPED) in events
    time_dim_df = load_warehouse(*load_args, INCREMENTAL, stages=STAGES[:1]).read(
        "time_dim"
    )
    assert set(collect_sorted_rows(time_dim_df, "time_of_day_category")) == {
        ("day",),
        ("night",),
    }


def test_rejects_source_directory_as_warehouse(spark, empty_dir):
    with pytest.raises(ValueError, match="folder of its own"):
        load_warehouse(spark, empty_dir, f"{empty_dir}/")


def test_rejects_unknown_load_mode(spark, empty_dir):
    with pytest.raises(ValueError, match="mode must be"):
        load_warehouse(spark, empty_dir, mode="partial")
