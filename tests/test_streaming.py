"""Tests that streaming jobs produce the same tables regardless of arrival order or failures."""

from __future__ import annotations

import shutil
from datetime import date
from random import Random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.awkward import generate_edge_case_tables
from tests.support import (
    DAY,
    assert_matches_sql,
    call,
    export,
    minutes,
    collect_sorted_rows,
    run_sql,
    side_by_side,
    write_table,
)
from tramlake.definitions import load_sql_definition
from tramlake.functions.measures import as_double
from tramlake.storage.store import Store
from tramlake.streaming import calls, drivers, reports
from tramlake.streaming.job import CHECKPOINT_DIR, LAST_BATCH_KEY

JOBS = {
    "stream_call_ingest": calls.call_ingest_job,
    "stream_monthly_kpi": lambda *_: calls.monthly_kpi_job(),
    "stream_route_delay_windows": lambda *_: calls.delay_windows_job(),
    "stream_delay_alerts": lambda *_: calls.delay_alerts_job(),
    "stream_report_upsert": lambda *_: reports.report_upsert_job(),
    "stream_calls_with_reports": lambda *_: reports.report_matching_job(),
    "stream_tram_fault_bursts": lambda *_: reports.fault_bursts_job(),
    "stream_driver_history": lambda *_: drivers.driver_history_job(),
}
DECIMAL_COLUMN_BY_JOB = {
    "stream_monthly_kpi": "delay_minutes",
    "stream_route_delay_windows": "max_delay",
}


class FailsBeforePublishing(Store):
    def publish(self, *versions, **options) -> None:
        raise OSError("power cut")


class FailsAfterPublishing(Store):
    def publish(self, *versions, **options) -> None:
        super().publish(*versions, **options)
        raise OSError("power cut")


def assert_result_matches(job_name: str, result_df, source_dir: str) -> None:
    """Assert that a job's stored result matches the output of its SQL definition."""
    columns, _ = run_sql(load_sql_definition(job_name), source_dir)
    projection = [
        as_double(c) if c == DECIMAL_COLUMN_BY_JOB.get(job_name) else c for c in columns
    ]
    assert_matches_sql(
        result_df.select(*projection), load_sql_definition(job_name), source_dir
    )


@pytest.fixture(scope="module")
def outcomes(request, spark, awkward_dir, tmp_path_factory):
    root = tmp_path_factory.mktemp("streams")

    def check_job(name: str) -> None:
        job = JOBS[name](spark, awkward_dir)
        input_dir = root / name / "inbox"
        store_dir = str(root / name / "store")
        tables = {table: generate_edge_case_tables()[table] for table in job.inputs}
        for rows in tables.values():
            Random(name).shuffle(rows)
        for delivery_no, failing_store_cls in enumerate(
            [None, FailsAfterPublishing, FailsBeforePublishing]
        ):
            for table, rows in tables.items():
                write_table(
                    input_dir / table / f"{delivery_no}.parquet",
                    table,
                    rows[delivery_no::3],
                )
            if failing_store_cls:
                with pytest.raises(StreamingQueryException, match="power cut"):
                    job.start(
                        str(input_dir), failing_store_cls(spark, store_dir)
                    ).awaitTermination()
            job.start(str(input_dir), Store(spark, store_dir)).awaitTermination()
        assert_result_matches(
            name, Store(spark, store_dir).read(job.result), awkward_dir
        )

    with side_by_side(request, check_job) as futures:
        yield futures


@pytest.mark.parametrize("case", [(name,) for name in JOBS], ids="".join)
def test_processes_exactly_once_despite_out_of_order_data_and_failures(outcomes, case):
    outcomes[case].result()


def test_late_arriving_record_merges_two_alerts(store, tmp_path):
    def process_file(file_name: str, rows: list[dict]):
        write_table(tmp_path / "stop_times" / file_name, "stop_times", rows)
        calls.delay_alerts_job().start(str(tmp_path), store).awaitTermination()
        return store.read(calls.DELAY_ALERTS).withColumn(
            "month", F.month("service_date")
        )

    may_calls = [
        call(1, sequence, 6, service_date=date(2024, 5, 1)) for sequence in (1, 2, 3)
    ]
    before_df = process_file(
        "first.parquet", may_calls + [call(1, n, 6) for n in (1, 2, 3, 5, 6, 7)]
    )
    after_df = process_file("second.parquet", [call(1, 4, 9), call(1, 8, 5)])
    columns = ["month", "first_sequence", "last_sequence", "max_delay"]
    assert collect_sorted_rows(before_df, *columns) == [
        (3, 1, 3, 6),
        (3, 5, 7, 6),
        (5, 1, 3, 6),
    ]
    assert collect_sorted_rows(after_df, *columns) == [(3, 1, 7, 9), (5, 1, 3, 6)]


def test_replay_supports_partitioned_source_and_rejects_existing_state(
    spark, store, tmp_path
):
    rows = [
        call(trip, delay=0.5, service_date=date(2024, 1 + trip % 3, 9))
        for trip in range(6)
    ]
    write_table(tmp_path / "one" / "stop_times.parquet", "stop_times", rows)
    source_df = spark.read.parquet(str(tmp_path / "one" / "stop_times.parquet"))
    source_df.write.partitionBy("service_date", "trip_id").parquet(
        f"{tmp_path}/stop_times.parquet"
    )
    monthly_df = calls.stream_monthly_kpi(spark, str(tmp_path), store.path)
    columns = ["year", "month", "operations", "delay_minutes"]
    assert collect_sorted_rows(monthly_df, *columns) == [
        (2024, month, 2, 1.0) for month in (1, 2, 3)
    ]
    assert Store(spark, store.path).notes[LAST_BATCH_KEY] == 2
    with pytest.raises(FileExistsError, match="already holds the state"):
        calls.stream_monthly_kpi(spark, str(tmp_path), store.path)


def test_partition_columns_are_read_from_input_paths(
    spark, source_with, store, tmp_path
):
    rows = [
        call(sequence=1),
        call(sequence=2, tram_id="a+b /ż%") | {"service_date": None},
    ]
    source_dir = source_with(stop_times=rows)
    input_df = spark.read.parquet(f"{source_dir}/stop_times.parquet")
    input_df.write.partitionBy("service_date", "tram_id").parquet(
        f"{tmp_path}/stop_times/depot"
    )
    calls.call_ingest_job(spark, source_dir).start(
        str(tmp_path), store
    ).awaitTermination()
    assert collect_sorted_rows(store.read(calls.ACCEPTED_CALLS), "service_date") == [
        (DAY,)
    ]
    rejected = collect_sorted_rows(
        store.read(calls.REJECTED_CALLS), "service_date", "tram_id", "reason"
    )
    assert rejected == [(None, "a+b /ż%", "outside_calendar")]


def test_start_rejects_store_owned_by_another_job_or_missing_checkpoint(
    spark, store, tmp_path
):
    write_table(tmp_path / "stop_times" / "1.parquet", "stop_times", [call()])
    calls.delay_alerts_job().start(str(tmp_path), store).awaitTermination()
    with pytest.raises(ValueError, match="belongs to another job"):
        calls.delay_windows_job().start(str(tmp_path), store)
    ignore_checkpoint = shutil.ignore_patterns(CHECKPOINT_DIR)
    shutil.copytree(tmp_path / "store", tmp_path / "copy", ignore=ignore_checkpoint)
    with pytest.raises(ValueError, match="has lost its checkpoint"):
        calls.delay_alerts_job().start(
            str(tmp_path), Store(spark, str(tmp_path / "copy"))
        )


def test_append_only_tables_are_compacted_while_job_runs(store, tmp_path, monkeypatch):
    monkeypatch.setattr("tramlake.streaming.job.PIECES_PER_MERGE", 2)
    monkeypatch.setattr("tramlake.streaming.state.PIECES_PER_RANGE", 4)
    for i in range(7):
        rows = [
            export(i, DAY, "junior"),
            export(-i - 1, DAY, "junior", driver_name=None),
        ]
        write_table(
            tmp_path / "driver_exports" / f"{i}.parquet", "driver_exports", rows
        )
    drivers.driver_history_job().start(str(tmp_path), store, None, 1).awaitTermination()
    for table, ids in [
        (drivers.VALID_EXPORTS, range(7)),
        (drivers.REJECTED_EXPORTS, range(-7, 0)),
    ]:
        assert len(store.version(table).folders) == 3
        assert collect_sorted_rows(store.read(table), "export_row_id") == [
            (id_,) for id_ in ids
        ]


def test_running_query_processes_new_files(store, tmp_path):
    write_table(tmp_path / "stop_times" / "1.parquet", "stop_times", [call(1, delay=1)])
    write_table(tmp_path / "2.parquet", "stop_times", [call(2, delay=2)])
    query = calls.monthly_kpi_job().start(
        str(tmp_path), store, interval="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert collect_sorted_rows(store.read(calls.MONTHLY_KPI), "delay_minutes") == [
            (minutes(1),)
        ]
        (tmp_path / "2.parquet").rename(tmp_path / "stop_times" / "2.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(store.read(calls.MONTHLY_KPI), "delay_minutes") == [
        (minutes(3),)
    ]
