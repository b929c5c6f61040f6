"""Test helpers for writing small source datasets and comparing results with the SQL definitions."""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tramlake.definitions import expand_sql_references
from tramlake.sources.schemas import SOURCE_SCHEMAS, declared_schema

DAY = date(2024, 3, 4)
# Synthetic, like every name and national ID number in the tests.
PESEL = "00990000001"

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_samples_dir() -> Path:
    """Return the directory containing the sample datasets sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session config, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def create_session_with_conf(
    spark: SparkSession, values: Mapping[str, str]
) -> SparkSession:
    """Create a separate session so that config overrides do not affect concurrent jobs."""
    session = spark.newSession()
    for key, value in values.items():
        session.conf.set(key, value)
    return session


@contextmanager
def side_by_side(
    request: pytest.FixtureRequest, check: Callable[..., None]
) -> Iterator[dict[tuple, Future]]:
    """Submit ``check`` to a thread pool for each selected ``case`` in a test module.

    A job on a few hundred rows leaves most cores idle, so this cuts runtime to about a third.
    """
    tests = [item for item in request.session.items if item.module is request.module]
    cases = [
        item.callspec.params["case"] for item in tests if "case" in item.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=5) as pool:
        yield {case: pool.submit(check, *case) for case in cases}
        pool.shutdown(cancel_futures=True)


def write_sources(source_dir: Path, **tables: Iterable[dict]) -> str:
    """Write all source tables. Omitted tables are empty, and missing columns are null."""
    for name in SOURCE_SCHEMAS:
        write_table(source_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(source_dir)


def write_table(path: Path, name: str, rows: Iterable[dict]) -> None:
    """Write rows of a source table as one Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(declared_schema(name))), path
    )


def minutes(value: float | str | None) -> Decimal | None:
    """Convert minutes to the two-place decimal used by the source tables."""
    return None if value is None else Decimal(str(value)).quantize(Decimal("0.01"))


def call(
    trip_id: int = 1, sequence: int = 1, delay: float | None = 0, **overrides
) -> dict:
    """Build a stop call row whose keys match the dimensions from ``make_minimal_sources``."""
    arrival_time = overrides.pop("arrival_time", f"08:{sequence % 60:02d}:00")
    service_date = overrides.pop("service_date", DAY)
    return {
        "trip_id": trip_id,
        "service_date": service_date,
        "stop_sequence": sequence,
        "stop_id": 1,
        "route_id": 1,
        "tram_id": "1",
        "driver_pesel": PESEL,
        "arrival_time": arrival_time,
        "departure_time": arrival_time,
        "delay_minutes": minutes(delay),
        "recorded_at": datetime.fromordinal(service_date.toordinal()),
        **overrides,
    }


def report(report_id: int = 1, revision: int = 1, **overrides) -> dict:
    """Build a report revision row that references the default stop call."""
    timestamp = datetime.fromordinal(DAY.toordinal())
    call_fields = {
        "trip_id": 1,
        "service_date": DAY,
        "stop_sequence": 1,
        "tram_id": "1",
    }
    time_fields = {"reported_at": timestamp, "recorded_at": timestamp}
    return {
        "report_id": report_id,
        "revision": revision,
        **call_fields,
        **time_fields,
        **overrides,
    }


def export(row_id: int, export_date: date, category: str | None, **overrides) -> dict:
    """Build a driver export row."""
    driver_fields = {
        "driver_pesel": PESEL,
        "driver_name": "Ala",
        "driver_surname": "Testowa",
    }
    export_fields = {
        "export_row_id": row_id,
        "export_date": export_date,
        "experience_category": category,
    }
    return {**export_fields, **driver_fields, **overrides}


def make_file_line_rows(
    snapshot_no: int, *lines: str, name: str = "depot.csv"
) -> list[dict]:
    """Build one row per line of an archived file, prepending a header line."""
    file_fields = {"file_name": f"t{snapshot_no}/{name}", "snapshot_no": snapshot_no}
    numbered_lines = enumerate(["header", *lines], start=1)
    return [
        {**file_fields, "line_no": line_no, "line_text": text}
        for line_no, text in numbered_lines
    ]


def make_minimal_sources() -> dict[str, list[dict]]:
    """Build source rows for one member per dimension, matching the default keys in ``call``."""
    snapshot_fields = {"snapshot_no": 1}
    trip_fields = {"trip_id": 1, "route_id": 1, "service_id": 1}
    return {
        "routes": [
            {
                **snapshot_fields,
                "route_id": 1,
                "route_short_name": "1",
                "route_long_name": "Ring",
            }
        ],
        "stops": [
            {
                **snapshot_fields,
                "stop_id": 1,
                "stop_name": "Market",
                "district": "Centre",
            }
        ],
        "trips": [
            {
                **snapshot_fields,
                **trip_fields,
                "trip_headsign": "Loop",
                "direction_id": 0,
            }
        ],
        "trams_csv": make_file_line_rows(1, "1,Alpha,2001-02-03,"),
        "malfunctions_csv": make_file_line_rows(1, "7,doors,stuck"),
        "driver_exports": [export(1, date(2023, 1, 1), "junior")],
    }


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame's rows as tuples in a deterministic order."""
    return _sort_rows(map(tuple, df.select(*(columns or ["*"])).collect()))


def get_physical_plan(df: DataFrame) -> str:
    """Return a DataFrame's formatted physical plan."""
    return df.sparkSession.sql(
        "EXPLAIN FORMATTED SELECT * FROM {frame}", frame=df
    ).first()[0]


def measure_max_shuffle_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of rows in the largest shuffle that it wrote."""
    jvm_context = spark.sparkContext._jsc.sc()
    first_stage_id = jvm_context.dagScheduler().nextStageId()
    action()
    jvm_context.listenerBus().waitUntilEmpty()
    stage_ids = range(first_stage_id, jvm_context.dagScheduler().nextStageId())
    tracked_stage_ids = filter(
        spark.sparkContext.statusTracker().getStageInfo, stage_ids
    )
    return max(
        jvm_context.statusStore().lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in tracked_stage_ids
    )


def run_sql(query: str, source_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a query over the source tables in DuckDB and return its column names and rows."""
    with duckdb.connect() as connection:
        for table_path in Path(source_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        result = connection.sql(expand_sql_references(query))
        return result.columns, result.fetchall()


def assert_matches_sql(
    df: DataFrame, query: str, source_dir: str, surrogate_keys: Sequence[str] = ()
) -> None:
    """Assert ``df`` has the query's columns and rows, plus unique, positive ``surrogate_keys``."""
    columns, expected = run_sql(query, source_dir)
    assert [name for name in df.columns if name not in surrogate_keys] == columns
    rows = df.collect()
    for name in surrogate_keys:
        keys = {row[name] for row in rows}
        assert len(keys) == len(rows) and all(key > 0 for key in keys)
    assert_same_rows([tuple(row[name] for name in columns) for row in rows], expected)


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows match, ignoring order and small floating-point differences."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        non_float_key = [
            (0,) if v is None else (1, 0 if isinstance(v, float) else v) for v in row
        ]
        return [non_float_key, [v for v in row if isinstance(v, float)]]

    return sorted(rows, key=sort_key)
