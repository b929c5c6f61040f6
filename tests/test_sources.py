"""Tests for ingestion: CSV imports, the timetable extract and delivery validation."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal
from unittest.mock import Mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import (
    PESEL,
    export,
    make_file_line_rows,
    make_minimal_sources,
    collect_sorted_rows,
    settings,
)
from tramlake.operators.constraints import KeyViolationError
from tramlake.quality import deliveries
from tramlake.sources.csv_files import TRAM_FILES, read_lines, stage_deliveries
from tramlake.sources.database import TimetableDatabase
from tramlake.sources.extract import extract_timetable_source
from tramlake.sources.file_import import (
    import_depot_files,
    import_driver_files,
    import_record_files,
)
from tramlake.sources.schemas import TIMETABLE_TABLES, SchemaMismatchError
from tramlake.sources.tables import Sources
from tramlake.storage.store import Store


def write_files(directory, files: dict[str, list[str]]) -> str:
    for name, lines in files.items():
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes("".join(f"{line}\n" for line in lines).encode())
    return str(directory)


def test_read_lines_preserves_content_and_line_numbers_across_file_splits(
    spark, tmp_path
):
    # Synthetic lines, some deliberately malformed.
    files = {
        "żółć + 100%.csv": ["header\r", "", "\r", 'a\rb,"😀"\r', " "],
        "depot/long.csv": [f"line {n * 7919 % 1000}" for n in range(3000)],
    }
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        lines = collect_sorted_rows(read_lines(spark, write_files(tmp_path, files)))
    expected = [
        (name, *line) for name in files for line in enumerate(files[name], start=1)
    ]
    assert lines == sorted(expected)


def test_staging_is_idempotent_and_preserves_whitespace(spark, tmp_path, store):
    files = {"a.csv": ["header", ' 1,"A, B",2001-01-01,\r', "", "2,,x", "2,,x"]}
    delivery = {TRAM_FILES: read_lines(spark, write_files(tmp_path / "files", files))}
    stage_deliveries(delivery, store)
    assert collect_sorted_rows(
        stage_deliveries(delivery, store).drop("source", "file_name")
    ) == [
        (None, None, None, None),
        (" 1", '"A', ' B"', "2001-01-01,\r"),
        ("2", None, "x", None),
        ("2", None, "x", None),
    ]


def test_depot_import_rejects_duplicate_delivery_number(spark, tmp_path, store):
    input_dir = write_files(
        tmp_path / "files", {"a.csv": ["header", "1,Alpha,2001-01-01,"]}
    )
    import_depot_files(input_dir, TRAM_FILES, 1, store)
    import_depot_files(input_dir, TRAM_FILES, 2, store)
    with pytest.raises(FileExistsError, match="already holds delivery 2"):
        import_depot_files(input_dir, TRAM_FILES, 2, store)
    archived_df = Sources(spark, store.path).table("trams_csv")
    assert collect_sorted_rows(archived_df, "snapshot_no", "line_no") == [
        (1, 1),
        (1, 2),
        (2, 1),
        (2, 2),
    ]
    assert len(set(collect_sorted_rows(archived_df, "file_name", "line_no"))) == 4


def test_driver_import_preserves_leading_zeros_and_assigns_increasing_ids(
    spark, tmp_path, store
):
    # Synthetic personal data.
    files = {
        f"{name}.csv": ["header", f"{PESEL},{name},Testowa,junior\r"]
        for name in ("A", "B")
    }
    input_dir = write_files(tmp_path / "files", files)
    export_dates = [date(2024, 4, 1), date(2024, 1, 1)]
    for day in export_dates:
        import_driver_files(input_dir, day, store)
    rows = collect_sorted_rows(Sources(spark, store.path).table("driver_exports"))
    expected = [
        (day, PESEL, name, "Testowa", "junior\r")
        for day in export_dates
        for name in "AB"
    ]
    assert [row[1:] for row in rows] == expected and len({row[0] for row in rows}) == 4


def test_record_import_enforces_schema_and_quarantines_invalid_lines(
    spark, tmp_path, store
):
    # Synthetic lines, some deliberately malformed.
    lines = [
        '\ufeff"observed_at",conditions,temperature_c,precipitation_mm\r',
        '2024-03-04 06:00:00,"rain, ""heavy""",-1.5,\r',
        "2024-03-04T12:00:00,fog,mild,0.0",
        "2024-03-04T18:00:00,fog",
        ",fog,1.0,0.0",
        "",
    ]
    input_dir = write_files(tmp_path / "files", {"a.csv": lines})
    import_record_files(input_dir, "weather", "march", store)
    observations = collect_sorted_rows(Sources(spark, store.path).table("weather"))
    assert observations == [
        (datetime(2024, 3, 4, 6), 'rain, "heavy"', Decimal("-1.5"), None)
    ]
    reasons = dict(
        collect_sorted_rows(store.read("weather_quarantine"), "line_no", "reason")
    )
    assert reasons == {
        3: "malformed",
        4: "malformed",
        5: "missing_observed_at",
        6: "malformed",
    }
    with pytest.raises(
        SchemaMismatchError, match="a.csv must have the columns holiday_date"
    ):
        import_record_files(input_dir, "holidays", "march", store)


def test_extract_copies_source_exactly_and_overwrites_previous_extract(
    spark, awkward_dir, store
):
    for _ in range(2):
        extract_timetable_source(spark, awkward_dir, store.path)
    extracted = Sources(spark, store.path)
    original = Sources(spark, awkward_dir)
    for name in TIMETABLE_TABLES:
        assert collect_sorted_rows(extracted.table(name)) == collect_sorted_rows(
            original.table(name)
        )


def test_extract_fails_on_schema_mismatch_and_preserves_previous_extract(
    spark, source_with, store
):
    extract_timetable_source(spark, source_with(), store.path)
    invalid_dir = source_with(routes=[])
    pq.write_table(
        pa.table({"agency_id": ["1"], "agency_name": ["A"]}),
        f"{invalid_dir}/agency.parquet",
    )
    with pytest.raises(
        SchemaMismatchError, match="agency_id is string.*agency_url is missing"
    ):
        extract_timetable_source(spark, invalid_dir, store.path)
    assert Store(spark, store.path).read("routes").count() == 1


def test_jdbc_reads_are_partitioned_only_for_large_tables():
    mock_spark = Mock()
    jdbc = mock_spark.read.jdbc
    jdbc.return_value.first.return_value = (5, 900)
    # Placeholder JDBC URL; no connection is opened.
    database = TimetableDatabase(mock_spark, "jdbc:example:timetable", connections=4)
    database.read("stop_times")
    partition_options = {
        "column": "trip_id",
        "lowerBound": 5,
        "upperBound": 900,
        "numPartitions": 4,
    }
    assert jdbc.call_args.args[1] == "stop_times"
    assert partition_options.items() <= jdbc.call_args.kwargs.items()
    database.read("routes")
    assert list(jdbc.call_args.kwargs) == ["properties"]


def test_strict_key_validation_saves_report_before_raising(spark, source_with, store):
    assert (
        deliveries.validate_dimension_keys(spark, source_with(), strict=True).count()
        == 6
    )
    duplicates = [export(row_id, date(2024, 1, 1), "junior") for row_id in (1, 2)]
    with pytest.raises(KeyViolationError, match="1 deliveries"):
        deliveries.validate_dimension_keys(
            spark, source_with(driver_exports=duplicates), store.path, True
        )
    failed_df = (
        Store(spark, store.path)
        .read(deliveries.KEY_VALIDATION_REPORT)
        .filter("NOT passed")
    )
    assert collect_sorted_rows(failed_df) == [
        ("driver_exports", "2024-01-01", 2, 0, 1, False)
    ]


def test_rejected_lines_are_overwritten_on_each_run(spark, source_with, store):
    for line in ("first", "second"):
        deliveries.csv_rejected_lines(
            spark, source_with(trams_csv=make_file_line_rows(1, line)), store.path
        )
    rejected_df = Store(spark, store.path).read(deliveries.REJECTED_LINES)
    assert collect_sorted_rows(rejected_df, "line_text", "reason") == [
        ("second", "field_count")
    ]


def test_snapshot_diff_stores_before_and_after_for_changed_trips_only(
    spark, source_with, store
):
    (trip,) = make_minimal_sources()["trips"]
    versions = [
        (1, 1, "A"),
        (1, 2, "A"),
        (2, 1, "A"),
        (2, 2, "B"),
        (3, 1, "A"),
        (4, 2, "A"),
    ]
    trips = [
        trip | {"trip_id": i, "snapshot_no": n, "trip_headsign": headsign}
        for i, n, headsign in versions
    ]
    deliveries.trip_snapshot_diff(spark, source_with(trips=trips), store.path)
    changes_df = Store(spark, store.path).read(deliveries.TRIP_CHANGES)
    headsigns = collect_sorted_rows(
        changes_df, "trip_id", "before.trip_headsign", "after.trip_headsign"
    )
    assert headsigns == [(2, "A", "B"), (3, "A", None), (4, None, "A")]
