"""Tests for dimension loaders: upserts, quarantined rows and preservation of existing data."""

from __future__ import annotations

from datetime import date

import pytest

from tests.awkward import generate_edge_case_tables
from tests.support import export, make_file_line_rows, collect_sorted_rows
from tramlake.operators.frames import literal_frame
from tramlake.plans.load import SNAPSHOT_LOADERS
from tramlake.sources.tables import FIRST_SNAPSHOT, Sources
from tramlake.storage.store import Store
from tramlake.warehouse.calendar import Calendar, load_date_dim, load_time_dim
from tramlake.warehouse.depot_files import MALFUNCTION_LOADER, TRAM_LOADER
from tramlake.warehouse.drivers import load_driver_dim, load_drivers
from tramlake.warehouse.schema import DRIVER_DIM, MALFUNCTION_DIM, TRAM_DIM
from tramlake.warehouse.timetable import TRIP_LOADER

SCD2_COLUMNS = [
    "row_effective_date",
    "row_expiration_date",
    "experience_category",
    "is_current",
]
JANUARY, APRIL, JULY, OCTOBER = (date(2024, month, 1) for month in (1, 4, 7, 10))


def test_tram_loader_merges_snapshots_in_order_and_quarantines_invalid_lines(
    spark, source_with, store
):
    # Synthetic lines, some deliberately malformed.
    first_snapshot = make_file_line_rows(
        1, "1,Alpha,2001-02-03,2020-01-01\r", "2,Beta,1990-01-01,", "x,Beta,,"
    )
    second_snapshot = make_file_line_rows(
        2, " +1 ,Alpha II,2001-02-03,\r", "2,Beta,1990-02-30,", "3,Gamma"
    )
    trams_df = TRAM_LOADER.load(
        Sources(spark, source_with(trams_csv=first_snapshot + second_snapshot)), store
    )
    assert collect_sorted_rows(trams_df) == [
        (1, "Alpha II", 2001, None),
        (2, "Beta", 1990, None),
    ]
    rejected_rows = collect_sorted_rows(
        store.read(TRAM_DIM.quarantine), "snapshot_no", "line_no", "reason"
    )
    assert rejected_rows == [
        (1, 4, "bad_id"),
        (2, 3, "bad_date"),
        (2, 4, "field_count"),
    ]
    assert collect_sorted_rows(store.read("trams_staging"), "tram_id") == [
        (" +1 ",),
        ("2",),
        ("3",),
    ]


@pytest.mark.parametrize(
    "loader", [TRIP_LOADER, MALFUNCTION_LOADER], ids=lambda loader: loader.table.name
)
def test_incremental_load_with_rerun_matches_full_load(
    spark, awkward_dir, store, loader
):
    sources = Sources(spark, awkward_dir)
    for batch_sources in (
        Sources(spark, awkward_dir, FIRST_SNAPSHOT),
        sources,
        sources,
    ):
        dimension_df = loader.load(batch_sources, store)
    assert collect_sorted_rows(dimension_df) == collect_sorted_rows(
        loader.members(sources)
    )
    assert (
        store.read(loader.table.quarantine).count()
        == loader.refused(sources).count()
        > 0
    )


@pytest.mark.parametrize(
    "loader", SNAPSHOT_LOADERS, ids=lambda loader: loader.table.name
)
def test_loading_late_arriving_snapshot_rows_matches_full_load(
    spark, source_with, awkward_dir, store, loader
):
    rows = generate_edge_case_tables()[loader.source]
    initial_rows = [
        row for index, row in enumerate(rows) if row["snapshot_no"] > 1 or index % 2
    ]
    loader.load(Sources(spark, source_with(**{loader.source: initial_rows})), store)
    sources = Sources(spark, awkward_dir)
    assert collect_sorted_rows(loader.load(sources, store)) == collect_sorted_rows(
        loader.members(sources)
    )
    quarantine_df = store.read(loader.table.quarantine)
    assert collect_sorted_rows(quarantine_df) == collect_sorted_rows(
        loader.refused(sources), *quarantine_df.columns
    )
    commit_before_rerun = store.commit_number
    loader.load(sources, store)
    assert store.commit_number == commit_before_rerun


def test_corrected_snapshot_deletes_members_without_overwriting_newer_ones(
    spark, source_with, store
):
    second_snapshot = make_file_line_rows(2, "1,doors,newer")
    first_snapshot = make_file_line_rows(
        1, "1,doors,old", "2,lights,", "3,brakes,", "x,horn,"
    )
    MALFUNCTION_LOADER.load(
        Sources(spark, source_with(malfunctions_csv=first_snapshot + second_snapshot)),
        store,
    )
    flagged_df = store.read(MALFUNCTION_DIM.name).fillna(True)
    store.save(MALFUNCTION_DIM.name, flagged_df)

    first_snapshot = make_file_line_rows(
        1, "1,doors,corrected", "2,lights,", "3,Brakes,", "4,horn,", "2,lights,"
    )
    with pytest.raises(
        ValueError, match="snapshot 1 has changed, but 2 is no longer there"
    ):
        MALFUNCTION_LOADER.load(
            Sources(spark, source_with(malfunctions_csv=first_snapshot)), store
        )
    corrected_sources = Sources(
        spark, source_with(malfunctions_csv=first_snapshot + second_snapshot)
    )
    assert collect_sorted_rows(MALFUNCTION_LOADER.load(corrected_sources, store)) == [
        (-1, "Brak", "Brak awarii", True),
        (1, "doors", "newer", True),
        (3, "Brakes", None, True),
        (4, "horn", None, None),
    ]
    assert (
        collect_sorted_rows(store.read(MALFUNCTION_DIM.quarantine), "reason")
        == [("duplicate_id",)] * 2
    )


def test_malfunction_upsert_preserves_repair_flag_and_seeds_default_member(
    spark, source_with, store
):
    existing_rows = [(7, "doors", "stuck", True), (8, "lights", None, False)]
    store.save(
        MALFUNCTION_DIM.name, literal_frame(spark, existing_rows, MALFUNCTION_DIM.ddl)
    )
    lines = make_file_line_rows(1, "7,Doors,\r", "9,brakes,worn, badly")
    sources = Sources(spark, source_with(malfunctions_csv=lines))
    assert collect_sorted_rows(MALFUNCTION_LOADER.load(sources, store)) == [
        (-1, "Brak", "Brak awarii", None),
        (7, "Doors", None, True),
        (8, "lights", None, False),
        (9, "brakes", "worn, badly", None),
    ]


def test_source_row_overrides_seeded_default_member(spark, source_with, store):
    sources = Sources(
        spark, source_with(malfunctions_csv=make_file_line_rows(1, "-1,none,"))
    )
    expected = [(-1, "none", None, None)]
    assert collect_sorted_rows(MALFUNCTION_LOADER.load(sources, store)) == expected
    assert collect_sorted_rows(MALFUNCTION_LOADER.members(sources)) == expected


def test_scd2_load_expires_and_inserts_versions_and_preserves_surrogate_keys(
    spark, source_with, store
):
    def load_exports(*rows: dict) -> list[tuple]:
        exports_df = Sources(spark, source_with(driver_exports=rows)).table(
            "driver_exports"
        )
        return collect_sorted_rows(
            load_drivers(exports_df, store),
            *SCD2_COLUMNS,
            "driver_surname",
            "id_driver",
        )

    ((*_, initial_key),) = load_exports(export(1, JANUARY, "junior"))
    later_exports = [
        export(2, APRIL, "junior\r", driver_surname="Nowa"),
        export(3, JULY, "veteran"),
        export(4, JULY, None),
        export(5, OCTOBER, "junior"),
        export(6, OCTOBER, "senior", driver_name=None),
    ]
    versions = load_exports(*later_exports)
    assert [version[:-1] for version in versions] == [
        (JANUARY, JULY, "junior", False, "Nowa"),
        (JULY, OCTOBER, None, False, "Testowa"),
        (OCTOBER, None, "junior", True, "Testowa"),
    ]
    preserved_key, *new_keys = (version[-1] for version in versions)
    assert preserved_key == initial_key < min(new_keys) < max(new_keys)
    assert load_exports(*later_exports) == versions
    rejected_rows = collect_sorted_rows(
        store.read(DRIVER_DIM.quarantine), "export_row_id", "reason"
    )
    assert rejected_rows == [(6, "missing_driver_name")]


def test_late_arriving_export_restates_scd2_history(spark, source_with, store):
    initial_exports = [export(1, JANUARY, "junior"), export(2, OCTOBER, "senior")]
    load_driver_dim(spark, source_with(driver_exports=initial_exports), store.path)
    corrected_dir = source_with(
        driver_exports=[*initial_exports, export(3, APRIL, "senior")]
    )
    assert collect_sorted_rows(
        load_driver_dim(spark, corrected_dir, store.path), *SCD2_COLUMNS
    ) == [
        (JANUARY, APRIL, "junior", False),
        (APRIL, None, "senior", True),
    ]


def test_date_dimension_can_be_extended_and_reloaded(spark, source_with, store):
    source_dir = source_with(
        holidays=[{"holiday_date": date(2024, 3, 1), "holiday_name": None}]
    )
    for start_date, end_date in [(date(2024, 2, 28), date(2024, 3, 1))] * 2:
        assert (
            load_date_dim(spark, source_dir, store.path, start_date, end_date).count()
            == 3
        )
    dates_df = load_date_dim(
        spark, source_dir, store.path, date(2024, 3, 1), date(2024, 3, 2)
    )
    assert collect_sorted_rows(
        dates_df, "id_date", "day_of_week", "is_working_day"
    ) == [
        (20240228, 3, True),
        (20240229, 4, True),
        (20240301, 5, False),
        (20240302, 6, False),
    ]


def test_time_dimension_accepts_custom_hour_categories(spark, empty_dir, store):
    load_time_dim(spark, empty_dir, store.path)
    load_time_dim(spark, empty_dir, store.path, {"day": (6, 17)})
    category_counts_df = (
        Store(spark, store.path)
        .read("time_dim")
        .groupBy("time_of_day_category")
        .count()
    )
    assert collect_sorted_rows(category_counts_df) == [("day", 720), ("night", 720)]


def test_calendar_rejects_reversed_dates_and_out_of_range_year_index():
    with pytest.raises(ValueError, match="before it starts"):
        Calendar(APRIL, JANUARY)
    with pytest.raises(ValueError, match="no year at position 1"):
        Calendar(APRIL, JULY).year_at(1)
    assert Calendar(APRIL, JULY).year_at(0) == Calendar(APRIL, JULY)
