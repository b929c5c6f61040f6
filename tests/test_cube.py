"""Tests for star schema queries, cube processing and aggregate navigation."""

from __future__ import annotations

import re
import shutil
from datetime import date
from functools import partial

import pytest
from pyspark.sql.functions import lit, nullif

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    call,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
)
from tramlake.catalogue import jobs
from tramlake.cube.design import choose_cube_aggregations, choose_grains
from tramlake.cube.export import WIDE_COLUMNS
from tramlake.cube.processing import CUBE_SUMMARY, process_warehouse
from tramlake.cube.scorecard import scorecard
from tramlake.cube.star import (
    DIMENSION_BY_ATTRIBUTE,
    RATIO_MEASURES,
    Cube,
    Previous,
    ShareOfAll,
)
from tramlake.cube.summaries import (
    MONTHLY_SUMMARY,
    AggregateNavigator,
    build_monthly_summary,
    refresh_monthly_summary,
)
from tramlake.definitions import load_sql_definition
from tramlake.operators.constraints import KeyViolationError
from tramlake.operators.olap import CLOCK_HIERARCHY
from tramlake.plans.end_to_end import fill_repair_flag, load_reconciliation
from tramlake.plans.load import load_warehouse
from tramlake.reports import periods
from tramlake.session import run_concurrently
from tramlake.sources.tables import Sources
from tramlake.storage.store import Store
from tramlake.warehouse.calendar import load_date_dim
from tramlake.warehouse.key_totals import ADDITIVE_MEASURES
from tramlake.warehouse.schema import DIMENSIONS

PERIOD_JOBS = [
    name for name, job in jobs().items() if job.__module__ == periods.__name__
]
WAREHOUSE_JOBS = [
    "cube_calculated_members",
    "cube_empty_cells",
    "dashboard_from_warehouse",
]


@pytest.fixture(scope="module")
def warehouse_dir(spark, awkward_dir, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("warehouse"))
    load_warehouse(spark, awkward_dir, path)
    return path


@pytest.fixture(scope="module")
def cube(spark, warehouse_dir) -> Cube:
    return Cube(Store(spark, warehouse_dir))


def reads_table(df, table: str) -> bool:
    return any(f"/{table}" in file for file in df.inputFiles())


def test_key_totals_match_facts_for_every_dimension_without_fact_scan(spark, cube):
    def assert_totals_match(group_by: list[str]) -> None:
        query_args = (
            group_by,
            [*ADDITIVE_MEASURES, *RATIO_MEASURES],
            {"year": [2024, 2025]},
        )
        from_totals_df = cube.query(*query_args)
        from_facts_df = Cube(cube.warehouse, use_totals=False).query(*query_args)
        assert reads_table(from_facts_df, "operations_fact") and not reads_table(
            from_totals_df, "operations_fact"
        )
        assert (
            collect_sorted_rows(from_totals_df)
            == collect_sorted_rows(from_facts_df)
            != []
        )

    assert len(DIMENSION_BY_ATTRIBUTE) == 46
    run_concurrently(
        spark,
        *(
            partial(assert_totals_match, group_by)
            for group_by in [[], *(dim.columns for dim in DIMENSIONS)]
        ),
    )


def test_query_filters_accept_lists_and_nulls_and_join_only_referenced_dimensions(
    cube, awkward_dir
):
    filters = {"experience_category": ["senior", None], "is_working_day": True}
    result_df = cube.query(
        ["district", "model"], ["operations", "delay_minutes"], filters
    )
    assert reads_table(result_df, "driver_dim") and not reads_table(
        result_df, "trip_dim"
    )
    expected_sql = """
        SELECT district, model, count(*) AS operations,
               coalesce(sum(delay_minutes), 0)::DOUBLE AS delay_minutes
        FROM {star_join_export}
        WHERE coalesce(experience_category = 'senior', true) AND is_working_day GROUP BY ALL"""
    assert_matches_sql(result_df, expected_sql, awkward_dir)


def test_year_filter_prunes_partitions(cube):
    plan = get_physical_plan(cube.query(["district", "model"], where={"year": 2024}))
    assert any(
        "PartitionFilters" in line and "2024" in line for line in plan.splitlines()
    )


def test_keep_empty_includes_members_without_facts(cube):
    query_args = (["month"], ["operations"], {"year": 2025})
    counts_by_month = dict(collect_sorted_rows(cube.query(*query_args)))
    assert set(counts_by_month) == {1, 2}
    expected = [(month, counts_by_month.get(month)) for month in range(1, 13)]
    assert collect_sorted_rows(cube.query(*query_args, keep_empty=True)) == expected


def test_every_rollup_level_sums_to_total_fact_count(cube):
    level_totals_df = (
        cube.rollup(CLOCK_HIERARCHY, ["operations"]).groupBy("level").sum("operations")
    )
    assert dict(collect_sorted_rows(level_totals_df)) == dict.fromkeys(
        ["all", "category", "hour"], cube.facts().count()
    )


def test_query_rejects_unknown_attributes_and_measures(cube):
    with pytest.raises(ValueError, match="unknown attribute colour"):
        cube.query(["colour"])
    with pytest.raises(ValueError, match="unknown measure profit"):
        cube.query(["year"], ["profit"])


@pytest.mark.parametrize("name", PERIOD_JOBS)
def test_period_reports_aggregate_warehouse_facts(
    spark, warehouse_dir, awkward_dir, name
):
    expected_sql = f"""
        WITH facts AS (
            SELECT full_date AS service_date, delay_minutes FROM {{load_operations_fact}})
        FROM (WITH stop_times AS (FROM facts) FROM {{{name}}})"""
    assert_matches_sql(jobs()[name](spark, warehouse_dir), expected_sql, awkward_dir)


def test_reports_use_warehouse_date_dimension(
    spark, warehouse_dir, awkward_dir, tmp_path, no_broadcast
):
    copy_dir = str(shutil.copytree(warehouse_dir, tmp_path / "copy"))
    load_date_dim(spark, awkward_dir, copy_dir, date(2027, 1, 1), date(2027, 6, 30))
    assert periods.delay_kpi_by_month(spark, copy_dir).count() == 54


@pytest.mark.parametrize("name", WAREHOUSE_JOBS)
def test_ad_hoc_jobs_match_sql_definition_without_reading_sources(
    spark, warehouse_dir, awkward_dir, name
):
    result_df = jobs()[name](spark, "no source folder", warehouse_dir)
    assert "Cartesian" not in get_physical_plan(
        result_df
    ) and "NestedLoop" not in get_physical_plan(result_df)
    assert_matches_sql(result_df, load_sql_definition(name), awkward_dir)


def test_fill_repair_flag_is_idempotent(spark, warehouse_dir, awkward_dir, tmp_path):
    copy_dir = str(shutil.copytree(warehouse_dir, tmp_path / "copy"))
    for _ in range(2):
        flagged_df = fill_repair_flag(spark, awkward_dir, copy_dir)
        assert_matches_sql(
            flagged_df, load_sql_definition("fill_repair_flag"), awkward_dir
        )


def test_previous_period_and_share_of_total_include_filtered_out_cells(cube):
    group_by = ["year", "month"]
    counts_by_month = {
        (year, month): n
        for year, month, n in collect_sorted_rows(cube.query(group_by, ["operations"]))
    }
    calculated = {"before": Previous("operations"), "share": ShareOfAll("operations")}
    january_df = cube.query(
        group_by, [], {"year": 2025}, calculated=calculated, having="month = 1"
    )
    expected_share = counts_by_month[2025, 1] / sum(counts_by_month.values())
    assert_same_rows(
        collect_sorted_rows(january_df),
        [(2025, 1, counts_by_month[2024, 12], expected_share)],
    )
    with pytest.raises(ValueError, match="no level of the calendar or the clock"):
        cube.query(["district", "model"], keep_empty=True)


def test_aggregates_before_shuffle_when_broadcast_is_disabled(
    spark, cube, warehouse_dir, awkward_dir, no_broadcast
):
    for name, extra_dirs in [
        ("attribute_cube", ()),
        ("cube_slice_report", (warehouse_dir,)),
    ]:
        result_df = jobs()[name](spark, awkward_dir, *extra_dirs)
        operators = re.findall(
            r"^\(\d+\) (\w+)", get_physical_plan(result_df), re.MULTILINE
        )
        assert operators.index("HashAggregate") < operators.index("Exchange")
        assert_matches_sql(result_df, load_sql_definition(name), awkward_dir)
    exchange_inputs = re.findall(
        r"\) Exchange\nInput .*", get_physical_plan(cube.facts(WIDE_COLUMNS))
    )
    assert sum("stop_sequence" in columns for columns in exchange_inputs) == 1


def test_route_scorecard_skips_fact_scan_and_stop_scorecard_matches_cube_query(cube):
    assert not reads_table(scorecard(cube, route_id=1), "operations_fact")
    stop_scorecard_df = scorecard(cube, route_id=1, stop_id=3)
    expected_df = cube.query(
        ["year", "month"], ["delay_minutes"], {"id_route": 1, "id_stop": 3}
    )
    assert (
        collect_sorted_rows(stop_scorecard_df.select(*expected_df.columns).dropna())
        == collect_sorted_rows(expected_df)
        != []
    )
    assert stop_scorecard_df.count() == 48


def test_reconciliation_detects_changed_source(spark, warehouse_dir, source_with):
    changed_source_dir = source_with(stop_times=[call()])
    reconciliation_df = load_reconciliation(spark, changed_source_dir, warehouse_dir)
    assert set(collect_sorted_rows(reconciliation_df, "balanced")) == {(False,)}


def test_processing_fails_on_unmatched_keys_and_preserves_summary(
    spark, warehouse_dir, tmp_path
):
    warehouse = Store(spark, str(shutil.copytree(warehouse_dir, tmp_path / "copy")))
    summary_version = warehouse.version(CUBE_SUMMARY)
    stops_df = warehouse.read("stop_dim")
    warehouse.save(
        "stop_dim", stops_df.withColumn("id_stop", nullif("id_stop", lit(3)))
    )
    with pytest.raises(
        KeyViolationError, match="stop_dim: 1 null_keys.*1 unmatched_keys"
    ):
        process_warehouse(warehouse)
    assert warehouse.version(CUBE_SUMMARY) == summary_version


def test_navigator_uses_smallest_covering_summary(spark, awkward_dir, store):
    navigator = AggregateNavigator(store, Sources(spark, awkward_dir).call_cells())
    rows_from_detail = collect_sorted_rows(
        navigator.answer(["year"]).drop("answered_from")
    )
    navigator.build(["year", "stop_id", "trip_id"])
    smallest_summary = navigator.build(["year", "route_id"])
    result_df = navigator.answer(["year"])
    assert reads_table(result_df, smallest_summary) and not reads_table(
        result_df, "stop_times"
    )
    assert collect_sorted_rows(result_df.drop("answered_from")) == rows_from_detail
    assert reads_table(navigator.answer(["route_id", "stop_id"]), "stop_times")
    navigator.replace_all([["route_id"]])
    assert navigator.covering(["route_id"]) and not navigator.covering(["year"])


def test_refresh_rewrites_only_affected_partitions_and_is_idempotent(
    spark, source_with, store
):
    calls = [
        call(1, delay=1),
        call(1, delay=2, service_date=date(2024, 4, 1)),
        call(2, delay=None),
    ]
    cells_df = Sources(spark, source_with(stop_times=calls)).call_cells()
    build_monthly_summary(cells_df.filter("trip_id = 1"), store)
    april_files = {
        file for file in store.read(MONTHLY_SUMMARY).inputFiles() if "month=4" in file
    }
    for _ in range(2):
        refresh_monthly_summary(cells_df, cells_df.filter("trip_id = 2"), store)
        summary_df = store.read(MONTHLY_SUMMARY)
        assert collect_sorted_rows(
            summary_df, "month", "operations", "delay_minutes"
        ) == [(3, 2, 1), (4, 1, 2)]
        assert april_files and april_files < set(summary_df.inputFiles())


def test_choose_grains_ranks_by_savings_per_row_within_budget():
    grain_sizes = {("a",): 10, ("b",): 60, ("a", "b"): 80, ("c",): 900}
    workload = [("a",), ("b",), ("c",)]
    assert choose_grains(grain_sizes, workload, detail_rows=1000, budget_rows=9) == []
    assert choose_grains(grain_sizes, workload, detail_rows=1000, budget_rows=100) == [
        ("a",),
        ("b",),
    ]
    grain_sizes[("a",)] = 70
    assert choose_grains(grain_sizes, workload, detail_rows=1000, budget_rows=100) == [
        ("a", "b")
    ]


def test_chosen_summaries_match_detail_results_and_report_metrics(spark, awkward_dir):
    workload = {
        "years": ("year",),
        "districts": ("district",),
        "runs": ("trip_id", "service_date"),
    }
    rows = choose_cube_aggregations(spark, awkward_dir, workload=workload).collect()
    metrics_by_report = {row.report: row for row in rows}
    _, expected = run_sql(
        """SELECT count(DISTINCT year(service_date)), count(DISTINCT [district]),
                  count(DISTINCT (trip_id, service_date))
           FROM stop_times LEFT JOIN {newest_stops} USING (stop_id)""",
        awkward_dir,
    )
    assert_same_rows(
        [tuple(metrics_by_report[report].result_rows for report in workload)], expected
    )
    assert metrics_by_report.pop("runs").summary is None
    for metrics in metrics_by_report.values():
        assert (
            metrics.results_match and metrics.summary_rows <= 0.1 * metrics.detail_rows
        )
        assert metrics.summary_bytes > 0 and metrics.processing_seconds > 0
