"""Tests for calendar report results on hand-calculated examples, and for their query plans."""

from __future__ import annotations

import re
from datetime import date

import pytest

from tests.support import call, get_physical_plan, collect_sorted_rows
from tramlake.reports import lines, periods
from tramlake.warehouse.calendar import Calendar


def make_monthly_calls(*delays: float | None, year: int = 2023) -> list[dict]:
    return [
        call(delay=d, service_date=date(year, m, 1))
        for m, d in enumerate(delays, start=1)
    ]


def get_single_scan_columns(plan: str) -> set[str]:
    (read_schema,) = re.findall(r"ReadSchema: (.*)", plan)
    return set(re.findall(r"(\w+):", read_schema))


def test_kpi_status_is_exact_at_thresholds_and_null_across_gaps(spark, source_with):
    calls = [
        *make_monthly_calls(100, 98, 96.05, 96.05, 96.06),
        call(delay=1, service_date=date(2023, 7, 1)),
    ]
    calendar = Calendar(date(2023, 1, 1), date(2023, 7, 31))
    kpi_df = periods.delay_kpi_by_month(
        spark, source_with(stop_times=calls), calendar=calendar
    )
    statuses = [
        status for _, status in collect_sorted_rows(kpi_df, "month", "kpi_status")
    ]
    assert statuses == [None, 1, 0, 0, -1, None, None]


def test_average_delay_distinguishes_empty_months_from_null_delays(spark, source_with):
    calls = [
        *make_monthly_calls(None, 3, year=2024),
        call(2, delay=None, service_date=date(2024, 2, 1)),
    ]
    monthly_df = periods.average_delay_per_operation(
        spark, source_with(stop_times=calls)
    )
    assert collect_sorted_rows(monthly_df)[:3] == [
        (2024, 1, 0, 0),
        (2024, 2, 3, 1.5),
        (2024, 3, None, None),
    ]


def test_rankings_break_ties_chronologically_and_include_empty_periods(
    spark, source_with
):
    source_dir = source_with(
        stop_times=make_monthly_calls(-1, 5, 5) + make_monthly_calls(900, year=2043)
    )
    top_df = periods.top_months_by_delay(spark, source_dir, count=4)
    assert collect_sorted_rows(top_df, "position", "month") == [
        (1, 2),
        (2, 3),
        (3, 1),
        (4, 4),
    ]
    bottom_df = periods.bottom_years_by_operations(spark, source_dir, count=4)
    assert collect_sorted_rows(bottom_df) == [
        (1, 2024, None),
        (2, 2025, None),
        (3, 2026, None),
        (4, 2023, 3),
    ]


@pytest.mark.parametrize(
    "position, months", [(0, [(2023, 1)]), (12, [(2023, 12), (2024, 1)])]
)
def test_previous_month_crosses_year_boundary(spark, empty_dir, position, months):
    comparison_df = periods.month_vs_previous_member(spark, empty_dir, position)
    assert collect_sorted_rows(comparison_df, "year", "month") == months


def test_share_labels_round_half_away_from_zero(spark, source_with):
    calls = (
        make_monthly_calls(0.01)
        + make_monthly_calls(-0.01, year=2024)
        + make_monthly_calls(200, year=2025)
    )
    yearly_df = periods.yearly_delay_share(spark, source_with(stop_times=calls))
    labels = [
        label for _, label in collect_sorted_rows(yearly_df, "year", "share_label")
    ]
    assert labels == ["0.01%", "-0.01%", "100.00%", None]


def test_punctuality_applies_tolerance(spark, source_with):
    source_dir = source_with(stop_times=make_monthly_calls(-1, 2.5, 2.51, None))
    result_df = lines.punctuality_by_route(spark, source_dir, tolerance_minutes=2.5)
    assert collect_sorted_rows(result_df, "measured", "on_time", "punctuality") == [
        (3, 2, 0.5)
    ]


@pytest.mark.parametrize(
    "report",
    [
        periods.top_months_by_delay,
        periods.average_delay_per_operation,
        periods.operations_per_month,
        periods.month_vs_previous_member,
        periods.months_of_third_year,
        periods.bottom_years_by_operations,
        periods.yearly_delay_share,
        periods.delay_kpi_by_month,
        periods.months_above_delay_threshold,
        periods.non_empty_month_measures,
        periods.calendar_rollup,
        periods.daily_delay_trend,
    ],
)
def test_calendar_reports_use_single_pruned_scan_and_partial_aggregation(
    spark, awkward_dir, report
):
    plan = get_physical_plan(report(spark, awkward_dir))
    assert get_single_scan_columns(plan) <= {"service_date", "delay_minutes"}
    assert "GreaterThanOrEqual(service_date" in plan and "partial_sum" in plan


def test_route_month_over_month_scans_only_required_columns(spark, awkward_dir):
    plan = get_physical_plan(lines.route_month_over_month(spark, awkward_dir))
    assert get_single_scan_columns(plan) == {
        "service_date",
        "route_id",
        "delay_minutes",
    }


def test_dashboard_filters_are_pushed_down(spark, awkward_dir):
    plan = get_physical_plan(
        lines.dashboard_figures(spark, awkward_dir, 2024, route_id=1, stop_id=3)
    )
    assert "EqualTo(route_id,1)" in plan and "EqualTo(stop_id,3)" in plan
