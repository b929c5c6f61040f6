"""Boundary tests for analyses and reports, using synthetic rows and hand-calculated results."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest

from tests.support import (
    DAY,
    call,
    make_file_line_rows,
    minutes,
    make_minimal_sources,
    report,
    collect_sorted_rows,
    write_sources,
)
from tramlake.analysis.causes import abnormal_delay_days
from tramlake.analysis.malfunctions import (
    malfunction_knock_on,
    peak_open_repairs,
    repair_backlog_by_month,
)
from tramlake.analysis.network import earliest_arrival_by_day
from tramlake.analysis.stops import headway_bunching, missed_transfers
from tramlake.analysis.timetable import running_time_review
from tramlake.plans import end_to_end
from tramlake.quality.calls import tram_double_bookings
from tramlake.reports.conditions import delay_by_weather
from tramlake.reports.lines import kpi_change_by_route
from tramlake.reports.maintenance import malfunctions_by_service_age


def at(hour: int, minute: int = 0) -> datetime:
    return datetime(DAY.year, DAY.month, DAY.day, hour, minute)


def test_transfer_window_is_two_to_ten_minutes_after_arrival(spark, source_with):
    departures = {2: ("08:01:59", 0), 3: ("08:02:00", 1), 4: ("08:02:00", 0.99)}
    departures |= {5: ("08:10:00", 0), 6: ("08:10:01", 0)}
    calls = [call(1, delay=3, arrival_time="08:00:00")]
    calls += [
        call(n, 1, delay, route_id=n, arrival_time=t)
        for n, (t, delay) in departures.items()
    ]
    result_df = missed_transfers(spark, source_with(stop_times=calls)).filter(
        "from_route_id = 1"
    )
    assert collect_sorted_rows(result_df) == [
        (1, 3, 1, 0, 0.0),
        (1, 4, 1, 1, 1.0),
        (1, 5, 1, 0, 0.0),
    ]


def test_bunching_requires_less_than_half_the_scheduled_headway(spark, source_with):
    arrivals = [
        ("08:00:00", 5),
        ("08:10:00", 0),
        ("08:40:00", -15.01),
        ("09:10:01", -40),
    ]
    calls = [
        call(n, 1, delay, arrival_time=time) for n, (time, delay) in enumerate(arrivals)
    ]
    actual = collect_sorted_rows(headway_bunching(spark, source_with(stop_times=calls)))
    assert actual == [(1, 1, 2, 1, 20.0, pytest.approx((5 + 15.01) / 2))]


def test_knock_on_windows_include_start_and_exclude_end(spark, source_with):
    other_delays = {
        "07:29:59": 100,
        "07:30:00": 1,
        "07:59:59": 3,
        "08:00:00": 7,
        "08:30:00": 100,
    }
    calls = [call(1, delay=100)]
    calls += [
        call(n, 1, delay, arrival_time=t)
        for n, (t, delay) in enumerate(other_delays.items(), 2)
    ]
    source_dir = source_with(
        stop_times=calls, malfunction_reports=[report(reported_at=at(8))]
    )
    assert collect_sorted_rows(malfunction_knock_on(spark, source_dir)) == [
        (1, 1, 2, 1, 2.0, 7.0)
    ]


def test_repair_intervals_split_at_midnight_and_do_not_overlap_when_adjacent(
    spark, source_with
):
    repairs = [
        (at(8), 60),
        (at(9), 30),
        (at(23, 30), 90),
        (at(8, 30), 0),
        (at(8, 30), None),
    ]
    reports = [
        report(n, reported_at=start, repair_duration_minutes=duration)
        for n, (start, duration) in enumerate(repairs)
    ]
    actual = collect_sorted_rows(
        peak_open_repairs(spark, source_with(malfunction_reports=reports))
    )
    assert actual == [(DAY, 3, 1, 120.0), (DAY + timedelta(1), 1, 1, 60.0)]


def test_double_bookings_include_overlaps_across_midnight_but_not_adjacent_runs(
    spark, source_with
):
    next_day = DAY + timedelta(1)
    runs = [(DAY, "22:00:00", "23:00:00"), (DAY, "23:00:00", "24:10:01")]
    runs += [(next_day, "00:10:00", "01:00:00")]
    calls = [
        call(trip, sequence, service_date=day, arrival_time=time)
        for trip, (day, *times) in enumerate(runs, start=1)
        for sequence, time in enumerate(times)
    ]
    actual = collect_sorted_rows(
        tram_double_bookings(spark, source_with(stop_times=calls))
    )
    assert actual == [("1", DAY, 2, next_day, 3, 1)]


def test_weather_observation_applies_immediately_and_expires_at_six_hours(
    spark, source_with
):
    delays = {"05:59:59": 1, "06:00:00": 4, "11:59:59": 0, "12:00:00": None}
    calls = [
        call(n, 1, delay, arrival_time=time)
        for n, (time, delay) in enumerate(delays.items())
    ]
    weather = [{"observed_at": at(6), "conditions": " Heavy RAIN "}] * 2
    actual = collect_sorted_rows(
        delay_by_weather(spark, source_with(stop_times=calls, weather=weather))
    )
    assert actual == [(None, 2, 0.5, 0.0), ("heavy rain", 2, 2.0, 0.5)]


def test_earliest_arrival_allows_boarding_only_at_or_after_passenger_arrival(
    spark, source_with
):
    stops_by_trip = {
        1: [(1, "06:59:00", 1), (2, "07:10:00", 0)],
        2: [(1, "06:59:00", 0.99), (3, "07:05:00", 0)],
        3: [(2, "07:08:00", 2), (3, "07:20:00", 0.5)],
        4: [(2, "07:10:00", -0.01), (4, "07:20:00", 0), (1, "07:30:00", 0)],
    }
    calls = [
        call(trip, sequence, delay, stop_id=stop, arrival_time=time)
        for trip, stops in stops_by_trip.items()
        for sequence, (stop, time, delay) in enumerate(stops)
    ]
    calls += [row | {"service_date": date(2024, 5, 1)} for row in calls[:2]]
    actual = collect_sorted_rows(
        earliest_arrival_by_day(spark, source_with(stop_times=calls))
    )
    assert actual == [
        (DAY, 2, 25_800.0),
        (DAY, 3, 26_430.0),
        (date(2024, 5, 1), 2, 25_800.0),
    ]


def test_running_time_padding_uses_85th_percentile(spark, source_with):
    calls = [call(trip, 1, 2) for trip in range(20)]
    calls += [
        call(trip, 2, 2 + trip, stop_id=2, arrival_time="08:04:00")
        for trip in range(20)
    ]
    result_df = running_time_review(spark, source_with(stop_times=calls)).drop(
        "time_of_day_category"
    )
    assert collect_sorted_rows(result_df) == [(1, 2, 20, 3.0, 16.0)]


def test_kpi_change_is_decomposed_into_volume_and_delay_effects(spark, source_with):
    april = date(2024, 4, 1)
    calls = [call(1, delay=2), call(1, delay=3, service_date=april)]
    calls += [call(2, delay=5, service_date=april), call(3, delay=2, route_id=2)]
    actual = collect_sorted_rows(
        kpi_change_by_route(spark, source_with(stop_times=calls))
    )
    assert actual == [
        (2024, 4, 1, 6.0, 2.0, 4.0, 1.5),
        (2024, 4, 2, -2.0, -2.0, 0.0, -0.5),
    ]


def test_calls_and_reports_are_bucketed_by_service_age_including_null(
    spark, source_with
):
    calls = [call(service_date=DAY + timedelta(days)) for days in (-1, 0, 89, 90)]
    source_dir = source_with(
        stop_times=[*calls, call(2, tram_id="404"), call(3, tram_id=None)],
        malfunction_reports=[report(1), report(2, tram_id="404")],
        trams_csv=make_file_line_rows(1, f"1,Alpha,2001-02-03,{DAY}"),
    )
    actual = collect_sorted_rows(
        malfunctions_by_service_age(spark, source_dir).drop("reports_per_1000")
    )
    assert actual == [(None, 2, 3, 1), (0, 1, 2, 1), (90, 1, 1, 0)]


def test_route_with_few_days_falls_back_to_network_outlier_threshold(
    spark, source_with
):
    delays = [1, 1, 2, 2, 3, 3, 9, 9.01]
    calls = [
        call(delay=delay, service_date=DAY + timedelta(n))
        for n, delay in enumerate(delays)
    ]
    source_dir = source_with(stop_times=[*calls, call(2, delay=31, route_id=2)])
    actual = collect_sorted_rows(
        abnormal_delay_days(spark, source_dir), "route_id", "mean_delay", "usual_limit"
    )
    assert actual == [(1, 9.01, 3 + 3 * (3 - 1)), (2, 31.0, 9 + 3 * (9 - 2))]


def test_backlog_carries_open_repairs_through_months_without_records(
    spark, source_with
):
    revisions = [
        report(1, 1, recorded_at=datetime(2024, 1, 31, 23, 59)),
        report(1, 2, recorded_at=datetime(2024, 4, 1), repair_duration_minutes=5),
    ]
    result_df = repair_backlog_by_month(
        spark, source_with(malfunction_reports=revisions)
    )
    assert collect_sorted_rows(result_df.drop("year")) == [
        (1, 1, 0, 1),
        (2, 0, 0, 1),
        (3, 0, 0, 1),
        (4, 0, 1, 0),
    ]


@pytest.fixture(scope="module")
def star(spark, tmp_path_factory) -> tuple:
    """Write one December call, four January calls (one invalid) and an uncatalogued malfunction."""
    root = tmp_path_factory.mktemp("star")
    january = {"service_date": date(2025, 1, 2)}
    calls = [call(1, 1, 100, service_date=date(2024, 12, 31))]
    calls += [
        call(1, n, delay, **january) for n, delay in enumerate([99, -1, None], start=1)
    ]
    calls += [call(1, 4, 50, stop_id=404, **january)]
    repair_fields = {
        "delay_caused_minutes": minutes(6),
        "repair_duration_minutes": 20,
        **january,
    }
    reports = [
        report(1, malfunction_id="7", is_on_site_repair=True, **repair_fields),
        report(
            2,
            malfunction_id="404",
            is_on_site_repair=False,
            stop_sequence=2,
            **repair_fields,
        ),
    ]
    tables = make_minimal_sources() | {
        "stop_times": calls,
        "malfunction_reports": reports,
    }
    return spark, write_sources(root / "source", **tables), str(root / "warehouse")


def test_on_site_share_counts_only_catalogued_malfunctions(star):
    actual = collect_sorted_rows(end_to_end.cube_slice_report(*star))
    assert actual == [("Alpha", "junior", 3, 1, 98 / 3, 1 / 3, 1.0)]


def test_scorecard_compares_january_with_previous_december(star):
    actual = collect_sorted_rows(
        end_to_end.cube_kpi_scorecard(*star).filter("year = 2025 AND month < 3")
    )
    assert actual == [(2025, 1, 98.0, 1, 1 / 3, 1.0, 1, -1), (2025, 2, *[None] * 6)]


def test_reconciliation_accounts_for_rejected_call(star):
    assert collect_sorted_rows(end_to_end.load_reconciliation(*star)) == [
        (2024, 12, 1, 1, 0, 100.0, 0.0, True),
        (2025, 1, 4, 3, 1, 148.0, 50.0, True),
    ]


def test_dashboard_totals_match_across_pages(star):
    route_stop_df = end_to_end.dashboard_from_warehouse(*star).filter(
        "selection = 'route_stop'"
    )
    totals = (3, 1, 98.0, 12.0, 40, 1 / 3, 1.0)
    assert collect_sorted_rows(route_stop_df.drop("selection")) == [
        ("malfunction_type", "Brak", 2, 0, -1.0, 6.0, 20, 0.5, 0.0, None),
        ("malfunction_type", "doors", 1, 1, 99.0, 6.0, 20, 0.0, 1.0, None),
        ("month", "2025-01", *totals, 1),
        ("route", "1", *totals, None),
        ("stop", "1", *totals, None),
    ]
