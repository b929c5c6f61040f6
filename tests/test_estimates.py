"""Tests for analyses with no exact SQL equivalent, using brute force and worked examples."""

from __future__ import annotations

import math
from datetime import date, datetime
from random import Random

import numpy as np
import pytest

from tests.support import (
    assert_matches_sql,
    call,
    minutes,
    report,
    collect_sorted_rows,
    run_sql,
)
from tramlake.analysis.causes import (
    REGRESSION_TERMS,
    delay_cause_attribution,
    delay_factor_regression,
)
from tramlake.analysis.distribution import approx_delay_percentiles
from tramlake.cube.distinct_counts import MONTHLY_SKETCHES, approx_distinct_rollup
from tramlake.definitions import load_sql_definition
from tramlake.storage.store import Store

REGRESSION_ROWS_SQL = """
SELECT 1, stop_sequence,
       split_part(arrival_time, ':', 1)::INT % 24 IN (6, 7, 8, 15, 16, 17),
       isodow(service_date) > 5,
       EXISTS (FROM weather WHERE observed_at::DATE = service_date AND precipitation_mm > 0),
       EXISTS (FROM {current_reports} r WHERE r.trip_id = c.trip_id
               AND r.service_date = c.service_date AND r.stop_sequence <= c.stop_sequence),
       delay_minutes::DOUBLE
FROM stop_times c
WHERE delay_minutes IS NOT NULL AND regexp_full_match(arrival_time, '[0-9]?[0-9](:[0-5][0-9]){2}')
"""


@pytest.fixture
def crowded_dir(source_with) -> str:
    """Create sources whose cardinality at one stop and route is too high for sketches to be exact."""
    rng = Random(1)
    calls = [
        call(
            trip_id,
            delay=rng.choice(
                [None, 0, rng.expovariate(0.1) - 2, rng.expovariate(0.01)]
            ),
            service_date=date(year, month, 1),
            tram_id=rng.choice([None, "", str(trip_id % 700), f"0{trip_id % 700}"]),
            driver_pesel=None,
        )
        for year, month in [(2024, 1), (2024, 2), (2025, 1)]
        for trip_id in rng.sample(range(30_000), 15_000)
    ]
    return source_with(stop_times=[*calls, call(stop_id=2, route_id=2, tram_id="")])


def test_approx_percentile_rank_error_is_within_half_percent(spark, crowded_dir):
    delays_sql = """SELECT stop_id, year(service_date), list(delay_minutes::DOUBLE)
                   FROM stop_times WHERE delay_minutes IS NOT NULL GROUP BY ALL"""
    sorted_delays = {
        (stop_id, year): sorted(delays)
        for stop_id, year, delays in run_sql(delays_sql, crowded_dir)[1]
    }
    actual = collect_sorted_rows(approx_delay_percentiles(spark, crowded_dir))
    assert [row[:3] for row in actual] == sorted(
        (*key, len(delays)) for key, delays in sorted_delays.items()
    )
    for stop_id, year, n, *estimates in actual:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = max(math.floor((quantile - 0.005) * n), 1)
            max_rank = min(math.ceil((quantile + 0.005) * n), n)
            assert (
                sorted_delays[stop_id, year][min_rank - 1]
                <= estimate
                <= sorted_delays[stop_id, year][max_rank - 1]
            )


def test_approx_distinct_counts_use_compact_sketches_and_are_within_five_percent(
    spark, crowded_dir, store
):
    result_df = approx_distinct_rollup(spark, crowded_dir, store.path)
    assert all(MONTHLY_SKETCHES in file for file in result_df.inputFiles())
    sketches = collect_sorted_rows(
        Store(spark, store.path).read(MONTHLY_SKETCHES), "trips"
    )
    assert max(len(sketch) for (sketch,) in sketches) < 17_000
    _, rows = run_sql(load_sql_definition("exact_distinct_rollup"), crowded_dir)
    exact_counts = {row[:5]: row[5:] for row in rows}
    approx_counts = {row[:5]: row[5:] for row in collect_sorted_rows(result_df)}
    assert approx_counts.keys() == exact_counts.keys()
    for key, counts in exact_counts.items():
        assert approx_counts[key] == pytest.approx(counts, rel=0.05)


def test_regression_matches_row_level_least_squares_fit(spark, awkward_dir):
    observations = np.array(run_sql(REGRESSION_ROWS_SQL, awkward_dir)[1], dtype=float)
    coefficients = np.linalg.lstsq(
        observations[:, :-1], observations[:, -1], rcond=None
    )[0]
    result_df = delay_factor_regression(spark, awkward_dir)
    expected = dict(zip(REGRESSION_TERMS, coefficients, strict=True))
    assert dict(collect_sorted_rows(result_df, "term", "coefficient")) == pytest.approx(
        expected, rel=1e-7
    )
    assert set(collect_sorted_rows(result_df, "observations")) == {(len(observations),)}


@pytest.mark.parametrize("count", [0, 9])
def test_rank_deficient_regression_returns_null_coefficients(spark, source_with, count):
    source_dir = source_with(stop_times=[call(1, n, delay=n) for n in range(count)])
    result_df = delay_factor_regression(spark, source_dir)
    assert (
        collect_sorted_rows(result_df, "coefficient", "observations")
        == [(None, count)] * 6
    )


def test_delay_attribution_matches_worked_example(spark, source_with):
    calls = [
        # Tram 1 starts 1 minute late, loses 8 to a malfunction, then 1 more. Its layover recovers 4.
        call(1, 1, 1, arrival_time="10:00:00"),
        call(1, 2, 10, arrival_time="10:10:00"),
        call(2, 1, 7, arrival_time="10:14:00"),
        # The baseline delay is 1 minute, versus 3 in a dry rush hour and 6 on a rainy evening.
        call(3, 1, 3, arrival_time="08:00:00", tram_id="3"),
        call(4, 1, 6, arrival_time="20:00:00", tram_id="4"),
        call(5, 1, 1, arrival_time="unreadable", tram_id=None),
        call(6, 1, None),
    ]
    source_dir = source_with(
        stop_times=calls,
        malfunction_reports=[report(stop_sequence=2, delay_caused_minutes=minutes(8))]
        * 2,
        weather=[{"observed_at": datetime(2024, 3, 4, 19), "conditions": " Rain"}],
    )
    delays_by_cause = collect_sorted_rows(
        delay_cause_attribution(spark, source_dir), "cause", "delay_minutes"
    )
    assert dict(delays_by_cause) == pytest.approx(
        dict(
            earlier_stop=1,
            earlier_run=6,
            malfunction=8,
            rush_hour=2,
            weather=5,
            other=6,
        )
    )


def test_attributed_delays_sum_to_monthly_totals(spark, awkward_dir):
    attribution_df = delay_cause_attribution(spark, awkward_dir)
    expected_sql = """
        SELECT year(service_date) AS year, month(service_date) AS month,
               sum(delay_minutes)::DOUBLE AS "sum(delay_minutes)", 1::DOUBLE AS "sum(share)"
        FROM stop_times WHERE delay_minutes IS NOT NULL GROUP BY ALL"""
    monthly_totals_df = attribution_df.groupBy("year", "month").sum(
        "delay_minutes", "share"
    )
    assert_matches_sql(monthly_totals_df, expected_sql, awkward_dir)
