"""Model tests: accuracy on a time-based holdout, edge cases and data leakage."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from functools import partial
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import avg, expr

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    call,
    make_file_line_rows,
    report,
    collect_sorted_rows,
    run_sql,
    side_by_side,
)
from tramlake.catalogue import jobs
from tramlake.models.delays import forecast_route_delay, predict_final_delay
from tramlake.models.malfunctions import predict_on_site_repair, predict_run_malfunction
from tramlake.models.stop_profiles import PROFILE_COLUMNS, cluster_stop_profiles
from tramlake.session import run_concurrently
from tramlake.sources.schemas import RUN_KEY

PAST = date(2024, 3, 4)
HELD_OUT = date(2025, 3, 3)

FINAL_DELAYS_SQL = """
    SELECT trip_id, service_date, arg_max(delay_minutes, stop_sequence)::DOUBLE AS final_delay
    FROM stop_times WHERE delay_minutes IS NOT NULL
    GROUP BY ALL HAVING bool_or(stop_sequence = 5) AND max(stop_sequence) > 5"""
DAILY_MEANS_SQL = """
    SELECT route_id, service_date, avg(delay_minutes) AS actual_delay
    FROM stop_times WHERE delay_minutes IS NOT NULL GROUP BY ALL"""

# Each model's prediction column and the SQL query for the rows it must score.
SCORED_ROWS = {
    "predict_final_delay": (
        "predicted_delay",
        f"FROM ({FINAL_DELAYS_SQL}) WHERE year(service_date) >= 2025",
    ),
    "predict_on_site_repair": (
        "probability",
        "SELECT report_id, is_on_site_repair FROM {current_reports} WHERE year(reported_at) > 2024",
    ),
    "predict_run_malfunction": (
        "risk",
        """SELECT trip_id, service_date, count(report_id) > 0 AS has_malfunction
           FROM stop_times LEFT JOIN {current_reports} USING (trip_id, service_date)
           WHERE year(service_date) >= 2025 GROUP BY ALL""",
    ),
    "forecast_route_delay": (
        "forecast_delay",
        f"""FROM (SELECT route_id, DATE '2025-01-01' + unnest(range(365))::INT AS service_date
                  FROM ({DAILY_MEANS_SQL}) WHERE year(service_date) IN (2023, 2024) GROUP BY route_id)
            LEFT JOIN ({DAILY_MEANS_SQL}) USING (route_id, service_date)""",
    ),
    "cluster_stop_profiles": (
        "cluster",
        """SELECT stop_id,
                  ifnull(avg(d) FILTER (h IN (6, 7, 8)), avg(d)) AS morning_delay,
                  ifnull(avg(d) FILTER (h IN (15, 16, 17)), avg(d)) AS afternoon_delay,
                  ifnull(avg(d) FILTER (h NOT IN (6, 7, 8, 15, 16, 17)), avg(d)) AS other_delay
           FROM (SELECT stop_id, delay_minutes AS d, split_part(arrival_time, ':', 1)::INT % 24 AS h
                 FROM stop_times WHERE arrival_time SIMILAR TO '[0-9]?[0-9](:[0-5][0-9]){2}')
           WHERE d IS NOT NULL GROUP BY stop_id""",
    ),
}


def area_under_curve(scored_df, label_col: str, score_col: str) -> float:
    pdf = pd.DataFrame(
        collect_sorted_rows(scored_df.dropna(subset=label_col), label_col, score_col),
        columns=["y", "score"],
    )
    positives, negatives = pdf.y.sum(), (~pdf.y).sum()
    return (pdf.score.rank()[pdf.y].sum() / positives - (positives + 1) / 2) / negatives


def relative_mae(
    scored_df, label_col: str, prediction_col: str, constant: float
) -> float:
    """Return the mean absolute error relative to a baseline that always predicts ``constant``."""
    actuals, predictions = np.array(
        collect_sorted_rows(
            scored_df.dropna(subset=label_col), label_col, prediction_col
        )
    ).T
    return np.abs(actuals - predictions).mean() / np.abs(actuals - constant).mean()


@pytest.fixture(scope="module")
def outcomes(request, spark, awkward_dir, empty_dir):
    def check_predictions(dataset: str, model_name: str) -> None:
        source_dir = awkward_dir if dataset == "awkward" else empty_dir
        prediction_col, query = SCORED_ROWS[model_name]
        scored_df = jobs()[model_name](spark, source_dir)
        assert_matches_sql(scored_df.drop(prediction_col), query, source_dir)
        assert np.isfinite(
            np.array(collect_sorted_rows(scored_df, prediction_col), dtype=float)
        ).all()

    with side_by_side(request, check_predictions) as futures:
        yield futures


@pytest.mark.parametrize(
    "case",
    [(dataset, name) for dataset in ("awkward", "empty") for name in SCORED_ROWS],
    ids="-".join,
)
def test_every_row_gets_finite_prediction(outcomes, case):
    outcomes[case].result()


def test_final_delay_uses_early_stops_without_leakage_from_later_stops(
    spark, source_with, tmp_path
):
    def predict(holdout_offset: int, model_dir: str | None = None):
        calls = [
            call(
                trip,
                n,
                trip % 9 + n / 10 + (n > 5) * extra_delay,
                service_date=day,
                route_id=route,
            )
            for day, extra_delay, route in [
                (PAST, 0, 1),
                (HELD_OUT, holdout_offset, 404),
            ]
            for trip in range(40)
            for n in (1, 5, 8)
        ]
        return predict_final_delay(spark, source_with(stop_times=calls), model_dir)

    model_dir = str(tmp_path / "model")
    baseline_df, shifted_df = run_concurrently(
        spark, lambda: predict(0, model_dir), lambda: predict(50)
    )
    assert (
        relative_mae(baseline_df, "final_delay", "predicted_delay", constant=4.8) < 0.05
    )
    assert_same_rows(
        *(
            collect_sorted_rows(df, "trip_id", "predicted_delay")
            for df in (baseline_df, shifted_df)
        )
    )
    assert PipelineModel.load(model_dir).stages


def test_final_delay_beats_baseline_when_delays_are_shifted_scaled_or_growing(
    spark, data_dir, tmp_path
):
    def compute_error_ratio(scenario: str, delay_expr: str) -> float:
        calls_df = spark.read.parquet(str(data_dir / "sf0.01" / "stop_times.parquet"))
        calls_df = calls_df.withColumn(
            "delay_minutes", expr(delay_expr).cast("decimal(9,2)")
        )
        calls_df.write.parquet(str(tmp_path / scenario / "stop_times.parquet"))
        training_runs = calls_df.where(
            "delay_minutes IS NOT NULL AND YEAR(service_date) < 2025"
        ).groupBy(*RUN_KEY)
        is_eligible = expr(
            "BOOL_OR(stop_sequence = 5) AND MAX(stop_sequence) > 5 AS qualifies"
        )
        final_delays_df = training_runs.agg(
            expr("MAX_BY(delay_minutes, stop_sequence) AS final"), is_eligible
        )
        (mean,) = final_delays_df.where("qualifies").agg(avg("final")).first()
        scored_df = predict_final_delay(spark, str(tmp_path / scenario))
        return relative_mae(scored_df, "final_delay", "predicted_delay", float(mean))

    delay_exprs = {
        "shifted": "delay_minutes + 90",
        "scaled": "delay_minutes * 20",
        "growing": "delay_minutes + stop_sequence / 2",
    }
    ratios = run_concurrently(
        spark, *(partial(compute_error_ratio, *entry) for entry in delay_exprs.items())
    )
    assert max(ratios) <= 0.8, ratios


def test_on_site_repair_uses_fault_type_without_label_leakage(spark, source_with):
    def make_reports(day: date, first_id: int, on_site_fault: str) -> list[dict]:
        return [
            report(
                first_id + n,
                malfunction_id=fault,
                reported_at=datetime.fromordinal(day.toordinal()),
                is_on_site_repair=None if fault is None else fault == on_site_fault,
                repair_duration_minutes=5 if fault == on_site_fault else 500,
            )
            for n, fault in enumerate(["1", "2", "404", None] * 10)
        ]

    source_dir = source_with(
        malfunction_reports=make_reports(PAST, 0, "1")
        + make_reports(HELD_OUT, 100, "2"),
        malfunctions_csv=make_file_line_rows(1, "1,doors,", "2,motor,"),
    )
    probabilities = dict(
        collect_sorted_rows(
            predict_on_site_repair(spark, source_dir), "report_id", "probability"
        )
    )
    assert (
        probabilities[100] > 0.9
        and probabilities[101] < 0.1
        and len(probabilities) == 40
    )


def test_malfunction_risk_increases_with_tram_age(spark, source_with):
    runs = [(trip, day) for trip in range(60) for day in (PAST, HELD_OUT)]
    tram_ids = ["1", "2", None]
    source_dir = source_with(
        stop_times=[
            call(trip, service_date=day, tram_id=tram_ids[trip % 3])
            for trip, day in runs
        ],
        malfunction_reports=[
            report(t, trip_id=t, service_date=PAST) for t in range(0, 60, 6)
        ],
        trams_csv=make_file_line_rows(1, "1,Old,1975-01-01,", "2,New,2022-01-01,"),
    )
    risk = dict(
        collect_sorted_rows(
            predict_run_malfunction(spark, source_dir), "trip_id", "risk"
        )
    )
    assert 0.4 < risk[0] < 0.6 and 0 < risk[1] < risk[2] < 0.1


def test_models_train_on_single_run_without_malfunctions(spark, source_with):
    calls = [
        call(1, n, n, service_date=day) for day in (PAST, HELD_OUT) for n in (5, 6)
    ]
    source_dir = source_with(stop_times=calls)
    assert collect_sorted_rows(
        predict_final_delay(spark, source_dir), "predicted_delay"
    ) == [(6,)]
    assert collect_sorted_rows(predict_run_malfunction(spark, source_dir), "risk") == [
        (0,)
    ]


def test_forecast_learns_route_and_weekend_effects_without_holdout_leakage(
    spark, source_with
):
    days = [date(2024, 1, 1) + timedelta(n) for n in range(366)]
    calls = [
        call(
            route,
            delay=route + 2 * (day.weekday() < 5),
            service_date=day,
            route_id=route,
        )
        for day in days
        for route in (1, 2, 3)
    ]
    calls += [call(9, delay=3, route_id=9), call(1, delay=999, service_date=HELD_OUT)]
    forecast_df = forecast_route_delay(spark, source_with(stop_times=calls))
    for route, day, delay in collect_sorted_rows(
        forecast_df, "route_id", "service_date", "forecast_delay"
    ):
        base_delay = 2 if route == 9 else route
        assert delay == pytest.approx(base_delay + 2 * (day.weekday() < 5), abs=0.2)


@pytest.mark.parametrize("kinds, noise", [(4, 0.2), (3, 0)])
def test_stops_with_similar_profiles_share_cluster(spark, source_with, kinds, noise):
    rng = Random(1)
    profiles = [(9, 1, 1), (1, 9, 1), (1, 1, 9), (1, 1, 1)]
    calls = [
        call(
            stop,
            hour,
            mean + rng.random() * noise,
            stop_id=stop,
            arrival_time=f"{hour}:00:00",
        )
        for stop in range(24)
        for hour, mean in zip((31, 16, 12), profiles[stop % kinds], strict=True)
    ]
    clusters_df = cluster_stop_profiles(spark, source_with(stop_times=calls))
    pairs = {
        (stop % kinds, cluster)
        for stop, cluster in collect_sorted_rows(clusters_df, "stop_id", "cluster")
    }
    assert sorted(cluster for _, cluster in pairs) == list(range(kinds))


@pytest.fixture(scope="module")
def sample_dir(data_dir) -> str:
    return str(data_dir / "sf0.1")


def test_final_delay_mae_on_sample_network(spark, sample_dir):
    query = f"SELECT avg(final_delay) FROM ({FINAL_DELAYS_SQL}) WHERE year(service_date) < 2025"
    _, [(mean,)] = run_sql(query, sample_dir)
    scored_df = predict_final_delay(spark, sample_dir)
    assert relative_mae(scored_df, "final_delay", "predicted_delay", mean) <= 0.8


def test_on_site_repair_auc_on_sample_network(spark, sample_dir):
    scored_df = predict_on_site_repair(spark, sample_dir)
    assert area_under_curve(scored_df, "is_on_site_repair", "probability") >= 0.72


def test_malfunction_risk_auc_on_sample_network(spark, sample_dir):
    scored_df = predict_run_malfunction(spark, sample_dir)
    assert area_under_curve(scored_df, "has_malfunction", "risk") >= 0.62


def test_forecast_mae_on_sample_network(spark, sample_dir):
    training_sql = f"({DAILY_MEANS_SQL}) WHERE year(service_date) IN (2023, 2024)"
    _, [(mean,)] = run_sql(f"SELECT avg(actual_delay) FROM {training_sql}", sample_dir)
    forecast_df = forecast_route_delay(spark, sample_dir)
    assert relative_mae(forecast_df, "actual_delay", "forecast_delay", mean) < 1


def test_cluster_quality_on_sample_network(spark, sample_dir):
    stops_pdf = cluster_stop_profiles(spark, sample_dir).toPandas()
    cluster_deviations = stops_pdf[PROFILE_COLUMNS] - stops_pdf.groupby("cluster")[
        PROFILE_COLUMNS
    ].transform("mean")
    total_deviations = stops_pdf[PROFILE_COLUMNS] - stops_pdf[PROFILE_COLUMNS].mean()
    assert set(stops_pdf.cluster) == {0, 1, 2, 3}
    assert (
        stops_pdf.groupby("cluster")[PROFILE_COLUMNS]
        .mean()
        .sum(axis=1)
        .is_monotonic_increasing
    )
    assert (cluster_deviations**2).to_numpy().sum() <= 0.6 * (
        total_deviations**2
    ).to_numpy().sum()
