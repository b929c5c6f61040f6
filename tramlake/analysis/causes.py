"""Delay cause analysis: traffic volume, rush hours, weather, malfunctions and propagated delay."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    covar_pop,
    expr,
    lag,
    lit,
    stddev_pop,
    var_pop,
    when,
)

from tramlake.analysis.runs import turnarounds, with_malfunction_flag
from tramlake.functions.clock import clock_hour, clock_seconds, is_rush_hour
from tramlake.functions.dates import (
    MONTH_KEY,
    is_weekend,
    midnight_seconds,
    year_and_month,
)
from tramlake.functions.measures import one_if, ratio, zero_if_null
from tramlake.operators.frames import literal_frame, union_by_name
from tramlake.operators.olap import sums, aggregate_measures
from tramlake.sources.attributes import with_day_type
from tramlake.sources.schemas import CALL_KEY, RUN_KEY
from tramlake.sources.tables import Sources, as_cells
from tramlake.sources.weather import is_wet, with_weather, with_wet_day
from tramlake.storage.workspace import materialize

REGRESSION_TERMS = [
    "intercept",
    "stop_sequence",
    "rush_hour",
    "weekend",
    "wet_day",
    "after_malfunction",
]
TRACED_CAUSES = ["earlier_stop", "earlier_run", "malfunction"]
CAUSES = [*TRACED_CAUSES, "rush_hour", "weather", "other"]


def traffic_delay_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Correlate daily call count with mean delay per call for each route.

    The correlation is null if either variable is constant. The slope is null if the call count is
    constant.
    """
    daily_df = aggregate_measures(
        Sources(spark, source_dir).call_cells(), ["route_id", "service_date"]
    )
    # Scale both operands to integers so that equal averages produce identical floating-point values.
    mean_delay = ratio(col("delay_minutes") * 100, col("operations") * 100)
    x, y = col("operations"), col("average")
    x_varies = F.min(x) < F.max(x)
    y_varies = F.min(y) < F.max(y)
    covariance = when(y_varies, covar_pop(x, y)).otherwise(0)
    correlation = ratio(covariance, stddev_pop(x) * stddev_pop(y))
    return (
        daily_df.withColumn("average", mean_delay)
        .groupBy("route_id")
        .agg(
            count("*").alias("days"),
            when(x_varies & y_varies, correlation).alias("correlation"),
            when(x_varies, ratio(covariance, var_pop(x))).alias("slope"),
        )
    )


def abnormal_delay_days(
    spark: SparkSession, source_dir: str, spreads: float = 3, min_days: int = 8
) -> DataFrame:
    """Return each route's outlier days by mean delay, with malfunction counts and weather.

    The ``usual_limit`` threshold is Q3 + ``spreads`` * IQR of the route's daily mean delays, which
    is robust to the outliers themselves. Routes with fewer than ``min_days`` measured days fall
    back to a threshold computed across all routes.
    """
    sources = Sources(spark, source_dir)
    measured_df = as_cells(sources.calls().filter("delay_minutes IS NOT NULL"))
    daily_df = materialize(
        with_malfunction_flag(
            aggregate_measures(measured_df, ["route_id", *RUN_KEY]), sources.reports()
        )
        .groupBy("route_id", "service_date")
        .agg(
            F.sum("operations").alias("measured"),
            ratio(F.sum("delay_minutes"), F.sum("operations")).alias("mean_delay"),
            count_if("has_malfunction").alias("runs_with_malfunction"),
        )
    )
    # Each window partition has one row per date, regardless of the route's traffic volume.
    route_window = Window.partitionBy("route_id")
    q1, q3 = (
        expr(f"PERCENTILE_DISC({quartile}) WITHIN GROUP (ORDER BY mean_delay)")
        for quartile in (0.25, 0.75)
    )
    route_threshold = q3.over(route_window) + spreads * (
        q3.over(route_window) - q1.over(route_window)
    )
    network_threshold = daily_df.agg(q3 + spreads * (q3 - q1)).scalar()
    has_enough_days = count("*").over(route_window) >= min_days
    threshold = (
        when(has_enough_days, route_threshold)
        .otherwise(network_threshold)
        .alias("usual_limit")
    )
    with_threshold_df = daily_df.select(
        *daily_df.columns[:-1], threshold, "runs_with_malfunction"
    )
    outliers_df = with_threshold_df.filter("mean_delay > usual_limit")
    return with_wet_day(outliers_df, sources.table("weather")).select(
        *with_threshold_df.columns, "wet_day"
    )


def delay_factor_regression(spark: SparkSession, source_dir: str) -> DataFrame:
    """Regress delay minutes on stop sequence, rush hours, weekends, wet days and malfunctions.

    Uses ordinary least squares. Spark aggregates the calls into exact sums for the six normal
    equations, which are solved with rational arithmetic. A singular system is therefore detected
    exactly and yields null coefficients.
    """
    cells_df = aggregate_measures(
        _build_regression_features(Sources(spark, source_dir)), REGRESSION_TERMS
    )
    sum_exprs = [
        expr(f"SUM(CAST({term} AS DECIMAL(5,0)) * {factor})")
        for term in REGRESSION_TERMS
        for factor in [
            *(f"{other_term} * operations" for other_term in REGRESSION_TERMS),
            "delay_minutes",
        ]
    ]
    entries = [Fraction(total or 0) for total in cells_df.agg(*sum_exprs).first()]
    num_cols = len(REGRESSION_TERMS) + 1
    coefficients = _solve_normal_equations(
        [entries[i : i + num_cols] for i in range(0, len(entries), num_cols)]
    )
    rows = [
        (term, float(coefficients[i]) if coefficients else None, int(entries[0]))
        for i, term in enumerate(REGRESSION_TERMS)
    ]
    return literal_frame(
        spark, rows, "term string, coefficient double, observations bigint"
    )


def delay_cause_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attribute each month's delay minutes to six causes that sum to the monthly total.

    Three causes are traced per call: delay propagated from the previous stop (``earlier_stop``),
    delay carried over from the previous run after the layover (``earlier_run``), and delay
    recorded in malfunction reports (``malfunction``).

    The residual is compared with baselines from the same month. ``rush_hour`` is the excess in
    working-day peak hours over dry off-peak hours. ``weather`` is the excess in rain or snow over
    dry hours with the same rush-hour flag. ``other`` is the remainder, including early running.
    Excess values may be negative.
    """
    calls_df = _decompose_call_delays(Sources(spark, source_dir))
    cells_df = aggregate_measures(
        calls_df,
        [*MONTH_KEY, "rush", "wet"],
        ["operations", "untraced", *TRACED_CAUSES],
    )
    rush, wet = col("rush"), col("wet")

    def mean_residual(condition: Column) -> Column:
        return ratio(
            *(F.sum(when(condition, col(c))) for c in ("untraced", "operations"))
        )

    def excess_delay(
        condition: Column, baseline: Column, is_affected: Column
    ) -> Column:
        affected_count = F.sum(when(is_affected, col("operations")))
        return zero_if_null(
            (mean_residual(condition) - mean_residual(baseline)) * affected_count
        )

    rush_hour_delay = excess_delay(rush & ~wet, ~rush & ~wet, is_affected=rush)
    weather_delay = sum(
        excess_delay(period & wet, period & ~wet, period & wet)
        for period in (rush, ~rush)
    )
    monthly_df = cells_df.groupBy(*MONTH_KEY).agg(
        *sums(TRACED_CAUSES),
        rush_hour_delay.alias("rush_hour"),
        weather_delay.alias("weather"),
        (F.sum("untraced") - rush_hour_delay - weather_delay).alias("other"),
        expr(f"SUM({' + '.join(['untraced', *TRACED_CAUSES])}) AS total"),
    )
    by_cause_df = monthly_df.unpivot(
        [*MONTH_KEY, "total"], CAUSES, "cause", "delay_minutes"
    )
    return by_cause_df.withColumn("share", ratio("delay_minutes", "total")).drop(
        "total"
    )


def _build_regression_features(sources: Sources) -> DataFrame:
    first_fault_df = (
        sources.reports()
        .groupBy(*RUN_KEY)
        .agg(F.min("stop_sequence").alias("first_fault"))
    )
    calls_df = with_wet_day(sources.measured_calls(), sources.table("weather"))
    return calls_df.join(first_fault_df, RUN_KEY, "left").withColumns(
        {
            "operations": lit(1),
            "intercept": lit(1),
            "rush_hour": one_if(is_rush_hour(clock_hour("arrival_time"))),
            "weekend": one_if(is_weekend("service_date")),
            "wet_day": one_if(col("wet_day")),
            "after_malfunction": one_if(col("stop_sequence") >= col("first_fault")),
        }
    )


def _solve_normal_equations(matrix: list[list[Fraction]]) -> list[Fraction] | None:
    """Solve an augmented matrix by Gauss-Jordan elimination. Return None if singular (zero pivot)."""
    for i in range(len(matrix)):
        if matrix[i][i] == 0:
            return None
        pivot_row = [entry / matrix[i][i] for entry in matrix[i]]
        matrix = [
            [a - row[i] * b for a, b in zip(row, pivot_row, strict=True)]
            for row in matrix
        ]
        matrix[i] = pivot_row
    return [row[-1] for row in matrix]


def _decompose_call_delays(sources: Sources) -> DataFrame:
    """Split each non-null delay into traced causes and a residual, and add rush and wet flags."""
    delay = col("delay_minutes")
    planned_time = midnight_seconds("service_date") + clock_seconds("arrival_time")
    is_peak = (col("day_type") == "working") & is_rush_hour(clock_hour("arrival_time"))
    calls_df = with_day_type(sources.calls().filter(delay.isNotNull()), sources)
    calls_df = with_weather(calls_df, sources.table("weather"), planned_time).select(
        *CALL_KEY, delay, is_peak.eqNullSafe(True).alias("rush"), is_wet().alias("wet")
    )
    carryover_df = turnarounds(sources.measured_calls()).filter("layover_seconds >= 0")
    carryover_df = carryover_df.selectExpr(
        *CALL_KEY,
        "CAST(end_delay - layover_seconds / 60 AS DECIMAL(10,2)) AS left_over",
    )
    reported_delays_df = (
        sources.reports()
        .selectExpr(*CALL_KEY, "delay_caused_minutes AS claimed")
        .dropna()
    )
    # Attach carryover and reported delays to each call via a union and the run window to avoid two joins.
    run_window = Window.partitionBy(*RUN_KEY).orderBy("stop_sequence")
    previous_delay = lag(delay).over(run_window)
    per_call_exprs = {
        c: F.max(c).over(run_window.rangeBetween(0, 0))
        for c in ("left_over", "claimed")
    }
    decomposed_df = (
        union_by_name(
            [
                calls_df,
                carryover_df,
                aggregate_measures(reported_delays_df, CALL_KEY, ["claimed"]),
            ]
        )
        .withColumns(per_call_exprs)
        .filter(delay.isNotNull())
        .withColumns(
            {"delay_before": previous_delay, "untraced": delay, "operations": lit(1)}
        )
        .withColumns(year_and_month("service_date"))
    )
    for cause, limit_col in zip(
        TRACED_CAUSES, ["delay_before", "left_over", "claimed"], strict=True
    ):
        cause_delay = expr(
            f"CAST(GREATEST(LEAST(untraced, IFNULL({limit_col}, 0)), 0) AS DECIMAL(9,2))"
        )
        decomposed_df = decomposed_df.withColumns(
            {cause: cause_delay, "untraced": col("untraced") - cause_delay}
        )
    return decomposed_df
