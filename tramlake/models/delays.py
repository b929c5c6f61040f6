"""Delay models: final delay of a run in progress, and daily route forecasts for the year ahead."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    cos,
    count,
    count_if,
    dayofyear,
    explode,
    expr,
    greatest,
    least,
    lit,
    month,
    percentile_approx,
    pi,
    when,
)

from tramlake.analysis.runs import at_first_call, final_delay
from tramlake.functions.clock import clock_hour, is_rush_hour
from tramlake.functions.dates import is_weekend
from tramlake.functions.measures import exact_mean, zero_if_null
from tramlake.models.fitting import (
    NUM_HASH_FEATURES,
    TRAINING_CUTOFF,
    FeatureSpec,
    FeatureStats,
    with_estimate,
)
from tramlake.operators.joins import lookup
from tramlake.sources.attributes import with_day_type
from tramlake.sources.schemas import RUN_KEY
from tramlake.sources.tables import Sources
from tramlake.storage.workspace import materialize
from tramlake.warehouse.calendar import Calendar

# Fraction of delay changes to winsorize in each tail. Outliers are mostly measurement errors or
# unpredictable breakdowns, so clipping them fits the model to typical runs instead of a long tail.
ERRATIC_GAINS = 0.05

# A forecast effect estimated from this many days is shrunk by half.
SHRINKAGE_PRIOR_DAYS = 10


def predict_final_delay(
    spark: SparkSession,
    source_dir: str,
    model_dir: str | None = None,
    known_stops: int = 5,
    training_cutoff: date = TRAINING_CUTOFF,
    num_hash_features: int = NUM_HASH_FEATURES,
) -> DataFrame:
    """Predict the final delay of each run on or after ``training_cutoff`` from its first stops.

    The model estimates the remaining change in delay from the current delay, route, season and
    number of remaining rush-hour stops. The current delay is the median of the last three known
    stops, which makes it robust to a single bad measurement, and is never clipped in the
    prediction. All clipping bounds and scales are computed from the training runs.
    """
    sequence = col("stop_sequence")
    delay = col("delay_minutes")
    is_remaining = sequence > known_stops
    is_recent = sequence.between(known_stops - 2, known_stops)
    runs = materialize(
        Sources(spark, source_dir)
        .calls()
        .groupBy(*RUN_KEY)
        .agg(
            at_first_call("route_id"),
            F.max(when(sequence == known_stops, delay))
            .cast("double")
            .alias("known_delay"),
            F.max(when(is_recent, delay)).alias("highest"),
            F.min(when(is_recent, delay)).alias("lowest"),
            F.sum(when(is_recent, delay)).alias("total"),
            count(when(is_recent, delay)).alias("measured"),
            count_if(is_remaining).alias("ahead"),
            count_if(is_remaining & is_rush_hour(clock_hour("arrival_time"))).alias(
                "ahead_in_rush"
            ),
            count_if(is_remaining & delay.isNotNull()).alias("measured_ahead"),
            final_delay().cast("double").alias("final_delay"),
        )
        .filter("known_delay IS NOT NULL AND measured_ahead > 0")
    )
    is_training = col("service_date") < training_cutoff
    closest_to_zero = "IF(ABS(lowest) < ABS(highest), lowest, highest)"
    current_delay = expr(
        f"DOUBLE(IF(measured = 3, total - highest - lowest, {closest_to_zero}))"
    )
    deviation = col("known_delay") - current_delay
    target = col("final_delay") - current_delay
    delay_stats, deviation_stats = FeatureStats.of(
        runs.filter(is_training), current_delay, deviation
    )
    (target_stats,) = FeatureStats.of(
        runs.filter(is_training), target, tail=ERRATIC_GAINS
    )
    centered_delay = delay_stats.clip(current_delay) - delay_stats.median
    is_weekday = ~is_weekend("service_date")
    features = FeatureSpec(
        numbers={
            "small_delay": least(centered_delay, lit(0)),
            "last_jump": deviation_stats.clip(deviation),
            "recoverable_delay": greatest(centered_delay, lit(0)) * col("ahead"),
            "stops_ahead": col("ahead"),
            "rush_stops_ahead": when(is_weekday, col("ahead_in_rush")),
            "weekday": is_weekday,
            "winter": cos(dayofyear("service_date") * 2 * pi() / 365),
        },
        categories={"route": col("route_id")},
        hash_slots=num_hash_features,
    )
    training = runs.filter(is_training).withColumn(
        "label", target_stats.clip(target) / target_stats.width
    )
    return with_estimate(
        runs.filter(~is_training), training, features, model_dir
    ).select(
        *RUN_KEY,
        "final_delay",
        (current_delay + col("estimate") * target_stats.width).alias("predicted_delay"),
    )


def forecast_route_delay(
    spark: SparkSession, source_dir: str, year: int = 2025, training_years: int = 2
) -> DataFrame:
    """Forecast each route's daily mean delay for a year, alongside actuals where available.

    The forecast is the network-wide median plus additive effects for day type, route and month.
    Each effect is the median residual after the previous effects, shrunk toward zero based on its
    sample size, so gaps and short histories fall back to the more general estimate.
    """
    sources = Sources(spark, source_dir)
    horizon = Calendar.of_year(year)
    keys = ["route_id", "service_date"]
    daily_delays = materialize(
        sources.calls()
        .filter(
            Calendar(date(year - training_years, 1, 1), horizon.last_day).holds(
                "service_date"
            )
        )
        .filter("delay_minutes IS NOT NULL")
        .groupBy(*keys)
        .agg(exact_mean("delay_minutes").alias("actual_delay"))
    )
    history = daily_delays.filter(col("service_date") < horizon.first_day)
    forecast_dates = explode(F.sequence(lit(horizon.first_day), lit(horizon.last_day)))
    forecast = (
        history.select("route_id").distinct().withColumn("service_date", forecast_dates)
    )

    median_delay = history.agg(percentile_approx("actual_delay", 0.5)).first()[0]
    initial_columns = {
        "month": month("service_date"),
        "forecast_delay": lit(median_delay).cast("double"),
    }
    history, forecast = (
        with_day_type(df, sources).withColumns(initial_columns)
        for df in (history, forecast)
    )
    median_residual = percentile_approx(
        col("actual_delay") - col("forecast_delay"), 0.5
    )
    shrinkage = count("*") / (count("*") + SHRINKAGE_PRIOR_DAYS)
    for factor in ("day_type", "route_id", "month"):
        effects = materialize(
            history.groupBy(factor).agg((median_residual * shrinkage).alias("effect"))
        )
        history, forecast = (
            _with_effect(df, effects, factor) for df in (history, forecast)
        )
    return forecast.join(daily_delays, keys, "left").select(
        *keys, "actual_delay", "forecast_delay"
    )


def _with_effect(df: DataFrame, effects: DataFrame, factor: str) -> DataFrame:
    adjusted = col("forecast_delay") + zero_if_null("effect")
    return (
        lookup(df, effects, [factor])
        .withColumn("forecast_delay", adjusted)
        .drop("effect")
    )
