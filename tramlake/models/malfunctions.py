"""Predict which runs will have a malfunction and which malfunctions can be repaired on site."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    isnull,
    lit,
    log1p,
    lower,
    trim,
    year,
)

from tramlake.analysis.runs import with_malfunction_flag
from tramlake.functions.clock import clock_seconds, is_rush_hour
from tramlake.functions.dates import midnight_seconds
from tramlake.models.fitting import (
    NUM_HASH_FEATURES,
    TRAINING_CUTOFF,
    FeatureSpec,
    FeatureStats,
    with_probability,
)
from tramlake.operators.joins import lookup
from tramlake.sources.schemas import RUN_KEY
from tramlake.sources.tables import Sources
from tramlake.sources.weather import is_wet, with_weather
from tramlake.storage.workspace import materialize
from tramlake.warehouse.depot_files import (
    MALFUNCTION_LOADER,
    TRAM_LOADER,
    with_malfunction_id,
    with_tram_id,
)


def predict_on_site_repair(
    spark: SparkSession,
    source_dir: str,
    model_dir: str | None = None,
    training_ends: date = TRAINING_CUTOFF,
    hash_slots: int = NUM_HASH_FEATURES,
) -> DataFrame:
    """Predict the probability of an on-site repair for each report on or after ``training_ends``.

    The features are those available when the malfunction is reported: its catalogue type, the
    delay it caused, and whether it was found in the depot.
    """
    sources = Sources(spark, source_dir)
    catalogue_df = with_malfunction_id(MALFUNCTION_LOADER.members(sources))
    catalogue_df = catalogue_df.select("malfunction_id", "malfunction_type")
    reports_df = materialize(
        lookup(sources.reports(), catalogue_df, ["malfunction_id"]).selectExpr(
            "report_id",
            "DATE(reported_at) AS reported_on",
            "trip_id",
            "malfunction_type",
            "delay_caused_minutes",
            "is_on_site_repair",
        )
    )
    features = FeatureSpec(
        numbers={
            "found_in_depot": isnull("trip_id"),
            "delay_unknown": isnull("delay_caused_minutes"),
            "log_delay": log1p(greatest("delay_caused_minutes", lit(0))),
        },
        categories={"type": lower(trim("malfunction_type"))},
        hash_slots=hash_slots,
    )
    is_before_cutoff = col("reported_on") < training_ends
    label = col("is_on_site_repair")
    train_df = reports_df.filter(is_before_cutoff & label.isNotNull()).withColumn(
        "label", label
    )
    scored_df = with_probability(
        reports_df.filter(~is_before_cutoff), train_df, features, model_dir
    )
    return scored_df.select("report_id", "is_on_site_repair", "probability")


def predict_run_malfunction(
    spark: SparkSession,
    source_dir: str,
    model_dir: str | None = None,
    training_ends: date = TRAINING_CUTOFF,
    hash_slots: int = NUM_HASH_FEATURES,
) -> DataFrame:
    """Predict the malfunction risk of each run on or after ``training_ends``.

    The features are those available before the run starts: the tram's model and age, the planned
    start time, and the weather.
    """
    sources = Sources(spark, source_dir)
    runs_df = sources.calls().groupBy(*RUN_KEY)
    runs_df = runs_df.agg(
        expr("MIN_BY(tram_id, IF(tram_id IS NULL, NULL, stop_sequence)) AS tram_id"),
        F.min(clock_seconds("arrival_time")).alias("planned_start"),
    )
    runs_df = with_malfunction_flag(runs_df, sources.reports())
    trams_df = with_tram_id(TRAM_LOADER.members(sources)).select(
        "tram_id", "model", "production_year"
    )
    just_before_start = midnight_seconds("service_date") + col("planned_start") - 1
    runs_df = lookup(runs_df, trams_df, ["tram_id"])
    runs_df = materialize(
        with_weather(runs_df, sources.table("weather"), just_before_start)
    )
    is_before_cutoff = col("service_date") < training_ends
    tram_age = year("service_date") - col("production_year")
    (age_stats,) = FeatureStats.of(runs_df.filter(is_before_cutoff), tram_age)
    features = FeatureSpec(
        numbers={
            "tram_age": age_stats.clip(tram_age),
            "rush_hour": is_rush_hour(expr("planned_start DIV 3600 % 24")),
            "wet": is_wet(),
            "severe_weather": col("conditions").isin("heavy rain", "snow"),
        },
        categories={"model": lower(trim("model"))},
        hash_slots=hash_slots,
    )
    train_df = runs_df.filter(is_before_cutoff).withColumn(
        "label", col("has_malfunction")
    )
    scored_df = with_probability(
        runs_df.filter(~is_before_cutoff), train_df, features, model_dir
    )
    return scored_df.select(
        *RUN_KEY, "has_malfunction", col("probability").alias("risk")
    )
