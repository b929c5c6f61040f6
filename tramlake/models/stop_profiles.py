"""Cluster stops by their time-of-day delay profile."""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, row_number, when

from tramlake.functions.clock import AFTERNOON_PEAK, MORNING_PEAK, clock_hour
from tramlake.functions.measures import ratio
from tramlake.operators.olap import aggregate_measures
from tramlake.session import run_concurrently
from tramlake.sources.tables import Sources, as_cells
from tramlake.storage.workspace import materialize

PROFILE_COLUMNS = ["morning_delay", "afternoon_delay", "other_delay"]
KMEANS_RUNS = 3
MAX_KMEANS_RUNS = 21


def stop_profiles(sources: Sources) -> DataFrame:
    """Compute each stop's mean delay in the morning peak, the afternoon peak and off-peak hours.

    A period with no calls at the stop falls back to the stop's overall mean delay.
    """
    calls_df = as_cells(sources.measured_calls()).withColumn(
        "hour", clock_hour("arrival_time")
    )
    is_am_peak, is_pm_peak = (
        col("hour").between(*peak) for peak in (MORNING_PEAK, AFTERNOON_PEAK)
    )
    period_means = [
        ratio(
            *(
                F.sum(when(in_period, col(name)))
                for name in ("delay_minutes", "operations")
            )
        )
        for in_period in (is_am_peak, is_pm_peak, ~is_am_peak & ~is_pm_peak)
    ]
    overall_mean = ratio(F.sum("delay_minutes"), F.sum("operations"))
    aggs = [
        coalesce(m, overall_mean).alias(name)
        for m, name in zip(period_means, PROFILE_COLUMNS, strict=True)
    ]
    return (
        aggregate_measures(calls_df, ["stop_id", "hour"]).groupBy("stop_id").agg(*aggs)
    )


def cluster_stop_profiles(
    spark: SparkSession, source_dir: str, clusters: int = 4
) -> DataFrame:
    """Return each stop's delay profile and ``cluster``, numbered from 0 by increasing delay.

    K-means can converge to a local optimum around a few outliers, so it is run with several seeds
    and the lowest-cost model with no empty cluster is kept. If there are no more distinct profiles
    than clusters, each profile becomes its own cluster.
    """
    profiles_df = materialize(stop_profiles(Sources(spark, source_dir)))
    distinct_df = profiles_df.select(*PROFILE_COLUMNS).distinct()
    if distinct_df.count() <= clusters:
        delay_window = Window.orderBy(
            expr(" + ".join(PROFILE_COLUMNS)), *PROFILE_COLUMNS
        )
        clusters_df = distinct_df.withColumn(
            "cluster", row_number().over(delay_window) - 1
        )
        return profiles_df.join(clusters_df, PROFILE_COLUMNS).select(
            "stop_id", *PROFILE_COLUMNS, "cluster"
        )
    features_df = VectorAssembler(
        inputCols=PROFILE_COLUMNS, outputCol="features"
    ).transform(profiles_df)
    model = _fit_best_kmeans(features_df, clusters)
    cluster_ranks = np.sum(model.clusterCenters(), axis=1).argsort().argsort().tolist()
    cluster = lit(cluster_ranks)[col("prediction")].alias("cluster")
    return model.transform(features_df).select("stop_id", *PROFILE_COLUMNS, cluster)


def _fit_best_kmeans(features_df: DataFrame, num_clusters: int) -> KMeansModel:
    for first_seed in range(0, MAX_KMEANS_RUNS, KMEANS_RUNS):
        estimators = [
            KMeans(k=num_clusters, seed=first_seed + n) for n in range(KMEANS_RUNS)
        ]
        models = run_concurrently(
            features_df.sparkSession, *(partial(e.fit, features_df) for e in estimators)
        )
        if valid_models := [
            model for model in models if all(model.summary.clusterSizes)
        ]:
            return min(valid_models, key=lambda model: model.summary.trainingCost)
    raise RuntimeError(
        f"k-means left a cluster empty in all of {MAX_KMEANS_RUNS} starts"
    )
