"""Delay distribution analysis: exact and approximate percentiles, concentration and hotspots."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, percentile_approx, year

from tramlake.functions.clock import clock_hour, is_valid_clock_time
from tramlake.functions.measures import as_double, is_late, ratio
from tramlake.operators.olap import axis_total, sums
from tramlake.operators.ordered import quantile_picks, ranked_histogram
from tramlake.sources.schemas import RUN_KEY
from tramlake.sources.tables import Sources

PERCENTILES = {
    "p50": Fraction(50, 100),
    "p90": Fraction(90, 100),
    "p99": Fraction(99, 100),
}


def delay_percentiles_by_route(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute exact delay percentiles per route, plus a network-wide row with a null route ID.

    Percentiles are computed from a histogram of distinct delays to avoid sorting the calls.
    """
    group_cols = ["route_id", "delay_minutes"]
    histogram_df = (
        Sources(spark, source_dir)
        .calls()
        .filter("delay_minutes IS NOT NULL")
        .groupBy(*group_cols)
        .count()
        .groupingSets([group_cols, ["delay_minutes"]], *group_cols)
        .agg(*sums(["count"]))
    )
    by_route = ranked_histogram(histogram_df, ["route_id"], "delay_minutes").groupBy(
        "route_id"
    )
    return by_route.agg(
        F.sum("count").alias("measured"),
        *quantile_picks("delay_minutes", PERCENTILES),
        F.max("delay_minutes").alias("max_delay"),
    )


def approx_delay_percentiles(
    spark: SparkSession, source_dir: str, rank_error: float = 0.001
) -> DataFrame:
    """Estimate delay percentiles per stop and year using bounded-size quantile sketches."""
    quantiles = [float(quantile) for quantile in PERCENTILES.values()]
    estimates = percentile_approx(
        as_double("delay_minutes"), quantiles, int(1 / rank_error)
    )
    return (
        Sources(spark, source_dir)
        .calls()
        .filter("delay_minutes IS NOT NULL")
        .groupBy("stop_id", year("service_date").alias("year"))
        .agg(
            count("*").alias("measured"),
            *(estimates[i].alias(name) for i, name in enumerate(PERCENTILES)),
        )
    )


def approx_frequent_late_spots(
    spark: SparkSession, source_dir: str, min_share: float = 0.002
) -> DataFrame:
    """Return the (stop, hour) pairs with at least ``min_share`` of all seriously late calls.

    There are only 24 counters per stop and they are partially aggregated before the shuffle, so
    exact counting costs no more than a frequent-items sketch. The result is therefore exact.
    """
    late_counts_df = (
        Sources(spark, source_dir)
        .calls()
        .filter(is_late() & is_valid_clock_time("arrival_time"))
        .groupBy("stop_id", clock_hour("arrival_time").alias("hour"))
        .agg(count("*").alias("late_calls"))
    )
    with_total_df = late_counts_df.withColumn(
        "late_total", late_counts_df.agg(F.sum("late_calls")).scalar()
    )
    return with_total_df.filter(col("late_calls") >= col("late_total") * min_share)


def run_delay_pareto(
    spark: SparkSession, source_dir: str, buckets: int = 100
) -> DataFrame:
    """Split runs into equal-sized buckets by descending lateness and compute cumulative shares.

    A run's lateness is the sum of its positive delays. Tied runs occupy a contiguous rank range,
    which is split across buckets arithmetically to avoid ranking every run.
    """
    histogram_df = (
        Sources(spark, source_dir)
        .calls()
        .groupBy(*RUN_KEY)
        .agg(expr("CAST(SUM(GREATEST(delay_minutes, 0)) AS DECIMAL(14,2)) AS lateness"))
        .groupBy("lateness")
        .count()
    )
    rank_ranges_df = ranked_histogram(histogram_df, [], "lateness").selectExpr(
        "lateness",
        f"{int(buckets)} AS buckets",
        "rows_in_group AS n",
        "rows_in_group - rows_below - count AS first_rank",
        "rows_in_group - rows_below - 1 AS last_rank",
    )
    bucket_index_sql = (
        "EXPLODE(SEQUENCE(first_rank * buckets DIV n, last_rank * buckets DIV n))"
    )
    first_rank_sql = "GREATEST(first_rank, (index * n + buckets - 1) DIV buckets)"
    last_rank_sql = "LEAST(last_rank, ((index + 1) * n - 1) DIV buckets)"
    cumulative_lateness = F.sum("lateness_minutes").over(Window.orderBy("bucket"))
    return (
        rank_ranges_df.withColumn("index", expr(bucket_index_sql))
        .withColumn("runs", expr(f"{last_rank_sql} - {first_rank_sql} + 1"))
        .filter("runs > 0")
        .groupBy(expr("INT(index + 1) AS bucket"))
        .agg(
            F.sum("runs").alias("runs"),
            F.sum(col("lateness") * col("runs")).alias("lateness_minutes"),
            F.min("lateness").cast("double").alias("min_lateness"),
        )
        .withColumn(
            "cumulative_share",
            ratio(cumulative_lateness, axis_total("lateness_minutes")),
        )
        .withColumn("lateness_minutes", as_double("lateness_minutes"))
    )
