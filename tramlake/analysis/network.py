"""Graph analysis of call data: travel times, stop reachability and delay cascades."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, expr, lag, least

from tramlake.analysis.runs import consecutive_calls
from tramlake.functions import bucket_start
from tramlake.functions.measures import is_late
from tramlake.operators.frames import union_by_name
from tramlake.operators.graph import connected_components, shortest_paths
from tramlake.operators.joins import lookup, sift
from tramlake.operators.ordered import quantile_picks, ranked_histogram
from tramlake.session import run_concurrently
from tramlake.sources.schemas import CALL_KEY, RUN_KEY
from tramlake.sources.tables import Sources
from tramlake.storage.workspace import materialize

# Delays have a precision of 0.01 minutes, so actual times convert exactly to integer ticks.
TICKS_PER_SECOND = 10

DAY_STOP_KEY = ["service_date", "stop_id"]


def fastest_times_from_hub(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the shortest typical travel time from the busiest stop to each reachable stop.

    An edge connects two stops if trams travel directly from one to the other. Its weight is the
    lower median of the observed travel times. There is no transfer penalty.
    """
    sources = Sources(spark, source_dir)
    segments_df = (
        consecutive_calls(_get_calls_with_ticks(sources), ["stop_id", "at"])
        .selectExpr(
            "from_stop_id AS node", "stop_id AS next_node", "at - from_at AS duration"
        )
        .filter("node <> next_node AND duration > 0")
    )
    edge_key = ["node", "next_node"]
    histogram_df = ranked_histogram(
        segments_df.groupBy(*edge_key, "duration").count(), edge_key, "duration"
    )
    edges_df = histogram_df.groupBy(*edge_key).agg(
        *quantile_picks("duration", {"length": Fraction(1, 2)})
    )
    paths_df = shortest_paths(edges_df, _find_busiest_stop(sources).toDF("node"))
    return paths_df.selectExpr(
        "node AS stop_id", f"distance / {TICKS_PER_SECOND} AS travel_seconds", "links"
    )


def earliest_arrival_by_day(
    spark: SparkSession, source_dir: str, start_hour: int = 7
) -> DataFrame:
    """Compute the earliest actual arrival at each reachable stop per service day, starting from
    the busiest stop at ``start_hour`` with unlimited transfers.

    Each iteration allows one more transfer and processes all days together. A day has converged,
    and is excluded from later iterations, once none of its arrival times improve.
    """
    sources = Sources(spark, source_dir)
    start_ticks = start_hour * 3600 * TICKS_PER_SECOND
    eligible_df = (
        _get_calls_with_ticks(sources)
        .filter(col("at") >= start_ticks)
        .select(*CALL_KEY, "stop_id", "at")
    )
    calls_df, hubs = run_concurrently(
        spark, lambda: materialize(eligible_df), _find_busiest_stop(sources).collect
    )
    is_hub = col("stop_id").isin([hub.stop_id for hub in hubs])
    origins_df = calls_df.filter(is_hub).select(*DAY_STOP_KEY).distinct()
    reached_df = materialize(
        origins_df.selectExpr(
            "*", f"BIGINT({start_ticks}) AS earliest", "BIGINT(NULL) AS before"
        )
    )
    converged_dfs = []
    while not (
        improved_df := reached_df.filter("before IS NULL OR earliest < before")
    ).isEmpty():
        active_days_df = improved_df.select("service_date").distinct()
        converged_dfs.append(
            lookup(reached_df, active_days_df, ["service_date"], "anti")
        )
        reached_df = lookup(reached_df, active_days_df, ["service_date"], "semi")
        arrivals_df = _expand_frontier(
            reached_df, sift(calls_df, active_days_df, ["service_date"])
        )
        previous_earliest = F.min("earliest")
        reached_df = materialize(
            union_by_name([reached_df, arrivals_df])
            .groupBy(*DAY_STOP_KEY)
            .agg(
                least(previous_earliest, F.min("at")).alias("earliest"),
                previous_earliest.alias("before"),
            )
        )
    arrival_seconds = (col("earliest") / TICKS_PER_SECOND).alias("arrival_seconds")
    return (
        union_by_name([*converged_dfs, reached_df])
        .filter(~is_hub)
        .select(*DAY_STOP_KEY, arrival_seconds)
    )


def delay_cascades(
    spark: SparkSession, source_dir: str, max_gap_minutes: int = 10
) -> DataFrame:
    """Group each day's late runs into cascades, each identified by its minimum trip ID.

    Cascades are connected components. Two runs are connected if they were late at the same stop
    within ``max_gap_minutes`` of each other, or were late with the same tram.
    """
    max_gap_ticks = max_gap_minutes * 60 * TICKS_PER_SECOND
    late_calls_df = _get_calls_with_ticks(Sources(spark, source_dir)).filter(is_late())
    late_calls_df = materialize(
        late_calls_df.select(*RUN_KEY, "stop_id", "tram_id", "at")
    )
    components_df = connected_components(
        _build_cascade_edges(late_calls_df, max_gap_ticks), ["service_date"]
    )
    runs_df = (
        late_calls_df.select(*RUN_KEY)
        .distinct()
        .join(components_df.withColumnRenamed("node", "trip_id"), RUN_KEY, "left")
        .withColumn("component", coalesce("component", "trip_id"))
    )
    cascade_key = ["service_date", "component"]
    member_counts_df = components_df.groupBy(*cascade_key).agg(
        count("*").alias("followers")
    )
    return lookup(runs_df, member_counts_df, cascade_key).selectExpr(
        "service_date",
        "trip_id",
        "component AS cascade_id",
        "1 + IFNULL(followers, 0) AS cascade_runs",
    )


def _get_calls_with_ticks(sources: Sources) -> DataFrame:
    arrival_ticks = (col("actual_arrival") * TICKS_PER_SECOND).cast("bigint")
    return sources.measured_calls().withColumn("at", arrival_ticks)


def _find_busiest_stop(sources: Sources) -> DataFrame:
    """Return the stop with the most calls, breaking ties by the smallest stop ID."""
    ranked_stops_df = (
        sources.calls().groupBy("stop_id").count().orderBy(desc("count"), "stop_id")
    )
    return ranked_stops_df.limit(1).select("stop_id")


def _expand_frontier(reached_df: DataFrame, calls_df: DataFrame) -> DataFrame:
    """Return the calls reachable by boarding at a reached stop at or after its ``earliest`` time.

    Calls at or after a stop's previous earliest arrival (``before``) have already been considered
    for boarding and cannot improve its arrival time. Pruning them shrinks the shuffle with each
    iteration.
    """
    run_window = Window.partitionBy(*RUN_KEY).orderBy("stop_sequence")
    preceding_window = run_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        lookup(calls_df, reached_df, DAY_STOP_KEY)
        .filter("before IS NULL OR at < before")
        .withColumn(
            "boarded",
            F.min(expr("IF(at >= earliest, at, NULL)")).over(preceding_window),
        )
        .filter("at >= boarded")
        .select(*DAY_STOP_KEY, "at")
    )


def _build_cascade_edges(late_calls_df: DataFrame, max_gap_ticks: int) -> DataFrame:
    """Build edges between late runs that preserve connectivity without enumerating every pair.

    Runs are grouped by stop and time slot of width ``max_gap_ticks``, and separately by tram. Each
    run is connected to its group's minimum trip ID. Consecutive slots are connected if their
    nearest calls are at most ``max_gap_ticks`` apart.
    """
    slot_key = [*DAY_STOP_KEY, "slot"]
    tram_day_key = ["service_date", "tram_id"]
    min_trip_id = F.min("trip_id").alias("leader")
    slotted_calls_df = late_calls_df.withColumn(
        "slot", bucket_start("at", max_gap_ticks)
    )
    slots_df = slotted_calls_df.groupBy(*slot_key).agg(
        min_trip_id, F.min("at").alias("first"), F.max("at").alias("last")
    )
    stop_window = Window.partitionBy(*DAY_STOP_KEY).orderBy("slot")
    adjacent_slots_df = (
        slots_df.withColumn("trip_id", lag("leader").over(stop_window))
        .withColumn("gap", col("first") - lag("last").over(stop_window))
        .filter(col("gap") <= max_gap_ticks)
    )
    same_slot_df = lookup(
        slotted_calls_df, slots_df.select(*slot_key, "leader"), slot_key, "inner"
    )
    same_tram_df = lookup(
        late_calls_df,
        late_calls_df.groupBy(*tram_day_key).agg(min_trip_id),
        tram_day_key,
        "inner",
    )
    return union_by_name(
        edges_df.selectExpr("service_date", "trip_id AS a", "leader AS b")
        for edges_df in (adjacent_slots_df, same_slot_df, same_tram_df)
    )
