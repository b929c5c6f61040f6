"""Order-dependent calculations over groups that may be too large for one task.

A plain window sorts each group in a single task. These operators split a group into partitions of
bounded size, process them in parallel, and pass one row per partition across the boundaries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    lag,
    lit,
    spark_partition_id,
    struct,
    when,
)

from tramlake.functions import bucket_start
from tramlake.functions.measures import zero_if_null
from tramlake.operators.frames import union_by_name
from tramlake.operators.joins import lookup
from tramlake.storage.workspace import materialize

RANK_BLOCK_WIDTH = 1_000


def with_previous(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], carry: Sequence[str] = ()
) -> DataFrame:
    """Add ``previous``: the ``order`` and ``carry`` columns of the preceding row of the same key.

    ``order`` must be unique within a key. Rows are range-partitioned evenly regardless of key skew,
    and each partition receives the last row of the preceding partition.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*keys, *order).withColumn("_slice", spark_partition_id())
    )
    row_struct = struct(struct(*keys).alias("_key"), *order, *carry)
    boundary_rows = (
        partitioned_df.groupBy("_slice")
        .agg(F.max(row_struct).alias("_last"))
        .select("_slice", lag("_last").over(Window.orderBy("_slice")).alias("_handed"))
    )
    partition_window = Window.partitionBy("_slice").orderBy(*keys, *order)
    lagged_row = coalesce("_before", "_handed")
    previous = when(lagged_row["_key"] == struct(*keys), lagged_row.dropFields("_key"))
    return (
        partitioned_df.withColumn("_before", lag(row_struct).over(partition_window))
        .join(broadcast(boundary_rows), "_slice")
        .withColumn("previous", previous)
        .drop("_slice", "_before", "_handed")
    )


def ranked_histogram(
    histogram: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add ``rows_below`` and ``rows_in_group`` to a histogram with one ``count`` per key and value.

    ``value_col`` is an integer or decimal column. The cumulative count is computed within blocks of
    adjacent values and then across block totals, so no task holds all distinct values of a group.
    Null keys form groups too.
    """
    block_key = struct(*keys, bucket_start(value_col, RANK_BLOCK_WIDTH).alias("_start"))
    bucketed_df = histogram.withColumn("_block", block_key)
    block_window = Window.partitionBy("_block").orderBy(value_col)
    key_window = Window.partitionBy(*(f"_block.{key}" for key in keys))
    block_size = col("_block_rows")
    offsets = (
        bucketed_df.groupBy("_block")
        .agg(F.sum("count").alias("_block_rows"))
        .select(
            "_block",
            (
                F.sum(block_size).over(key_window.orderBy("_block._start")) - block_size
            ).alias("_offset"),
            F.sum(block_size).over(key_window).alias("rows_in_group"),
        )
    )
    return (
        bucketed_df.withColumn(
            "rows_below", F.sum("count").over(block_window) - col("count")
        )
        .join(offsets, "_block")
        .withColumn("rows_below", col("rows_below") + col("_offset"))
        .drop("_block", "_offset")
    )


def quantile_picks(value_col: str, quantiles: Mapping[str, Fraction]) -> list[Column]:
    """Build one aggregate per quantile q: the value at rank ceil(q * n) of a ranked histogram."""
    cum_count = col("rows_below") + col("count")
    size = col("rows_in_group")
    return [
        F.min(
            when(cum_count * q.denominator >= size * q.numerator, col(value_col))
        ).alias(name)
        for name, q in quantiles.items()
    ]


def merge_intervals(
    intervals: DataFrame, keys: Sequence[str], max_gap: int, *aggregates: Column
) -> DataFrame:
    """Merge each key's intervals (``first`` to ``last``) that are at most ``max_gap`` apart.

    The interval count per key must be bounded; ``sessionize_events`` ensures this for raw events.
    """
    window = Window.partitionBy(*keys).orderBy("first", "last")
    max_prev_end = F.max("last").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        intervals.withColumn(
            "_opens", when(col("first") - max_prev_end > max_gap, 1).otherwise(0)
        )
        .withColumn("_span", F.sum("_opens").over(window))
        .groupBy(*keys, "_span")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"), *aggregates)
        .drop("_span")
    )


def sessionize_events(
    events: DataFrame, keys: Sequence[str], time_col: str, max_gap: int
) -> DataFrame:
    """Group each key's events into sessions with gaps of at most ``max_gap``.

    Returns each session's ``first`` and ``last`` time and its number of ``events``. Events in the
    same bucket of width ``max_gap`` always share a session, so they are pre-aggregated. This leaves
    at most one row per key and time bucket, regardless of event volume.
    """
    buckets = events.groupBy(
        *keys, bucket_start(time_col, max_gap).alias("_bucket")
    ).agg(
        F.min(time_col).alias("first"),
        F.max(time_col).alias("last"),
        count("*").alias("events"),
    )
    return merge_intervals(buckets, keys, max_gap, F.sum("events").alias("events"))


def sum_events_before_and_after(
    anchors: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    width: int,
    measures: Sequence[str],
) -> DataFrame:
    """Sum event measures around each distinct key and integer ``time_col`` value in ``anchors``.

    For an anchor at ``t``, ``<measure>_before`` covers ``[t - width, t)`` and ``<measure>_after``
    covers ``[t, t + width)``. With time bucketed by ``width``, each range is a suffix of one bucket
    plus a prefix of the next. Probing a cumulative sum at three points gives all four partial sums,
    so the work is linear and a window partition holds at most ``4 * width`` rows.
    """
    probes = (
        anchors.select(*keys, col(time_col).alias("_moment"))
        .distinct()
        .withColumn("_shift", explode(lit([-1, 0, 1])))
        .withColumn(time_col, col("_moment") + col("_shift") * width)
    )
    bucket_keys = [*keys, "_slot"]
    probes, events = (
        df.withColumn("_slot", bucket_start(time_col, width)) for df in (probes, events)
    )
    nearby_events = lookup(
        events, probes.select(*bucket_keys).distinct(), bucket_keys, "semi"
    )
    event_totals = nearby_events.groupBy(*bucket_keys, time_col).agg(
        *(F.sum(m).alias(m) for m in measures)
    )

    bucket_window = Window.partitionBy(*bucket_keys)
    preceding_window = bucket_window.orderBy(time_col).rangeBetween(
        Window.unboundedPreceding, -1
    )
    partial_sums, aggregates = {}, []
    for m in measures:
        prefix_sum = zero_if_null(F.sum(m).over(preceding_window))
        partial_sums |= {
            f"_head_{m}": prefix_sum,
            f"_tail_{m}": zero_if_null(F.sum(m).over(bucket_window)) - prefix_sum,
        }
        for side, shift in (("before", -1), ("after", 0)):
            case_sql = f"CASE _shift WHEN {shift} THEN _tail_{m} WHEN {shift + 1} THEN _head_{m} END"
            aggregates.append(F.sum(expr(case_sql)).alias(f"{m}_{side}"))
    return (
        union_by_name([event_totals, probes])
        .withColumns(partial_sums)
        .dropna(subset="_moment")
        .groupBy(*keys, col("_moment").alias(time_col))
        .agg(*aggregates)
    )
