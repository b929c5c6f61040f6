"""Approximate distinct counts rolled up from monthly HyperLogLog sketches per route."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_count,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    when,
    xxhash64,
)

from tramlake.functions.dates import MONTH_KEY
from tramlake.operators.olap import sums
from tramlake.sources.tables import Sources
from tramlake.storage.store import Store

MONTHLY_SKETCHES = "monthly_sketches"
DISTINCT_COUNT_COLUMNS = {
    "trips": "trip_id",
    "trams": "tram_id",
    "drivers": "driver_pesel",
}

# 2^14 registers take at most 16 KB and have a standard error of 0.8%.
LOG2_REGISTERS = 14


def monthly_sketches(cells: DataFrame) -> DataFrame:
    """Sum operations and build HLL sketches of trips, trams and drivers per route and month."""
    sketches = [
        _build_hll_sketch(column).alias(name)
        for name, column in DISTINCT_COUNT_COLUMNS.items()
    ]
    return cells.groupBy("route_id", *MONTH_KEY).agg(*sums(["operations"]), *sketches)


def roll_up_sketches(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches to estimate distinct counts per route by month, year and overall."""
    grouping_sets = [["route_id", *MONTH_KEY], ["route_id", "year"], ["route_id"]]
    level = lit(["month", "year", "all"])[bit_count(grouping_id())]
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name)
        for name in DISTINCT_COUNT_COLUMNS
    ]
    return (
        sketches.groupingSets(grouping_sets, "route_id", *MONTH_KEY)
        .agg(level.alias("level"), *sums(["operations"]), *estimates)
        .select("route_id", "level", *MONTH_KEY, "operations", *DISTINCT_COUNT_COLUMNS)
    )


def approx_distinct_rollup(
    spark: SparkSession, source_dir: str, summary_dir: str | None = None
) -> DataFrame:
    """Save monthly sketches and use them to estimate distinct trips, trams and drivers by route."""
    sketches = monthly_sketches(Sources(spark, source_dir).call_cells())
    return roll_up_sketches(Store(spark, summary_dir).save(MONTHLY_SKETCHES, sketches))


def _build_hll_sketch(column: str) -> Column:
    # Hash values first, because the sketch would otherwise skip empty strings as it does nulls.
    return hll_sketch_agg(when(isnotnull(column), xxhash64(column)), LOG2_REGISTERS)
