"""Delay reports by location: a spatial grid and the most delayed stops in each district."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, floor, row_number, struct, when

from tramlake.functions.measures import as_double, average_delay
from tramlake.operators.olap import sums, aggregate_measures, with_share
from tramlake.sources.tables import Sources


def stop_delay_map(
    spark: SparkSession, source_dir: str, cells_per_degree: int = 100
) -> DataFrame:
    """Return delay per operation for each grid cell, raw and smoothed over its 3x3 neighbourhood.

    Stops with null coordinates or the (0, 0) missing-value placeholder are excluded.
    """
    sources = Sources(spark, source_dir)
    lat, lon = col("stop_lat"), col("stop_lon")
    geocoded_stops = (
        sources.stops()
        .dropna(subset=["stop_lat", "stop_lon"])
        .filter((lat != 0) | (lon != 0))
    )
    grid_cells = (
        aggregate_measures(sources.call_cells(), ["stop_id"])
        .join(geocoded_stops, "stop_id")
        .groupBy(
            floor(lat * cells_per_degree).cast("int").alias("lat"),
            floor(lon * cells_per_degree).cast("int").alias("lon"),
        )
        .agg(F.count("*").alias("stops"), *sums())
    )
    cell_measures = struct("stops", "operations", average_delay())
    is_centre_cell = expr("cell_lat = lat AND cell_lon = lon")
    return (
        grid_cells.withColumn("cell_lat", expr("EXPLODE(SEQUENCE(lat - 1, lat + 1))"))
        .withColumn("cell_lon", expr("EXPLODE(SEQUENCE(lon - 1, lon + 1))"))
        .groupBy("cell_lat", "cell_lon")
        .agg(F.max(when(is_centre_cell, cell_measures)).alias("own"), *sums())
        .dropna(subset="own")
        .select(
            "cell_lat", "cell_lon", "own.*", average_delay().alias("smoothed_delay")
        )
    )


def worst_stops_per_district(
    spark: SparkSession, source_dir: str, count: int = 3
) -> DataFrame:
    """Return the top stops by delay per district and year, with their share of district delay.

    Unknown stops and stops without a district are grouped under a null district.
    """
    sources = Sources(spark, source_dir)
    partition_cols = ["district", "year"]
    yearly_totals = aggregate_measures(sources.call_cells(), ["stop_id", "year"])
    stops = yearly_totals.join(sources.stops(), "stop_id", "left")
    rank_window = Window.partitionBy(*partition_cols).orderBy(
        desc("delay_minutes"), "stop_id"
    )
    ranked_stops = stops.withColumn("position", row_number().over(rank_window))
    ranked_stops = ranked_stops.filter(col("position") <= count)
    return with_share(
        ranked_stops, "delay_minutes", "share_of_district", partition_cols, of=stops
    ).select(
        *partition_cols,
        "position",
        "stop_id",
        "stop_name",
        as_double("delay_minutes"),
        "share_of_district",
    )
