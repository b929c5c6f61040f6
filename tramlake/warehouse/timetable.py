"""The route, stop and trip dimensions, upserted from snapshots of the timetable database."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when

from tramlake.operators.constraints import (
    REASON_COLUMN,
    build_violation_conditions,
    first_violation_reason,
)
from tramlake.sources.tables import Sources
from tramlake.storage.store import Store
from tramlake.warehouse.schema import ROUTE_DIM, STOP_DIM, TRIP_DIM, Table
from tramlake.warehouse.snapshots import SnapshotLoader


def judge_routes(routes: DataFrame) -> DataFrame:
    """Validate routes against the dimension's column constraints, leaving text unchanged."""
    return _validate_rows(routes, ROUTE_DIM, id_route=col("route_id"))


def judge_stops(stops: DataFrame) -> DataFrame:
    """Validate stops against the column constraints, leaving text and coordinates unchanged."""
    return _validate_rows(stops, STOP_DIM, id_stop=col("stop_id"))


def judge_trips(trips: DataFrame) -> DataFrame:
    """Convert trip codes to booleans and validate the rows against the column constraints.

    Directions other than 0 and 1 become null. Only code 1 means wheelchair accessible.
    """
    direction = col("direction_id")
    return _validate_rows(
        trips,
        TRIP_DIM,
        id_trip=col("trip_id"),
        direction_id=when(direction.isin(0, 1), direction == 1),
        wheelchair_accessible=col("wheelchair_accessible").eqNullSafe(1),
    )


def _validate_rows(df: DataFrame, table: Table, **overrides: Column) -> DataFrame:
    member = struct(
        *(overrides[c].alias(c) if c in overrides else c for c in table.columns)
    )
    reason = first_violation_reason(
        build_violation_conditions(table.fields, prefix="member.")
    )
    return df.withColumn("member", member).withColumn(REASON_COLUMN, reason)


ROUTE_LOADER = SnapshotLoader(ROUTE_DIM, "routes", judge_routes)
STOP_LOADER = SnapshotLoader(STOP_DIM, "stops", judge_stops)
TRIP_LOADER = SnapshotLoader(TRIP_DIM, "trips", judge_trips)


def load_route_dim(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Bring the route dimension up to date and return the stored rows."""
    return ROUTE_LOADER.load(Sources(spark, source_dir), Store(spark, warehouse_dir))


def load_stop_dim(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Bring the stop dimension up to date and return the stored rows."""
    return STOP_LOADER.load(Sources(spark, source_dir), Store(spark, warehouse_dir))


def load_trip_dim(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Bring the trip dimension up to date and return the stored rows."""
    return TRIP_LOADER.load(Sources(spark, source_dir), Store(spark, warehouse_dir))
