"""Denormalized export of the star schema for dashboard tools."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tramlake.cube.star import Cube
from tramlake.storage.store import Store

WIDE_TABLE = "dashboard_export"

WIDE_COLUMNS = (
    "id_trip",
    "full_date",
    "stop_sequence",
    "is_working_day",
    "time_of_day_category",
    "route_short_name",
    "stop_name",
    "district",
    "trip_headsign",
    "model",
    "production_year",
    "experience_category",
    "malfunction_type",
    "delay_minutes",
)


def export_wide_table(
    warehouse: Store, columns: Sequence[str] = WIDE_COLUMNS
) -> DataFrame:
    """Overwrite the export with the given fact and dimension columns, one row per fact."""
    return warehouse.save(WIDE_TABLE, Cube(warehouse).facts(columns).select(*columns))
