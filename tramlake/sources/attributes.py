"""Enrichment of calls with route, stop, trip, date and time attributes, without a warehouse."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, dayofmonth, when

from tramlake.functions.clock import clock_hour, time_of_day_category
from tramlake.functions.dates import day_of_week, is_weekend
from tramlake.functions.measures import DELAY_MEASURES
from tramlake.operators.frames import get_latest_records
from tramlake.operators.joins import lookup
from tramlake.operators.olap import with_attributes
from tramlake.sources.schemas import declared_schema
from tramlake.sources.tables import Sources

DERIVED_ATTRIBUTES = {
    "day_of_month": lambda: dayofmonth("service_date"),
    "day_of_week": lambda: day_of_week("service_date"),
    "hour": lambda: clock_hour("arrival_time"),
    "time_of_day_category": lambda: time_of_day_category(clock_hour("arrival_time")),
}

# Timetable table -> join key shared with calls.
TIMETABLE_KEYS = {"routes": "route_id", "stops": "stop_id", "trips": "trip_id"}


def described_cells(sources: Sources, attributes: Sequence[str]) -> DataFrame:
    """Return the calls' additive operation and delay measures, enriched with the given attributes.

    Only timetable tables with a requested attribute are joined. Unmatched IDs get null attributes.
    """
    derived_cols = {
        name: derive()
        for name, derive in DERIVED_ATTRIBUTES.items()
        if name in attributes
    }
    cells = sources.call_cells().withColumns(derived_cols)
    missing_cols = set(attributes) - set(cells.columns)
    lookup_tables = {}
    for table, key in TIMETABLE_KEYS.items():
        if lookup_cols := [
            name for name in declared_schema(table).names if name in missing_cols
        ]:
            lookup_tables[key] = get_latest_records(
                sources.table(table), [key], "snapshot_no"
            ).select(key, *lookup_cols)
    return with_attributes(cells, lookup_tables, attributes, DELAY_MEASURES)


def with_day_type(df: DataFrame, sources: Sources) -> DataFrame:
    """Add each service date's ``day_type``: holiday, weekend or working, in order of precedence."""
    day_type = (
        when(col("is_holiday"), "holiday")
        .when(is_weekend("service_date"), "weekend")
        .otherwise("working")
    )
    flagged_df = lookup(df, sources.days_off(), ["service_date"])
    return flagged_df.withColumn("day_type", day_type).drop("is_holiday")
