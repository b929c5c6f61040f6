"""Referential integrity and column constraint checks on the warehouse's raw source tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, lit, when

from tramlake.operators.constraints import count_orphans, count_text_violations
from tramlake.operators.frames import literal_frame, union_by_name
from tramlake.operators.merge import any_null
from tramlake.sources.schemas import CALL_KEY
from tramlake.sources.tables import Sources
from tramlake.warehouse.schema import DRIVER_DIM, ROUTE_DIM, STOP_DIM, TRIP_DIM

# Relation name -> (child table, parent table, join key columns).
FOREIGN_KEYS = {
    "stop_times.trip_id": ("stop_times", "trips", ["trip_id"]),
    "stop_times.stop_id": ("stop_times", "stops", ["stop_id"]),
    "stop_times.route_id": ("stop_times", "routes", ["route_id"]),
    "stop_times.driver_pesel": ("stop_times", "driver_exports", ["driver_pesel"]),
    "trips.route_id": ("trips", "routes", ["route_id"]),
    "trips.service_id": ("trips", "calendar_dates", ["service_id"]),
    "routes.agency_id": ("routes", "agency", ["agency_id"]),
    "malfunction_reports.call": ("malfunction_reports", "stop_times", CALL_KEY),
}

DIMENSION_BY_SOURCE = {
    "routes": ROUTE_DIM,
    "stops": STOP_DIM,
    "trips": TRIP_DIM,
    "driver_exports": DRIVER_DIM,
}


def foreign_key_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count child rows, null foreign keys and orphans for each relation between source tables.

    Both sides use all raw rows, including every snapshot, revision and duplicate.
    """
    sources = Sources(spark, source_dir)
    tables = {
        name: sources.table(name)
        for *table_names, _ in FOREIGN_KEYS.values()
        for name in table_names
    }
    all_relations = literal_frame(
        spark, [[name] for name in FOREIGN_KEYS], "relation string"
    )
    child_keys, parent_keys = [], [all_relations]
    for relation, (child, parent, columns) in FOREIGN_KEYS.items():
        child_keys.append(_select_relation_keys(tables[child], relation, columns))
        parent_df = tables[parent]
        if columns == CALL_KEY:
            # Reports reference only a few calls, so filter out the rest before counting.
            parent_df = parent_df.join(
                tables[child].select(*CALL_KEY).distinct(), CALL_KEY, "semi"
            )
        parent_keys.append(_select_relation_keys(parent_df, relation, columns))
    return count_orphans(
        union_by_name(child_keys), union_by_name(parent_keys), ["relation"]
    )


def column_constraint_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count null and over-length raw values in each text column of the dimension sources."""
    sources = Sources(spark, source_dir)
    return union_by_name(
        count_text_violations(sources.table(name), dimension.text_fields).select(
            lit(name).alias("table_name"), "*"
        )
        for name, dimension in DIMENSION_BY_SOURCE.items()
    )


def _select_relation_keys(
    df: DataFrame, relation: str, columns: Sequence[str]
) -> DataFrame:
    key = when(~any_null(columns), concat_ws("/", *columns))
    return df.select(lit(relation).alias("relation"), key.alias("key"))
