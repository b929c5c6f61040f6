"""Cube processing: pre-aggregate the core measures by one attribute of each dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tramlake.functions.dates import MONTH_KEY
from tramlake.functions.measures import zero_if_null
from tramlake.operators.frames import literal_frame, union_by_name
from tramlake.operators.olap import aggregate_measures
from tramlake.storage.store import Store
from tramlake.warehouse.integrity import validate_key_integrity
from tramlake.warehouse.key_totals import CORE_MEASURES, KEY_TOTALS, key_totals
from tramlake.warehouse.schema import (
    DATE_DIM,
    DRIVER_DIM,
    MALFUNCTION_DIM,
    OPERATIONS_FACT,
    ROUTE_DIM,
    STOP_DIM,
    TIME_DIM,
    TRAM_DIM,
    TRIP_DIM,
)

CUBE_SUMMARY = "cube_summary"

# Maps each summary attribute to its dimension and the SQL expression for its members.
SUMMARY_ATTRIBUTES = {
    "all": (DATE_DIM, "NULL"),
    "month": (DATE_DIM, "DATE_FORMAT(full_date, 'yyyy-MM')"),
    "time_of_day_category": (TIME_DIM, "time_of_day_category"),
    "route_short_name": (ROUTE_DIM, "route_short_name"),
    "district": (STOP_DIM, "district"),
    "wheelchair_accessible": (TRIP_DIM, "wheelchair_accessible"),
    "model": (TRAM_DIM, "model"),
    "malfunction_type": (MALFUNCTION_DIM, "malfunction_type"),
    "experience_category": (DRIVER_DIM, "experience_category"),
}


def attribute_totals(warehouse: Store) -> DataFrame:
    """Aggregate the core measures by ``attribute`` and ``member``.

    Dimensions are joined to the key totals instead of the fact table. This keeps the join small
    and limits skew, as each join key has at most one row per month.
    """
    members = union_by_name(
        warehouse.read(dimension.name).selectExpr(
            f"'{dimension.name}' AS dimension",
            f"BIGINT({dimension.key}) AS key",
            f"'{attribute}' AS attribute",
            f"STRING({member_expr}) AS member",
        )
        for attribute, (dimension, member_expr) in SUMMARY_ATTRIBUTES.items()
    )
    grand_total = literal_frame(
        warehouse.spark, [("all", None)], "attribute string, member string"
    )
    enriched_totals = warehouse.read(KEY_TOTALS).join(members, ["dimension", "key"])
    summary = aggregate_measures(
        enriched_totals, ["attribute", "member"], CORE_MEASURES, grand_total
    )
    return summary.withColumns({name: zero_if_null(name) for name in CORE_MEASURES})


def publish_summary(warehouse: Store) -> DataFrame:
    """Overwrite the cube summary. Assumes the warehouse keys have already been validated."""
    return warehouse.save(CUBE_SUMMARY, attribute_totals(warehouse))


def process_warehouse(warehouse: Store) -> DataFrame:
    """Scan the full star schema, validate its keys, and rebuild the key totals and summary.

    Raises KeyViolationError on a null, duplicate or unmatched key, leaving both tables unchanged.
    """
    facts = warehouse.read(OPERATIONS_FACT.name)
    staged_totals = warehouse.write(KEY_TOTALS, key_totals(facts), MONTH_KEY)
    validate_key_integrity(warehouse, facts, warehouse.read(staged_totals))
    warehouse.publish(staged_totals)
    return publish_summary(warehouse)
