"""Monthly scorecard for the operator's delay and malfunction KPIs, computed from the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tramlake.cube.star import Cube, format_measures
from tramlake.functions.dates import MONTH_KEY
from tramlake.functions.measures import DELAY_GOAL, MALFUNCTION_GOAL, kpi_status
from tramlake.operators.olap import previous_member, aggregate_measures
from tramlake.warehouse.key_totals import ADDITIVE_MEASURES

# Maps each KPI to its measure and its upper limit as a fraction of the previous month's value.
KPI_GOALS = {
    "delay_status": ("delay_minutes", DELAY_GOAL),
    "malfunction_status": ("malfunction_operations", MALFUNCTION_GOAL),
}


def build_route_stop_slicer(
    route_id: int | None, stop_id: int | None
) -> dict[str, int]:
    """Build a slicer that filters by route and stop, omitting any ID that is None."""
    members = {"id_route": route_id, "id_stop": stop_id}
    return {key: member for key, member in members.items() if member is not None}


def scorecard(
    cube: Cube, route_id: int | None = None, stop_id: int | None = None
) -> DataFrame:
    """Return KPIs and measures for every calendar month, optionally filtered by route and stop."""
    slicer = build_route_stop_slicer(route_id, stop_id)
    monthly_totals = aggregate_measures(
        cube.cells(MONTH_KEY, slicer),
        MONTH_KEY,
        ADDITIVE_MEASURES,
        cube.members(MONTH_KEY),
    )
    status_columns = [
        kpi_status(measure, previous_member(measure, MONTH_KEY), goal).alias(name)
        for name, (measure, goal) in KPI_GOALS.items()
    ]
    measures = [
        "delay_minutes",
        "malfunction_operations",
        "punctuality",
        "on_site_share",
    ]
    return monthly_totals.select(
        *MONTH_KEY, *format_measures(measures), *status_columns
    )
