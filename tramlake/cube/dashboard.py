"""Dashboard pages computed using only the warehouse star schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from tramlake.cube.scorecard import build_route_stop_slicer
from tramlake.cube.star import Cube, Slicer, format_measures
from tramlake.functions.dates import MONTH_KEY, month_number
from tramlake.functions.measures import DELAY_GOAL, kpi_status
from tramlake.operators.frames import union_by_name
from tramlake.operators.olap import aggregate_measures, with_share
from tramlake.storage.workspace import materialize

# One page per attribute, in addition to the monthly trend page.
PAGE_ATTRIBUTES = {
    "route": "id_route",
    "stop": "id_stop",
    "malfunction_type": "malfunction_type",
}
ADDITIVE_MEASURES = (
    "operations",
    "malfunction_operations",
    "delay_minutes",
    "delay_caused_minutes",
    "repair_duration_minutes",
)


def dashboard_pages(
    cube: Cube, year: int, route_id: int | None = None, stop_id: int | None = None
) -> DataFrame:
    """Return one row per ``page`` and ``member`` with facts in the given year.

    ``kpi_status`` compares each month's delay with the previous month's, including January's with
    the prior December's. Network-wide results are read from the pre-aggregated key totals.
    Filtering by route or stop requires a single scan of the matching facts.
    """
    slicer = build_route_stop_slicer(route_id, stop_id)
    measures = [*ADDITIVE_MEASURES, "on_time"]
    in_year = col("year") == year

    def aggregate_monthly(attributes: Sequence[str]) -> DataFrame:
        two_year_cells = cube.cells(
            [*MONTH_KEY, *attributes], {**slicer, "year": [year - 1, year]}
        )
        cells_with_lookback = two_year_cells.filter(in_year | (col("month") == 12))
        return aggregate_measures(
            cells_with_lookback, [*MONTH_KEY, *attributes], measures
        )

    sliced_cells = (
        materialize(aggregate_monthly(list(PAGE_ATTRIBUTES.values())))
        if slicer
        else None
    )
    previous_delay = F.max("delay_minutes").over(
        Window.orderBy(month_number()).rangeBetween(-1, -1)
    )
    trend_page = (
        aggregate_measures(sliced_cells or aggregate_monthly([]), MONTH_KEY, measures)
        .withColumn(
            "kpi_status", kpi_status("delay_minutes", previous_delay, DELAY_GOAL)
        )
        .filter(in_year)
        .selectExpr(
            "'month' AS page", "FORMAT_STRING('%04d-%02d', year, month) AS member", "*"
        )
    )
    attribute_pages = [
        aggregate_measures(
            (sliced_cells or aggregate_monthly([attribute])).filter(in_year),
            [attribute],
            measures,
        ).selectExpr(f"'{page}' AS page", f"STRING({attribute}) AS member", *measures)
        for page, attribute in PAGE_ATTRIBUTES.items()
    ]
    pages = union_by_name([trend_page, *attribute_pages])
    return with_share(
        pages, "malfunction_operations", "malfunction_share", of=trend_page
    ).select(
        "page",
        "member",
        *format_measures([*ADDITIVE_MEASURES, "punctuality"]),
        "malfunction_share",
        "kpi_status",
    )


def find_busiest_member(cube: Cube, key: str, where: Slicer) -> int | None:
    """Return the member with the most operations in a slice, breaking ties by smallest key."""
    top_row = (
        cube.query([key], ["operations"], where)
        .orderBy(desc("operations"), key)
        .first()
    )
    return top_row[key] if top_row else None
