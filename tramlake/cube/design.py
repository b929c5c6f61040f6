"""Aggregation design: select summary tables to materialize and benchmark their cost and benefit."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from itertools import combinations
from time import perf_counter
from typing import TypeVar

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    xxhash64,
)

from tramlake.cube.summaries import AggregateNavigator
from tramlake.functions.measures import TOTAL_MINUTES_TYPE, zero_if_null
from tramlake.operators.frames import literal_frame
from tramlake.operators.olap import aggregate_measures
from tramlake.sources.attributes import described_cells
from tramlake.sources.tables import Sources
from tramlake.storage.store import Store

T = TypeVar("T")
Grain = tuple[str, ...]

# Group-by attributes for each dashboard report.
WORKLOAD = {
    "monthly_trend": ("year", "month"),
    "line_by_month": ("year", "month", "route_short_name"),
    "line_by_direction": ("route_short_name", "direction_id"),
    "district_by_year": ("year", "district"),
    "weekly_profile": ("day_of_week", "hour"),
    "stop_by_day": ("service_date", "stop_id"),
}

RESULT_SCHEMA = """
    report string, grouped_by string, summary string, result_rows bigint,
    detail_rows bigint, summary_rows bigint, summary_bytes bigint, processing_seconds double,
    seconds_without_summary double, seconds_with_summary double, results_match boolean"""


def candidate_grains(workload: Sequence[Grain]) -> list[Grain]:
    """Return the report grains and their pairwise unions, deduplicated and sorted."""
    pairwise_unions = [(*first, *second) for first, second in combinations(workload, 2)]
    return sorted(
        {tuple(sorted(set(grain))) for grain in [*workload, *pairwise_unions]}
    )


def estimate_sizes(
    cells: DataFrame, grains: Sequence[Grain]
) -> tuple[int, dict[Grain, int]]:
    """Count the stop calls and estimate each grain's cardinality in a single scan."""
    estimates = [
        hll_sketch_estimate(hll_sketch_agg(xxhash64(*grain))) for grain in grains
    ]
    detail_rows, *sizes = cells.agg(
        zero_if_null(F.sum("operations")), *estimates
    ).first()
    return detail_rows, dict(zip(grains, sizes, strict=True))


def choose_grains(
    sizes: Mapping[Grain, int],
    workload: Sequence[Grain],
    detail_rows: int,
    budget_rows: float,
) -> list[Grain]:
    """Greedily select the grains that save the most scanned rows per stored row, within a budget.

    Uses the view selection algorithm from Harinarayan, Rajaraman and Ullman, "Implementing Data
    Cubes Efficiently" (1996).
    """
    scan_costs = dict.fromkeys(workload, detail_rows)

    def estimate_scan_costs(grain: Grain) -> dict[Grain, int]:
        return {
            report_grain: (
                min(cost, sizes[grain]) if set(report_grain) <= set(grain) else cost
            )
            for report_grain, cost in scan_costs.items()
        }

    def estimate_benefit(grain: Grain) -> int:
        return sum(scan_costs.values()) - sum(estimate_scan_costs(grain).values())

    selected_grains = []
    while candidates := [
        grain
        for grain in sizes
        if sizes[grain] <= budget_rows and estimate_benefit(grain)
    ]:
        best_grain = max(
            candidates, key=lambda grain: estimate_benefit(grain) / max(sizes[grain], 1)
        )
        selected_grains.append(best_grain)
        budget_rows -= sizes[best_grain]
        scan_costs = estimate_scan_costs(best_grain)
    return selected_grains


def choose_cube_aggregations(
    spark: SparkSession,
    source_dir: str,
    summary_dir: str | None = None,
    workload: Mapping[str, Grain] = WORKLOAD,
    budget_share: float = 0.1,
) -> DataFrame:
    """Select and build summaries for a workload, and benchmark each report with and without them.

    The total row budget is ``budget_share`` times the detail row count. Existing summaries are
    replaced. Returns one row per report; the summary columns are null for reports that no summary
    covers.
    """
    report_grains = list(workload.values())
    get_cells = partial(described_cells, Sources(spark, source_dir))
    cells = get_cells([name for by in report_grains for name in by])
    detail_rows, sizes = estimate_sizes(cells, candidate_grains(report_grains))
    store = Store(spark, summary_dir)
    navigator = AggregateNavigator(store, cells)
    navigator.replace_all([])
    selected_grains = choose_grains(
        sizes, report_grains, detail_rows, budget_share * detail_rows
    )
    build_tasks = (
        partial(AggregateNavigator(store, get_cells(grain)).build, grain)
        for grain in selected_grains
    )
    processing_seconds = dict(map(_timed, build_tasks))

    benchmarks = []
    for report, by in workload.items():
        expected, baseline_seconds = _timed(
            partial(_compute_report_checksum, get_cells(by), by)
        )
        benchmark = {
            "report": report,
            "grouped_by": ",".join(by),
            "result_rows": expected.result_rows,
            "detail_rows": detail_rows,
            "seconds_without_summary": baseline_seconds,
        }
        if summary := navigator.covering(by):
            actual, summary_seconds = _timed(
                partial(_compute_report_checksum, store.read(summary), by)
            )
            benchmark |= {
                "summary": summary,
                "summary_rows": store.read(summary).count(),
                "summary_bytes": store.size(summary),
                "processing_seconds": processing_seconds.get(summary),
                "seconds_with_summary": summary_seconds,
                "results_match": actual == expected,
            }
        benchmarks.append(benchmark)
    return literal_frame(spark, benchmarks, RESULT_SCHEMA)


def _compute_report_checksum(cells: DataFrame, by: Grain) -> Row:
    """Evaluate a full report, collecting only its row count and checksum to the driver."""
    row_hash = xxhash64(
        *by, "operations", col("delay_minutes").cast(TOTAL_MINUTES_TYPE)
    )
    return (
        aggregate_measures(cells, by)
        .agg(count("*").alias("result_rows"), bit_xor(row_hash))
        .first()
    )


def _timed(action: Callable[[], T]) -> tuple[T, float]:
    start_time = perf_counter()
    return action(), perf_counter() - start_time
