"""Summary tables: aggregate navigation for reports and incremental monthly refresh."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tramlake.functions.dates import MONTH_KEY
from tramlake.functions.measures import DELAY_MEASURES, as_double, average_delay
from tramlake.operators.frames import union_by_name
from tramlake.operators.olap import aggregate_measures
from tramlake.operators.partitions import in_months, get_months
from tramlake.session import run_concurrently
from tramlake.sources.tables import FIRST_SNAPSHOT, Snapshot, Sources
from tramlake.storage.store import Store, TableVersion

SUMMARY_PREFIX = "summary_by"
MONTHLY_SUMMARY = "monthly_summary"
MONTHLY_GRAIN = [*MONTH_KEY, "route_id", "stop_id"]

STANDARD_SUMMARIES = (("year", "month", "route_id"), ("year", "stop_id"))
STANDARD_REQUESTS = ("year", "route_id", "stop_id", "tram_id")


class AggregateNavigator:
    """Routes aggregate queries to the smallest covering summary, falling back to ``detail_df``."""

    def __init__(
        self,
        store: Store,
        detail_df: DataFrame,
        measures: Sequence[str] = DELAY_MEASURES,
    ) -> None:
        self.store = store
        self.detail = detail_df
        self.measures = measures

    def build(self, grain: Sequence[str]) -> str:
        """Create or replace the summary table at the given grain and return its name."""
        version = self._write(grain)
        self.store.publish(version)
        return version.name

    def replace_all(self, grains: Sequence[Sequence[str]]) -> None:
        """Atomically publish summaries at these grains and drop all others, which may be stale."""
        versions = run_concurrently(
            self.store.spark, *(partial(self._write, grain) for grain in grains)
        )
        self.store.publish(*versions, drop=self._stored())

    def covering(self, grain: Sequence[str]) -> str | None:
        """Return the name of the smallest summary table with all required columns, or None."""
        required_cols = {*grain, *self.measures}
        candidates = [
            name
            for name in self._stored()
            if required_cols <= set(self.store.version(name).columns)
        ]
        return min(candidates, key=self.store.size, default=None)

    def answer(self, grain: Sequence[str]) -> DataFrame:
        """Aggregate to ``grain``, recording the source (summary or detail) in ``answered_from``."""
        summary_table = self.covering(grain)
        source_df = self.store.read(summary_table) if summary_table else self.detail
        source_type = lit("summary" if summary_table else "detail")
        return aggregate_measures(source_df, grain, self.measures).withColumn(
            "answered_from", source_type
        )

    def _stored(self) -> list[str]:
        return [name for name in self.store.tables if name.startswith(SUMMARY_PREFIX)]

    def _write(self, grain: Sequence[str]) -> TableVersion:
        table_name = "__".join([SUMMARY_PREFIX, *grain])
        return self.store.write(
            table_name, aggregate_measures(self.detail, grain, self.measures)
        )


def build_monthly_summary(cells_df: DataFrame, store: Store) -> None:
    """Write the totals per route and stop, partitioned by year and month."""
    store.save(
        MONTHLY_SUMMARY, _aggregate_monthly_totals(cells_df, refreshed=False), MONTH_KEY
    )


def refresh_monthly_summary(
    cells_df: DataFrame, new_cells_df: DataFrame, store: Store
) -> None:
    """Recompute the months affected by ``new_cells_df`` from the full ``cells_df``.

    Affected partitions are overwritten rather than appended to, so the refresh is idempotent and
    safe to retry after a failure. Files in all other partitions are left untouched.
    """
    affected_months = get_months(new_cells_df, "service_date")
    summary_df = _aggregate_monthly_totals(
        cells_df.filter(in_months(affected_months, "service_date")), refreshed=True
    )
    store.publish(
        store.write_partitions(MONTHLY_SUMMARY, summary_df, MONTH_KEY, affected_months)
    )


def _aggregate_monthly_totals(cells_df: DataFrame, refreshed: bool) -> DataFrame:
    summary_df = aggregate_measures(cells_df, MONTHLY_GRAIN).withColumn(
        "refreshed", lit(refreshed)
    )
    return summary_df.hint("rebalance", *MONTH_KEY)


def refresh_cube_after_load(
    spark: SparkSession,
    source_dir: str,
    summary_dir: str | None = None,
    initial_snapshot: Snapshot = FIRST_SNAPSHOT,
) -> DataFrame:
    """Refresh the monthly summary partitions that received calls after ``initial_snapshot``.

    If the summary does not exist, it is first built from that snapshot. Returns the stored summary,
    in which ``refreshed`` flags the rewritten months.
    """
    cells_df = Sources(spark, source_dir).call_cells()
    store = Store(spark, summary_dir)
    if MONTHLY_SUMMARY not in store:
        build_monthly_summary(cells_df.filter(initial_snapshot.holds(cells_df)), store)
    refresh_monthly_summary(
        cells_df, cells_df.filter(~initial_snapshot.holds(cells_df)), store
    )
    summary_df = store.read(MONTHLY_SUMMARY)
    return summary_df.select(
        *MONTHLY_GRAIN, "operations", as_double("delay_minutes"), "refreshed"
    )


def report_from_summaries(
    spark: SparkSession,
    source_dir: str,
    summary_dir: str | None = None,
    summary_grains: Sequence[Sequence[str]] = STANDARD_SUMMARIES,
    requested_cols: Sequence[str] = STANDARD_REQUESTS,
) -> DataFrame:
    """Build the summaries, then aggregate calls by each requested column from the best source."""
    navigator = AggregateNavigator(
        Store(spark, summary_dir), Sources(spark, source_dir).call_cells()
    )
    navigator.replace_all(summary_grains)
    return union_by_name(
        navigator.answer([col_name]).select(
            lit(col_name).alias("request"),
            col(col_name).cast("string").alias("member"),
            "operations",
            as_double("delay_minutes"),
            average_delay(),
            "answered_from",
        )
        for col_name in requested_cols
    )
