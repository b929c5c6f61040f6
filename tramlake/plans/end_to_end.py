"""Jobs that load a warehouse from a source directory and report on the stored tables.

Use them to explore new source data or acceptance-test a new cluster: each exercises one load
scenario (full, two-phase, interrupted, rebuilt) and returns metrics on the resulting tables.
Without a ``warehouse_dir`` they use a temporary directory scoped to the Spark application.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, format_string, lit, shiftright

from tramlake.cube.dashboard import find_busiest_member, dashboard_pages
from tramlake.cube.export import export_wide_table
from tramlake.cube.processing import process_warehouse
from tramlake.cube.scorecard import scorecard
from tramlake.cube.star import (
    RATIO_MEASURES,
    Cube,
    Previous,
    ShareOfAll,
    format_measures,
)
from tramlake.functions.dates import MONTH_KEY
from tramlake.functions.measures import zero_if_null
from tramlake.operators.changes import compare_groups, count_changes
from tramlake.operators.frames import literal_frame, union_by_name
from tramlake.operators.history import EFFECTIVE
from tramlake.operators.joins import sift
from tramlake.operators.merge import ADDED, CHANGED, REMOVED, change_counts, diff_tables
from tramlake.operators.olap import aggregate_measures
from tramlake.plans.load import (
    DIMENSION_STAGES,
    FULL,
    INCREMENTAL,
    STAGES,
    STAR_STAGES,
    STARTED,
    WRITTEN,
    Observer,
    load_from,
    load_warehouse,
    rebuild_facts,
)
from tramlake.quality.reconciliation import reconcile
from tramlake.sources.schemas import CALL_KEY
from tramlake.sources.tables import FIRST_SNAPSHOT, Snapshot, Sources
from tramlake.storage.store import Store
from tramlake.storage.workspace import materialize, create_work_folder
from tramlake.warehouse.call_keys import REQUIRED_KEYS, CallKeys
from tramlake.warehouse.depot_files import REPAIR_FLAG, update_repair_flags
from tramlake.warehouse.fact_rows import FACT_GRAIN, FACT_RUN_KEY
from tramlake.warehouse.facts import load_facts
from tramlake.warehouse.integrity import KEY_REPORT
from tramlake.warehouse.key_totals import CORE_MEASURES, MINUTE_MEASURES
from tramlake.warehouse.schema import (
    DRIVER_DIM,
    OPERATIONS_FACT,
    STAR_SCHEMA_TABLES,
    Table,
)

FACT_OUTPUT_COLUMNS = [
    "trip_operations_id",
    "id_trip",
    "full_date",
    "stop_sequence",
    "id_route",
    "id_stop",
    "id_tram",
    "id_malfunction",
    "full_time",
    "driver_pesel",
    "row_effective_date",
    "delay_minutes",
    "planned_travel_time_minutes",
    "delay_caused_minutes",
    "repair_duration_minutes",
    "is_on_site_repair",
    "pickup_type",
    "drop_off_type",
]


class LoadStopped(Exception):
    """Raised to interrupt a load intentionally."""


@dataclass(frozen=True)
class SourcesWithoutLateFiles(Sources):
    """Sources that exclude some older files to simulate late-arriving data.

    Excludes the timetable of ``late_snapshot``, that snapshot's last depot file of each type, and
    the driver export dated ``late_export``.
    """

    late_snapshot: int = FIRST_SNAPSHOT.number
    late_export: date = date(2024, 1, 1)

    def table(self, name: str, exact_types: bool = False) -> DataFrame:
        df = super().table(name, exact_types)
        if "export_date" in df.columns:
            return df.filter(col("export_date") != self.late_export)
        if "snapshot_no" not in df.columns:
            return df
        is_late = col("snapshot_no") == self.late_snapshot
        if "file_name" in df.columns:
            (last_file,) = df.filter(is_late).agg(F.max("file_name")).first()
            is_late &= col("file_name").eqNullSafe(last_file)
        return df.filter(~is_late)


def stop_at(task: str, event: str) -> Observer:
    """Return an observer that raises ``LoadStopped`` when ``task`` emits ``event``."""

    def observe(observed_task: str, observed_event: str) -> None:
        if (observed_task, observed_event) == (task, event):
            raise LoadStopped(f"{task} {event}")

    return observe


def ensure_star_loaded(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None
) -> Store:
    """Return the warehouse, loading its star schema first if it has no fact table."""
    warehouse = Store(spark, warehouse_dir)
    if OPERATIONS_FACT.name in warehouse:
        return warehouse
    return load_warehouse(
        spark, source_dir, warehouse.path, INCREMENTAL, stages=STAR_STAGES
    )


def warehouse_full_load(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    mode: str = FULL,
) -> DataFrame:
    """Load the star schema, process the cube, and return each table's stage, row and key counts."""
    warehouse = load_warehouse(spark, source_dir, warehouse_dir, mode)
    task_stages = [
        (task, number) for number, stage in enumerate(STAGES, start=1) for task in stage
    ]
    stages_df = literal_frame(spark, task_stages, "table_name string, load_stage int")
    report_df = warehouse.read(KEY_REPORT).select(
        "table_name", "row_count", "distinct_keys"
    )
    return stages_df.join(report_df, "table_name")


def warehouse_incremental_load(
    spark: SparkSession, source_dir: str, first_snapshot: Snapshot = FIRST_SNAPSHOT
) -> DataFrame:
    """Load ``first_snapshot``, then update the warehouse incrementally from all source rows.

    Returns each table's row counts before and after the update, and its insert and update counts.
    """
    before = load_warehouse(spark, source_dir, mode=FULL, snapshot=first_snapshot)
    after = load_warehouse(spark, source_dir, before.path, INCREMENTAL)

    def count_table_changes(table: Table) -> DataFrame:
        versions = before.read(table.name), after.read(table.name)
        if table is OPERATIONS_FACT:
            return count_changes(*versions, FACT_GRAIN, FACT_RUN_KEY)
        return diff_tables(*versions, table.identity).agg(*change_counts())

    return union_by_name(
        count_table_changes(table).select(lit(table.name).alias("table_name"), "*")
        for table in STAR_SCHEMA_TABLES
    )


def warehouse_backfill_late_files(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    late_snapshot: int = SourcesWithoutLateFiles.late_snapshot,
    late_export: date = SourcesWithoutLateFiles.late_export,
) -> DataFrame:
    """Simulate a backfill: load without some old files, then with them, and return changed facts.

    The second load must detect the late data itself. A fact is ``released`` if inserted,
    ``withdrawn`` if deleted, and ``rekeyed`` if its malfunction or driver version changed.
    """
    before = load_from(
        SourcesWithoutLateFiles(spark, source_dir, None, late_snapshot, late_export),
        warehouse_dir,
    )
    after = load_warehouse(spark, source_dir, before.path, INCREMENTAL)
    return find_restated_facts(before, after)


def find_restated_facts(before: Store, after: Store) -> DataFrame:
    """Return the facts that were inserted, deleted or rekeyed between two warehouse versions.

    Only runs that may contain such facts are joined to the dimensions and compared call by call.
    """
    key_cols = ["id_trip", "full_date", "stop_sequence"]
    compare_cols = ["id_malfunction", EFFECTIVE]
    candidate_runs = materialize(_find_restated_runs(before, after))
    fact_versions = (
        Cube(store)
        .described(
            sift(store.read(OPERATIONS_FACT.name), candidate_runs, FACT_RUN_KEY),
            key_cols + compare_cols,
        )
        .select(*key_cols, *compare_cols)
        for store in (before, after)
    )
    change_labels = {ADDED: "released", REMOVED: "withdrawn", CHANGED: "rekeyed"}
    changes = diff_tables(*fact_versions, key_cols).filter(
        col("change_type").isin(*change_labels)
    )
    return changes.replace(change_labels, subset="change_type").selectExpr(
        *key_cols,
        "change_type AS change",
        "before.id_malfunction AS old_malfunction",
        "after.id_malfunction AS new_malfunction",
        "before.row_effective_date AS old_effective_date",
        "after.row_effective_date AS new_effective_date",
    )


def _find_restated_runs(before: Store, after: Store) -> DataFrame:
    """Return a superset of the runs whose facts, malfunctions or driver versions changed."""
    compare_cols = [*FACT_GRAIN, "id_malfunction", DRIVER_DIM.key]
    old_df, new_df = (
        store.read(OPERATIONS_FACT.name).select(*compare_cols)
        for store in (before, after)
    )
    changed_runs = (
        compare_groups(old_df, new_df, FACT_RUN_KEY)
        .filter("differs")
        .select(*FACT_RUN_KEY)
    )
    # A backdated export can change a version's effective date without changing its surrogate key.
    old_dates, new_dates = (
        store.read(DRIVER_DIM.name).select(DRIVER_DIM.key, EFFECTIVE)
        for store in (before, after)
    )
    redated_facts = sift(new_df, new_dates.subtract(old_dates), [DRIVER_DIM.key])
    return union_by_name([changed_runs, redated_facts.select(*FACT_RUN_KEY).distinct()])


def warehouse_restart_after_stop(spark: SparkSession, source_dir: str) -> DataFrame:
    """Simulate failure recovery by interrupting a full load twice and resuming it each time.

    The first interruption leaves the driver dimension unpublished; the second falls between writing
    and publishing the facts. Returns each month's fact count, distinct ID count and total delay.
    """
    warehouse_dir = create_work_folder(spark, "warehouse")
    for observer in (
        stop_at("driver_dim", STARTED),
        stop_at(OPERATIONS_FACT.name, WRITTEN),
    ):
        try:
            load_warehouse(spark, source_dir, warehouse_dir, FULL, observer=observer)
        except LoadStopped:
            continue
        raise RuntimeError("the load ran past the point at which the drill stops it")
    facts = load_warehouse(spark, source_dir, warehouse_dir, FULL).read(
        OPERATIONS_FACT.name
    )
    # Count distinct IDs with 64-bit bitmaps, so bitmaps are shuffled instead of individual IDs.
    key = OPERATIONS_FACT.key
    bucket_totals = facts.groupBy(*MONTH_KEY, shiftright(key, 6)).agg(
        count("*").alias("operations"),
        expr(f"BIT_COUNT(BIT_OR(SHIFTLEFT(1L, INT({key} & 63)))) AS ids"),
        F.sum("delay_minutes").alias("delay_minutes"),
    )
    return bucket_totals.groupBy(*MONTH_KEY).agg(
        F.sum("operations").alias("operations"),
        F.sum("ids").alias("distinct_fact_ids"),
        zero_if_null(F.sum("delay_minutes")).cast("double").alias("delay_minutes"),
    )


def rebuild_fact_table(
    spark: SparkSession, source_dir: str, first_snapshot: Snapshot = FIRST_SNAPSHOT
) -> DataFrame:
    """Load the fact table as of ``first_snapshot``, then rebuild it from all calls.

    The stored dimensions are reused. Returns the rebuilt table's measures per route.
    """
    warehouse = load_warehouse(spark, source_dir, stages=DIMENSION_STAGES)
    load_facts(Sources(spark, source_dir, first_snapshot), warehouse)
    rebuild_facts(Sources(spark, source_dir), warehouse)
    measures = [
        "operations",
        "malfunction_operations",
        *MINUTE_MEASURES,
        "repair_duration_minutes",
    ]
    return Cube(warehouse).query(["id_route"], measures)


def load_operations_fact(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the star schema and return the facts with date, time and driver version attributes."""
    warehouse = load_warehouse(
        spark, source_dir, warehouse_dir, INCREMENTAL, stages=STAR_STAGES
    )
    return Cube(warehouse).facts(FACT_OUTPUT_COLUMNS).select(*FACT_OUTPUT_COLUMNS)


def load_fact_incremental(
    spark: SparkSession, source_dir: str, first_snapshot: Snapshot = FIRST_SNAPSHOT
) -> DataFrame:
    """Load the facts of ``first_snapshot``, then merge all calls and reports into them.

    Returns monthly counts of existing, inserted and updated facts, and the total delay caused by
    malfunctions after the merge.
    """
    warehouse = load_warehouse(spark, source_dir, stages=DIMENSION_STAGES)
    before = load_facts(Sources(spark, source_dir, first_snapshot), warehouse)
    after = load_facts(Sources(spark, source_dir), warehouse)
    return monthly_changes(before, after)


def monthly_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return monthly existing, inserted and updated fact counts and the final malfunction delay."""
    delay_totals = after.groupBy(*MONTH_KEY).agg(
        F.sum("delay_caused_minutes").alias("caused")
    )
    return (
        count_changes(before, after, FACT_GRAIN, FACT_RUN_KEY, by=MONTH_KEY)
        .join(delay_totals, MONTH_KEY, "left")
        .withColumn("delay_caused_minutes", zero_if_null("caused").cast("double"))
        .drop("rows_after", "caused")
    )


def fact_rejected_calls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the dimensions, quarantine calls with unresolved keys, and report the missing keys."""
    warehouse = load_warehouse(spark, source_dir, stages=DIMENSION_STAGES)
    call_keys = CallKeys(Sources(spark, source_dir).calls(), warehouse)
    quarantine_df = warehouse.save(OPERATIONS_FACT.quarantine, call_keys.unresolved())
    return quarantine_df.select(*CALL_KEY, *REQUIRED_KEYS.values())


def process_cube(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Validate the star schema's keys, process the cube, and return the stored summary."""
    summary = process_warehouse(ensure_star_loaded(spark, source_dir, warehouse_dir))
    return summary.select("attribute", "member", *format_measures(CORE_MEASURES))


def star_join_export(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Export the star schema as one denormalized table for BI tools, and return its rows."""
    return export_wide_table(ensure_star_loaded(spark, source_dir, warehouse_dir))


def cube_slice_report(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    year: int = 2025,
) -> DataFrame:
    """Slice the cube by tram model and driver experience.

    Returns the calculated measures for a year's working days, using each driver's point-in-time
    experience.
    """
    return Cube(ensure_star_loaded(spark, source_dir, warehouse_dir)).query(
        by=["model", "experience_category"],
        measures=["operations", "malfunction_operations", *RATIO_MEASURES],
        where={"year": year, "is_working_day": True},
    )


def cube_kpi_scorecard(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    route_id: int | None = None,
    stop_id: int | None = None,
) -> DataFrame:
    """Return the monthly delay and malfunction KPIs for the network, a route or a stop.

    The status is 1 if the goal was met, 0 if it was missed but the value did not rise, else -1.
    """
    return scorecard(
        Cube(ensure_star_loaded(spark, source_dir, warehouse_dir)), route_id, stop_id
    )


def cube_calculated_members(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    level: Sequence[str] = tuple(MONTH_KEY),
    attribute: str = "district",
    measure: str = "delay_minutes",
    thresholds: Sequence[int | None] = (None, 1000),
) -> DataFrame:
    """Return a measure by period and attribute, with its previous value and shares along both axes.

    Each cell appears once per threshold that it exceeds. A null threshold includes all cells.
    """
    calculated = {
        f"previous_{measure.removesuffix('_minutes')}": Previous(measure),
        "share_of_all_dates": ShareOfAll(measure, over=level),
        f"share_of_all_{attribute}s": ShareOfAll(measure, over=[attribute]),
    }
    cube = Cube(ensure_star_loaded(spark, source_dir, warehouse_dir))
    return union_by_name(
        cube.query(
            [*level, attribute],
            [measure],
            calculated=calculated,
            having=None if threshold is None else col(measure) > threshold,
        ).select(lit(threshold).cast("int").alias("threshold"), "*")
        for threshold in thresholds
    )


def cube_empty_cells(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return dense month-by-district and hour-by-tram-model grids, with nulls in empty cells."""
    cube = Cube(ensure_star_loaded(spark, source_dir, warehouse_dir))
    requests = {
        "month_by_district": (MONTH_KEY, "%04d-%02d", "district"),
        "hour_by_model": (["hour"], "%02d", "model"),
    }
    return union_by_name(
        cube.query([*level, attribute], keep_empty=True).select(
            lit(request).alias("request"),
            format_string(period_format, *level).alias("period"),
            col(attribute).alias("member"),
            "operations",
            "delay_minutes",
        )
        for request, (level, period_format, attribute) in requests.items()
    )


def dashboard_from_warehouse(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    year: int = 2025,
) -> DataFrame:
    """Build the dashboard for a year, its busiest route, and that route's busiest stop."""
    cube = Cube(ensure_star_loaded(spark, source_dir, warehouse_dir))
    route = find_busiest_member(cube, "id_route", {"year": year})
    stop = find_busiest_member(cube, "id_stop", {"year": year, "id_route": route})
    return union_by_name(
        dashboard_pages(cube, year, *filters).select(
            lit(selection).alias("selection"), "*"
        )
        for selection, filters in {
            "year": (),
            "route": (route,),
            "route_stop": (route, stop),
        }.items()
    )


def fill_repair_flag(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Update the on-site repair flag, and slice the cube by malfunction type and that flag."""
    warehouse = ensure_star_loaded(spark, source_dir, warehouse_dir)
    catalogue = update_repair_flags(Sources(spark, source_dir), warehouse)
    by = ["malfunction_type", REPAIR_FLAG]
    measures = ["operations", "delay_caused_minutes", "repair_duration_minutes"]
    dfs = [
        Cube(warehouse).cells(by),
        catalogue.selectExpr(*by, "1 AS catalogue_entries"),
    ]
    totals = aggregate_measures(
        union_by_name(dfs), by, ["catalogue_entries", *measures]
    )
    return totals.select(*by, "catalogue_entries", *format_measures(measures))


def load_reconciliation(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Reconcile source calls against loaded and quarantined facts for each month."""
    return reconcile(
        Sources(spark, source_dir), ensure_star_loaded(spark, source_dir, warehouse_dir)
    )
