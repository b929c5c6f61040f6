"""Warehouse load orchestration: date and time, six other dimensions, the facts, then the cube."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial
from typing import Any

from pyspark.sql import SparkSession

from tramlake.cube.processing import CUBE_SUMMARY, publish_summary
from tramlake.functions.clock import HourCategories
from tramlake.session import run_concurrently
from tramlake.sources.tables import Snapshot, Sources
from tramlake.storage.store import Store
from tramlake.warehouse.calendar import CALENDAR, Calendar, load_dates, load_times
from tramlake.warehouse.depot_files import MALFUNCTION_LOADER, TRAM_LOADER
from tramlake.warehouse.drivers import load_drivers
from tramlake.warehouse.fact_merge import RUN_CHECKSUMS
from tramlake.warehouse.facts import UNPUBLISHED, load_facts
from tramlake.warehouse.integrity import KEY_REPORT
from tramlake.warehouse.key_totals import KEY_TOTALS
from tramlake.warehouse.schema import DATE_DIM, DRIVER_DIM, OPERATIONS_FACT, TIME_DIM
from tramlake.warehouse.timetable import ROUTE_LOADER, STOP_LOADER, TRIP_LOADER

FULL, INCREMENTAL = "full", "incremental"
STARTED = "started"
WRITTEN = "written"
FINISHED = "finished"
SKIPPED = "skipped"

SNAPSHOT_LOADERS = (
    ROUTE_LOADER,
    STOP_LOADER,
    TRIP_LOADER,
    TRAM_LOADER,
    MALFUNCTION_LOADER,
)
LOADED_SOURCES = (
    "holidays",
    *(loader.source for loader in SNAPSHOT_LOADERS),
    "driver_exports",
    "stop_times",
    "malfunction_reports",
)

# Tasks are named after their target table. Tasks within a stage are independent.
STAGES = (
    (DATE_DIM.name, TIME_DIM.name),
    (*(loader.table.name for loader in SNAPSHOT_LOADERS), DRIVER_DIM.name),
    (OPERATIONS_FACT.name,),
    (CUBE_SUMMARY,),
)
DIMENSION_STAGES = STAGES[:2]
STAR_STAGES = STAGES[:3]

UNFINISHED_LOAD_KEY = "load.unfinished"

Observer = Callable[[str, str], None]


def load_warehouse(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    mode: str = FULL,
    *,
    snapshot: Snapshot | None = None,
    **options: Any,
) -> Store:
    """Load the warehouse from a source directory, optionally as of an earlier ``snapshot``.

    See ``load_from`` for the modes and the other options.
    """
    return load_from(
        Sources(spark, source_dir, snapshot), warehouse_dir, mode, **options
    )


def load_from(
    sources: Sources,
    warehouse_dir: str | None = None,
    mode: str = FULL,
    *,
    calendar: Calendar = CALENDAR,
    hour_categories: HourCategories | None = None,
    recorded_since: date | None = None,
    stages: tuple[tuple[str, ...], ...] = STAGES,
    observer: Observer = lambda task, event: None,
) -> Store:
    """Validate that every source table has its required columns, then load the warehouse.

    An incremental load updates the stored tables. A full load starts from empty tables; readers
    continue to see any existing star schema until the new one is complete. Both modes preserve the
    stored time-of-day categories unless ``hour_categories`` is given.

    A stage starts only after all upstream tasks succeed. Each completed task is checkpointed in
    the warehouse, so an interrupted load resumes when it is rerun with the same arguments.

    ``recorded_since`` lets an incremental load skip scanning old calls: those recorded before that
    date are assumed to be already loaded and unchanged.

    ``observer`` is called with each task's name and progress events, and can raise to stop the load.
    """
    if mode not in (FULL, INCREMENTAL):
        raise ValueError(f"mode must be {FULL} or {INCREMENTAL}, not {mode}")
    spark = sources.spark
    warehouse = target = Store(spark, warehouse_dir)
    if sources.landed.path == warehouse.path:
        raise ValueError(
            "the warehouse needs a folder of its own, apart from the sources"
        )
    run_concurrently(spark, *(partial(sources.table, name) for name in LOADED_SOURCES))

    settings = (
        sources.folder,
        sources.snapshot,
        calendar,
        hour_categories,
        recorded_since,
    )
    signature = f"{mode} load of {settings}"
    is_new_load = warehouse.notes.get(UNFINISHED_LOAD_KEY) != signature
    if mode == FULL and is_new_load and OPERATIONS_FACT.name in warehouse:
        # Resume a staged load only if the warehouse has not changed since that load started.
        target, signature = (
            warehouse.draft(),
            f"{signature} after commit {warehouse.commit_number}",
        )
    tasks = _tasks(sources, target, calendar, hour_categories, recorded_since, observer)
    cleared_checkpoints = {_task_finished_key(task): None for task in tasks}
    if target.notes.get(UNFINISHED_LOAD_KEY) != signature:
        if mode == FULL:
            retained_versions = (
                [warehouse.version(TIME_DIM.name)] if TIME_DIM.name in warehouse else []
            )
            target.publish(
                *retained_versions,
                drop=target.tables,
                notes=dict.fromkeys(target.notes),
            )
        target.publish(notes={**cleared_checkpoints, UNFINISHED_LOAD_KEY: signature})

    def run_task(task: str) -> None:
        if _task_finished_key(task) in target.notes:
            observer(task, SKIPPED)
            return
        observer(task, STARTED)
        tasks[task]()
        target.publish(notes={_task_finished_key(task): True})
        observer(task, FINISHED)

    for stage in stages:
        run_concurrently(spark, *(partial(run_task, task) for task in stage))
    target.publish(notes={**cleared_checkpoints, UNFINISHED_LOAD_KEY: None})
    if target is not warehouse:
        _promote_staged_warehouse(target, warehouse)
    return warehouse


def drop_facts(warehouse: Store) -> None:
    """Drop the fact table and its derived tables, preserving the dimensions and their keys."""
    tasks = [OPERATIONS_FACT.name, CUBE_SUMMARY]
    warehouse.publish(
        drop=[
            *tasks,
            OPERATIONS_FACT.quarantine,
            RUN_CHECKSUMS,
            KEY_TOTALS,
            KEY_REPORT,
        ],
        notes=dict.fromkeys([*map(_task_finished_key, tasks), UNPUBLISHED]),
    )


def drop_warehouse(warehouse: Store) -> None:
    """Drop every table and clear all load state. Data files remain until they are vacuumed."""
    warehouse.publish(drop=warehouse.tables, notes=dict.fromkeys(warehouse.notes))


def rebuild_facts(sources: Sources, warehouse: Store) -> None:
    """Atomically drop and reload the fact table against the stored dimensions.

    The cube is reprocessed and published in the same commit.
    """
    staging = warehouse.draft()
    staging.adopt(warehouse)
    drop_facts(staging)
    load_facts(sources, staging)
    publish_summary(staging)
    _promote_staged_warehouse(staging, warehouse)


def _promote_staged_warehouse(staging: Store, warehouse: Store) -> None:
    warehouse.adopt(staging)
    drop_warehouse(staging)


def _tasks(
    sources: Sources,
    warehouse: Store,
    calendar: Calendar,
    hour_categories: HourCategories | None,
    recorded_since: date | None,
    observer: Observer,
) -> dict[str, Callable[[], object]]:
    """Build all load tasks. Each is idempotent, in case the load stops before its checkpoint."""
    on_written = partial(observer, OPERATIONS_FACT.name, WRITTEN)
    return {
        DATE_DIM.name: partial(load_dates, sources, warehouse, calendar),
        TIME_DIM.name: partial(load_times, warehouse, hour_categories),
        **{
            loader.table.name: partial(loader.load, sources, warehouse)
            for loader in SNAPSHOT_LOADERS
        },
        DRIVER_DIM.name: lambda: load_drivers(
            sources.table("driver_exports"), warehouse
        ),
        OPERATIONS_FACT.name: partial(
            load_facts, sources, warehouse, recorded_since, on_written
        ),
        CUBE_SUMMARY: partial(publish_summary, warehouse),
    }


def _task_finished_key(task: str) -> str:
    return f"load.finished.{task}"
