"""Command-line interface with one subcommand per manual or scheduled operation."""

from __future__ import annotations

import inspect
import json
import sys
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from decimal import Decimal
from typing import Any

from pyspark.errors import AnalysisException, DateTimeException, NumberFormatException
from pyspark.sql import DataFrame, SparkSession

from tramlake import catalogue
from tramlake.cube.dashboard import dashboard_pages
from tramlake.cube.export import export_wide_table
from tramlake.cube.processing import process_warehouse
from tramlake.cube.star import Cube, Previous, ShareOfAll
from tramlake.functions.measures import DELAY_MEASURES
from tramlake.operators.constraints import KeyViolationError
from tramlake.operators.olap import (
    CALENDAR_HIERARCHY,
    CLOCK_HIERARCHY,
    bottom_members,
    top_members,
)
from tramlake.plans import load
from tramlake.quality.reconciliation import reconcile
from tramlake.reports.lines import dashboard_figures
from tramlake.session import build_session
from tramlake.sources.csv_files import MALFUNCTION_FILES, TRAM_FILES
from tramlake.sources.database import TimetableDatabase
from tramlake.sources.extract import (
    extract_timetable_source,
    land_timetable,
    build_manifest,
)
from tramlake.sources.file_import import (
    REQUIRED_COLUMNS,
    import_depot_files,
    import_driver_files,
    import_record_files,
)
from tramlake.sources.tables import Snapshot, Sources
from tramlake.storage.store import MissingTableError, Store
from tramlake.streaming import calls, drivers, reports
from tramlake.warehouse.calendar import CALENDAR, Calendar
from tramlake.warehouse.depot_files import update_repair_flags
from tramlake.warehouse.integrity import KEY_REPORT

FOLDER_HELP = {
    "source": "folder with the source tables",
    "warehouse": "folder of the warehouse",
    "landing": "source folder to publish the tables in",
    "files": "folder with the delivered CSV files",
    "inbox": "folder with one subfolder of arriving Parquet files per table",
    "store": "folder of a warehouse or of a stream job's tables",
}
LAYOUTS = {layout.name: layout for layout in (TRAM_FILES, MALFUNCTION_FILES)}
HIERARCHIES = {"calendar": CALENDAR_HIERARCHY, "clock": CLOCK_HIERARCHY}
STREAM_JOBS = {
    "monthly-kpi": calls.monthly_kpi_job,
    "delay-windows": calls.delay_windows_job,
    "delay-alerts": calls.delay_alerts_job,
    "report-upsert": reports.report_upsert_job,
    "report-matching": reports.report_matching_job,
    "fault-bursts": reports.fault_bursts_job,
    "driver-history": drivers.driver_history_job,
}

# Errors caused by invalid arguments or data. They are reported without a stack trace.
USER_ERRORS = (
    KeyViolationError,
    MissingTableError,
    FileExistsError,
    ValueError,
    AnalysisException,
    DateTimeException,
    NumberFormatException,
)

Handler = Callable[[SparkSession, Namespace], DataFrame | None]


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand. Return 0 on success, or 1 if the request or the data is invalid."""
    options = build_parser().parse_args(argv)
    if options.command == "jobs":
        for name, job in catalogue.jobs().items():
            print(f"{name}: {catalogue.summary(job)}")
        return 0
    try:
        result = options.handler(build_session(options.master), options)
        if result is not None and options.output:
            result.write.parquet(options.output)
        elif result is not None:
            result.show(options.rows, truncate=False)
    except USER_ERRORS as error:
        first_line, _, _ = str(error).strip().partition("\n")
        print(f"tramlake {options.command}: {first_line}", file=sys.stderr)
        return 1
    return 0


def build_parser() -> ArgumentParser:
    """Build the argument parser with all subcommands and their options."""
    parser = ArgumentParser(
        prog="tramlake", description="Tram delay and malfunction warehouse."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    subparsers.add_parser("jobs", help="List the jobs that the run command knows.")

    def add_command(name: str, handler: Handler, *folders: str) -> Callable[..., Any]:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(handler=handler)
        for folder in folders:
            command.add_argument(f"--{folder}", required=True, help=FOLDER_HELP[folder])
        command.add_argument(
            "--master", help="Spark master, unless spark-submit has set one"
        )
        if inspect.signature(handler).return_annotation == "DataFrame":
            command.add_argument(
                "--output", help="new folder to write the result to as Parquet"
            )
            command.add_argument(
                "--rows", type=int, default=50, help="rows to print otherwise"
            )
        return command.add_argument

    add_arg = add_command("extract", _extract, "landing")
    add_arg(
        "origin",
        help="folder with the timetable tables, or the JDBC URL of their database",
    )
    add_arg = add_command("import-depot-files", _import_depot_files, "files", "landing")
    add_arg("kind", choices=LAYOUTS)
    add_arg("--snapshot", type=int, required=True, help="number of the delivery")
    add_arg = add_command("import-drivers", _import_drivers, "files", "landing")
    add_arg("--export-date", type=date.fromisoformat, required=True)
    add_arg = add_command("import-records", _import_records, "files", "landing")
    add_arg("table", choices=REQUIRED_COLUMNS)
    add_arg(
        "--delivery",
        required=True,
        help="name of the delivery, which is imported only once",
    )

    add_arg = add_command("load", _load, "source", "warehouse")
    add_arg("--mode", choices=[load.FULL, load.INCREMENTAL], required=True)
    add_arg("--first-day", type=date.fromisoformat, default=CALENDAR.first_day)
    add_arg("--last-day", type=date.fromisoformat, default=CALENDAR.last_day)
    add_arg(
        "--recorded-since",
        type=date.fromisoformat,
        help="older calls are loaded and unedited",
    )
    add_arg = add_command("drop", _drop, "warehouse")
    add_arg("what", choices=["facts", "warehouse"])
    add_command("rebuild-facts", _rebuild_facts, "source", "warehouse")
    add_command("process-cube", _process_cube, "warehouse")
    add_command("fill-repair-flags", _fill_repair_flags, "source", "warehouse")
    add_command("reconcile", _reconcile, "source", "warehouse")
    add_command("export", _export, "warehouse")

    add_arg = add_command("query", _query, "warehouse")
    add_arg("--by", nargs="*", default=[], metavar="ATTRIBUTE")
    add_arg("--measures", nargs="+", default=DELAY_MEASURES, metavar="MEASURE")
    add_arg(
        "--where",
        nargs="*",
        default=[],
        type=_parse_key_value,
        metavar="ATTRIBUTE=MEMBER",
    )
    add_arg("--keep-empty", action="store_true", help="list members without facts too")
    add_arg(
        "--previous",
        nargs="+",
        default=[],
        metavar="MEASURE",
        help="add the period before",
    )
    add_arg(
        "--share",
        nargs="+",
        metavar=("MEASURE", "ATTRIBUTE"),
        help="add its share of All",
    )
    add_arg(
        "--having",
        metavar="CONDITION",
        help="a filter on the result, such as 'operations > 9'",
    )
    add_arg(
        "--top", type=int, metavar="N", help="only the N highest in the first measure"
    )
    add_arg(
        "--bottom", type=int, metavar="N", help="only the N lowest in the first measure"
    )
    add_arg = add_command("rollup", _rollup, "warehouse")
    add_arg("hierarchy", choices=HIERARCHIES)
    add_arg("--measures", nargs="+", default=DELAY_MEASURES, metavar="MEASURE")
    add_arg(
        "--where",
        nargs="*",
        default=[],
        type=_parse_key_value,
        metavar="ATTRIBUTE=MEMBER",
    )
    for add_arg in (
        add_command("dashboard", _dashboard, "source"),
        add_command("pages", _pages, "warehouse"),
    ):
        add_arg("--year", type=int, required=True)
        add_arg("--route", type=int)
        add_arg("--stop", type=int)
    add_arg = add_command("run", _run, "source")
    add_arg("job", choices=catalogue.jobs(), metavar="job")
    add_arg(
        "--set", nargs="*", default=[], type=_parse_key_value, metavar="PARAMETER=VALUE"
    )

    add_arg = add_command("stream", _stream, "inbox", "store")
    add_arg("job", choices=["call-ingest", *STREAM_JOBS])
    add_arg("--source", help="folder with the timetable tables, for call-ingest")
    add_arg("--interval", help="keep running at this pace, such as '1 minute'")
    add_arg("--max-files", type=int, help="most files to take in one batch")

    add_arg = add_command("show", _show, "store")
    add_arg("table")
    add_arg = add_command("sql", _sql, "store")
    add_arg("statement")
    add_arg = add_command("compact", _compact, "store")
    add_arg("table")
    add_command("unused", _list_unused, "store")
    return parser


def _extract(spark: SparkSession, options: Namespace) -> DataFrame:
    """Extract the six timetable tables to the landing zone."""
    if not options.origin.startswith("jdbc:"):
        return extract_timetable_source(spark, options.origin, options.landing)
    landing = Store(spark, options.landing)
    land_timetable(TimetableDatabase(spark, options.origin).read, landing)
    return build_manifest(landing)


def _import_depot_files(spark: SparkSession, options: Namespace) -> None:
    """Import a delivery of fleet or malfunction files."""
    landing = Store(spark, options.landing)
    import_depot_files(options.files, LAYOUTS[options.kind], options.snapshot, landing)


def _import_drivers(spark: SparkSession, options: Namespace) -> None:
    """Import the driver files for one export date."""
    import_driver_files(
        options.files, options.export_date, Store(spark, options.landing)
    )


def _import_records(spark: SparkSession, options: Namespace) -> None:
    """Import a delivery of malfunction reports, weather observations or holidays."""
    landing = Store(spark, options.landing)
    import_record_files(options.files, options.table, options.delivery, landing)


def _load(spark: SparkSession, options: Namespace) -> DataFrame:
    """Load the warehouse and process its cube, or resume an interrupted load."""
    warehouse = load.load_warehouse(
        spark,
        options.source,
        options.warehouse,
        options.mode,
        calendar=Calendar(options.first_day, options.last_day),
        recorded_since=options.recorded_since,
        observer=lambda task, event: sys.stderr.write(f"{task} {event}\n"),
    )
    return warehouse.read(KEY_REPORT)


def _drop(spark: SparkSession, options: Namespace) -> None:
    """Drop the fact table only, or the whole warehouse."""
    drop = load.drop_facts if options.what == "facts" else load.drop_warehouse
    drop(Store(spark, options.warehouse))


def _rebuild_facts(spark: SparkSession, options: Namespace) -> DataFrame:
    """Rebuild the fact table against the existing dimensions and process the cube."""
    warehouse = Store(spark, options.warehouse)
    load.rebuild_facts(Sources(spark, options.source), warehouse)
    return warehouse.read(KEY_REPORT)


def _process_cube(spark: SparkSession, options: Namespace) -> DataFrame:
    """Validate the warehouse keys and rebuild the cube summary."""
    return process_warehouse(Store(spark, options.warehouse))


def _fill_repair_flags(spark: SparkSession, options: Namespace) -> DataFrame:
    """Update the on-site repair flags from the malfunction reports."""
    return update_repair_flags(
        Sources(spark, options.source), Store(spark, options.warehouse)
    )


def _reconcile(spark: SparkSession, options: Namespace) -> DataFrame:
    """Reconcile source stop calls against loaded facts and quarantined rows."""
    return reconcile(Sources(spark, options.source), Store(spark, options.warehouse))


def _export(spark: SparkSession, options: Namespace) -> DataFrame:
    """Overwrite the denormalized table for dashboard tools."""
    return export_wide_table(Store(spark, options.warehouse))


def _query(spark: SparkSession, options: Namespace) -> DataFrame:
    """Query cube measures grouped by any attributes."""
    if options.top and options.bottom:
        raise ValueError("choose either --top or --bottom")
    calculated = {
        f"previous_{measure}": Previous(measure) for measure in options.previous
    }
    if options.share:
        calculated["share"] = ShareOfAll(options.share[0], over=options.share[1:])
    query_args = (
        options.by,
        options.measures,
        _build_slicer(options.where),
        options.keep_empty,
    )
    cells = Cube(Store(spark, options.warehouse)).query(
        *query_args, calculated, options.having
    )
    if limit := options.top or options.bottom:
        select_members = top_members if options.top else bottom_members
        return select_members(cells, limit, options.measures[0], options.by)
    return cells.orderBy(*options.by) if options.by else cells


def _rollup(spark: SparkSession, options: Namespace) -> DataFrame:
    """Roll up cube measures to every level of a hierarchy."""
    hierarchy = HIERARCHIES[options.hierarchy]
    cube = Cube(Store(spark, options.warehouse))
    level_totals = cube.rollup(
        hierarchy, options.measures, _build_slicer(options.where)
    )
    return level_totals.orderBy(*hierarchy.columns)


def _dashboard(spark: SparkSession, options: Namespace) -> DataFrame:
    """Show monthly dashboard metrics for a year, optionally filtered by route and stop."""
    metrics = dashboard_figures(
        spark, options.source, options.year, options.route, options.stop
    )
    return metrics.orderBy("month")


def _pages(spark: SparkSession, options: Namespace) -> DataFrame:
    """Show the dashboard's trend, route, stop and malfunction pages using only the warehouse."""
    cube = Cube(Store(spark, options.warehouse))
    pages = dashboard_pages(cube, options.year, options.route, options.stop)
    return pages.orderBy("page", "member")


def _run(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a report, check, analysis or model by name."""
    job = catalogue.jobs()[options.job]
    parameters = inspect.signature(job).parameters
    defaults = {
        name: p.default for name, p in parameters.items() if p.default is not p.empty
    }
    if unknown := [name for name, _ in options.set if name not in defaults]:
        raise ValueError(
            f"{options.job} has no parameter {unknown[0]}, only {list(defaults)}"
        )
    if "calendar" in defaults:
        defaults["calendar"] = CALENDAR
    overrides = {
        name: _parse_parameter(defaults[name], text) for name, text in options.set
    }
    return job(spark, options.source, **overrides)


def _stream(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job over the available input, or continuously at a trigger interval."""
    if options.job in STREAM_JOBS:
        job = STREAM_JOBS[options.job]()
    elif options.source:
        job = calls.call_ingest_job(spark, options.source)
    else:
        raise ValueError("call-ingest needs --source")
    store = Store(spark, options.store)
    job.start(
        options.inbox, store, options.interval, options.max_files
    ).awaitTermination()


def _show(spark: SparkSession, options: Namespace) -> DataFrame:
    """Show a stored table."""
    return Store(spark, options.store).read(options.table)


def _sql(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a Spark SQL query over the stored tables."""
    Store(spark, options.store).create_views()
    return spark.sql(options.statement)


def _compact(spark: SparkSession, options: Namespace) -> None:
    """Compact a stored table's small files."""
    Store(spark, options.store).compact(options.table)


def _list_unused(spark: SparkSession, options: Namespace) -> None:
    """List folders that are no longer referenced by any published table."""
    for folder in Store(spark, options.store).unused_folders():
        print(folder)


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected name=value, not {text}")
    return name, value


def _build_slicer(pairs: Sequence[tuple[str, str]]) -> dict[str, list[str]]:
    return {name: [member for key, member in pairs if key == name] for name, _ in pairs}


def _parse_parameter(default: Any, text: str) -> Any:
    """Parse a parameter as JSON, plain text, a date, ``<date>..<date>`` or ``<number>@<date>``."""
    if isinstance(default, Snapshot):
        number, _, snapshot_date = text.partition("@")
        return Snapshot(int(number), date.fromisoformat(snapshot_date))
    if isinstance(default, Calendar):
        first_day, _, last_day = text.partition("..")
        return Calendar(date.fromisoformat(first_day), date.fromisoformat(last_day))
    if isinstance(default, date):
        return date.fromisoformat(text)
    try:
        return json.loads(
            text, parse_float=Decimal if isinstance(default, Decimal) else float
        )
    except json.JSONDecodeError:
        return text
