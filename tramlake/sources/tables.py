"""Read tables from a source folder.

Each table is either a plain ``<table>.parquet`` file or folder, or a table landed by the timetable
extract or the file import.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from tramlake.functions.clock import is_valid_clock_time, clock_seconds_unchecked
from tramlake.functions.dates import year_and_month
from tramlake.functions.measures import call_measures
from tramlake.operators.frames import get_latest_records
from tramlake.sources.schemas import SOURCE_SCHEMAS, check_schema
from tramlake.storage.store import Store


@dataclass(frozen=True)
class Snapshot:
    """A point-in-time view of the sources as of the start of a day."""

    number: int
    taken_on: date

    def holds(self, df: DataFrame) -> Column:
        """Return a predicate for the source rows that existed when the snapshot was taken."""
        if "snapshot_no" in df.columns:
            return col("snapshot_no") <= self.number
        if "export_date" in df.columns:
            return col("export_date") < self.taken_on
        if "recorded_at" in df.columns:
            return col("recorded_at") < lit(self.taken_on).cast("timestamp_ntz")
        return lit(True)


FIRST_SNAPSHOT = Snapshot(1, date(2025, 1, 1))


def as_cells(calls_df: DataFrame, tolerance_minutes: float = 0) -> DataFrame:
    """Add ``year``, ``month`` and additive measures to each call for aggregation."""
    return calls_df.withColumns(
        {**year_and_month("service_date"), **call_measures(tolerance_minutes)}
    )


def with_planned_arrival(calls_df: DataFrame) -> DataFrame:
    """Keep calls with a valid time and add ``planned_arrival`` in seconds after midnight."""
    valid_df = calls_df.filter(is_valid_clock_time("arrival_time"))
    return valid_df.withColumn(
        "planned_arrival", clock_seconds_unchecked("arrival_time")
    )


def with_actual_arrival(calls_df: DataFrame) -> DataFrame:
    """Keep calls with a valid time and known delay and add ``actual_arrival`` in exact seconds."""
    measured_df = with_planned_arrival(calls_df).filter("delay_minutes IS NOT NULL")
    return measured_df.withColumn(
        "actual_arrival", expr("planned_arrival + delay_minutes * 60")
    )


@dataclass(frozen=True)
class Sources:
    """A reader for the source tables in ``folder``, optionally as of an earlier ``snapshot``."""

    spark: SparkSession
    folder: str
    snapshot: Snapshot | None = None

    @cached_property
    def landed(self) -> Store:
        """The store of landed tables, pinned to the commit that was current on first access."""
        return Store(self.spark, self.folder)

    def path(self, name: str) -> str:
        """Return the Parquet path of a table that was not landed."""
        return f"{self.folder}/{name}.parquet"

    @cached_property
    def _checked(self) -> set[tuple[str, bool]]:
        return set()

    def table(self, name: str, exact_types: bool = False) -> DataFrame:
        """Read a table's raw rows using its declared schema.

        A missing column raises an error instead of being read as null by Spark. Narrower column
        types are widened unless ``exact_types`` is set.
        """
        if name in self.landed:
            df = self.landed.read(name)
        else:
            if (name, exact_types) not in self._checked:
                check_schema(
                    name, self.spark.read.parquet(self.path(name)).schema, exact_types
                )
                self._checked.add((name, exact_types))
            df = self.spark.read.schema(SOURCE_SCHEMAS[name]).parquet(self.path(name))
        return df.filter(self.snapshot.holds(df)) if self.snapshot else df

    def checked_table(self, name: str) -> DataFrame:
        """Read a table, requiring its stored column types to match the declared types exactly."""
        return self.table(name, exact_types=True)

    def calls(self) -> DataFrame:
        """Return every recorded call of a tram at a stop."""
        return self.table("stop_times")

    def call_cells(self, tolerance_minutes: float = 0) -> DataFrame:
        """Return all calls with their additive measures; see ``as_cells``."""
        return as_cells(self.calls(), tolerance_minutes)

    def planned_calls(self) -> DataFrame:
        """Return calls with a valid arrival time; see ``with_planned_arrival``."""
        return with_planned_arrival(self.calls())

    def measured_calls(self) -> DataFrame:
        """Return calls with a valid arrival time and known delay; see ``with_actual_arrival``."""
        return with_actual_arrival(self.calls())

    def reports(self) -> DataFrame:
        """Return the latest revision of each malfunction report."""
        return get_latest_records(
            self.table("malfunction_reports"), ["report_id"], "revision"
        )

    def routes(self) -> DataFrame:
        """Return the latest snapshot record for each route."""
        return get_latest_records(
            self.table("routes"), ["route_id"], "snapshot_no"
        ).drop("snapshot_no")

    def stops(self) -> DataFrame:
        """Return the latest snapshot record for each platform."""
        return get_latest_records(self.table("stops"), ["stop_id"], "snapshot_no").drop(
            "snapshot_no"
        )

    def trips(self) -> DataFrame:
        """Return the latest snapshot record for each timetable trip."""
        return get_latest_records(self.table("trips"), ["trip_id"], "snapshot_no").drop(
            "snapshot_no"
        )

    def days_off(self) -> DataFrame:
        """Return the distinct holiday dates as ``service_date``, with an ``is_holiday`` flag."""
        dates_df = self.table("holidays").select(
            col("holiday_date").alias("service_date")
        )
        return dates_df.distinct().withColumn("is_holiday", lit(True))
