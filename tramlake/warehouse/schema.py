"""The star schema: nine tables with their column constraints, primary keys and foreign keys."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tramlake.operators.constraints import Field
from tramlake.operators.frames import empty_frame
from tramlake.storage.store import Store


@dataclass(frozen=True)
class Table:
    """A warehouse table definition. The first field is the primary key.

    ``natural_key`` lists the columns that identify a row when the primary key is a surrogate key.
    """

    name: str
    fields: tuple[Field, ...]
    natural_key: tuple[str, ...] = ()

    @property
    def key(self) -> str:
        """The primary key column. The fact table's foreign key to a dimension has the same name."""
        return self.fields[0].name

    @property
    def identity(self) -> list[str]:
        """The columns that match rows across loads: the natural key, or else the primary key."""
        return list(self.natural_key or [self.key])

    @property
    def columns(self) -> list[str]:
        """All column names, in order."""
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        """The schema as a Spark DDL string."""
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    @property
    def quarantine(self) -> str:
        """The name of the table that holds rejected source rows and their rejection reasons."""
        return f"{self.name}_quarantine"

    @property
    def text_fields(self) -> list[Field]:
        """The string-typed fields."""
        return [field for field in self.fields if field.type == "string"]

    def max_length(self, column: str) -> int | None:
        """Return the maximum allowed length of a string column."""
        return self.fields[self.columns.index(column)].max_length

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the declared columns from ``df`` and cast them to their declared types."""
        return df.selectExpr(
            *(f"CAST({f.name} AS {f.type}) AS {f.name}" for f in self.fields)
        )

    def stored_or_empty(self, store: Store) -> DataFrame:
        """Return the published rows, or an empty DataFrame before the first load."""
        return (
            store.read(self.name)
            if self.name in store
            else empty_frame(store.spark, self.ddl)
        )


DATE_DIM = Table(
    "date_dim",
    (
        Field("id_date", "int", required=True),
        Field("full_date", "date", required=True),
        Field("day_of_month", "smallint", required=True),
        Field("month", "smallint", required=True),
        Field("month_name", "string", required=True, max_length=20),
        Field("year", "smallint", required=True),
        Field("day_of_week", "smallint", required=True),
        Field("day_of_week_name", "string", required=True, max_length=20),
        Field("is_working_day", "boolean", required=True),
        Field("holiday_name", "string", max_length=100),
    ),
)

TIME_DIM = Table(
    "time_dim",
    (
        Field("id_time", "int", required=True),
        Field("full_time", "string", required=True, max_length=16),
        Field("hour", "smallint", required=True),
        Field("minute", "smallint", required=True),
        Field("time_of_day_category", "string", max_length=50),
    ),
)

ROUTE_DIM = Table(
    "route_dim",
    (
        Field("id_route", "bigint", required=True),
        Field("route_short_name", "string", required=True, max_length=20),
        Field("route_long_name", "string", required=True, max_length=255),
        Field("route_color", "string", max_length=7),
    ),
)

STOP_DIM = Table(
    "stop_dim",
    (
        Field("id_stop", "bigint", required=True),
        Field("stop_name", "string", required=True, max_length=100),
        Field("stop_lat", "decimal(9,6)"),
        Field("stop_lon", "decimal(9,6)"),
        Field("stop_code", "string", max_length=50),
        Field("district", "string", max_length=100),
    ),
)

TRIP_DIM = Table(
    "trip_dim",
    (
        Field("id_trip", "bigint", required=True),
        Field("trip_headsign", "string", required=True, max_length=255),
        Field("trip_short_name", "string", max_length=50),
        Field("direction_id", "boolean", required=True),
        Field("wheelchair_accessible", "boolean", required=True),
    ),
)

TRAM_DIM = Table(
    "tram_dim",
    (
        Field("id_tram", "bigint", required=True),
        Field("model", "string", required=True, max_length=100),
        Field("production_year", "smallint", required=True),
        Field("last_service_date", "date"),
    ),
)

MALFUNCTION_DIM = Table(
    "malfunction_dim",
    (
        Field("id_malfunction", "bigint", required=True),
        Field("malfunction_type", "string", required=True, max_length=100),
        Field("malfunction_description", "string", max_length=255),
        Field("on_site_repair_possible", "boolean"),
    ),
)

DRIVER_DIM = Table(
    "driver_dim",
    (
        Field("id_driver", "bigint", required=True),
        Field("driver_pesel", "string", required=True, max_length=11),
        Field("driver_name", "string", required=True, max_length=50),
        Field("driver_surname", "string", required=True, max_length=50),
        Field("experience_category", "string", max_length=50),
        Field("row_effective_date", "date", required=True),
        Field("row_expiration_date", "date"),
        Field("is_current", "boolean", required=True),
    ),
    natural_key=("driver_pesel", "row_effective_date"),
)

OPERATIONS_FACT = Table(
    "operations_fact",
    (
        Field("trip_operations_id", "bigint", required=True),
        Field("id_date", "int", required=True),
        Field("id_time", "int", required=True),
        Field("id_route", "bigint", required=True),
        Field("id_stop", "bigint", required=True),
        Field("id_trip", "bigint", required=True),
        Field("id_tram", "bigint", required=True),
        Field("id_malfunction", "bigint", required=True),
        Field("id_driver", "bigint", required=True),
        Field("stop_sequence", "smallint", required=True),
        Field("delay_minutes", "decimal(9,2)"),
        Field("planned_travel_time_minutes", "decimal(9,2)"),
        Field("delay_caused_minutes", "decimal(9,2)"),
        Field("repair_duration_minutes", "smallint"),
        Field("is_on_site_repair", "boolean"),
        Field("pickup_type", "smallint"),
        Field("drop_off_type", "smallint"),
        Field("year", "int", required=True),
        Field("month", "int", required=True),
    ),
    natural_key=("id_trip", "id_date", "stop_sequence"),
)

DIMENSIONS = (
    DATE_DIM,
    TIME_DIM,
    ROUTE_DIM,
    STOP_DIM,
    TRIP_DIM,
    TRAM_DIM,
    MALFUNCTION_DIM,
    DRIVER_DIM,
)
STAR_SCHEMA_TABLES = (*DIMENSIONS, OPERATIONS_FACT)

# ID, type and description of the default dimension member for facts without a malfunction
# (Polish for "none" and "no malfunction").
NO_MALFUNCTION = -1
NO_MALFUNCTION_TYPE = "Brak"
NO_MALFUNCTION_DESCRIPTION = "Brak awarii"
