"""Declared schemas of the source tables. Nothing is ever inferred from the data."""

from __future__ import annotations

from pyspark.sql.types import DataType, StructType, TimestampNTZType, TimestampType

# A run is one trip on one day, and a call is its stop at one platform. Because stop_sequence is a
# smallint and part of the key, no run has more than 65,536 calls: windows over a run are bounded.
RUN_KEY = ["trip_id", "service_date"]
CALL_KEY = [*RUN_KEY, "stop_sequence"]

FILE_LINES_SCHEMA = (
    "file_name string, line_no bigint, snapshot_no int, line_text string"
)

SOURCE_SCHEMAS = {
    "agency": "agency_id bigint, agency_name string, agency_url string, agency_timezone string",
    "routes": """
        route_id bigint, snapshot_no int, agency_id bigint,
        route_short_name string, route_long_name string, route_color string""",
    "calendar_dates": "service_id bigint, service_date date, exception_type smallint",
    "trips": """
        trip_id bigint, snapshot_no int, route_id bigint, service_id bigint,
        trip_headsign string, trip_short_name string,
        direction_id smallint, wheelchair_accessible smallint""",
    "stops": """
        stop_id bigint, snapshot_no int, stop_name string,
        stop_lat decimal(9,6), stop_lon decimal(9,6), stop_code string, district string""",
    "stop_times": """
        trip_id bigint, service_date date, stop_sequence smallint, stop_id bigint, route_id bigint,
        tram_id string, driver_pesel string, arrival_time string, departure_time string,
        delay_minutes decimal(9,2), pickup_type smallint, drop_off_type smallint,
        recorded_at timestamp_ntz""",
    "trams_csv": FILE_LINES_SCHEMA,
    "malfunctions_csv": FILE_LINES_SCHEMA,
    "driver_exports": """
        export_row_id bigint, export_date date, driver_pesel string,
        driver_name string, driver_surname string, experience_category string""",
    "malfunction_reports": """
        report_id bigint, revision int, trip_id bigint, service_date date, stop_sequence smallint,
        tram_id string, malfunction_id string, reported_at timestamp_ntz,
        delay_caused_minutes decimal(9,2), repair_duration_minutes smallint,
        is_on_site_repair boolean, crew_note string, recorded_at timestamp_ntz""",
    "weather": """
        observed_at timestamp_ntz, conditions string,
        temperature_c decimal(4,1), precipitation_mm decimal(5,1)""",
    "holidays": "holiday_date date, holiday_name string",
}

TIMETABLE_TABLES = (
    "agency",
    "routes",
    "calendar_dates",
    "trips",
    "stops",
    "stop_times",
)


class SchemaMismatchError(ValueError):
    """A source table lacks a declared column or holds it with another type."""


def declared_schema(table: str) -> StructType:
    """A source table's schema as a struct. Needs an active session."""
    return StructType.fromDDL(SOURCE_SCHEMAS[table])


def check_schema(table: str, found: StructType, exact_types: bool = True) -> None:
    """Raise unless ``found`` has every declared column of ``table``. Extra columns are allowed."""
    types = {
        field.name.lower(): _to_timestamp_ntz_type(field.dataType) for field in found
    }
    problems = []
    for field in declared_schema(table):
        if field.name not in types:
            problems.append(f"{field.name} is missing")
        elif exact_types and types[field.name] != field.dataType:
            actual = types[field.name].simpleString()
            declared = field.dataType.simpleString()
            problems.append(f"{field.name} is {actual}, not {declared}")
    if problems:
        raise SchemaMismatchError(f"{table}: {'; '.join(problems)}")


def _to_timestamp_ntz_type(data_type: DataType) -> DataType:
    return TimestampNTZType() if isinstance(data_type, TimestampType) else data_type
