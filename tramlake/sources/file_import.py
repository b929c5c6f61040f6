"""Archive delivered CSV files as source tables for the loaders and reports."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    from_csv,
    isnotnull,
    isnull,
    lit,
    replace,
    rtrim,
)

from tramlake.operators.constraints import (
    REASON_COLUMN,
    filter_accepted,
    first_violation_reason,
    rejected,
)
from tramlake.operators.keys import get_max_key
from tramlake.sources.csv_files import HEADER_LINE, CsvLayout, read_lines
from tramlake.sources.schemas import (
    SOURCE_SCHEMAS,
    SchemaMismatchError,
    declared_schema,
)
from tramlake.storage.store import Store
from tramlake.storage.workspace import materialize

DRIVER_EXPORTS = "driver_exports"
DRIVER_FILES = CsvLayout(
    "drivers", ("driver_pesel", "driver_name", "driver_surname", "experience_category")
)

# Required (non-null) columns for each table that is delivered as typed records.
REQUIRED_COLUMNS = {
    "malfunction_reports": ("report_id", "revision", "reported_at", "recorded_at"),
    "weather": ("observed_at",),
    "holidays": ("holiday_date",),
}


def import_depot_files(
    folder: str, layout: CsvLayout, snapshot_no: int, landing: Store
) -> None:
    """Archive every line of the files in a folder as one tram or malfunction delivery.

    Depots reuse file names, so archived names are prefixed with the snapshot number.
    """
    lines_df = read_lines(landing.spark, folder).select(
        concat(lit(f"{snapshot_no}/"), "file_name").alias("file_name"),
        "line_no",
        lit(snapshot_no).alias("snapshot_no"),
        "line_text",
    )
    _archive_once({layout.source_table: lines_df}, str(snapshot_no), landing)


def import_driver_files(folder: str, export_date: date, landing: Store) -> None:
    """Archive the files in a folder as one day's driver export, split into fields but not cleaned.

    Row IDs continue from the maximum archived ID, ordered by file name and line number.
    """
    lines_df = read_lines(landing.spark, folder)
    table_exists = DRIVER_EXPORTS in landing
    max_row_id = (
        get_max_key(landing.read(DRIVER_EXPORTS), "export_row_id")
        if table_exists
        else 0
    )
    running_total = F.sum("count").over(Window.orderBy("file_name"))
    offsets_df = (
        lines_df.groupBy("file_name")
        .count()
        .withColumn("offset", running_total - col("count"))
    )
    export_df = DRIVER_FILES.split(lines_df).join(offsets_df, "file_name")
    export_df = export_df.select(
        (col("offset") + col("line_no") + max_row_id).alias("export_row_id"),
        lit(export_date).alias("export_date"),
        *DRIVER_FILES.fields,
    )
    _archive_once({DRIVER_EXPORTS: export_df}, export_date.isoformat(), landing)


def import_record_files(
    folder: str, table: str, delivery_id: str, landing: Store
) -> None:
    """Append the files in a folder to the malfunction reports, weather or holidays table.

    Each file has a header listing the table's columns and one record per line, with standard CSV
    quoting. Lines that fail to parse or lack a required value go to ``<table>_quarantine``.
    """
    columns = declared_schema(table).names
    lines_df = materialize(read_lines(landing.spark, folder))
    text = rtrim("line_text", lit("\r"))
    is_header = col("line_no") == HEADER_LINE
    if bad_header := lines_df.filter(
        is_header & (replace(text, lit('"')) != ",".join(columns))
    ).first():
        raise SchemaMismatchError(
            f"{bad_header.file_name} must have the columns {', '.join(columns)}"
        )
    options = {"escape": '"', "columnNameOfCorruptRecord": "malformed"}
    record = from_csv(text, lit(f"{SOURCE_SCHEMAS[table]}, malformed string"), options)
    rules = {"malformed": isnotnull("record.malformed") | (text == "")}
    rules |= {
        f"missing_{name}": isnull(f"record.{name}") for name in REQUIRED_COLUMNS[table]
    }
    parsed_df = lines_df.filter(~is_header).withColumn("record", record)
    parsed_df = parsed_df.withColumn(REASON_COLUMN, first_violation_reason(rules))
    valid_df = filter_accepted(parsed_df).select(
        *(f"record.{name}" for name in columns)
    )
    rejected_df = rejected(parsed_df).select(
        lit(delivery_id).alias("delivery"), *lines_df.columns, REASON_COLUMN
    )
    _archive_once(
        {table: valid_df, f"{table}_quarantine": rejected_df}, delivery_id, landing
    )


def _archive_once(
    tables: Mapping[str, DataFrame], delivery_id: str, landing: Store
) -> None:
    """Append a delivery atomically. Reject repeat imports, which would duplicate every key."""
    note_keys = {table: f"{table}.imported.{delivery_id}" for table in tables}
    for table, note_key in note_keys.items():
        if note_key in landing.notes:
            raise FileExistsError(f"{table} already holds delivery {delivery_id}")
        if landing.folder.matches(f"{table}.parquet"):
            raise FileExistsError(
                f"importing would hide {table}.parquet in {landing.path}"
            )
    versions = [landing.append(table, df) for table, df in tables.items()]
    landing.publish(*versions, notes=dict.fromkeys(note_keys.values(), True))
