"""Tram and malfunction dimensions, upserted from the depot CSV files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, length, size, struct, trim, year

from tramlake.functions.text import (
    empty_to_null,
    parse_date,
    parse_id,
    strip_carriage_returns,
)
from tramlake.operators.constraints import REASON_COLUMN, first_violation_reason
from tramlake.sources.csv_files import MALFUNCTION_FILES, TRAM_FILES, CsvLayout
from tramlake.sources.tables import Sources
from tramlake.storage.store import Store
from tramlake.warehouse.schema import (
    MALFUNCTION_DIM,
    NO_MALFUNCTION,
    NO_MALFUNCTION_DESCRIPTION,
    NO_MALFUNCTION_TYPE,
    TRAM_DIM,
)
from tramlake.warehouse.snapshots import SnapshotLoader

REPAIR_FLAG = "on_site_repair_possible"


def judge_tram_lines(staged: DataFrame) -> DataFrame:
    """Parse and validate staged tram rows. Production date is required; service date is optional."""
    service_date = empty_to_null(trim(strip_carriage_returns("last_service_date")))
    member = struct(
        parse_id("tram_id").alias("id_tram"),
        "model",
        year(parse_date("production_date")).cast("smallint").alias("production_year"),
        parse_date(service_date).alias("last_service_date"),
    )
    invalid_service_date = service_date.isNotNull() & isnull("member.last_service_date")
    rules = {
        "missing_text": isnull("model"),
        "too_long": length("model") > TRAM_DIM.max_length("model"),
        "bad_date": isnull("member.production_year") | invalid_service_date,
    }
    return _validate_lines(
        staged.withColumn("member", member), TRAM_FILES, TRAM_DIM.key, rules
    )


def judge_malfunction_lines(staged: DataFrame) -> DataFrame:
    """Parse and validate staged malfunction rows. Type is required; description is optional."""
    member = struct(
        parse_id("malfunction_id").alias("id_malfunction"),
        col("type").alias("malfunction_type"),
        strip_carriage_returns("description").alias("malfunction_description"),
    )
    type_too_long, description_too_long = (
        length(f"member.{field.name}") > field.max_length
        for field in MALFUNCTION_DIM.text_fields
    )
    rules = {
        "missing_text": isnull("type"),
        "too_long": type_too_long | description_too_long,
    }
    parsed = staged.withColumn("member", member)
    return _validate_lines(parsed, MALFUNCTION_FILES, MALFUNCTION_DIM.key, rules)


def _validate_lines(
    lines: DataFrame, layout: CsvLayout, key: str, rules: dict[str, Column]
) -> DataFrame:
    """Add a rejection reason, checking the common rules before the file-specific ``rules``."""
    common_rules = {
        "field_count": size(layout.pieces()) < len(layout.fields),
        "bad_id": isnull(f"member.{key}"),
    }
    return lines.withColumn(REASON_COLUMN, first_violation_reason(common_rules | rules))


TRAM_LOADER = SnapshotLoader(
    TRAM_DIM, TRAM_FILES.source_table, judge_tram_lines, TRAM_FILES
)
MALFUNCTION_LOADER = SnapshotLoader(
    MALFUNCTION_DIM,
    MALFUNCTION_FILES.source_table,
    judge_malfunction_lines,
    MALFUNCTION_FILES,
    seeds=((NO_MALFUNCTION, NO_MALFUNCTION_TYPE, NO_MALFUNCTION_DESCRIPTION, None),),
)


def with_tram_id(trams: DataFrame) -> DataFrame:
    """Add ``tram_id``, the string key that joins the tram dimension to calls and reports."""
    return trams.withColumn("tram_id", col("id_tram").cast("string"))


def with_malfunction_id(malfunctions: DataFrame) -> DataFrame:
    """Add ``malfunction_id``, the string key that joins the malfunction dimension to reports."""
    return malfunctions.withColumn(
        "malfunction_id", col("id_malfunction").cast("string")
    )


def with_repair_flags(malfunctions: DataFrame, reports: DataFrame) -> DataFrame:
    """Derive the malfunction dimension's ``on_site_repair_possible`` flag from the reports.

    The flag is true if any report records an on-site repair, and null if there are no reports.
    """
    any_on_site_repair = F.max(col("is_on_site_repair").eqNullSafe(True)).alias(
        REPAIR_FLAG
    )
    flags = reports.groupBy("malfunction_id").agg(any_on_site_repair)
    malfunction_dim = with_malfunction_id(malfunctions).drop(REPAIR_FLAG)
    return MALFUNCTION_DIM.conform(
        malfunction_dim.join(flags, "malfunction_id", "left")
    )


def update_repair_flags(sources: Sources, warehouse: Store) -> DataFrame:
    """Update the repair flag of every stored malfunction. Subsequent loads preserve it."""
    flagged = with_repair_flags(warehouse.read(MALFUNCTION_DIM.name), sources.reports())
    return warehouse.save(MALFUNCTION_DIM.name, flagged)


def load_tram_dim(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert the tram dimension and return the stored rows."""
    return TRAM_LOADER.load(Sources(spark, source_dir), Store(spark, warehouse_dir))


def load_malfunction_dim(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert the malfunction dimension and return the columns sourced from the CSV files.

    The stored table also has ``on_site_repair_possible``, which is not in the files. The merge
    preserves the values set by ``update_repair_flags``.
    """
    stored = MALFUNCTION_LOADER.load(
        Sources(spark, source_dir), Store(spark, warehouse_dir)
    )
    return stored.drop(REPAIR_FLAG)
