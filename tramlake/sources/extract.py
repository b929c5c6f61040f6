"""Extract the six relational timetable tables into a landing folder."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from tramlake.operators.frames import literal_frame, union_by_name
from tramlake.session import run_concurrently
from tramlake.sources.schemas import TIMETABLE_TABLES, check_schema, declared_schema
from tramlake.sources.tables import Sources
from tramlake.storage.store import Store, TableVersion


def extract_timetable_source(
    spark: SparkSession, source_dir: str, landing_dir: str | None = None
) -> DataFrame:
    """Land the timetable tables and return a manifest computed from the landed data."""
    landing = Store(spark, landing_dir)
    land_timetable(Sources(spark, source_dir).checked_table, landing)
    return build_manifest(landing)


def land_timetable(read_table: Callable[[str], DataFrame], landing: Store) -> None:
    """Copy the declared columns of the tables that ``read_table`` reads from files or JDBC.

    A missing column or type mismatch fails the extract. All six tables are published atomically,
    so the previous extract remains visible until the new one is complete.
    """

    def copy_table(name: str) -> TableVersion:
        df = read_table(name)
        check_schema(name, df.schema)
        return landing.write(name, df.select(*declared_schema(name).names))

    landing.publish(
        *run_concurrently(
            landing.spark, *(partial(copy_table, t) for t in TIMETABLE_TABLES)
        )
    )


def build_manifest(landing: Store) -> DataFrame:
    """Count rows, distinct IDs (first column), null cells and characters per landed table."""
    metrics = ["row_count", "null_cells", "text_characters"]
    sum_exprs = [coalesce(F.sum(metric), lit(0)).alias(metric) for metric in metrics]
    names_df = literal_frame(
        landing.spark, [[name] for name in TIMETABLE_TABLES], "table_name string"
    )
    return (
        union_by_name(
            [
                names_df,
                *(_row_metrics(name, landing.read(name)) for name in TIMETABLE_TABLES),
            ]
        )
        .groupBy("table_name", "id")
        .agg(*sum_exprs)
        .groupBy("table_name")
        .agg(*sum_exprs, count("id").alias("distinct_ids"))
        .select(
            "table_name", "row_count", "distinct_ids", "null_cells", "text_characters"
        )
    )


def _row_metrics(table: str, df: DataFrame) -> DataFrame:
    null_flags = [f"INT({column} IS NULL)" for column in df.columns]
    lengths = [
        f"IFNULL(LENGTH({column}), 0)"
        for column, dtype in df.dtypes
        if dtype == "string"
    ]
    return df.selectExpr(
        f"'{table}' AS table_name",
        f"{df.columns[0]} AS id",
        "1 AS row_count",
        f"{' + '.join(null_flags)} AS null_cells",
        f"{' + '.join(['0', *lengths])} AS text_characters",
    )
