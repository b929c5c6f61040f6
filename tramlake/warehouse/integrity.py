"""Primary and foreign key checks that facts and cube summaries must pass before publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tramlake.operators.constraints import KeyViolationError, audit_integer_keys
from tramlake.operators.frames import literal_frame, union_by_name
from tramlake.storage.store import Store
from tramlake.warehouse.schema import DIMENSIONS, OPERATIONS_FACT, STAR_SCHEMA_TABLES

KEY_REPORT = "key_report"
VIOLATION_COLUMNS = ["null_keys", "duplicate_rows", "null_references", "unmatched_keys"]


def key_report(store: Store, facts: DataFrame, fact_totals: DataFrame) -> DataFrame:
    """Build a key integrity report with one row per stored dimension and one for ``facts``.

    Each row counts the table's rows, distinct and null primary keys, and duplicate-key rows. For
    a dimension, it also counts the facts with a null foreign key to it, and the foreign keys that
    match no dimension member.
    """
    dfs_by_table = {table: store.read(table.name) for table in DIMENSIONS} | {
        OPERATIONS_FACT: facts
    }
    primary_keys = union_by_name(
        df.selectExpr(f"'{table.name}' AS table_name", f"BIGINT({table.key}) AS key")
        for table, df in dfs_by_table.items()
    )
    foreign_keys = fact_totals.selectExpr(
        "dimension AS table_name", "key", "operations AS count"
    )
    # Ensure that empty tables still appear in the report.
    table_names = literal_frame(
        store.spark, [[table.name] for table in STAR_SCHEMA_TABLES], "table_name string"
    )
    return audit_integer_keys(
        primary_keys, union_by_name([foreign_keys, table_names]), ["table_name"]
    )


def validate_key_integrity(
    store: Store, facts: DataFrame, fact_totals: DataFrame, validated_count: int = 0
) -> None:
    """Publish the key report, then raise KeyViolationError if it contains any violations.

    ``validated_count`` is the number of other facts that passed earlier; it only adds to the counts.
    """
    count_offset = when(
        col("table_name") == OPERATIONS_FACT.name, validated_count
    ).otherwise(0)
    counts = {name: col(name) + count_offset for name in ("row_count", "distinct_keys")}
    report = store.save(
        KEY_REPORT, key_report(store, facts, fact_totals).withColumns(counts)
    )
    errors = [
        f"{row.table_name}: {row[violation]} {violation}"
        for row in report.collect()
        for violation in VIOLATION_COLUMNS
        if row[violation]
    ]
    if errors:
        raise KeyViolationError("; ".join(sorted(errors)))
