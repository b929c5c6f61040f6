"""Primary key, foreign key and column constraints: count violations and flag invalid rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    first,
    inline,
    length,
    lit,
    struct,
    when,
)

from tramlake.functions import bucket_start
from tramlake.functions.measures import zero_if_null
from tramlake.operators.frames import union_by_name
from tramlake.operators.joins import lookup

REASON_COLUMN = "reason"
KEYS_PER_WORD = 64


class KeyViolationError(RuntimeError):
    """Raised when a null, duplicate or unmatched key aborts a job before it publishes anything."""


@dataclass(frozen=True)
class Field:
    """A column definition and its constraints. Lengths are measured in code points."""

    name: str
    type: str
    required: bool = False
    max_length: int | None = None


def build_violation_conditions(
    fields: Sequence[Field], prefix: str = ""
) -> dict[str, Column]:
    """Map the name of each rule in ``fields`` to the condition under which a row violates it.

    ``prefix`` is prepended to each column name to access the fields of a struct.
    """
    rules = {}
    for field in fields:
        col_path = prefix + field.name
        if field.required:
            rules[f"missing_{field.name}"] = expr(f"{col_path} IS NULL")
        if field.max_length is not None:
            rules[f"too_long_{field.name}"] = expr(
                f"LENGTH({col_path}) > {field.max_length}"
            )
    return rules


def first_violation_reason(rules: Mapping[str, Column]) -> Column:
    """Return the name of the first violated rule, or null for a valid row."""
    return coalesce(*(when(is_violated, name) for name, is_violated in rules.items()))


def reject_duplicate_keys(
    validated_df: DataFrame, keys: Sequence[str], reason: str
) -> DataFrame:
    """Reject with ``reason`` every accepted row that shares its key with another accepted row."""
    key_counts_df = (
        filter_accepted(validated_df).groupBy(*keys).agg(count("*").alias("_copies"))
    )
    is_duplicate = col("_copies") > 1
    return (
        lookup(validated_df, key_counts_df.filter(is_duplicate), keys)
        .withColumn(REASON_COLUMN, coalesce(REASON_COLUMN, when(is_duplicate, reason)))
        .drop("_copies")
    )


def filter_unique_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key occurs exactly once, as accepted by ``reject_duplicate_keys``."""
    aggs = [first(name).alias(name) for name in df.columns if name not in keys]
    counted_df = df.groupBy(*keys).agg(count("*").alias("_copies"), *aggs)
    return counted_df.filter("_copies = 1").drop("_copies")


def filter_accepted(validated_df: DataFrame) -> DataFrame:
    """Return the rows without a rejection ``reason``."""
    return validated_df.filter(f"{REASON_COLUMN} IS NULL").drop(REASON_COLUMN)


def rejected(validated_df: DataFrame) -> DataFrame:
    """Return the rows with a rejection ``reason``."""
    return validated_df.filter(f"{REASON_COLUMN} IS NOT NULL")


def key_counts(keys_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count rows, distinct ``key`` values, null-key rows and duplicated keys per group."""
    has_key = col("key").isNotNull()
    rows_per_key = col("count")
    return (
        keys_df.groupBy(*group_cols, "key")
        .count()
        .groupBy(*group_cols)
        .agg(
            F.sum(rows_per_key).alias("row_count"),
            count("key").alias("distinct_keys"),
            _sum_if(~has_key, rows_per_key).alias("null_keys"),
            count_if(has_key & (rows_per_key > 1)).alias("duplicate_keys"),
        )
    )


def audit_integer_keys(
    keys_df: DataFrame, references_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Audit an integer primary ``key`` for nulls, duplicates and referential integrity per group.

    ``references_df`` is pre-aggregated, with the number of references in ``count``. Each key sets
    one bit in a 64-bit bitmap shared with adjacent keys, so the check is exact while generated
    keys are shuffled as just one row per bitmap.
    """
    key_bit = expr(f"SHIFTLEFT(1L, INT(PMOD(key, {KEYS_PER_WORD})))")
    primary_keys_df = keys_df.withColumns({"_rows": lit(1), "_own": key_bit})
    bitmaps_df = (
        union_by_name([primary_keys_df, references_df.withColumn("_named", key_bit)])
        .groupBy(*group_cols, bucket_start("key", KEYS_PER_WORD).alias("_word"))
        .agg(
            count("_rows").alias("_rows"),
            zero_if_null(F.sum("count")).alias("_references"),
            *(zero_if_null(bit_or(name)).alias(name) for name in ("_own", "_named")),
        )
    )
    metrics = {
        "row_count": "_rows",
        "distinct_keys": "BIT_COUNT(_own)",
        "null_keys": "IF(_word IS NULL, _rows, 0)",
        "duplicate_rows": "IF(_word IS NULL, 0, _rows - BIT_COUNT(_own))",
        "null_references": "IF(_word IS NULL, _references, 0)",
        "unmatched_keys": "BIT_COUNT(_named & ~_own)",
    }
    return bitmaps_df.groupBy(*group_cols).agg(
        *(F.sum(expr(e)).alias(name) for name, e in metrics.items())
    )


def count_orphans(
    child_df: DataFrame, parent_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Count child rows, those with a null ``key``, and those with no matching parent, per group.

    Both sides are counted in one aggregation instead of being joined, so hot keys are partially
    aggregated before the shuffle and duplicate parent keys do not affect the result.
    """
    tagged_dfs = [
        child_df.withColumn("_child", lit(1)),
        parent_df.withColumn("_parent", lit(1)),
    ]
    per_key_df = union_by_name(tagged_dfs).groupBy(*group_cols, "key")
    per_key_df = per_key_df.agg(
        count("_child").alias("_children"), F.max("_parent").alias("_parent")
    )
    has_key = col("key").isNotNull()
    is_orphan = has_key & col("_parent").isNull()
    child_count = col("_children")
    return per_key_df.groupBy(*group_cols).agg(
        F.sum(child_count).alias("child_rows"),
        _sum_if(~has_key, child_count).alias("null_rows"),
        _sum_if(is_orphan, child_count).alias("orphan_rows"),
        count_if(is_orphan).alias("orphan_keys"),
    )


def count_text_violations(df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Return one row per text field with its constraints and violation counts, in a single scan."""
    field_metrics = []
    for field in fields:
        null_count = count_if(col(field.name).isNull())
        too_long_count = count_if(length(field.name) > field.max_length)
        field_metrics.append(
            struct(
                lit(field.name).alias("column_name"),
                lit(field.required).alias("is_required"),
                lit(field.max_length).alias("max_length"),
                null_count.alias("null_rows"),
                too_long_count.alias("too_long_rows"),
                F.max(length(field.name)).alias("longest"),
                (
                    too_long_count + null_count if field.required else too_long_count
                ).alias("violations"),
            )
        )
    return df.agg(array(*field_metrics).alias("findings")).select(inline("findings"))


def _sum_if(condition: Column, value: Column) -> Column:
    return zero_if_null(F.sum(when(condition, value)))
