"""Upserts and comparisons of keyed tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, count, count_if, expr, isnull, when

ADDED = "added"
REMOVED = "removed"
CHANGED = "changed"
UNCHANGED = "unchanged"


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``target`` after merging ``source`` into it.

    A matched row takes every column that the source has, nulls included, and keeps the others.
    An unmatched source row is inserted, and nothing is deleted. Computing the result fails if a
    source key is null or repeated, because the outcome would be ambiguous.
    """
    complaint = f"'null or repeated merge key: ' || TO_JSON(STRUCT({_listed(keys)}))"
    only_row = (
        f"IF(COUNT(*) > 1 OR {_any_null(keys)}, RAISE_ERROR({complaint}), "
        f"FIRST(STRUCT({_listed(source.columns)})))"
    )
    incoming = source.groupBy(*keys).agg(expr(f"{only_row} AS _incoming"))
    merged = [
        (
            f"IF(_incoming IS NULL, `{name}`, _incoming.`{name}`) AS `{name}`"
            if name in source.columns
            else f"`{name}`"
        )
        for name in target.columns
    ]
    return target.join(incoming, list(keys), "full").selectExpr(*merged)


def insert_missing(
    target: DataFrame, rows: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """``target`` plus those of ``rows`` whose key it does not hold yet."""
    missing = rows.join(target, list(keys), "left_anti")
    return target.unionByName(missing, allowMissingColumns=True)


def compare(
    before: DataFrame, after: DataFrame, keys: Sequence[str], ignore: Sequence[str] = ()
) -> DataFrame:
    """One row per key of two states of a table, saying what happened to it.

    ``before`` and ``after`` hold the two rows as structs, null where there is none. ``change_type``
    is added, removed, changed or unchanged, and ``changed_columns`` lists what differs in a changed
    row. Null equals null, and the columns in ``ignore`` are not compared.
    """
    row = expr(f"STRUCT({_listed(before.columns)})")
    paired = before.select(*keys, row.alias("before")).join(
        after.select(*keys, row.alias("after")), list(keys), "full"
    )
    same = {
        c: f"before.`{c}` <=> after.`{c}`"
        for c in before.columns
        if c not in (*keys, *ignore)
    }
    change_type = (
        when(isnull("before"), ADDED)
        .when(isnull("after"), REMOVED)
        .when(expr(" AND ".join(["TRUE", *same.values()])), UNCHANGED)
        .otherwise(CHANGED)
    )
    differing = concat_ws(
        ",", *(expr(f"IF({test}, NULL, '{c}')") for c, test in same.items())
    )
    return paired.withColumn("change_type", change_type).withColumn(
        "changed_columns", when(col("change_type") == CHANGED, differing)
    )


def change_counts() -> list[Column]:
    """Aggregates over the result of ``compare``: rows before, inserted, updated and after."""
    return [
        count("before").alias("rows_before"),
        count_if(col("change_type") == ADDED).alias("rows_inserted"),
        count_if(col("change_type") == CHANGED).alias("rows_updated"),
        count("after").alias("rows_after"),
    ]


def any_null(columns: Sequence[str]) -> Column:
    """Whether at least one of the columns is null."""
    return expr(_any_null(columns))


def _any_null(columns: Sequence[str]) -> str:
    return " OR ".join(f"`{name}` IS NULL" for name in columns)


def _listed(columns: Sequence[str]) -> str:
    return ", ".join(f"`{name}`" for name in columns)
