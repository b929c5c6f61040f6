"""Helpers to create, union and deduplicate DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def empty_frame(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame the optimizer knows is empty, so it is pruned from joins and unions."""
    null_exprs = [
        f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`"
        for f in _to_struct_type(schema)
    ]
    return spark.range(1).selectExpr(*null_exprs).limit(0)


def literal_frame(
    spark: SparkSession, rows: Iterable[Sequence | dict], schema: StructType | str
) -> DataFrame:
    """Create a local relation from a few literal rows. Reading it needs no Python worker."""
    struct_type = _to_struct_type(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct_type.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def get_latest_records(
    df: DataFrame, keys: Sequence[str], version_col: str
) -> DataFrame:
    """Return the full row with the highest ``version_col`` for each key, including null values.

    Rows with the same key and version must be exact duplicates. This uses an aggregation rather
    than a window, so hot keys are partially aggregated before the shuffle and unused columns are
    pruned.
    """
    latest_exprs = [
        f"MAX_BY(`{c}`, `{version_col}`) AS `{c}`" for c in df.columns if c not in keys
    ]
    return df.groupBy(*keys).agg(*map(expr, latest_exprs))


def _to_struct_type(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema
