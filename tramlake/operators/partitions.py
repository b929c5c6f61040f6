"""Helpers for finding the partitions affected by a batch of rows and pruning reads to them.

These operators collect at most one row per partition or month and convert the results to literals,
so files in all other partitions are skipped.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, count, expr

from tramlake.functions import ColumnOrName

Month = tuple[int, int]


class Checksum(NamedTuple):
    """The row count and order-independent 64-bit hash of a set of distinct rows."""

    rows: int = 0
    hash: int = 0


def in_months(months: Iterable[Month], date_col: str) -> Column:
    """Build a date range predicate for ``months`` so Parquet scans skip files and row groups."""
    indices = {year * 12 + month - 1 for year, month in months}
    starts = sorted(index for index in indices if index - 1 not in indices)
    ends = sorted(index + 1 for index in indices if index + 1 not in indices)
    predicates = [
        f"`{date_col}` >= {_month_start_sql(start)} AND `{date_col}` < {_month_start_sql(end)}"
        for start, end in zip(starts, ends, strict=True)
    ]
    return expr(" OR ".join(["FALSE", *predicates]))


def get_partitions(
    df: DataFrame, partition_by: Sequence[ColumnOrName]
) -> set[tuple[int, ...]]:
    """Return the distinct partition values in ``df``."""
    return set(map(tuple, df.select(*partition_by).distinct().collect()))


def partition_counts(
    df: DataFrame, partition_by: Sequence[str]
) -> Counter[tuple[int, ...]]:
    """Count the rows in each partition."""
    rows = df.groupBy(*partition_by).count().collect()
    return Counter({tuple(row[:-1]): row[-1] for row in rows})


def get_months(df: DataFrame, date_col: str) -> set[Month]:
    """Return the distinct (year, month) pairs in ``date_col``."""
    return get_partitions(df, [F.year(date_col), F.month(date_col)])


def row_hash(columns: Sequence[str]) -> Column:
    """Return a 64-bit hash of a row's values in ``columns``."""
    # XXHASH64 skips nulls, so without null flags a value could move between columns undetected.
    hash_args = ", ".join(f"`{name}`, `{name}` IS NULL" for name in columns)
    return expr(f"XXHASH64({hash_args})")


def checksums(
    df: DataFrame, by: Sequence[ColumnOrName]
) -> dict[tuple[int, ...], Checksum]:
    """Compute a checksum for each partition in a single scan. Rows must be distinct."""
    rows = df.groupBy(*by).agg(count("*"), bit_xor(row_hash(df.columns))).collect()
    return {tuple(row[:-2]): Checksum(*row[-2:]) for row in rows}


def month_checksums(df: DataFrame, date_col: str) -> dict[Month, Checksum]:
    """Compute ``checksums`` for each month of ``date_col``."""
    return checksums(df, [F.year(date_col), F.month(date_col)])


def _month_start_sql(month_index: int) -> str:
    year, month_offset = divmod(month_index, 12)
    return f"MAKE_DATE({year}, {month_offset + 1}, 1)"
