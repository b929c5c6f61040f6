"""Comparing two states of a large table without shuffling the rows that stayed the same.

The rows are added up by a ``group``, a part of their key, into a count and a 64-bit checksum.
Only the groups in which those differ have to be compared row by row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, expr, lit, when

from tramlake.operators.frames import stack
from tramlake.operators.joins import sift
from tramlake.operators.merge import change_counts, compare
from tramlake.operators.partitions import row_hash
from tramlake.storage.workspace import materialize

COUNTS = ("rows_before", "rows_inserted", "rows_updated", "rows_after")


def compare_groups(
    before: DataFrame, after: DataFrame, group: Sequence[str]
) -> DataFrame:
    """Per group: its ``rows_before`` and ``rows_after``, and whether its content ``differs``."""
    hashed = stack(
        rows.select(
            *group, row_hash(before.columns).alias("_hash"), lit(sign).alias("_sign")
        )
        for rows, sign in ((before, -1), (after, 1))
    )
    # The hash is added up in halves, whose sums have room to grow.
    parts = ["1", "SHIFTRIGHT(_hash, 32)", "(_hash & 4294967295)"]
    return hashed.groupBy(*group).agg(
        count_if(col("_sign") < 0).alias("rows_before"),
        count_if(col("_sign") > 0).alias("rows_after"),
        expr(" OR ".join(f"SUM(_sign * {part}) != 0" for part in parts)).alias(
            "differs"
        ),
    )


def count_changes(
    before: DataFrame,
    after: DataFrame,
    keys: Sequence[str],
    group: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """The ``change_counts`` of a table with unique ``keys``, in all or ``by`` columns of ``group``.

    A group that is new, gone or unchanged as a whole is counted from its sums alone.
    """
    groups = materialize(compare_groups(before, after, group))
    edited = groups.filter("differs AND rows_before > 0 AND rows_after > 0")
    # All three meet the same filter, so a group that passes it by chance still counts once.
    paired = compare(sift(before, edited, group), sift(after, edited, group), keys)
    whole = sift(groups, edited, group, "anti").withColumn(
        "rows_inserted", when(col("rows_before") == 0, col("rows_after"))
    )
    return (
        stack([paired.groupBy(*by).agg(*change_counts()), whole])
        .groupBy(*by)
        .agg(*(expr(f"IFNULL(SUM({name}), 0) AS {name}") for name in COUNTS))
    )
