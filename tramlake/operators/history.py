"""Type 2 slowly changing dimensions (SCD2)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, max_by, min_by, struct, when

from tramlake.operators.joins import lookup
from tramlake.operators.keys import assign_surrogate_keys, get_max_key
from tramlake.operators.merge import upsert

EFFECTIVE = "row_effective_date"
EXPIRATION = "row_expiration_date"
CURRENT = "is_current"


def versions(
    snapshots_df: DataFrame,
    key: str,
    tracked_cols: Sequence[str],
    surrogate_key: str | None = None,
) -> DataFrame:
    """Collapse consecutive snapshots with unchanged ``tracked_cols`` into SCD2 versions.

    ``snapshots_df`` has one row per key and ``row_effective_date``, so each window partition is
    bounded by the number of dates. A version is effective from its first snapshot up to, but not
    including, the next version. Its other columns come from its latest snapshot, except for
    ``surrogate_key``, which takes the earliest non-null value.
    """
    key_window = Window.partitionBy(key).orderBy(EFFECTIVE)
    tracked_struct = struct(*tracked_cols)
    versioned_df = snapshots_df.withColumn(
        "_opens",
        (~tracked_struct.eqNullSafe(lag(tracked_struct).over(key_window))).cast("int"),
    ).withColumn("_version", F.sum("_opens").over(key_window))
    aggs = [
        max_by(name, EFFECTIVE).alias(name)
        for name in snapshots_df.columns
        if name not in (key, EFFECTIVE, surrogate_key)
    ]
    if surrogate_key:
        date_if_key_assigned = when(col(surrogate_key).isNotNull(), col(EFFECTIVE))
        aggs.append(min_by(surrogate_key, date_if_key_assigned).alias(surrogate_key))
    return (
        versioned_df.groupBy(key, "_version")
        .agg(*aggs, F.min(EFFECTIVE).alias(EFFECTIVE))
        .withColumn(EXPIRATION, lead(EFFECTIVE).over(key_window))
        .withColumn(CURRENT, col(EXPIRATION).isNull())
        .drop("_version")
    )


def apply_scd2_changes(
    target_df: DataFrame,
    snapshots_df: DataFrame,
    key: str,
    tracked_cols: Sequence[str],
    surrogate_key: str,
) -> DataFrame:
    """Merge snapshots into an SCD2 table, expiring and inserting versions. This is idempotent.

    Existing surrogate keys are preserved. Each existing version represents the snapshots it was
    built from, so they need not be reread when only later snapshots are supplied. To correct a
    key's history, supply all of its snapshots.
    """
    merged_df = upsert(
        target_df.drop(EXPIRATION, CURRENT), snapshots_df, [key, EFFECTIVE]
    )
    versions_df = versions(merged_df, key, tracked_cols, surrogate_key)
    return assign_surrogate_keys(
        versions_df,
        surrogate_key,
        [key, EFFECTIVE],
        get_max_key(target_df, surrogate_key),
    )


def join_effective_version(
    df: DataFrame, history_df: DataFrame, key: str, date_col: str, how: str = "left"
) -> DataFrame:
    """Join each row to the version of its key in effect on ``date_col`` (a point-in-time join).

    On the date of a change, the new version applies.
    """
    has_started = col(EFFECTIVE) <= col(date_col)
    not_expired = col(EXPIRATION).isNull() | (col(date_col) < col(EXPIRATION))
    return lookup(df, history_df, [key], how, condition=has_started & not_expired)
