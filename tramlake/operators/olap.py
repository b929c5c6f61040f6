"""Aggregation and navigation along dimension levels.

Operators that take ``df`` accept data of any size. The others work on an *axis*: the totals of
one calendar or clock level, one row per member. The size of an axis is bounded by the level's
cardinality regardless of input volume, so these operators can use an unpartitioned window.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    bit_count,
    col,
    desc_nulls_last,
    expr,
    grouping_id,
    lag,
    lit,
    row_number,
    struct,
)

from tramlake.functions.measures import (
    DELAY_MEASURES,
    ROW_MINUTES_TYPE,
    from_hundredths,
    kpi_status,
    ratio,
    to_hundredths,
    zero_if_null,
)
from tramlake.operators.frames import union_by_name
from tramlake.operators.joins import fits_broadcast, lookup


@dataclass(frozen=True)
class Hierarchy:
    """Level names and the column that each level adds, ordered from coarsest to finest."""

    levels: tuple[str, ...]
    columns: tuple[str, ...]


CALENDAR_HIERARCHY = Hierarchy(
    ("year", "month", "day"), ("year", "month", "day_of_month")
)
CLOCK_HIERARCHY = Hierarchy(("category", "hour"), ("time_of_day_category", "hour"))


def sums(measures: Sequence[str] = DELAY_MEASURES) -> list[Column]:
    """Build a SUM expression for each measure, aliased to the measure's name."""
    return [expr(f"SUM(`{name}`) AS `{name}`") for name in measures]


def aggregate_measures(
    df: DataFrame,
    by: Sequence[str],
    measures: Sequence[str] = DELAY_MEASURES,
    members: DataFrame | None = None,
) -> DataFrame:
    """Sum the measures, grouped by the ``by`` columns.

    Any of ``members`` without matching rows is returned with null measures, which distinguishes
    an empty member from one whose values sum to zero.
    """
    if members is not None:
        df = union_by_name([df.select(*by, *measures), members.select(*by)])
    dtypes = dict(df.dtypes)
    return df.groupBy(*by).agg(
        *(_total(name, dtypes[name]).alias(name) for name in measures)
    )


def with_attributes(
    df: DataFrame,
    tables: Mapping[str, DataFrame],
    attributes: Sequence[str],
    measures: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join ``tables`` to ``df`` by key, preserving ``attributes`` of both and the measure totals.

    Small tables are broadcast. Before each join that needs a shuffle, the rows are pre-aggregated
    by the required attributes and remaining join keys, so only totals are shuffled.
    """
    shuffle_keys = [key for key, table in tables.items() if not fits_broadcast(table)]
    for key in (key for key in tables if key not in shuffle_keys):
        df = lookup(df, tables[key], [key], how)
    for i, key in enumerate(shuffle_keys):
        group_cols = [
            name for name in df.columns if name in (*attributes, *shuffle_keys[i:])
        ]
        df = lookup(
            aggregate_measures(df, group_cols, measures), tables[key], [key], how
        )
    return df


def hierarchy_totals(
    df: DataFrame, hierarchy: Hierarchy, measures: Sequence[str] = DELAY_MEASURES
) -> DataFrame:
    """Return totals for the non-empty members of each ``level``, and a grand total at ``all``.

    Rows are pre-aggregated so that the rollup expands only the leaf totals. A placeholder row is
    added so that the grand total exists even for empty input.
    """
    leaf_totals = aggregate_measures(df, hierarchy.columns, measures).withColumn(
        "_leaf", lit(1)
    )
    placeholder_df = df.sparkSession.range(1, numPartitions=1).select()
    level = lit([*reversed(hierarchy.levels), "all"])[bit_count(grouping_id())]
    return (
        union_by_name([leaf_totals, placeholder_df])
        .rollup(*hierarchy.columns)
        .agg(level.alias("level"), *sums([*measures, "_leaf"]))
        .filter(col("_leaf").isNotNull() | (col("level") == "all"))
        .select(
            "level", *hierarchy.columns, *(zero_if_null(m).alias(m) for m in measures)
        )
    )


def cube_totals(
    df: DataFrame, attributes: Sequence[str], measures: Sequence[str] = DELAY_MEASURES
) -> DataFrame:
    """Return totals for every subset of ``attributes``.

    ``rolled_up`` is the grouping ID: one bit per attribute, most significant first, set where the
    attribute is aggregated away. It distinguishes a subtotal from a group whose value is null.
    """
    return (
        aggregate_measures(df, attributes, measures)
        .cube(*attributes)
        .agg(grouping_id().cast("int").alias("rolled_up"), *sums(measures))
    )


def with_share(
    df: DataFrame,
    measure: str,
    output_col: str,
    within: Sequence[str] = (),
    of: DataFrame | None = None,
) -> DataFrame:
    """Add each row's share of the grand total, or of its group's total if ``within`` is given.

    Totals are computed from ``of`` if given, so a subset can be compared with the full dataset.
    """
    base_df = df if of is None else of
    if not within:
        return df.withColumn(
            output_col, ratio(measure, base_df.agg(F.sum(measure)).scalar())
        )
    group_key = struct(*within).alias("_group")
    group_totals = base_df.groupBy(group_key).agg(F.sum(measure).alias("_total"))
    joined_df = lookup(df.select("*", group_key), group_totals, ["_group"])
    return joined_df.withColumn(output_col, ratio(measure, "_total")).drop(
        "_group", "_total"
    )


def top_members(
    axis: DataFrame, count: int, measure: str, level: Sequence[str]
) -> DataFrame:
    """Return the top members by ``measure`` with their ``position``. Nulls sort last."""
    return _top_members(axis, count, [desc_nulls_last(measure), *level])


def bottom_members(
    axis: DataFrame, count: int, measure: str, level: Sequence[str]
) -> DataFrame:
    """Return the bottom members by ``measure`` with their ``position``. Nulls sort first."""
    return _top_members(axis, count, [asc_nulls_first(measure), *level])


def member_position(level: Sequence[str]) -> Column:
    """Return a member's zero-based position on its axis."""
    return row_number().over(Window.orderBy(*level)) - 1


def previous_member(
    measure: str, level: Sequence[str], steps: int = 1, within: Sequence[str] = ()
) -> Column:
    """Lag ``measure`` by ``steps`` members along an axis, crossing parent member boundaries."""
    return lag(measure, steps).over(Window.partitionBy(*within).orderBy(*level))


def axis_total(measure: str, within: Sequence[str] = ()) -> Column:
    """Sum ``measure`` over all members of the axis, optionally partitioned by ``within``."""
    return F.sum(measure).over(Window.partitionBy(*within))


def with_kpi(
    axis: DataFrame, measure: str, level: Sequence[str], goal_factor: Decimal
) -> DataFrame:
    """Compute ``kpi_value``, ``kpi_goal`` and ``kpi_status`` relative to the previous member."""
    previous = col("_previous")
    return axis.withColumn("_previous", previous_member(measure, level)).select(
        *level,
        col(measure).alias("kpi_value"),
        (previous * lit(goal_factor)).cast("double").alias("kpi_goal"),
        kpi_status(measure, previous, goal_factor).alias("kpi_status"),
    )


def _total(measure: str, dtype: str) -> Column:
    return (
        from_hundredths(F.sum(to_hundredths(measure)))
        if dtype == ROW_MINUTES_TYPE
        else F.sum(measure)
    )


def _top_members(axis: DataFrame, count: int, order: list) -> DataFrame:
    position = row_number().over(Window.orderBy(*order))
    return axis.orderBy(*order).limit(count).select(position.alias("position"), "*")
