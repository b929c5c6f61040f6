"""Star schema queries that filter and aggregate facts by any dimension attribute."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, inline, isnull, lit, struct

from tramlake.functions.dates import MONTH_KEY
from tramlake.functions.measures import DELAY_MEASURES, ratio
from tramlake.operators.joins import fits_broadcast, lookup
from tramlake.operators.olap import (
    Hierarchy,
    hierarchy_totals,
    member_position,
    aggregate_measures,
    with_attributes,
    with_share,
)
from tramlake.storage.store import Store
from tramlake.storage.workspace import materialize
from tramlake.warehouse.key_totals import (
    ADDITIVE_MEASURES,
    KEY_TOTALS,
    MINUTE_MEASURES,
    with_additive_measures,
)
from tramlake.warehouse.schema import (
    DATE_DIM,
    DIMENSIONS,
    OPERATIONS_FACT,
    TIME_DIM,
    Table,
)

DIMENSION_BY_ATTRIBUTE = {
    attribute: table for table in DIMENSIONS for attribute in table.columns
}

# Maps each calculated ratio measure to its (numerator, denominator).
RATIO_MEASURES = {
    "average_delay": ("delay_minutes", "operations"),
    "punctuality": ("on_time", "operations"),
    "on_site_share": ("on_site_repairs", "decided_repairs"),
}

Slicer = Mapping[str, Any]


@dataclass(frozen=True)
class Previous:
    """A measure for the previous period at the query's date or time level, if it has facts."""

    measure: str


@dataclass(frozen=True)
class ShareOfAll:
    """A measure's share of its total ``over`` the given attributes (default: the grand total)."""

    measure: str
    over: Sequence[str] = ()


def format_measures(measures: Sequence[str]) -> list[Column]:
    """Build report columns, computing ratios and casting minutes to double and counts to bigint."""
    return [
        (
            ratio(*RATIO_MEASURES[name]).alias(name)
            if name in RATIO_MEASURES
            else col(name)
            .cast("double" if name in MINUTE_MEASURES else "bigint")
            .alias(name)
        )
        for name in measures
    ]


class Cube:
    """OLAP view of a loaded warehouse's measures by the 46 attributes of its eight dimensions.

    A query joins only the dimensions it references. If it references at most one, apart from year
    and month, it reads the pre-aggregated key totals instead of the fact table; pass
    ``use_totals=False`` to disable this. ``where`` maps attributes to a member or a list of members
    (None matches null) and filters every cell. Filtering by year or month prunes partitions.
    """

    def __init__(self, warehouse: Store, use_totals: bool = True) -> None:
        self.warehouse = warehouse
        self.use_totals = use_totals

    def facts(
        self, attributes: Sequence[str] = (), where: Slicer | None = None
    ) -> DataFrame:
        """Return the fact rows matching ``where``, enriched with the given dimension attributes."""
        return self.described(
            self.warehouse.read(OPERATIONS_FACT.name), attributes, where
        )

    def described(
        self,
        facts: DataFrame,
        attributes: Sequence[str] = (),
        where: Slicer | None = None,
    ) -> DataFrame:
        """Filter the given ``facts`` by ``where`` and enrich them with dimension attributes.

        If several dimensions are too large to broadcast, they are first joined to the much smaller
        set of distinct key and month combinations, so the facts are shuffled only once.
        """
        df = _apply_slicer(facts, where or {})
        dim_tables = self._dimensions(attributes, where or {})
        large_dim_keys = [
            key for key, table in dim_tables.items() if not fits_broadcast(table)
        ]
        if len(large_dim_keys) > 1:
            key_combinations = df.select(*MONTH_KEY, *large_dim_keys).distinct()
            for key in large_dim_keys:
                key_combinations = lookup(
                    key_combinations, dim_tables.pop(key), [key], "inner"
                )
            df = lookup(df, key_combinations, [*MONTH_KEY, *large_dim_keys], "inner")
        for key, table in dim_tables.items():
            df = lookup(df, table, [key], "inner")
        return df

    def cells(
        self, attributes: Sequence[str] = (), where: Slicer | None = None
    ) -> DataFrame:
        """Return a slice's attributes and additive measures for ``operators.olap`` to aggregate."""
        where = where or {}
        dimensions = {
            DIMENSION_BY_ATTRIBUTE.get(name)
            for name in [*attributes, *where]
            if name not in MONTH_KEY
        }
        if len(dimensions) > 1 or None in dimensions or not self.use_totals:
            cells = with_additive_measures(
                _apply_slicer(self.warehouse.read(OPERATIONS_FACT.name), where)
            )
        else:
            dimension = dimensions.pop() if dimensions else DATE_DIM
            dim_totals = self.warehouse.read(KEY_TOTALS).filter(
                col("dimension") == dimension.name
            )
            key = col("key").cast(dimension.fields[0].type)
            cells = _apply_slicer(dim_totals.withColumn(dimension.key, key), where)
        dim_tables = self._dimensions(attributes, where)
        return with_attributes(
            cells, dim_tables, attributes, ADDITIVE_MEASURES, "inner"
        )

    def members(
        self, attributes: Sequence[str], where: Slicer | None = None
    ) -> DataFrame:
        """Return distinct attribute values from the dimensions, including those without facts.

        The attributes must belong to one dimension, optionally cross joined with a date or time
        level. That level's size is bounded by its dimension, regardless of data volume.
        """
        if len(dimensions := set(map(_get_dimension, attributes))) == 1:
            dim_table = self.warehouse.read(dimensions.pop().name)
            return _apply_slicer(dim_table, where or {}).select(*attributes).distinct()
        if len(dimensions) != 2:
            raise ValueError(
                f"{list(attributes)} are not one dimension, or a level and one more"
            )
        level = _get_period_attributes(attributes)
        periods = self.members(level, where).agg(collect_list(struct(*level))).scalar()
        dim_members = self.members(
            [name for name in attributes if name not in level], where
        )
        cross_joined = dim_members.withColumn("_periods", periods).select(
            "*", inline("_periods")
        )
        return cross_joined.select(*attributes)

    def query(
        self,
        by: Sequence[str],
        measures: Sequence[str] = DELAY_MEASURES,
        where: Slicer | None = None,
        keep_empty: bool = False,
        calculated: Mapping[str, Previous | ShareOfAll] | None = None,
        having: Column | str | None = None,
    ) -> DataFrame:
        """Aggregate measures by the given attributes.

        ``keep_empty`` includes ``members`` without facts, with null measures. ``calculated``
        defines additional columns, and ``having`` filters on any result column. Both ``having`` and
        slicers on ``by`` attributes apply after the calculated columns, so filtered-out cells still
        serve as previous periods and count towards totals.
        """
        where, calculated = dict(where or {}), calculated or {}
        deferred_slicer = {
            name: where.pop(name) for name in by if name in where and calculated
        }
        members = self.members(by, where) if keep_empty else None
        base_measures = _get_base_measures(
            [*measures, *(spec.measure for spec in calculated.values())]
        )
        cells = aggregated = aggregate_measures(
            self.cells(by, where), by, base_measures, members
        )
        if calculated:
            cells = aggregated = materialize(aggregated)
        for name, spec in calculated.items():
            if isinstance(spec, Previous):
                cells = self._with_previous(cells, by, spec.measure, name)
            elif spec.measure in RATIO_MEASURES or not set(spec.over) <= set(by):
                raise ValueError(
                    f"{name} needs a measure that adds up, over shown attributes"
                )
            else:
                partition_by = [
                    column for column in by if spec.over and column not in spec.over
                ]
                cells = with_share(
                    cells, spec.measure, name, partition_by, of=aggregated
                )
        result = _apply_slicer(cells, deferred_slicer).select(
            *by, *format_measures(measures), *calculated
        )
        return result if having is None else result.filter(having)

    def rollup(
        self,
        hierarchy: Hierarchy,
        measures: Sequence[str] = DELAY_MEASURES,
        where: Slicer | None = None,
    ) -> DataFrame:
        """Aggregate measures at every level of a hierarchy, including the grand total."""
        cells = self.cells(hierarchy.columns, where)
        aggregated = hierarchy_totals(cells, hierarchy, _get_base_measures(measures))
        return aggregated.select(
            "level", *hierarchy.columns, *format_measures(measures)
        )

    def _dimensions(
        self, attributes: Sequence[str], where: Slicer
    ) -> dict[str, DataFrame]:
        """Return the filtered dimension tables that a query needs, indexed by join key."""
        fact_columns = OPERATIONS_FACT.columns
        dim_attributes = [
            name
            for name in dict.fromkeys([*attributes, *where])
            if name not in fact_columns
        ]
        dim_tables = {}
        for dimension in dict.fromkeys(map(_get_dimension, dim_attributes)):
            columns = [
                dimension.key,
                *(name for name in dim_attributes if name in dimension.columns),
            ]
            members = self.warehouse.read(dimension.name).select(*columns)
            dim_tables[dimension.key] = _apply_slicer(members, where)
        return dim_tables

    def _with_previous(
        self, cells: DataFrame, by: Sequence[str], measure: str, output_column: str
    ) -> DataFrame:
        level = _get_period_attributes(by)
        dimension = DIMENSION_BY_ATTRIBUTE[level[0]]
        periods = self.warehouse.read(dimension.name).groupBy(*level)
        periods = periods.agg(F.min(dimension.key).alias("_start"))
        period_positions = periods.select(
            *level, member_position(["_start"]).alias("_position")
        )
        series_window = Window.partitionBy(
            *(column for column in by if column not in level)
        )
        previous_period_window = series_window.orderBy("_position").rangeBetween(-1, -1)
        previous_value = F.max(*format_measures([measure])).over(previous_period_window)
        return (
            lookup(cells, period_positions, level)
            .withColumn(output_column, previous_value)
            .drop("_position")
        )


def _get_period_attributes(attributes: Sequence[str]) -> list[str]:
    """Return the attributes in the date dimension, falling back to those in the time dimension."""
    for dimension in (DATE_DIM, TIME_DIM):
        if level := [name for name in attributes if name in dimension.columns]:
            return level
    raise ValueError(f"{list(attributes)} hold no level of the calendar or the clock")


def _get_dimension(attribute: str) -> Table:
    if attribute not in DIMENSION_BY_ATTRIBUTE:
        raise ValueError(
            f"unknown attribute {attribute}; choose from {', '.join(DIMENSION_BY_ATTRIBUTE)}"
        )
    return DIMENSION_BY_ATTRIBUTE[attribute]


def _get_base_measures(measures: Sequence[str]) -> list[str]:
    supported = [*ADDITIVE_MEASURES, *RATIO_MEASURES]
    if unknown := [name for name in measures if name not in supported]:
        raise ValueError(
            f"unknown measure {unknown[0]}; choose from {', '.join(supported)}"
        )
    return list(
        dict.fromkeys(
            base for name in measures for base in RATIO_MEASURES.get(name, [name])
        )
    )


def _apply_slicer(df: DataFrame, where: Slicer) -> DataFrame:
    for name, members in where.items():
        if name in df.columns:
            members = (
                list(members) if isinstance(members, (list, tuple, set)) else [members]
            )
            data_type = df.schema[name].dataType
            predicate = col(name).isin(
                [lit(member).cast(data_type) for member in members]
            )
            df = df.filter(predicate | isnull(name) if None in members else predicate)
    return df
