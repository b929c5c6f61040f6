"""Fact measures pre-aggregated by month and dimension key.

These totals are stored alongside the facts. The key integrity check, the cube summary and all
single-dimension queries read them instead of the fact table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, inline

from tramlake.functions.dates import MONTH_KEY
from tramlake.functions.measures import (
    call_measures,
    from_hundredths,
    one_if,
    to_hundredths,
    zero_if_null,
)
from tramlake.operators.olap import sums, aggregate_measures
from tramlake.warehouse.schema import DIMENSIONS, NO_MALFUNCTION, STOP_DIM, TIME_DIM

KEY_TOTALS = "key_totals"

MINUTE_MEASURES = (
    "delay_minutes",
    "planned_travel_time_minutes",
    "delay_caused_minutes",
)
CORE_MEASURES = ("operations", *MINUTE_MEASURES, "repair_duration_minutes")
ADDITIVE_MEASURES = (
    *CORE_MEASURES,
    "measured",
    "on_time",
    "malfunction_operations",
    "decided_repairs",
    "on_site_repairs",
)


def with_additive_measures(facts: DataFrame) -> DataFrame:
    """Add the additive measure columns to each fact row.

    Repairs are counted only for facts with a catalogued malfunction.
    """
    has_malfunction = col("id_malfunction") != NO_MALFUNCTION
    return facts.withColumns(
        {
            **call_measures(),
            "planned_travel_time_minutes": zero_if_null("planned_travel_time_minutes"),
            "delay_caused_minutes": zero_if_null("delay_caused_minutes"),
            "repair_duration_minutes": zero_if_null("repair_duration_minutes"),
            "malfunction_operations": one_if(has_malfunction),
            "decided_repairs": one_if(
                has_malfunction & col("is_on_site_repair").isNotNull()
            ),
            "on_site_repairs": one_if(has_malfunction & col("is_on_site_repair")),
        }
    )


def key_totals(facts: DataFrame) -> DataFrame:
    """Aggregate the additive measures by month, ``dimension`` and ``key`` in one scan of the facts.

    Only stop and time vary from call to call, so facts are first grouped by the other six keys
    together. This leaves about one row per run, and only those rows are exploded per dimension.
    The output is clustered by dimension so that scans can skip the other dimensions' pages.
    """
    call_level_keys = [STOP_DIM.key, TIME_DIM.key]
    run_level_keys = [dim.key for dim in DIMENSIONS if dim.key not in call_level_keys]
    grouping_sets = [
        [*MONTH_KEY, *run_level_keys],
        *([*MONTH_KEY, key] for key in call_level_keys),
    ]
    key_structs_sql = ", ".join(
        f"IF(GROUPING({dim.key}) = 0, STRUCT('{dim.name}' AS dimension, BIGINT({dim.key}) AS key), NULL)"
        for dim in DIMENSIONS
    )
    partial_totals = (
        with_additive_measures(facts)
        .withColumns({name: to_hundredths(name) for name in MINUTE_MEASURES})
        .groupingSets(grouping_sets, *MONTH_KEY, *run_level_keys, *call_level_keys)
        .agg(expr(f"ARRAY({key_structs_sql}) AS keys"), *sums(ADDITIVE_MEASURES))
        .select(*MONTH_KEY, inline("keys"), *ADDITIVE_MEASURES)
        .filter("dimension IS NOT NULL")
    )
    return (
        aggregate_measures(
            partial_totals, ["dimension", *MONTH_KEY, "key"], ADDITIVE_MEASURES
        )
        .hint("rebalance", *MONTH_KEY)
        .sortWithinPartitions(*MONTH_KEY, "dimension")
        .withColumns({name: from_hundredths(name) for name in MINUTE_MEASURES})
    )
