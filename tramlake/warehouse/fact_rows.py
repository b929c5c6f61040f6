"""Build fact rows from calls, adding malfunction reports, planned travel time and surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lag,
    lit,
    min_by,
    rank,
    row_number,
)

from tramlake.functions.dates import MONTH_KEY
from tramlake.operators.constraints import KEYS_PER_WORD
from tramlake.operators.joins import lookup
from tramlake.operators.keys import surrogate_key_in_bucket
from tramlake.operators.merge import any_null
from tramlake.sources.schemas import CALL_KEY, RUN_KEY
from tramlake.storage.store import Store
from tramlake.warehouse.call_keys import REQUIRED_KEYS, CallKeys
from tramlake.warehouse.depot_files import with_malfunction_id
from tramlake.warehouse.lanes import CALL_ORDER, BUCKET_KEY, CallBuckets
from tramlake.warehouse.schema import MALFUNCTION_DIM, NO_MALFUNCTION, OPERATIONS_FACT

FACT_GRAIN = [*MONTH_KEY, *OPERATIONS_FACT.identity]
FACT_RUN_KEY = [*MONTH_KEY, "id_date", "id_trip"]
MALFUNCTION_REPORT_COLUMNS = [
    "delay_caused_minutes",
    "repair_duration_minutes",
    "is_on_site_repair",
]

# Facts stored together get consecutive keys, which the integrity check counts per bitmap word.
KEYS_PER_BLOCK = 16 * KEYS_PER_WORD


def get_first_malfunction_per_call(reports: DataFrame, store: Store) -> DataFrame:
    """Return the malfunction details with the lowest ``report_id`` for each reported call."""
    first_values = [
        min_by(name, "report_id").alias(name)
        for name in ["malfunction_id", *MALFUNCTION_REPORT_COLUMNS]
    ]
    first_reports = (
        reports.dropna(subset=CALL_KEY).groupBy(*CALL_KEY).agg(*first_values)
    )
    malfunction_dim = with_malfunction_id(store.read(MALFUNCTION_DIM.name))
    malfunction_dim = malfunction_dim.select("malfunction_id", "id_malfunction")
    return lookup(first_reports, malfunction_dim, ["malfunction_id"]).drop(
        "malfunction_id"
    )


def fact_rows(
    calls: CallKeys, malfunctions: DataFrame, buckets: CallBuckets, highest_id: int
) -> DataFrame:
    """Add fact columns, a surrogate key above ``highest_id`` and an ``is_fact`` flag to each call.

    A call with an unresolved key is not a fact, but still counts as the next call's predecessor.
    Calls are shuffled and sorted once. The joins, lag, row numbering and month-partitioned write
    all reuse that partitioning and sort order.
    """
    bucket_window = Window.partitionBy(*BUCKET_KEY).orderBy(*CALL_ORDER)
    surrogate_key = surrogate_key_in_bucket(
        highest_id, "lane", "position", buckets.count, KEYS_PER_BLOCK
    )
    # One second is 5/3 hundredths of a minute, so rounding ties cannot occur.
    travel_minutes = expr("INT(RINT((arrival - previous_departure) * 5 / 3)) * 0.01")
    return (
        buckets.join(calls.in_lanes(buckets), malfunctions, CALL_ORDER)
        .withColumn("previous_departure", lag("departure").over(_run_window()))
        .withColumn("copy", _duplicate_row_number())
        .withColumn("position", row_number().over(bucket_window))
        .withColumns(
            {
                "is_fact": ~any_null(list(REQUIRED_KEYS)),
                OPERATIONS_FACT.key: surrogate_key,
                "planned_travel_time_minutes": travel_minutes,
                "id_malfunction": coalesce("id_malfunction", lit(NO_MALFUNCTION)),
            }
        )
    )


def merge_facts(
    incoming: DataFrame, stored: DataFrame, buckets: CallBuckets
) -> DataFrame:
    """Merge ``fact_rows`` output into ``stored`` facts per bucket, adding an ``is_change`` flag.

    A stored fact keeps its surrogate key, and is retained unchanged if its call is no longer in
    the source. It is deleted only if its call now belongs in quarantine.
    """
    key = OPERATIONS_FACT.key
    call_level_cols = [
        "id_stop",
        "planned_travel_time_minutes",
        "delay_minutes",
        "id_time",
    ]
    stable_cols = [
        name
        for name in OPERATIONS_FACT.columns
        if name not in (key, *FACT_GRAIN, *call_level_cols)
    ]
    value_cols = [*stable_cols, *call_level_cols]
    join_keys = [*BUCKET_KEY, *CALL_ORDER]
    target = with_run_columns(stored).select(
        *RUN_KEY, "id_date", *stable_cols, "stop_sequence", *call_level_cols, key
    )
    target = buckets.arrange(target).withColumns(
        {"copy": _duplicate_row_number(), "id_trip": col("trip_id")}
    )
    target = target.toDF(*(f"stored_{name}" for name in target.columns))
    # Compare ``copy`` by subtraction so it is not a join key and buckets need not be sorted by it.
    join_condition = " AND ".join(
        [*(f"{c} = stored_{c}" for c in join_keys), "copy - stored_copy = 0"]
    )
    values_match = " AND ".join(f"{name} <=> stored_{name}" for name in value_cols)
    return incoming.join(target.hint("merge"), expr(join_condition), "full").selectExpr(
        "IFNULL(is_fact, TRUE) AS is_fact",
        f"is_fact IS NOT NULL AND IF(is_fact, NOT ({values_match}), stored_{key} IS NOT NULL) AS is_change",
        f"IFNULL(stored_{key}, {key}) AS {key}",
        *(
            f"IF(is_fact IS NULL, stored_{c}, {c}) AS {c}"
            for c in [*FACT_GRAIN, *value_cols]
        ),
    )


def with_run_columns(facts: DataFrame) -> DataFrame:
    """Add the run key columns ``trip_id`` and ``service_date`` to stored facts."""
    service_date = expr("MAKE_DATE(year, month, id_date % 100)")
    return facts.withColumns({"trip_id": col("id_trip"), "service_date": service_date})


def select_facts(df: DataFrame) -> DataFrame:
    """Filter ``fact_rows`` or ``merge_facts`` output to facts and conform it to the table schema."""
    return OPERATIONS_FACT.conform(df.filter("is_fact"))


def _run_window() -> WindowSpec:
    return Window.partitionBy(*BUCKET_KEY, "service_date", "trip_id").orderBy(
        "stop_sequence"
    )


def _duplicate_row_number() -> Column:
    """Number a call's duplicate source rows so that each joins to a single fact."""
    return row_number().over(_run_window()) - rank().over(_run_window())
