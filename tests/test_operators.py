"""Test generic operators against brute-force implementations, covering ties, nulls and key skew."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date
from decimal import Decimal
from fractions import Fraction
from itertools import pairwise
from random import Random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, spark_partition_id

from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
    settings,
)
from tramlake.operators.constraints import audit_integer_keys
from tramlake.operators.frames import literal_frame, get_latest_records
from tramlake.operators.graph import connected_components, shortest_paths
from tramlake.operators.joins import (
    _salt_hot_keys,
    range_join,
    lookup,
    sift,
    sparse_lookup,
)
from tramlake.operators.keys import assign_surrogate_keys, surrogate_key_in_bucket
from tramlake.operators.merge import diff_tables, upsert
from tramlake.operators.olap import aggregate_measures
from tramlake.operators.ordered import (
    sessionize_events,
    quantile_picks,
    ranked_histogram,
    sum_events_before_and_after,
    with_previous,
)
from tramlake.operators.partitions import in_months, month_checksums

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
MANY_PARTITIONS_CONF = {**NO_COALESCE_CONF, "spark.sql.shuffle.partitions": "32"}
LOW_SKEW_THRESHOLD_CONF = {
    **NO_COALESCE_CONF,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


def generate_keyed_times(
    seed: int, count: int, time_bound: int
) -> list[tuple[str, int]]:
    rng = Random(seed)
    return [
        (rng.choice("hhhhab"), rng.randrange(-time_bound, time_bound))
        for _ in range(count)
    ]


def test_upsert_overwrites_with_nulls_and_preserves_target_only_columns_and_rows(spark):
    target = literal_frame(
        spark, [(1, "a", 1), (2, "b", 2)], "id int, text string, own int"
    )
    source = literal_frame(spark, [(2, None), (3, "c")], "id int, text string")
    merged_df = upsert(target, source, ["id"])
    assert collect_sorted_rows(merged_df) == [(1, "a", 1), (2, None, 2), (3, "c", None)]
    assert collect_sorted_rows(
        upsert(merged_df, source, ["id"])
    ) == collect_sorted_rows(merged_df)


@pytest.mark.parametrize("source", [[(1, "a"), (1, "a")], [(None, "a")]])
def test_upsert_rejects_duplicate_or_null_source_keys(spark, source):
    target, source = (
        literal_frame(spark, r, "id int, text string") for r in ([(1, "x")], source)
    )
    with pytest.raises(PySparkException, match="null or repeated merge key"):
        upsert(target, source, ["id"]).collect()


def test_diff_tables_uses_null_safe_comparison(spark):
    schema = "id int, a int, b int"
    before_df = literal_frame(
        spark, [(1, None, 1), (2, None, 1), (3, None, None)], schema
    )
    after_df = literal_frame(
        spark, [(1, None, 1), (2, 1, None), (4, None, None)], schema
    )
    assert collect_sorted_rows(
        diff_tables(before_df, after_df, ["id"]), "id", "change_type", "changed_columns"
    ) == [
        (1, "unchanged", None),
        (2, "changed", "a,b"),
        (3, "removed", None),
        (4, "added", None),
    ]


def test_get_latest_records_returns_entire_row_including_nulls(spark):
    df = literal_frame(
        spark, [(1, 1, 5), (1, 2, None), (1, 2, None)], "id int, n int, value int"
    )
    assert collect_sorted_rows(get_latest_records(df, ["id"], "n")) == [(1, 2, None)]


def test_minute_sums_are_exact_across_full_decimal_range(spark):
    rng = Random(1)
    unscaled_values = [
        999_999_999,
        -999_999_999,
        1,
        29,
        57,
        *rng.sample(range(-(10**9), 10**9), 5000),
    ]
    rows = [(i % 1000, Decimal(value) / 100) for i, value in enumerate(unscaled_values)]
    expected = Counter()
    for group, value in rows:
        expected[group] += value
    df = literal_frame(spark, rows, "group int, minutes decimal(9,2)")
    assert (
        dict(collect_sorted_rows(aggregate_measures(df, ["group"], ["minutes"])))
        == expected
    )


def test_new_surrogate_keys_are_unique_above_existing_keys_and_order_independent(spark):
    df = spark.range(3000).selectExpr("id AS name", "IF(id < 10, id + 1, NULL) AS key")
    keys = dict(
        collect_sorted_rows(assign_surrogate_keys(df, "key", ["name"], after=10))
    )
    assert [keys[name] for name in range(10)] == list(range(1, 11))
    assert len(set(keys.values())) == 3000 and min(keys.values()) == 1
    shuffled_df = df.orderBy(desc("name")).repartition(3)
    assert (
        dict(
            collect_sorted_rows(
                assign_surrogate_keys(shuffled_df, "key", ["name"], after=10)
            )
        )
        == keys
    )


def test_buckets_get_key_blocks_round_robin_without_gaps_or_overflow(spark):
    bucket_positions = [
        (bucket, position)
        for bucket in range(3)
        for position in [*range(1, 9), 2**31 - 1]
    ]
    df = literal_frame(spark, bucket_positions, "lane int, position int")
    keys = collect_sorted_rows(
        df.select(surrogate_key_in_bucket(100, "lane", "position", lanes=3, block=4))
    )
    assert [key for (key,) in keys[:24]] == list(range(101, 125))
    assert len(set(keys)) == 27 and keys[24][0] > 2**32


def test_integer_key_audit_returns_exact_counts(spark):
    keys = [
        None,
        None,
        -(2**63),
        -65,
        -64,
        -1,
        -1,
        0,
        63,
        63,
        63,
        64,
        2**63 - 1,
        *range(200, 400),
    ]
    foreign_keys = [None, -(2**63), -66, 1, 1, 63, 399, 400, 10**12]
    keys_df, foreign_keys_df = (
        literal_frame(spark, [("t", key) for key in values], "name string, key bigint")
        for values in (keys, foreign_keys)
    )
    audit_df = audit_integer_keys(
        keys_df, foreign_keys_df.withColumn("count", lit(7)), ["name"]
    )
    assert audit_df.drop("name").first().asDict() == {
        "row_count": 213,
        "distinct_keys": 208,
        "null_keys": 2,
        "duplicate_rows": 3,
        "null_references": 7,
        "unmatched_keys": 4,
    }


def test_checksums_ignore_row_order_but_detect_swapped_column_values(spark):
    def compute_checksums(*rows):
        return month_checksums(
            literal_frame(spark, rows, "day date, a int, b int"), "day"
        )

    may, june = date(2024, 5, 31), date(2024, 6, 1)
    original = compute_checksums((may, 1, None), (may, 2, 2), (june, 3, 3))
    assert compute_checksums((june, 3, 3), (may, 2, 2), (may, 1, None)) == original
    swapped = compute_checksums((may, None, 1), (may, 2, 2), (june, 3, 3))
    assert (
        swapped[2024, 5] != original[2024, 5] and swapped[2024, 6] == original[2024, 6]
    )


def test_month_filter_selects_only_requested_months(spark):
    months = {(2023, 12), (2024, 1), (2024, 2), (2024, 4), (2024, 12)}
    days_df = spark.range(800).selectExpr("DATE_ADD(DATE '2023-06-01', INT(id)) AS day")
    days_per_month = Counter(
        (d.year, d.month)
        for (d,) in collect_sorted_rows(days_df.filter(in_months(months, "day")))
    )
    assert (
        set(days_per_month) == months
        and sum(days_per_month.values()) == 31 + 31 + 29 + 30 + 31
    )
    assert days_df.filter(in_months([], "day")).isEmpty()


def make_skewed_join_inputs(spark) -> tuple[DataFrame, DataFrame]:
    """Return 16,000 rows, half with key 7, and an aggregated lookup table covering their keys."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 7 WHEN id % 10 > 1 THEN INT(id) END AS key"
    skewed_df = spark.range(0, 16_000, numPartitions=16).selectExpr(
        key_expr, "XXHASH64(id) AS payload"
    )
    lookup_df = (
        spark.range(16_000)
        .groupBy(col("id").alias("key"))
        .agg(F.max("id").alias("value"))
    )
    return skewed_df, lookup_df


@pytest.mark.parametrize("rows_per_salt", [None, 500])
def test_large_lookup_avoids_broadcast_and_splits_hot_key_across_partitions(
    spark, no_broadcast, rows_per_salt
):
    skewed_df, lookup_df = make_skewed_join_inputs(spark)
    with settings(
        spark, MANY_PARTITIONS_CONF if rows_per_salt else LOW_SKEW_THRESHOLD_CONF
    ):
        joined_df = lookup(skewed_df, lookup_df, ["key"], rows_per_salt=rows_per_salt)
        assert "SortMergeJoin" in get_physical_plan(joined_df)
        rows = collect_sorted_rows(joined_df.withColumn("task", spark_partition_id()))
    assert len(rows) == 16_000 and all(key == value for key, _, value, _ in rows)
    assert max(Counter(partition_id for *_, partition_id in rows).values()) < 16_000 / 3


def test_lookup_replicates_only_hot_keys(spark, no_broadcast):
    skewed_df, lookup_df = make_skewed_join_inputs(spark)
    assert "Generate" not in get_physical_plan(lookup(skewed_df, lookup_df, ["key"]))
    _, salted_df = _salt_hot_keys(skewed_df, lookup_df, ["key"], rows_per_salt=2000)
    replicated_df = salted_df.groupBy("key").count().filter("count > 1")
    assert collect_sorted_rows(replicated_df) == [(7, math.ceil(8001 / 2000))]


def test_join_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(20_000).selectExpr(
        "INT(NULLIF(id, 1)) AS key", "STRING(id % 2) AS part"
    )
    lookup_df = spark.range(0, 20_000, 10).selectExpr("id AS key", "'0' AS part")
    candidate_rows, unmatched_rows = (
        collect_sorted_rows(sift(df, lookup_df, ["key", "part"], how))
        for how in ("semi", "anti")
    )
    assert (
        set(collect_sorted_rows(lookup_df)) <= set(candidate_rows)
        and len(candidate_rows) < 2010
    )
    assert_same_rows(candidate_rows + unmatched_rows, collect_sorted_rows(df))
    assert collect_sorted_rows(
        sparse_lookup(df, lookup_df, ["key", "part"])
    ) == collect_sorted_rows(lookup_df)


def test_range_join_matches_points_to_containing_intervals(spark):
    rng = Random(2)
    points = generate_keyed_times(1, 300, 400)
    lengths = [-1, 0, 3, 4, 31, 32, 500]
    intervals = [
        (key, ts, ts + rng.choice(lengths))
        for key, ts in generate_keyed_times(2, 80, 400)
    ]
    joined_df = range_join(
        literal_frame(spark, points, "key string, at int"),
        literal_frame(spark, intervals, "key string, span_first int, span_last int"),
        ["key"],
        "at",
        widths=(4, 32),
    )
    key_matches = [
        (key, ts, *bounds)
        for key, ts in points
        for other_key, *bounds in intervals
        if key == other_key
    ]
    expected = [
        (key, ts, start, end)
        for key, ts, start, end in key_matches
        if start <= ts <= end
    ]
    assert_same_rows(collect_sorted_rows(joined_df), expected)


def test_previous_row_is_found_across_partition_boundaries_of_hot_key(spark):
    rows = sorted(set(generate_keyed_times(3, 500, 10_000)))
    with settings(spark, NO_COALESCE_CONF):
        lagged_df = with_previous(
            literal_frame(spark, rows, "key string, at int"), ["key"], ["at"]
        )
    pairs = pairwise([(None, None), *rows])
    expected = [
        (key, ts, prev_ts if key == prev_key else None)
        for (prev_key, prev_ts), (key, ts) in pairs
    ]
    assert collect_sorted_rows(lagged_df, "key", "at", "previous.at") == expected


def test_histogram_quantiles_match_quantiles_of_sorted_values(spark):
    rows = [
        (None if key == "a" else key, ts // 50 * 50)
        for key, ts in generate_keyed_times(4, 700, 5000)
    ]
    levels = {"low": Fraction(1, 100), "median": Fraction(1, 2), "top": Fraction(1)}
    histogram_df = (
        literal_frame(spark, rows, "key string, value int")
        .groupBy("key", "value")
        .count()
    )
    ranked_df = ranked_histogram(histogram_df, ["key"], "value")
    for key, *quantiles in collect_sorted_rows(
        ranked_df.groupBy("key").agg(*quantile_picks("value", levels))
    ):
        values = sorted(value for row_key, value in rows if row_key == key)
        assert quantiles == [
            values[math.ceil(q * len(values)) - 1] for q in levels.values()
        ]


def test_sessionization_matches_sequential_scan(spark):
    events = generate_keyed_times(5, 400, 1500)
    expected = []
    for key, ts in sorted(events):
        if expected and expected[-1][0] == key and ts - expected[-1][2] <= 10:
            expected[-1] = (key, expected[-1][1], ts, expected[-1][3] + 1)
        else:
            expected.append((key, ts, ts, 1))
    sessions_df = sessionize_events(
        literal_frame(spark, events, "key string, at int"), ["key"], "at", max_gap=10
    )
    assert collect_sorted_rows(sessions_df) == expected


def test_before_and_after_window_sums_match_brute_force(spark):
    anchors = generate_keyed_times(6, 60, 120)
    events = generate_keyed_times(7, 400, 100)
    dfs = [
        literal_frame(spark, rows, "key string, at int") for rows in (anchors, events)
    ]
    totals_df = sum_events_before_and_after(
        dfs[0], dfs[1].withColumn("n", lit(1)), ["key"], "at", 7, ["n"]
    )

    def count_events(key: str, start: int) -> int:
        return sum(
            event_key == key and start <= ts < start + 7 for event_key, ts in events
        )

    expected = {
        (key, ts, count_events(key, ts - 7), count_events(key, ts))
        for key, ts in anchors
    }
    assert_same_rows(collect_sorted_rows(totals_df), expected)


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = Random(8)
    chain_edges = [(1, a, b) for a, b in pairwise(rng.sample(range(200), 200))]
    star_edges = [(2, 99, leaf) for leaf in range(100)]
    random_edges = [(3, rng.randrange(150), rng.randrange(150)) for _ in range(90)]
    edges = chain_edges + star_edges + random_edges
    components = {
        (graph, node): {node} for graph, *endpoints in edges for node in endpoints
    }
    for graph, a, b in edges:
        merged = components[graph, a] | components[graph, b]
        components |= {(graph, node): merged for node in merged}
    expected = [
        (*node, min(component))
        for node, component in components.items()
        if node[1] != min(component)
    ]
    components_df = connected_components(
        literal_frame(spark, edges, "graph int, a int, b int"), ["graph"]
    )
    assert_same_rows(collect_sorted_rows(components_df), expected)


def test_shortest_paths_minimize_distance_then_hop_count(spark):
    chain_edges = [(node, node + 1, 1) for node in range(17)]
    edges = [*chain_edges, (0, 17, 18), (0, 2, 2), (5, 0, 1), (40, 0, 1)]
    paths_df = shortest_paths(
        literal_frame(spark, edges, "node int, next_node int, length int"),
        literal_frame(spark, [[0]], "node int"),
    )
    assert collect_sorted_rows(paths_df) == [
        (node, node, node - (node >= 2)) for node in range(18)
    ]
