"""Tests that large micro-batches are written once and lookups do not shuffle the stored state."""

from __future__ import annotations

from tests.support import measure_max_shuffle_rows, collect_sorted_rows
from tramlake.operators.joins import lookup_in_large_table
from tramlake.streaming import state


def test_large_batch_is_range_partitioned_before_write(spark, store, monkeypatch):
    monkeypatch.setattr(state, "BYTES_PER_RANGE", 20_000)
    for ids in (range(0, 20_000, 200), range(1, 20_000, 2)):
        batch_df = spark.range(ids.start, ids.stop, ids.step).selectExpr(
            "id AS report_id", "1 AS one"
        )
        store.publish(
            state.AffectedKeyRanges(
                store, "log", state.REPORT_STATE_KEY, batch_df
            ).append(batch_df)
        )
    assert len(store.folder.matches("log/write=*")) == 2
    range_starts = [start for (start,) in store.version("log").partitions]
    assert len(range_starts) > 2
    assert collect_sorted_rows(store.read("log"), "report_id", state.RANGE_COLUMN) == [
        (key, max(start for start in range_starts if start <= key))
        for key in range(20_000)
        if key % 2 or key % 200 == 0
    ]


def test_lookup_does_not_shuffle_large_table_when_broadcast_is_disabled(
    spark, no_broadcast
):
    large_df = spark.range(50_000).selectExpr("id", "id * 2 AS twice")
    keys_df = spark.sql("SELECT EXPLODE(ARRAY(NULL, -1L, 7L, 7L, 9L)) AS id")
    actual = []

    def run_lookup() -> None:
        actual.extend(
            collect_sorted_rows(lookup_in_large_table(keys_df, large_df, ["id"]))
        )

    assert measure_max_shuffle_rows(spark, run_lookup) <= 5
    assert actual == [(None, None), (-1, None), (7, 14), (7, 14), (9, 18)]
