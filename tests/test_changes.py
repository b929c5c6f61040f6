"""Tests that diffing two versions of a large table shuffles only the changed groups of rows."""

from __future__ import annotations

from datetime import date

from tests.support import measure_max_shuffle_rows, collect_sorted_rows
from tramlake.operators.changes import count_changes
from tramlake.operators.merge import change_counts, diff_tables
from tramlake.plans import end_to_end
from tramlake.storage.store import Store


def test_count_changes_matches_row_level_diff_with_bounded_shuffle(spark):
    base_df = spark.range(10_000).selectExpr(
        "id DIV 5000 AS half", "id DIV 100 AS run", "id"
    )
    before_df = base_df.filter("id < 8000 AND id != 7").selectExpr(
        "*", "1 AS a", "INT(NULL) AS b"
    )
    after_df = base_df.filter("run != 3 AND id != 507").selectExpr(
        "*", "IF(id = 6000, NULL, 1) AS a", "IF(id = 6000, 1, NULL) AS b"
    )
    keys, actual = ["half", "run", "id"], []

    def collect_changes() -> None:
        actual.extend(
            collect_sorted_rows(
                count_changes(before_df, after_df, keys, keys[:2], by=["half"])
            )
        )

    assert measure_max_shuffle_rows(spark, collect_changes) <= 3 * 100
    assert actual == [(0, 4999, 1, 0, 4899), (1, 3000, 2000, 1, 5000)]
    assert actual == collect_sorted_rows(
        diff_tables(before_df, after_df, keys).groupBy("half").agg(*change_counts())
    )


def make_run_facts(spark, runs: range):
    """Build 100 fact rows per run, with a distinct trip and driver for each run."""
    return spark.range(runs.start * 100, runs.stop * 100).selectExpr(
        "2024 AS year",
        "3 AS month",
        "20240304 AS id_date",
        "id DIV 100 AS id_trip",
        "id DIV 100 AS id_driver",
        "SMALLINT(id % 100) AS stop_sequence",
        f"IF(id = 1000, {runs.start}L, -1L) AS id_malfunction",
        "CAST(0.01 AS DECIMAL(9, 2)) AS delay_caused_minutes",
    )


def test_find_restated_facts_does_not_shuffle_unchanged_runs(spark, no_broadcast):
    def build_store(runs: range, effective_date: str) -> Store:
        store = Store(spark)
        store.save("operations_fact", make_run_facts(spark, runs))
        store.save(
            "date_dim",
            spark.sql("SELECT 20240304 id_date, DATE '2024-03-04' full_date"),
        )
        date_expr = (
            f"DATE(IF(id = 5, '{effective_date}', '2023-01-01')) AS row_effective_date"
        )
        store.save(
            "driver_dim", spark.range(60).selectExpr("id AS id_driver", date_expr)
        )
        return store

    stores = (
        build_store(range(50), "2024-02-01"),
        build_store(range(1, 51), "2024-01-01"),
    )
    actual = []
    columns = [
        "id_trip",
        "stop_sequence",
        "change",
        "new_malfunction",
        "new_effective_date",
    ]

    def collect_restated_facts() -> None:
        actual.extend(
            collect_sorted_rows(end_to_end.find_restated_facts(*stores), *columns)
        )

    assert measure_max_shuffle_rows(spark, collect_restated_facts) <= 3 * 100
    assert actual == [
        *((0, n, "withdrawn", None, None) for n in range(100)),
        *((5, n, "rekeyed", -1, date(2024, 1, 1)) for n in range(100)),
        (10, 0, "rekeyed", 1, date(2023, 1, 1)),
        *((50, n, "released", -1, date(2023, 1, 1)) for n in range(100)),
    ]


def test_monthly_changes_does_not_shuffle_new_or_unchanged_runs(spark):
    before_df = make_run_facts(spark, range(1, 40))
    actual = []

    def collect_changes() -> None:
        actual.extend(
            collect_sorted_rows(
                end_to_end.monthly_changes(before_df, make_run_facts(spark, range(50)))
            )
        )

    assert measure_max_shuffle_rows(spark, collect_changes) < 200
    assert actual == [(2024, 3, 3900, 1100, 1, 50.0)]
