"""Tests that a single-row micro-batch rewrites only the affected range of a large state table."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from tests.support import (
    DAY,
    call,
    export,
    report,
    side_by_side,
    write_sources,
    write_table,
)
from tests.test_streaming import JOBS, assert_result_matches
from tramlake.storage.store import Store
from tramlake.streaming import state

NUM_KEYS = 6000


def generate_rows_for_key(key: int, count: int) -> dict[str, list[dict]]:
    """Generate synthetic calls for one run, reports for one tram and exports for one driver."""
    day = DAY + timedelta(key // 5)
    recorded_at = datetime(2024, 3, 4) + timedelta(key // 5)
    report_fields = {
        "trip_id": key,
        "service_date": day,
        "tram_id": str(key),
        "recorded_at": recorded_at,
    }
    return {
        "stop_times": [
            call(key, n, 6 + key / 100, service_date=day) for n in range(count)
        ],
        "malfunction_reports": [
            report(10 * key + n, stop_sequence=n, **report_fields) for n in range(count)
        ],
        "driver_exports": [
            export(
                10 * key + n,
                day + timedelta(n),
                f"grade {n}",
                driver_pesel=f"{key:011d}",
            )
            for n in range(count)
        ],
    }


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("state")
    increment = {
        table: rows[3:]
        for table, rows in generate_rows_for_key(NUM_KEYS // 2 + 13, 4).items()
    }
    rows_by_key = [generate_rows_for_key(key, 3) for key in range(NUM_KEYS)]
    history = {
        table: [row for key_rows in rows_by_key for row in key_rows[table]]
        for table in increment
    }
    source_dir = write_sources(
        root / "all", **{name: history[name] + increment[name] for name in increment}
    )

    def check_job(name: str) -> None:
        job = JOBS[name]()
        store = Store(spark, str(root / name / "store"))
        state_versions = []
        for delivery_no, delivery in enumerate([history, increment]):
            for table in job.inputs:
                write_table(
                    root / name / table / f"{delivery_no}.parquet",
                    table,
                    delivery[table],
                )
            job.start(str(root / name), store).awaitTermination()
            state_versions.append(
                [store.version(t) for t in store.tables if t not in job.appended]
            )
        for before, after in zip(*state_versions, strict=True):
            assert len(before.partitions) > 2
            assert len(set(after.folders) - set(before.folders)) == 1
            assert len(set(before.folders) - set(after.folders)) <= 1
        assert_result_matches(name, store.read(job.result), source_dir)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(state, "BYTES_PER_RANGE", 20_000)
        with side_by_side(request, check_job) as futures:
            yield futures


@pytest.mark.parametrize("case", [(name,) for name in list(JOBS)[2:]], ids="".join)
def test_single_row_batch_preserves_files_of_unaffected_ranges(outcomes, case):
    outcomes[case].result()
