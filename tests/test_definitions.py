"""Tests that every job with a SQL definition matches the result of running that SQL in DuckDB."""

from __future__ import annotations

import pytest

from tests.support import (
    NO_BROADCAST_CONF,
    assert_matches_sql,
    get_physical_plan,
    get_samples_dir,
    create_session_with_conf,
    side_by_side,
)
from tramlake.catalogue import jobs
from tramlake.definitions import SQL_FILES, load_sql_definition
from tramlake.plans import end_to_end

GENERATED_KEYS = {
    "load_driver_dim": ["id_driver"],
    "load_driver_dim_incremental": ["id_driver"],
    "load_operations_fact": ["trip_operations_id"],
}

JOBS_WITH_SQL = [name for name in jobs() if name in SQL_FILES]
END_TO_END_JOBS = [
    name for name in JOBS_WITH_SQL if jobs()[name].__module__ == end_to_end.__name__
]
SINGLE_STEP_JOBS = [name for name in JOBS_WITH_SQL if name not in END_TO_END_JOBS]

JOBS_BY_SETTING = {
    "awkward_rows_far_from_utc": JOBS_WITH_SQL,
    "sample_network_without_broadcasts": [
        "load_operations_fact",
        "star_join_export",
        "warehouse_incremental_load",
        *SINGLE_STEP_JOBS,
    ],
    "extreme_values": ["load_fact_incremental", *SINGLE_STEP_JOBS],
    "empty_sources": ["warehouse_incremental_load", *SINGLE_STEP_JOBS],
}
CASES = [
    (setting, name) for setting, names in JOBS_BY_SETTING.items() for name in names
]


@pytest.fixture(scope="module")
def outcomes(request, spark, awkward_dir, extreme_dir, empty_dir):
    source_and_conf_by_setting = {
        "awkward_rows_far_from_utc": (
            awkward_dir,
            {"spark.sql.session.timeZone": "NZ-CHAT"},
        ),
        "sample_network_without_broadcasts": (None, NO_BROADCAST_CONF),
        "extreme_values": (extreme_dir, {}),
        "empty_sources": (empty_dir, {}),
    }

    def check_job(setting: str, name: str) -> None:
        source_dir, spark_conf = source_and_conf_by_setting[setting]
        source_dir = source_dir or str(get_samples_dir() / "sf0.001")
        result_df = jobs()[name](
            create_session_with_conf(spark, spark_conf), source_dir
        )
        plan = get_physical_plan(result_df)
        assert plan.startswith("== Physical Plan ==")
        assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
        assert_matches_sql(
            result_df,
            load_sql_definition(name),
            source_dir,
            GENERATED_KEYS.get(name, ()),
        )

    with side_by_side(request, check_job) as futures:
        yield futures


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_job_matches_sql_definition(outcomes, case):
    outcomes[case].result()
