"""Test that queries with a SQL definition match DuckDB's results on the sample corpus."""

from __future__ import annotations

import pytest

from tests.support import assert_matches_sql, side_by_side
from tramlake.definitions import SQL_FILES, load_sql_definition
from tramlake.llm import queries

JOBS_WITH_SQL = sorted(
    name for name, file in SQL_FILES.items() if file.parts[-3] == "llm"
)


@pytest.fixture(scope="module")
def outcomes(request, spark, data_dir):
    def check_query(query_name: str) -> None:
        corpus_dir = str(data_dir / "sf0.01")
        assert_matches_sql(
            getattr(queries, query_name)(spark, corpus_dir),
            load_sql_definition(query_name),
            corpus_dir,
        )

    with side_by_side(request, check_query) as futures:
        yield futures


@pytest.mark.parametrize("case", [(name,) for name in JOBS_WITH_SQL], ids="".join)
def test_query_matches_sql_definition(outcomes, case):
    outcomes[case].result()
