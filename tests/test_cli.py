"""End-to-end tests for the command-line interface."""

from __future__ import annotations

import shlex
from collections.abc import Callable
from datetime import date
from pathlib import Path

import pytest

from tests.support import PESEL, call, collect_sorted_rows, write_table
from tramlake.catalogue import jobs
from tramlake.cli import main

CALLS = [call(1, 1, 2), call(1, 2, -1), call(1, 3, 7, tram_id="404")]


@pytest.fixture
def run(spark, capsys) -> Callable[[str], list[list[str]]]:
    """Return a helper that runs a command, asserts success and parses the printed table rows."""

    def run_command(command: str) -> list[list[str]]:
        assert main(shlex.split(command)) == 0
        table_lines = [
            line
            for line in capsys.readouterr().out.splitlines()
            if line.startswith("|")
        ]
        return [
            [cell.strip() for cell in line.strip("|").split("|")]
            for line in table_lines[1:]
        ]

    return run_command


def test_end_to_end_from_file_import_to_cube_query(run, capsys, source_with, tmp_path):
    landing_dir = tmp_path / "landing"
    warehouse_arg = f"--warehouse {tmp_path / 'warehouse'}"
    # All records are synthetic.
    csv_by_command = {
        "import-depot-files trams --snapshot 1": "header\r\n1,Alpha,2001-02-03,\r\n",
        "import-depot-files malfunctions --snapshot 1": "header\n7,doors,stuck",
        "import-drivers --export-date 2023-01-01": f"header\r\n{PESEL},Ala,Testowa,junior\r\n",
        "import-records holidays --delivery first": "holiday_date,holiday_name\n2024-03-04,\n",
        "import-records malfunction_reports --delivery first": "",
    }
    for index, (command, csv_text) in enumerate(csv_by_command.items()):
        input_dir = tmp_path / f"files{index}"
        input_dir.mkdir()
        (input_dir / "delivered.csv").write_bytes(csv_text.encode())
        run(f"{command} --files {input_dir} --landing {landing_dir}")
    assert (
        len(run(f"extract {source_with(stop_times=CALLS)} --landing {landing_dir}"))
        == 6
    )

    load_summary = run(f"load --mode full --source {landing_dir} {warehouse_arg}")
    assert ["operations_fact", "2", "2", "0", "0", "0", "0"] in load_summary
    query = f"query {warehouse_arg} --by model --measures operations punctuality"
    assert run(f"{query} --where experience_category=junior year=2024") == [
        ["Alpha", "2", "0.5"]
    ]
    assert run(f"reconcile --source {landing_dir} {warehouse_arg}") == [
        ["2024", "3", "3", "2", "1", "8.0", "7.0", "true"]
    ]
    ranking_query = f"query {warehouse_arg} --by full_time --measures delay_minutes"
    assert run(f"{ranking_query} --top 1") == [["1", "08:01", "2.0"]]
    assert run(f"{ranking_query} --bottom 1 --keep-empty") == [["1", "00:00", "NULL"]]
    calculated_args = (
        "--previous delay_minutes --share delay_minutes --having 'delay_minutes < 0'"
    )
    assert run(f"{ranking_query} {calculated_args}") == [
        ["08:02", "-1.0", "2.0", "-1.0"]
    ]
    pages = run(f"pages {warehouse_arg} --year 2024")
    assert [member for _, member, *_ in pages] == ["Brak", "2024-03", "1", "1"]
    assert len(run(f"fill-repair-flags --source {landing_dir} {warehouse_arg}")) == 2
    assert [row[0] for row in run(f"rollup clock {warehouse_arg}")] == [
        "all",
        "category",
        "hour",
    ]
    assert len(run(f"export {warehouse_arg}")) == 2
    statement = "SELECT MAX(model) FROM operations_fact JOIN tram_dim USING (id_tram)"
    assert run(f"sql '{statement}' --store {tmp_path / 'warehouse'}") == [["Alpha"]]

    assert (
        main(f"{query} --where year=soon".split()) == 1
        and "'soon'" in capsys.readouterr().err
    )
    run(f"drop facts {warehouse_arg}")
    assert main(query.split()) == 1 and "has no table" in capsys.readouterr().err
    run(f"rebuild-facts --source {landing_dir} {warehouse_arg}")
    cube_summary = run(f"show cube_summary --store {tmp_path / 'warehouse'}")
    assert ["district", "Centre", "2"] in [row[:3] for row in cube_summary]


def test_job_accepts_parameters_and_writes_output(spark, run, source_with, tmp_path):
    source_arg = f"--source {source_with(stop_times=CALLS)}"
    job_args = "--set count=2 calendar=2024-02-01..2024-12-31"
    run(f"run top_months_by_delay {source_arg} {job_args} --output {tmp_path / 'top'}")
    output_df = spark.read.parquet(str(tmp_path / "top"))
    assert collect_sorted_rows(output_df) == [(1, 2024, 3, 8), (2, 2024, 2, None)]
    assert run(f"dashboard {source_arg} --year 2024 --route 1")[2][:5] == [
        "3",
        "1",
        "NULL",
        "3",
        "8.0",
    ]


def test_stored_summary_refreshes_from_given_snapshot(run, source_with, tmp_path):
    refresh_command = f"run refresh_cube_after_load --set summary_dir={tmp_path / 'sum'} first=1@2024-04-01"
    march_row = ["2024", "3", "1", "1", "3", "8.0", "false"]
    assert run(f"{refresh_command} --source {source_with(stop_times=CALLS)}") == [
        march_row
    ]
    april_source_dir = source_with(stop_times=[call(service_date=date(2024, 4, 1))])
    april_row = ["2024", "4", "1", "1", "1", "0.0", "true"]
    assert sorted(run(f"{refresh_command} --source {april_source_dir}")) == [
        march_row,
        april_row,
    ]


def test_unknown_parameter_error_lists_valid_parameters(spark, empty_dir, capsys):
    assert (
        main(["run", "operations_per_month", "--source", empty_dir, "--set", "day=1"])
        == 1
    )
    assert "has no parameter day, only ['year']" in capsys.readouterr().err


def test_missing_source_prints_single_line_error(spark, tmp_path, capsys):
    assert main(["run", "operations_per_month", "--source", str(tmp_path)]) == 1
    (message,) = capsys.readouterr().err.splitlines()
    assert message.startswith("tramlake run:") and "stop_times.parquet" in message


def test_streaming_job_processes_backlog_and_output_can_be_compacted(
    run, source_with, tmp_path
):
    for index, row in enumerate([*CALLS, call(service_date=date(2044, 1, 1))]):
        write_table(tmp_path / "stop_times" / f"{index}.parquet", "stop_times", [row])
    store_arg = f"--store {tmp_path / 'ingest'}"
    run(
        f"stream call-ingest --inbox {tmp_path} --source {source_with()} {store_arg} --max-files 2"
    )
    run(f"compact accepted_calls {store_arg}")
    assert len(run(f"show accepted_calls {store_arg}")) == 3
    assert [row[-1] for row in run(f"show call_quarantine {store_arg}")] == [
        "outside_calendar"
    ]


def test_every_job_is_listed_with_description_and_documented_in_readme(capsys):
    assert main(["jobs"]) == 0
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == jobs().keys() and all(descriptions.values())
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in descriptions if f"`{name}`" not in readme] == []
