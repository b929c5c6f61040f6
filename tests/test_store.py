"""Tests for atomic table commits and for working directories shared by all executors."""

from __future__ import annotations

import json
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

from tests.support import collect_sorted_rows
from tramlake.operators.frames import literal_frame
from tramlake.session import run_concurrently
from tramlake.storage.files import Folder
from tramlake.storage.store import MissingTableError, Store
from tramlake.storage.workspace import materialize, get_shared_root


def numbers(spark, *rows: tuple[int, int]):
    return literal_frame(spark, rows, "value int, part int")


def test_writes_are_invisible_until_published_atomically(spark, store):
    versions = [store.write(name, numbers(spark, (1, 1))) for name in ("a", "b")]
    assert Store(spark, store.path).tables == []
    with pytest.raises(MissingTableError):
        store.read("a")
    store.publish(*versions, notes={"done": 7})
    reopened = Store(spark, store.path)
    assert (reopened.tables, reopened.notes) == (["a", "b"], {"done": 7})
    assert collect_sorted_rows(reopened.read("b")) == [(1, 1)]


def test_overwriting_table_from_itself_preserves_reader_snapshot(spark, store):
    before_df = store.save("a", numbers(spark, (1, 1)))
    after_df = store.save("a", before_df.selectExpr("value + 1 AS value", "part"))
    assert (collect_sorted_rows(before_df), collect_sorted_rows(after_df)) == (
        [(1, 1)],
        [(2, 1)],
    )


def test_failed_write_preserves_published_table(spark, store):
    store.save("a", numbers(spark, (1, 1)))
    with pytest.raises(PySparkException, match="broken"):
        store.save(
            "a",
            spark.range(9).selectExpr("IF(id = 8, RAISE_ERROR('broken'), id) AS value"),
        )
    assert collect_sorted_rows(Store(spark, store.path).read("a")) == [(1, 1)]


def test_partition_overwrite_preserves_files_of_other_partitions(spark, store):
    before_df = store.save(
        "a", numbers(spark, (1, 1), (2, 2), (3, 2), (6, 7)), ["part"]
    )
    replacement_df = numbers(spark, (4, 2), (5, -3))
    with pytest.raises(ValueError, match="part=-3, which is not being replaced"):
        store.write_partitions("a", replacement_df, ["part"], [(2,)])
    store.publish(
        store.write_partitions("a", replacement_df, ["part"], [(2,), (-3,), (7,)])
    )
    assert collect_sorted_rows(store.read("a")) == [(1, 1), (4, 2), (5, -3)]
    retained_files = set(before_df.inputFiles()) & set(store.read("a").inputFiles())
    assert {Path(file).parent.name for file in retained_files} == {"part=1"}


def test_compaction_preserves_rows_and_lists_unused_folders_without_deleting_them(
    spark, store
):
    for value in range(3):
        store.publish(store.append("a", numbers(spark, (value, 1)), ["part"]))
    assert store.unused_folders() == []
    before_df = store.read("a")
    store.compact("a")
    assert len(store.read("a").inputFiles()) == 1
    assert len(store.unused_folders()) == 3
    assert (
        collect_sorted_rows(store.read("a"))
        == collect_sorted_rows(before_df)
        == [(0, 1), (1, 1), (2, 1)]
    )


def test_empty_partitioned_table_preserves_schema(spark, store):
    stored_df = store.save("a", numbers(spark), ["part"])
    assert (stored_df.dtypes, stored_df.count()) == (
        [("value", "int"), ("part", "int")],
        0,
    )


def test_conflicting_commit_is_rejected(spark, store):
    second_writer = Store(spark, store.path)
    store.publish(notes={"winner": "first"})
    with pytest.raises(FileExistsError):
        second_writer.publish(notes={"winner": "second"})
    assert Store(spark, store.path).notes == {"winner": "first"}


def test_opening_store_lists_only_latest_commit_directories(
    spark, store, tmp_path, monkeypatch
):
    commits_dir = tmp_path / "store" / "_commits" / "0000"
    for number in range(1, 2000):
        (commits_dir / f"{number // 1000:03d}").mkdir(parents=True, exist_ok=True)
        content = json.dumps({"number": number, "tables": [], "notes": {}})
        (
            commits_dir / f"{number // 1000:03d}" / f"{number % 1000:03d}.json"
        ).write_text(content)
    (commits_dir / "002").mkdir()
    Store(spark, store.path).publish(notes={"last": True})

    listings, original_glob = [], Folder._glob
    monkeypatch.setattr(
        Folder,
        "_glob",
        lambda *args: listings.append(original_glob(*args)) or listings[-1],
    )
    reopened = Store(spark, store.path)
    assert (reopened.commit_number, reopened.notes) == (2000, {"last": True})
    assert sum(map(len, listings)) == 5
    assert [Path(folder).name for folder in reopened.unused_folders()] == ["000", "001"]


def test_draft_is_invisible_until_adopted_and_not_listed_as_unused(spark, store):
    store.publish(store.write("old", numbers(spark, (1, 1))), notes={"old": 1})
    store.draft().save("new", numbers(spark, (2, 2)))
    assert Store(spark, store.path).tables == ["old"] and store.unused_folders() == []
    store.adopt(store.draft())
    assert (store.tables, store.notes, collect_sorted_rows(store.read("new"))) == (
        ["new"],
        {},
        [(2, 2)],
    )


def test_store_path_supports_spaces_and_non_ascii_characters(spark, tmp_path):
    path = str(tmp_path / "żółta szafa 100%")
    Store(spark, path).save("a", numbers(spark, (1, 1)), ["part"])
    assert collect_sorted_rows(Store(spark, path).read("a")) == [(1, 1)]


def test_materialize_writes_to_shared_directory(spark):
    files = materialize(numbers(spark, (1, 1))).inputFiles()
    root = get_shared_root(spark).removeprefix("file:")
    assert files and all(root in file for file in files)


def test_materialize_deletes_replaced_intermediate_but_not_stored_table(spark, store):
    stored_df = store.save("a", numbers(spark, (1, 1)))
    first_df = materialize(stored_df, replacing=stored_df)
    first_dir = Path(urlparse(first_df.inputFiles()[0]).path).parent
    assert first_dir.exists()
    assert (
        collect_sorted_rows(materialize(first_df, replacing=first_df))
        == collect_sorted_rows(stored_df)
        == [(1, 1)]
    )
    assert not first_dir.exists()


def test_shared_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(sparkContext=context, conf={}))


def test_run_concurrently_waits_for_all_actions_before_raising(spark, store):
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: store.save("a", numbers(spark, (1, 1)))
        )
    assert "a" in store
