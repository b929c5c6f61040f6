"""Parquet tables with atomic commits, so readers never see a partial write.

Each write to a table goes to its own folder. A numbered commit file then lists the folders that
make up each table, so any number of tables can be updated atomically::

    operations_fact/write=20250101T020000-1f0c.../year=2024/month=7/part-00000.parquet
    _commits/0000/000/012.json

Files are never overwritten or deleted, so a job can read the table that it is replacing and a
failed job leaves the published state unchanged. A store supports one writer application at a time.
"""

from __future__ import annotations

import json
import re
import threading
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from time import gmtime, strftime
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tramlake.operators.frames import empty_frame
from tramlake.storage.files import Folder
from tramlake.storage.workspace import create_work_folder

PUBLISHED, DRAFTED = "_commits", "_drafts"


class MissingTableError(LookupError):
    """Raised when the store has no published table with the requested name."""


@dataclass(frozen=True)
class TableVersion:
    """A complete version of a table, either published or unpublished."""

    name: str
    schema: dict[str, Any]
    folders: list[str]

    @property
    def columns(self) -> list[str]:
        """The column names, in schema order."""
        return StructType.fromJson(self.schema).names

    @property
    def partitions(self) -> set[tuple[int, ...]]:
        """The integer partition values of all non-empty partitions."""
        return set(map(_partition_values, self.folders))

    def only(self, partitions: Iterable[Sequence[int]]) -> TableVersion:
        """Return a version pruned to ``partitions``, so reads list only their folders."""
        selected = set(map(tuple, partitions))
        return replace(
            self, folders=[f for f in self.folders if _partition_values(f) in selected]
        )

    def replacing(
        self, partitions: Iterable[Sequence[int]], update: TableVersion
    ) -> TableVersion:
        """Return a version with the given ``partitions`` overwritten by ``update``."""
        target_partitions = set(map(tuple, partitions))
        if unexpected_folders := update.only(
            update.partitions - target_partitions
        ).folders:
            partition = _partition_path(unexpected_folders[0])
            raise ValueError(
                f"{self.name} got rows for {partition}, which is not being replaced"
            )
        unchanged = self.only(self.partitions - target_partitions)
        return replace(update, folders=unchanged.folders + update.folders)


class Store:
    """The tables in one folder, as of the last commit that this instance read or wrote."""

    def __init__(
        self, spark: SparkSession, path: str | None = None, log_dir: str = PUBLISHED
    ) -> None:
        """Open the store at ``path``, or create one in a work folder if no path is given."""
        self.spark = spark
        self.folder = Folder(spark, path or create_work_folder(spark, "store"))
        self._log = log_dir
        self._lock = threading.Lock()
        self._opened: dict[str, tuple[TableVersion, DataFrame]] = {}
        self._number = 0
        self._tables = {}
        self._notes = {}
        if commit_path := self._latest_commit():
            commit = json.loads(self.folder.read_text(commit_path))
            self._number = commit["number"]
            self._notes = commit["notes"]
            self._tables = {
                table["name"]: TableVersion(**table) for table in commit["tables"]
            }

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    @property
    def path(self) -> str:
        """The URI of the store's root folder."""
        return self.folder.uri

    @property
    def tables(self) -> list[str]:
        """The names of the published tables."""
        return sorted(self._tables)

    @property
    def notes(self) -> Mapping[str, Any]:
        """Progress markers that jobs have published together with their tables."""
        return self._notes

    @property
    def commit_number(self) -> int:
        """The number of commits so far."""
        return self._number

    def draft(self) -> Store:
        """Open a draft store in this folder. Its tables are hidden from readers until ``adopt``."""
        return Store(self.spark, self.path, DRAFTED)

    def adopt(self, other: Store) -> None:
        """Atomically replace all tables and notes with those of a store in the same folder."""
        notes = dict.fromkeys(self.notes) | dict(other.notes)
        self.publish(*map(other.version, other.tables), drop=self.tables, notes=notes)

    def version(self, name: str) -> TableVersion:
        """Return the published version of a table."""
        if name not in self._tables:
            raise MissingTableError(f"{self.path} has no table {name}")
        return self._tables[name]

    def read(self, table: str | TableVersion) -> DataFrame:
        """Read a published table or a specific version. Later commits don't affect the result."""
        version = self.version(table) if isinstance(table, str) else table
        cached = self._opened.get(version.name)
        if cached is None or cached[0] != version:
            cached = self._opened[version.name] = version, self._open(version)
        return cached[1]

    def create_views(self) -> None:
        """Register each published table as a temporary view of the same name, for ``spark.sql``."""
        for name in self.tables:
            self.read(name).createOrReplaceTempView(name)

    def size(self, name: str) -> int:
        """Return the storage size of a published table in bytes."""
        return sum(map(self.folder.size, self.version(name).folders))

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> TableVersion:
        """Write an unpublished version that contains only the rows of ``df``."""
        target = f"{name}/write={strftime('%Y%m%dT%H%M%S', gmtime())}-{uuid4().hex}"
        df.write.partitionBy(*partition_by).parquet(self.folder.path(target))
        folders = self.folder.matches(
            "/".join([target, *(f"{c}=*" for c in partition_by)])
        )
        return TableVersion(name, df.schema.jsonValue(), folders)

    def scratch(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` in a folder that counts as unused even while the job is running."""
        return self.read(self.write("scratch", df))

    def append(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> TableVersion:
        """Write an unpublished version that appends ``df`` to the published table."""
        appended = self.write(name, df, partition_by)
        return replace(appended, folders=self._folders(name) + appended.folders)

    def write_partitions(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str],
        partitions: Iterable[Sequence[int]],
    ) -> TableVersion:
        """Write an unpublished version with the given ``partitions`` overwritten by ``df``."""
        update = self.write(name, df, partition_by)
        return replace(update, folders=self._folders(name)).replacing(
            partitions, update
        )

    def publish(
        self,
        *versions: TableVersion,
        drop: Iterable[str] = (),
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Atomically publish ``versions``, drop the tables in ``drop`` and update the notes.

        A note set to None is removed. Raises FileExistsError if another writer has committed
        since this store was opened.
        """
        dropped = set(drop)
        with self._lock:
            number = self._number + 1
            tables = {
                name: table
                for name, table in self._tables.items()
                if name not in dropped
            }
            tables |= {version.name: version for version in versions}
            merged_notes = {**self._notes, **(notes or {})}
            new_notes = {
                key: value for key, value in merged_notes.items() if value is not None
            }
            commit = {
                "number": number,
                "tables": list(map(asdict, tables.values())),
                "notes": new_notes,
            }
            digits = f"{number:010d}"
            commit_path = f"{self._log}/{digits[:4]}/{digits[4:7]}/{digits[7:]}.json"
            self.folder.create_text(commit_path, json.dumps(commit))
            self._number, self._tables, self._notes = number, tables, new_notes

    def save(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a table with ``df``, publish it and read it back."""
        self.publish(self.write(name, df, partition_by))
        return self.read(name)

    def compact(self, name: str, last_writes: int | None = None) -> None:
        """Compact small files left by appends, optionally only in the last ``last_writes`` writes."""
        version = self.version(name)
        writes = list(dict.fromkeys(map(_write, version.folders)))
        to_compact = set(writes[-last_writes:] if last_writes else writes)
        input_folders = [
            folder for folder in version.folders if _write(folder) in to_compact
        ]
        unchanged_folders = [
            folder for folder in version.folders if _write(folder) not in to_compact
        ]
        partition_by = (
            re.findall(r"(\w+)=", _partition_path(input_folders[0]))
            if input_folders
            else []
        )
        df = self.read(replace(version, folders=input_folders)).hint(
            "rebalance", *partition_by
        )
        compacted = self.write(name, df, partition_by)
        self.publish(replace(compacted, folders=unchanged_folders + compacted.folders))

    def unused_folders(self) -> list[str]:
        """List folders of superseded or abandoned writes and old commits for retention cleanup."""
        tables = [*self._tables.values(), *self.draft()._tables.values()]
        referenced = {_write(folder) for table in tables for folder in table.folders}
        unused_writes = [
            path for path in self.folder.matches("*/write=*") if path not in referenced
        ]
        latest_dir, _, _ = (self._latest_commit() or "").rpartition("/")
        old_commits = [
            path
            for path in self.folder.matches(f"{self._log}/*/*")
            if path < latest_dir
        ]
        return list(map(self.folder.path, unused_writes + old_commits))

    def _latest_commit(self) -> str | None:
        """Return the relative path of the latest commit file, if any.

        Commits are grouped into folders by millions and thousands, so three short listings find it.
        """
        for millions_dir in reversed(self.folder.matches(f"{self._log}/*")):
            thousands_dir = self.folder.last_match(f"{millions_dir}/*")
            # An interrupted writer may have created a new thousands folder and left it empty.
            for number in range(
                int(thousands_dir[-3:]) if thousands_dir else -1, -1, -1
            ):
                if commit_path := self.folder.last_match(
                    f"{millions_dir}/{number:03d}/*.json"
                ):
                    return commit_path
        return None

    def _open(self, version: TableVersion) -> DataFrame:
        """Load a version. Listing its files is expensive, so ``read`` caches the result."""
        schema = StructType.fromJson(version.schema)
        if not version.folders:
            return empty_frame(self.spark, schema)
        reader = self.spark.read.schema(schema).option(
            "basePath", self.folder.path(version.name)
        )
        df = reader.parquet(*map(self.folder.path, version.folders))
        return df.selectExpr(*(f"`{name}`" for name in schema.names))

    def _folders(self, name: str) -> list[str]:
        return self._tables[name].folders if name in self._tables else []


def _write(folder: str) -> str:
    return "/".join(folder.split("/")[:2])


def _partition_path(folder: str) -> str:
    return "/".join(folder.split("/")[2:])


def _partition_values(folder: str) -> tuple[int, ...]:
    return tuple(int(part.partition("=")[2]) for part in folder.split("/")[2:])
