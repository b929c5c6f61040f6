"""Shared snapshot loader for SCD Type 1 dimensions, where each snapshot overwrites matching rows."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tramlake.operators.constraints import (
    REASON_COLUMN,
    filter_accepted,
    reject_duplicate_keys,
    rejected,
    filter_unique_keys,
)
from tramlake.operators.frames import literal_frame, get_latest_records, union_by_name
from tramlake.operators.merge import insert_missing, upsert
from tramlake.operators.partitions import checksums
from tramlake.session import run_concurrently
from tramlake.sources.csv_files import CsvLayout
from tramlake.sources.tables import Sources
from tramlake.storage.store import Store
from tramlake.warehouse.schema import Table

INITIAL_SNAPSHOT_WATERMARK = -(2**32)

# Store metadata key flagging that a restatement may have deleted members that facts still reference.
DIMENSIONS_RESTATED = "dimensions.restated"

# Checksums keyed by snapshot number, as persisted in the store's metadata.
Checksums = dict[str, list[int]]


@dataclass(frozen=True)
class SnapshotLoader:
    """Merges the numbered snapshots of one source table into one dimension.

    ``judge`` validates each source row, adding a ``member`` struct of dimension columns and a
    rejection ``reason``. The merge does not update columns missing from the struct. ``seeds`` are
    members that must always exist.

    CSV rows are first loaded into the staging table of their ``layout``. Valid rows that share a key
    within a snapshot are all rejected, even exact duplicates, because there is no tiebreaker.
    """

    table: Table
    source: str
    judge: Callable[[DataFrame], DataFrame]
    layout: CsvLayout | None = None
    seeds: tuple[tuple, ...] = ()

    @property
    def progress_note(self) -> str:
        """The store metadata key for the checksums of the merged snapshots."""
        return f"{self.table.name}.merged_snapshots"

    def offered(self, sources: Sources) -> Checksums:
        """Return the checksum of each snapshot available in the source."""
        partition_checksums = checksums(sources.table(self.source), ["snapshot_no"])
        return {
            str(snapshot_no): list(checksum)
            for (snapshot_no,), checksum in partition_checksums.items()
        }

    def load(self, sources: Sources, store: Store) -> DataFrame:
        """Merge the snapshots that are new or have changed, and return the dimension.

        New snapshots are merged oldest first. Each snapshot's rows, rejects and checksum are
        published in one commit, so it is applied exactly once and reruns are idempotent.

        Late-arriving or corrected rows in an older snapshot trigger a restatement, which deletes
        members absent from every snapshot. This requires the source to retain all snapshots.
        """
        source_df = sources.table(self.source)
        source_checksums = self.offered(sources)
        merged_checksums = store.notes.get(self.progress_note, {})
        pending = sorted(
            int(n)
            for n in source_checksums
            if source_checksums[n] != merged_checksums.get(n)
        )
        if pending and any(int(n) >= pending[0] for n in merged_checksums):
            if missing := sorted(merged_checksums.keys() - source_checksums.keys()):
                message = f"snapshot {pending[0]} has changed, but {missing[0]} is no longer there"
                raise ValueError(
                    f"{self.source}: {message}; restore it, or run a full load"
                )
            self._restate(sources, source_checksums, store)
        else:
            for snapshot_no in pending:
                merged_checksums = merged_checksums | {
                    str(snapshot_no): source_checksums[str(snapshot_no)]
                }
                self._merge(
                    source_df.filter(col("snapshot_no") == snapshot_no),
                    merged_checksums,
                    store,
                )
        if self.table.name not in store:
            self._merge(source_df.limit(0), merged_checksums, store)
        return store.read(self.table.name)

    def delivered(self, sources: Sources) -> DataFrame:
        """Return the valid members of all snapshots with their ``snapshot_no``. Writes nothing."""
        return self._accepted(self._judged(sources))

    def refused(self, sources: Sources) -> DataFrame:
        """Return the rejected rows of all snapshots with their ``reason``. Writes nothing."""
        return self._rejected(self._judged(sources))

    def members(self, sources: Sources) -> DataFrame:
        """Compute the result of a full load, for reports that run without a warehouse."""
        members_df = self.delivered(sources)
        if self.seeds:
            seeds_df = self._seeds(sources.spark).withColumn(
                "snapshot_no", lit(INITIAL_SNAPSHOT_WATERMARK)
            )
            members_df = union_by_name([members_df, seeds_df])
        return self.table.conform(
            get_latest_records(members_df, [self.table.key], "snapshot_no")
        )

    def _seeds(self, spark: SparkSession) -> DataFrame:
        return literal_frame(spark, self.seeds, self.table.ddl)

    def _judged(self, sources: Sources) -> DataFrame:
        source_df = sources.table(self.source)
        return self.judge(self.layout.split(source_df) if self.layout else source_df)

    def _accepted(self, validated_df: DataFrame) -> DataFrame:
        members_df = filter_accepted(validated_df).select("snapshot_no", "member.*")
        if self.layout:
            members_df = filter_unique_keys(members_df, ["snapshot_no", self.table.key])
        return members_df

    def _rejected(self, validated_df: DataFrame) -> DataFrame:
        if self.layout:
            keyed_df = validated_df.withColumn("_id", col(f"member.{self.table.key}"))
            validated_df = reject_duplicate_keys(
                keyed_df, ["snapshot_no", "_id"], "duplicate_id"
            ).drop("_id")
        return rejected(validated_df)

    def _merge(
        self, snapshot_df: DataFrame, merged_checksums: Checksums, store: Store
    ) -> None:
        table = self.table
        validated_df = self.judge(
            self.layout.stage(snapshot_df, store) if self.layout else snapshot_df
        )
        # A constant snapshot_no is optimized out of the grouping, so the merge can reuse its shuffle.
        members_df = self._accepted(validated_df.withColumn("snapshot_no", lit(0)))
        rejected_df = self._rejected(validated_df).select(
            *snapshot_df.columns, REASON_COLUMN
        )
        target_df = table.stored_or_empty(store)
        if self.seeds and self.progress_note not in store.notes:
            target_df = insert_missing(target_df, self._seeds(store.spark), [table.key])
        merged_df = table.conform(upsert(target_df, members_df, [table.key]))
        versions = run_concurrently(
            store.spark,
            lambda: store.write(table.name, merged_df),
            lambda: store.append(table.quarantine, rejected_df),
        )
        store.publish(*versions, notes={self.progress_note: merged_checksums})

    def _restate(
        self, sources: Sources, source_checksums: Checksums, store: Store
    ) -> None:
        """Rebuild the dimension and quarantine from all snapshots, preserving target-only columns."""
        table = self.table
        latest_df = self.members(sources).select(
            self.delivered(sources).drop("snapshot_no").columns
        )
        target_df = store.read(table.name).join(latest_df, table.key, "semi")
        rejected_df = self.refused(sources).select(
            *sources.table(self.source).columns, REASON_COLUMN
        )
        versions = run_concurrently(
            store.spark,
            lambda: store.write(
                table.name, table.conform(upsert(target_df, latest_df, [table.key]))
            ),
            lambda: store.write(table.quarantine, rejected_df),
        )
        store.publish(
            *versions,
            notes={self.progress_note: source_checksums, DIMENSIONS_RESTATED: True},
        )
