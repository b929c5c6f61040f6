"""Incremental fact merge. Only runs whose input has changed are shuffled and rebuilt."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tramlake.functions.dates import MONTH_KEY
from tramlake.operators.frames import union_by_name
from tramlake.operators.joins import sift
from tramlake.operators.partitions import (
    Month,
    partition_counts,
    get_partitions,
    row_hash,
)
from tramlake.session import run_concurrently
from tramlake.sources.schemas import RUN_KEY
from tramlake.storage.store import Store, TableVersion
from tramlake.warehouse.call_keys import CallKeys
from tramlake.warehouse.fact_rows import (
    fact_rows,
    merge_facts,
    select_facts,
    with_run_columns,
)
from tramlake.warehouse.lanes import CALLS_PER_BUCKET, CallBuckets
from tramlake.warehouse.schema import OPERATIONS_FACT

RUN_CHECKSUMS = "run_checksums"


def run_checksums(calls: CallKeys, malfunctions: DataFrame) -> DataFrame:
    """Hash all fact inputs of each run, giving one ``checksum`` per duty and per malfunction."""
    malfunction_checksums = malfunctions.select(
        *RUN_KEY, row_hash(sorted(malfunctions.columns)).alias("checksum")
    )
    return union_by_name([calls.checksums(), malfunction_checksums])


def find_changed_runs(
    store: Store, checksums: TableVersion, months: set[Month]
) -> DataFrame:
    """Return the runs in ``months`` whose ``checksums`` differ from the published ones."""
    incoming = store.read(checksums.only(months))
    if RUN_CHECKSUMS not in store:
        return incoming.select(*RUN_KEY)
    stored = store.read(store.version(RUN_CHECKSUMS).only(months))
    signed = union_by_name(
        df.withColumn("sign", lit(sign)) for df, sign in ((stored, -1), (incoming, 1))
    )
    net_counts = signed.groupBy(*RUN_KEY, "checksum").agg(
        F.sum("sign").alias("balance")
    )
    return net_counts.filter("balance != 0").select(*RUN_KEY)


@dataclass(frozen=True)
class FactMerger:
    """Merges the ``calls`` of changed ``runs`` into the fact table in ``store``.

    Calls and stored facts go through the same filter, so a false-positive run is merged in full
    like a changed run. Every other run is copied in full.
    """

    store: Store
    calls: CallKeys
    malfunctions: DataFrame
    runs: DataFrame
    calls_by_month: Mapping[Month, int]
    highest_id: int

    def write(self, quarantine: TableVersion) -> TableVersion:
        """Rewrite the changed month partitions. All other partitions keep their files.

        Row counts from the new ``quarantine`` identify the months that gain facts. Only the
        remaining months need to be compared before writing.
        """
        store = self.store
        table_name = OPERATIONS_FACT.name
        call_counts = self.calls_by_month
        stored_counts = partition_counts(self._stored(set(call_counts)), MONTH_KEY)
        rejected_counts = partition_counts(
            store.read(quarantine.only(call_counts)), MONTH_KEY
        )
        changed_months = {
            month
            for month in call_counts
            if call_counts[month] - rejected_counts[month] > stored_counts[month]
        }
        if months_to_compare := stored_counts.keys() - changed_months:
            changed_months |= get_partitions(
                self._merged(months_to_compare).filter("is_change"), MONTH_KEY
            )
        if not changed_months:
            return store.version(table_name)
        sort_cols = [*MONTH_KEY, "id_date", "id_trip", "stop_sequence"]
        merged = select_facts(self._merged(changed_months)).sortWithinPartitions(
            *sort_cols
        )
        unchanged = self._untouched(
            {
                month: stored_counts[month]
                for month in changed_months
                if stored_counts[month]
            }
        )
        merged_version, copied_version = run_concurrently(
            store.spark,
            lambda: store.write_partitions(
                table_name, merged, MONTH_KEY, changed_months
            ),
            lambda: store.write(table_name, unchanged, MONTH_KEY),
        )
        return replace(
            merged_version, folders=merged_version.folders + copied_version.folders
        )

    def _merged(self, months: set[Month]) -> DataFrame:
        buckets = CallBuckets(
            self.store.spark, {month: self.calls_by_month[month] for month in months}
        )
        incoming = fact_rows(
            self.calls.sifted(self.runs), self.malfunctions, buckets, self.highest_id
        )
        return merge_facts(
            incoming,
            sift(with_run_columns(self._stored(months)), self.runs, RUN_KEY),
            buckets,
        )

    def _untouched(self, fact_counts: Mapping[Month, int]) -> DataFrame:
        """Read the facts of unmerged runs, using enough scans for the writer to sort in memory."""
        rows_per_scan = (
            CALLS_PER_BUCKET * self.store.spark.sparkContext.defaultParallelism
        )
        months = sorted(fact_counts)
        num_scans = max(
            min(ceil(sum(fact_counts.values()) / rows_per_scan), len(months)), 1
        )
        facts = union_by_name(
            self._stored(set(months[i::num_scans])) for i in range(num_scans)
        )
        return sift(with_run_columns(facts), self.runs, RUN_KEY, "anti").drop(*RUN_KEY)

    def _stored(self, months: set[Month]) -> DataFrame:
        return self.store.read(self.store.version(OPERATIONS_FACT.name).only(months))
