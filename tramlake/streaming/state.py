"""Range-partitioned state tables, where each batch reads and rewrites only the affected ranges."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, percentile_approx

from tramlake.operators.joins import lookup
from tramlake.operators.partitions import partition_counts, get_partitions
from tramlake.storage.store import Store, TableVersion

RANGE_COLUMN = "key_range"
MIN_KEY = -(2**63)

BYTES_PER_RANGE = 256 << 20
PIECES_PER_RANGE = 16
# Size estimate for rows not yet written. A range that ends up oversized is split after the write.
BYTES_PER_VALUE = 2


@dataclass(frozen=True)
class StateKey:
    """A state table's key columns and the 64-bit SQL expression ``order`` that range-partitions it.

    Keys that arrive together should sort close together, so that a batch affects few ranges.
    """

    columns: Sequence[str]
    order: str

    @classmethod
    def hashed(cls, column: str) -> StateKey:
        """Create a hash-ordered key for values that arrive in no particular order."""
        return cls([column], f"XXHASH64({column})")


REPORT_STATE_KEY = StateKey(["report_id"], "report_id")
RUN_STATE_KEY = StateKey(
    ["trip_id", "service_date"],
    "SHIFTLEFT(BIGINT(UNIX_DATE(service_date)), 32) + HASH(trip_id)",
)


class AffectedKeyRanges:
    """Read and write access to the key ranges of a state table that one batch affects.

    Each range is a partition named after its lower bound. A table starts with a single range, and a
    range is split once it exceeds ``BYTES_PER_RANGE``. The cost of processing one row is therefore
    bounded by that size, or by the rows sharing its key, regardless of how long the job has run.
    """

    def __init__(
        self, store: Store, name: str, key: StateKey, batch: DataFrame
    ) -> None:
        self._store = store
        self._name = name
        self._key = key
        existing_partitions = store.version(name).partitions if name in store else set()
        self._starts = {MIN_KEY, *(start for (start,) in existing_partitions)}
        is_split = len(self._starts) > 1
        self._touched = (
            get_partitions(self._placed(batch), [RANGE_COLUMN])
            if is_split
            else {(MIN_KEY,)}
        )
        self._batch_keys = batch.select(*key.columns).distinct()

    def read(self, version: TableVersion) -> DataFrame:
        """Read the affected ranges of a table version."""
        return self._store.read(version.only(self._touched)).drop(RANGE_COLUMN)

    def read_keys(self, version: TableVersion, how: str = "semi") -> DataFrame:
        """Read the affected ranges, filtered by a ``semi`` or ``anti`` join on the batch's keys."""
        return lookup(self.read(version), self._batch_keys, self._key.columns, how)

    def with_stored(self, rows: DataFrame, how: str | None = None) -> DataFrame:
        """Union ``rows`` with the committed rows in the affected ranges.

        If ``how`` is given, the committed rows are filtered as in ``read_keys``.
        """
        if self._name not in self._store:
            return rows
        version = self._store.version(self._name)
        existing_rows = self.read_keys(version, how) if how else self.read(version)
        return existing_rows.select(*rows.columns).unionByName(rows)

    def write(self, rows: DataFrame) -> TableVersion:
        """Overwrite the affected ranges with ``rows``."""
        new_version = self._store.write_partitions(
            self._name, self._arranged(rows), [RANGE_COLUMN], self._touched
        )
        return self._tidied(new_version)

    def write_keys(self, rows: DataFrame) -> TableVersion:
        """Replace all stored rows for the batch's keys with ``rows``."""
        return self.write(self.with_stored(rows, "anti"))

    def append(self, rows: DataFrame) -> TableVersion:
        """Append ``rows`` as a new segment of each affected range.

        If the new rows alone would fill over half of a range, it is split first and rewritten with
        them, so that a large batch is shuffled and written only once.
        """
        rows_per_split = max(
            BYTES_PER_RANGE // (2 * BYTES_PER_VALUE * len(rows.columns)), 1
        )
        counts = partition_counts(self._placed(rows), [RANGE_COLUMN])
        oversized, replaced_dirs = {
            partition for partition in counts if counts[partition] > rows_per_split
        }, []
        if oversized:
            if self._name in self._store:
                existing = self._store.version(self._name).only(oversized)
                rows, replaced_dirs = (
                    rows.unionByName(self.read(existing)),
                    existing.folders,
                )
            num_splits = (
                1 + sum(counts[partition] for partition in oversized) // rows_per_split
            )
            num_splits += (
                2 * sum(map(self._store.folder.size, replaced_dirs)) // BYTES_PER_RANGE
            )
            rows_to_split = self._placed(rows).filter(
                col(RANGE_COLUMN).isin([start for (start,) in oversized])
            )
            self._split(rows_to_split, oversized, num_splits)
        new_version = self._store.append(
            self._name, self._arranged(rows), [RANGE_COLUMN]
        )
        return self._tidied(
            replace(
                new_version,
                folders=[f for f in new_version.folders if f not in replaced_dirs],
            )
        )

    def _tidied(self, version: TableVersion) -> TableVersion:
        """Split or compact ranges over the size or segment limit, targeting half-full ranges."""
        to_rewrite, num_splits = set(), 1
        for partition in self._touched:
            segments = version.only([partition]).folders
            size_bytes = sum(map(self._store.folder.size, segments))
            if size_bytes > BYTES_PER_RANGE or len(segments) > PIECES_PER_RANGE:
                to_rewrite.add(partition)
                num_splits += 2 * size_bytes // BYTES_PER_RANGE
        if not to_rewrite:
            return version
        rows = self._store.read(version.only(to_rewrite)).drop(RANGE_COLUMN)
        if num_splits > 1:
            to_rewrite |= self._split(rows, to_rewrite, num_splits)
        return version.replacing(
            to_rewrite,
            self._store.write(self._name, self._arranged(rows), [RANGE_COLUMN]),
        )

    def _split(
        self, rows: DataFrame, partitions: set[tuple[int, ...]], num_splits: int
    ) -> set[tuple[int]]:
        """Split ``partitions`` at evenly spaced key quantiles of ``rows`` and return the new ones."""
        probabilities = [index / num_splits for index in range(1, num_splits)]
        quantiles = percentile_approx(
            expr(self._key.order), probabilities, 1000 * num_splits
        )
        # Floating-point rounding can push a quantile outside its range.
        candidates = self._placed(
            rows.agg(quantiles.alias("at")).selectExpr("EXPLODE(at) at"), "at"
        )
        bounds = {
            bound
            for bound, start in candidates.collect()
            if (start,) in partitions and bound is not None
        }
        self._starts |= bounds
        new_partitions = {(bound,) for bound in bounds}
        self._touched |= new_partitions
        return new_partitions

    def _arranged(self, rows: DataFrame) -> DataFrame:
        return self._placed(rows).hint("rebalance", RANGE_COLUMN)

    def _placed(self, rows: DataFrame, order: str | None = None) -> DataFrame:
        """Add the range partition column using a binary search over the ranges' lower bounds."""
        starts_sql = f"CAST(SPLIT('{','.join(map(str, sorted(self._starts)))}', ',') AS ARRAY<BIGINT>)"
        rows = rows.withColumn(RANGE_COLUMN, lit(0))
        for power in reversed(range((len(self._starts) - 1).bit_length())):
            next_index = f"{RANGE_COLUMN} + {1 << power}"
            can_advance = (
                f"GET({starts_sql}, {next_index}) <= {order or self._key.order}"
            )
            rows = rows.withColumn(
                RANGE_COLUMN, expr(f"IF({can_advance}, {next_index}, {RANGE_COLUMN})")
            )
        return rows.withColumn(RANGE_COLUMN, expr(f"{starts_sql}[{RANGE_COLUMN}]"))


def append_and_recompute(
    store: Store,
    batch: DataFrame,
    key: StateKey,
    log_table: str,
    result_table: str,
    recompute: Callable[[DataFrame], DataFrame],
) -> list[TableVersion]:
    """Append ``batch`` to ``log_table`` and recompute the ``result_table`` rows for its keys.

    ``recompute`` receives all logged rows for those keys.
    """
    log_ranges = AffectedKeyRanges(store, log_table, key, batch)
    log_version = log_ranges.append(batch)
    recomputed = recompute(log_ranges.read_keys(log_version))
    return [
        log_version,
        AffectedKeyRanges(store, result_table, key, batch).write_keys(recomputed),
    ]
