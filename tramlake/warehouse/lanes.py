"""Size-bounded buckets for the fact load's only shuffle, each holding whole runs from one month."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, pmod, xxhash64

from tramlake.functions.dates import MONTH_KEY, year_and_month
from tramlake.operators.frames import literal_frame
from tramlake.operators.joins import fits_broadcast
from tramlake.operators.partitions import Month
from tramlake.sources.schemas import RUN_KEY

BUCKET_KEY = [*MONTH_KEY, "lane"]
CALL_ORDER = ["service_date", "trip_id", "stop_sequence"]

# Each bucket becomes one output file, capped at roughly this many calls or this share of all calls.
# A task sorts a bucket's calls and stored facts at the same time, using about 700 bytes per call.
CALLS_PER_BUCKET = 1_000_000
SHARE_PER_BUCKET = 1 / 16


class CallBuckets:
    """Hash-buckets calls by run. High-volume months get more buckets rather than larger ones."""

    def __init__(
        self, spark: SparkSession, calls_by_month: Mapping[Month, int]
    ) -> None:
        total_calls = sum(calls_by_month.values())
        bucket_size = min(CALLS_PER_BUCKET, total_calls * SHARE_PER_BUCKET)
        bucket_ranges, self.count = [], 0
        for month, call_count in sorted(calls_by_month.items()):
            bucket_ranges.append((*month, self.count, ceil(call_count / bucket_size)))
            self.count += ceil(call_count / bucket_size)
        # One row per month, so it is always small enough to broadcast.
        self._months = literal_frame(
            spark, bucket_ranges, "year int, month int, first int, lanes int"
        )
        shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        # Buckets may be only half full, so double the estimate to avoid them sharing a task.
        self._tasks = max(
            min(
                max(shuffle_partitions, 2 * ceil(total_calls / CALLS_PER_BUCKET)),
                self.count,
            ),
            1,
        )

    def arrange(self, df: DataFrame) -> DataFrame:
        """Repartition rows by their run's bucket ID (``lane``), dropping months with no buckets.

        The shuffle compresses best when columns that are constant within a run come first.
        """
        return (
            df.withColumns(year_and_month("service_date"))
            .join(broadcast(self._months), MONTH_KEY)
            .withColumn(
                "lane", (col("first") + pmod(xxhash64(*RUN_KEY), "lanes")).cast("int")
            )
            .select(*dict.fromkeys([*BUCKET_KEY, *RUN_KEY, *df.columns]))
            .repartitionById(self._tasks, "lane")
        )

    def join(
        self, bucketed_df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str]
    ) -> DataFrame:
        """Left join a run-level or call-level table without reshuffling ``bucketed_df``.

        A table too large to broadcast is shuffled into the same buckets. A call-level table then
        uses a sort-merge join, reusing the sort order the buckets already need. A run-level table
        uses a shuffle hash join, where each task hashes only its own partition.
        """
        if fits_broadcast(lookup_df):
            return bucketed_df.join(broadcast(lookup_df), list(join_keys), "left")
        strategy = "merge" if list(join_keys) == CALL_ORDER else "shuffle_hash"
        return bucketed_df.join(
            self.arrange(lookup_df).hint(strategy), [*BUCKET_KEY, *join_keys], "left"
        )
