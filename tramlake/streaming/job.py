"""Structured Streaming job runner with exactly-once micro-batch processing."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    nullif,
    regexp_extract,
    replace,
    url_decode,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField

from tramlake.sources.schemas import SOURCE_SCHEMAS
from tramlake.storage.store import Store, TableVersion

CHECKPOINT_DIR = "_checkpoint"
LAST_BATCH_KEY = "stream.last_batch"

# Number of segments merged per compaction, for both appended and previously compacted segments.
PIECES_PER_MERGE = 32


@dataclass(frozen=True)
class StreamJob:
    """A streaming job's inputs and per-batch table updates.

    ``prepare`` takes one stream per table in ``inputs`` and applies row-level transformations,
    which lets Spark fuse them with the scan and prune unused columns. ``update`` writes the new
    table versions for one micro-batch of its output. ``result`` is the table that consumers read,
    and ``appended`` lists the tables that every batch appends to. If ``prepare`` ends in an
    aggregation, set ``output_mode`` to control how its results are emitted.
    """

    inputs: tuple[str, ...]
    prepare: Callable[..., DataFrame]
    update: Callable[[DataFrame, Store], Sequence[TableVersion]]
    result: str
    appended: tuple[str, ...] = ()
    output_mode: str = "append"

    def start(
        self,
        inbox_dir: str,
        store: Store,
        interval: str | None = None,
        max_files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Start the query on the Parquet files that arrive under ``<inbox_dir>/<table>``."""
        streams = [
            read_file_stream(
                store.spark, f"{inbox_dir}/{table}", table, max_files_per_batch
            )
            for table in self.inputs
        ]
        return self.start_on(streams, store, interval)

    def start_on(
        self, streams: Sequence[DataFrame], store: Store, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with one stream per input, from any replayable source.

        With a trigger ``interval`` the query keeps running; otherwise it stops after processing all
        available data. The store holds the job's tables and checkpoint, so each job needs its own.
        The batch ID is committed together with the table versions, so an already committed batch
        is skipped if Spark retries it after a failure.
        """
        can_resume = self.result in store and store.folder.matches(CHECKPOINT_DIR)
        if LAST_BATCH_KEY in store.notes and not can_resume:
            raise ValueError(
                f"{store.path} belongs to another job, or has lost its checkpoint"
            )

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            if batch_id > store.notes.get(LAST_BATCH_KEY, -1):
                store.publish(
                    *self.update(batch, store), notes={LAST_BATCH_KEY: batch_id}
                )
                self._merge_small_pieces(store, batches=batch_id + 1)
            else:
                # Streaming aggregation state only advances if the batch is evaluated.
                batch.write.format("noop").mode("append").save()

        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.prepare(*streams)
            .writeStream.foreachBatch(process_batch)
            .outputMode(self.output_mode)
            .option("checkpointLocation", store.folder.path(CHECKPOINT_DIR))
            .trigger(**trigger)
            .start()
        )

    def _merge_small_pieces(self, store: Store, batches: int) -> None:
        for compaction_interval in (PIECES_PER_MERGE, PIECES_PER_MERGE**2):
            if batches % compaction_interval == 0:
                for table in self.appended:
                    store.compact(table, last_writes=PIECES_PER_MERGE)


def read_file_stream(
    spark: SparkSession,
    input_dir: str,
    table: str,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Stream existing and new Parquet files from a directory using a source table's schema.

    Files are discovered recursively. Directories named ``<column>=<value>`` supply partition values.
    """
    reader = spark.readStream.schema(SOURCE_SCHEMAS[table]).option(
        "recursiveFileLookup", True
    )
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    stream = reader.parquet(input_dir)
    return stream.select(
        *(
            coalesce(f.name, _partition_column_from_path(f)).alias(f.name)
            for f in stream.schema
        )
    )


def _partition_column_from_path(field: StructField) -> Column:
    """Parse a Hive-style partition value from the file path.

    Spark's partition discovery would miss directories created after the job has started.
    """
    path = col("_metadata.file_path")
    partition_prefix = f"/{field.name}="
    # The value is encoded twice: once in the directory name and again in the file URL.
    escaped = replace(
        regexp_extract(path, f"{partition_prefix}([^/]*)/", 1), lit("+"), lit("%252B")
    )
    value = nullif(url_decode(url_decode(escaped)), lit("__HIVE_DEFAULT_PARTITION__"))
    return when(path.contains(partition_prefix), value.cast(field.dataType))
