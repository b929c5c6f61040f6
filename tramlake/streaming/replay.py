"""Backfill a streaming job from stored source tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from tramlake.operators.partitions import get_partitions
from tramlake.session import run_concurrently
from tramlake.sources.tables import Sources
from tramlake.storage.files import Folder
from tramlake.storage.store import Store
from tramlake.storage.workspace import create_work_folder
from tramlake.streaming.job import LAST_BATCH_KEY, StreamJob, read_file_stream
from tramlake.streaming.state import RANGE_COLUMN

NUM_BATCHES = 3


def replay(
    job: StreamJob,
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    num_batches: int = NUM_BATCHES,
) -> DataFrame:
    """Run a job over its full input in roughly equal batches and return its result table.

    Each source table is staged once, split into batches in arrival order. After each batch is moved
    to the inbox, the job resumes from its checkpoint, processes the available data and stops, like
    a scheduled run. ``output_dir`` must be new to avoid double-counting rows.
    """
    store = Store(spark, output_dir)
    if LAST_BATCH_KEY in store.notes:
        raise FileExistsError(f"{store.path} already holds the state of a stream job")
    sources = Sources(spark, source_dir)
    staging = Folder(spark, create_work_folder(spark, "replay"))

    def stage_and_open_stream(table: str) -> DataFrame:
        df = sources.table(table)
        batch_index = _delivery_number(df, num_batches)
        # Write each batch separately, since a partitioned write would sort the table and spill to disk.
        for (index,) in get_partitions(df, [batch_index]):
            staged_path = staging.path(f"waiting/{table}/delivery={index}")
            df.filter(batch_index == index).write.parquet(staged_path)
        # Create the inbox and ensure that a job with no input still runs one batch to create its tables.
        df.limit(0).write.parquet(staging.path(f"inbox/{table}"))
        return read_file_stream(spark, staging.path(f"inbox/{table}"), table)

    streams = run_concurrently(
        spark, *(partial(stage_and_open_stream, table) for table in job.inputs)
    )
    for index in range(num_batches):
        for batch_dir in staging.matches(f"waiting/*/delivery={index}"):
            staging.rename(batch_dir, batch_dir.replace("waiting/", "inbox/", 1))
        job.start_on(streams, store).awaitTermination()
    return store.read(job.result).drop(RANGE_COLUMN)


def _delivery_number(df: DataFrame, num_batches: int) -> Column:
    has_timestamp = "recorded_at" in df.columns
    arrival_order = expr(
        "UNIX_DATE(DATE(recorded_at))" if has_timestamp else "export_row_id"
    )
    probabilities = [index / num_batches for index in range(1, num_batches)]
    boundaries = df.select(arrival_order.alias("arrival")).approxQuantile(
        "arrival", probabilities, 0.01
    )
    return sum(
        ((arrival_order > boundary).cast("int") for boundary in boundaries),
        start=lit(0),
    )
