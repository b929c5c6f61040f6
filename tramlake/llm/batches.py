"""Utilities for running vectorized text kernels on size-limited Arrow batch slices."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tramlake.llm.documents import get_unused_column_name

MEGABYTE = 1 << 20

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * MEGABYTE

# Takes a batch slice and returns the output columns as Arrow arrays, NumPy arrays or lists.
Kernel = Callable[[pa.RecordBatch], Sequence]


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = MEGABYTE
) -> Iterator[pa.RecordBatch]:
    """Split batches so each slice's string data, excluding its first row, fits in ``max_bytes``."""
    for batch in filter(len, batches):
        row_sizes = np.ones(len(batch), np.int64)
        for column in batch.columns:
            if column.type in (pa.string(), pa.large_string()):
                row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
        split_indices = np.flatnonzero(np.diff(np.cumsum(row_sizes) // max_bytes)) + 1
        for start, end in pairwise([0, *split_indices, len(batch)]):
            yield batch.slice(start, end - start)
    # Python workers are reused across tasks, so release this task's unused memory.
    pa.default_memory_pool().release_unused()


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at ``BATCH_BYTES``, unless the session already sets a limit.

    Each task holds several off-heap copies of a batch. At Spark's default batch size, these use a
    few hundred megabytes per core.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from ``columns``, or an empty batch if none are given."""
    columns = list(columns) or [[]] * len(schema)
    arrays = [
        (
            values.cast(field.type)
            if isinstance(values, pa.Array)
            else pa.array(values, field.type)
        )
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def map_slices(
    df: DataFrame, kernel: Kernel, schema: str, max_bytes: int = MEGABYTE
) -> DataFrame:
    """Apply ``kernel`` to each batch slice of ``df``. It may return any number of rows."""
    limit_arrow_batch_size(df.sparkSession)
    result_schema = arrow_schema(schema)

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, max_bytes):
            yield to_record_batch(kernel(batch), result_schema)

    return df.mapInArrow(apply_kernel, schema)


def extend(
    df: DataFrame,
    input_cols: Sequence[Column | str],
    kernel: Kernel,
    schema: str,
    max_bytes: int = MEGABYTE,
) -> DataFrame:
    """Add the ``schema`` columns computed by ``kernel``. Only ``input_cols`` are sent to Python."""
    limit_arrow_batch_size(df.sparkSession)
    result_schema = arrow_schema(schema)

    def apply_kernel(structs: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in slice_batches(
            map(pa.RecordBatch.from_struct_array, structs), max_bytes
        ):
            yield to_record_batch(kernel(batch), result_schema).to_struct_array()

    # Mark the UDF nondeterministic so the optimizer does not rerun it for a filter on its result.
    kernel_udf = arrow_udf(apply_kernel, schema).asNondeterministic()
    result_col = get_unused_column_name(df)
    return (
        df.withColumn(result_col, kernel_udf(struct(*input_cols)))
        .withColumns({name: col(result_col)[name] for name in result_schema.names})
        .drop(result_col)
    )
