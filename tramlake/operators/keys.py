"""Generate surrogate and identity keys without a global sort.

Rows are hashed into buckets by their natural key and numbered within each bucket. Blocks of keys
are allocated to the buckets round-robin. The keys depend only on the data, never on partitioning or
row order, so they are deterministic across task retries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, pmod, row_number, xxhash64

DIMENSION_KEY_BUCKETS = 1024


def get_max_key(df: DataFrame, key: str) -> int:
    """Return the maximum value of ``key``, or 0 for an empty table."""
    return df.agg(F.max(key)).first()[0] or 0


def surrogate_key_in_bucket(
    after: int, bucket_col: str, position_col: str, lanes: int, block: int = 1
) -> Column:
    """Compute a row's key from its 0-based bucket and its 1-based position within that bucket.

    ``lanes`` is the number of buckets. Each bucket is allocated ``block`` consecutive keys at a
    time. All keys are greater than ``after``.
    """
    block_index = f"({position_col} - 1) DIV {block}"
    block_offset = f"({position_col} - 1) % {block}"
    return expr(
        f"({block_index} * {lanes} + {bucket_col}) * {block} + {block_offset} + {after + 1}L"
    )


def assign_surrogate_keys(
    df: DataFrame, key: str, natural_key: Sequence[str], after: int
) -> DataFrame:
    """Fill each null ``key`` with a new key greater than ``after``, preserving existing keys."""
    bucket_window = Window.partitionBy("_lane").orderBy(
        col(key).isNotNull(), *natural_key
    )
    return (
        df.withColumn("_lane", pmod(xxhash64(*natural_key), lit(DIMENSION_KEY_BUCKETS)))
        .withColumn("_position", row_number().over(bucket_window))
        .withColumn(
            key,
            coalesce(
                key,
                surrogate_key_in_bucket(
                    after, "_lane", "_position", DIMENSION_KEY_BUCKETS
                ),
            ),
        )
        .drop("_lane", "_position")
    )
