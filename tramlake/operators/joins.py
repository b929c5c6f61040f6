"""Joins that handle skewed keys and lookup tables too large to broadcast."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
)

from tramlake.functions import bucket_start

# Only the most frequent keys are salted, which bounds the size of the hot-key broadcast. Any other
# key accounts for less than 1/10,000 of the rows.
MAX_SALTED_KEYS = 10_000

# Bloom filter size in 64-bit words, which is also the maximum row count of its broadcast.
BLOOM_FILTER_WORDS = 1 << 19


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether the planner's size of ``rows`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    condition: Column | None = None,
    no_larger_than: DataFrame | None = None,
    rows_per_salt: int | None = None,
) -> DataFrame:
    """Join ``rows`` to ``lookup_df`` on ``keys``, choosing the join strategy by size.

    A lookup table within the broadcast threshold is broadcast, so ``rows`` is not shuffled. A
    larger one is shuffled once, and adaptive query execution (AQE) splits skewed partitions. That
    requires both sides to come directly from a shuffle, which the extra join key ``_salt`` ensures.

    AQE detects skew from the size of a join's input. If the output is much larger, pass
    ``rows_per_salt``: the keys of ``rows`` are then counted, and those above this row count are
    salted. Only the lookup rows for those keys are replicated.

    ``condition`` is an additional join predicate. ``no_larger_than`` is a DataFrame known to bound
    the size of ``lookup_df``, for tables derived from joins, whose size estimates are unreliable.
    """
    join_keys = [*keys, "_salt"]
    if fits_broadcast(lookup_df if no_larger_than is None else no_larger_than):
        lookup_df, join_keys = broadcast(lookup_df), list(keys)
    elif rows_per_salt:
        rows, lookup_df = _salt_hot_keys(rows, lookup_df, keys, rows_per_salt)
    else:
        zero_salt = F.hash(keys[0]).bitwiseAND(0)
        rows = rows.withColumn("_salt", zero_salt)
        lookup_df = lookup_df.withColumn("_salt", zero_salt)
    if condition is None:
        return rows.join(lookup_df, join_keys, how).drop("_salt")
    key_aliases = {key: f"_matched_{key}" for key in join_keys}
    keys_match = expr(
        " AND ".join(f"`{key}` = `{alias}`" for key, alias in key_aliases.items())
    )
    joined_df = rows.join(
        lookup_df.withColumnsRenamed(key_aliases), keys_match & condition, how
    )
    return joined_df.drop("_salt", *key_aliases.values())


def lookup_in_large_table(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run a ``lookup`` against a table that is much larger than ``rows``.

    If ``rows`` is small enough to broadcast, the table is first semi-joined to its distinct keys,
    which avoids shuffling the table. Otherwise the table is pre-filtered with a Bloom filter, so
    little more than the matching rows is shuffled.
    """
    if fits_broadcast(rows):
        filtered_df = lookup_df.join(rows.select(*keys).distinct(), list(keys), "semi")
    else:
        filtered_df = sift(lookup_df, rows, keys)
    return lookup(rows, filtered_df, keys, how, no_larger_than=rows)


def sift(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "semi"
) -> DataFrame:
    """Filter ``rows`` with a Bloom filter of the keys in ``lookup_df``, without shuffling ``rows``.

    Returns the rows that may have a match or, with ``anti``, those that definitely have none. The
    filter has a fixed size, so beyond roughly ten million keys a growing number of false positives
    reach the actual join.
    """
    hash_sql = "XXHASH64({})".format(", ".join(f"`{key}`" for key in keys))
    word_index_sql = f"SHIFTRIGHT({hash_sql}, 12) & {BLOOM_FILTER_WORDS - 1}"
    bitmask_sql = " | ".join(
        f"SHIFTLEFT(1L, INT(SHIFTRIGHT({hash_sql}, {shift}) & 63))" for shift in (0, 6)
    )
    bloom_filter_df = (
        lookup_df.select(
            *(col(key).cast(rows.schema[key].dataType.simpleString()) for key in keys)
        )
        .groupBy(expr(word_index_sql).alias("_word"))
        .agg(bit_or(expr(bitmask_sql)).alias("_bits"))
    )
    might_contain = expr(
        f"({word_index_sql}) = _word AND (({bitmask_sql}) & ~_bits) = 0"
    )
    return rows.join(broadcast(bloom_filter_df), might_contain, how)


def bloom_filter_or(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], predicate: Column
) -> DataFrame:
    """Return the rows that pass the ``sift`` Bloom filter or satisfy ``predicate``, in one scan."""
    probed_df = sift(rows, lookup_df, keys, "left")
    return probed_df.filter(col("_word").isNotNull() | predicate).drop("_word", "_bits")


def sparse_lookup(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a highly selective inner or semi ``lookup``.

    A Bloom filter drops most unmatched rows before the shuffle.
    """
    return lookup(sift(rows, lookup_df, keys), lookup_df, keys, how)


def range_join(
    points_df: DataFrame,
    intervals_df: DataFrame,
    keys: Sequence[str],
    point_col: str,
    widths: Sequence[int],
) -> DataFrame:
    """Join points to intervals with the same key where ``span_first <= point_col <= span_last``.

    The range condition becomes an equi-join on bins, so a key's rows are spread over many tasks
    and each point is compared only with nearby intervals. Each interval is binned at the smallest
    of the ascending ``widths`` that covers its length, and each point probes one bin per width.
    This keeps false candidates proportional to the matches for both short, dense intervals and
    long ones.
    """
    length = col("span_last") - col("span_first") + 1
    candidate_widths = [when(length <= width, width) for width in widths[:-1]]
    width = col("_width")
    bins = sequence(
        bucket_start("span_first", width), bucket_start("span_last", width), width
    )
    binned_intervals_df = (
        intervals_df.filter(length > 0)
        .withColumn("_width", coalesce(*candidate_widths, lit(widths[-1])))
        .withColumn("_cell", explode(bins))
    )
    binned_points_df = points_df.withColumn("_width", explode(lit(list(widths))))
    binned_points_df = binned_points_df.withColumn(
        "_cell", bucket_start(point_col, width)
    )
    # Size estimates ignore the explodes above, so force a sort-merge join to prevent a broadcast.
    return (
        binned_points_df.join(
            binned_intervals_df.hint("merge"), [*keys, "_width", "_cell"]
        )
        .filter(col(point_col).between(col("span_first"), col("span_last")))
        .drop("_width", "_cell")
    )


def _salt_hot_keys(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], rows_per_salt: int
) -> tuple[DataFrame, DataFrame]:
    """Add a ``_salt`` column to both sides of a join.

    A hot key's rows are spread over several salts, and its lookup rows are replicated for each.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot_keys_df = (
        rows.groupBy(*keys)
        .agg(ceil(count("*") / rows_per_salt).alias("_salts"))
        .filter("_salts > 1")
        .orderBy(desc("_salts"), *keys)
        .limit(MAX_SALTED_KEYS)
    )
    num_salts = expr(f"INT(LEAST(IFNULL(_salts, 1), {num_partitions}))")
    row_salt = pmod(F.hash(*(f"`{name}`" for name in rows.columns)), num_salts)
    exploded_salts = explode(sequence(lit(0), num_salts - 1))
    return tuple(
        df.join(broadcast(hot_keys_df), list(keys), "left")
        .withColumn("_salt", salt)
        .drop("_salts")
        for df, salt in ((rows, row_salt), (lookup_df, exploded_salts))
    )
