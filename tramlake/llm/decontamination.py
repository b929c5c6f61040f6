"""Detect short benchmark items in long documents using only built-in Spark functions.

Jaccard similarity is unsuitable here: a question copied verbatim into a book scores about 0.001.
The relevant metric is *containment*, the fraction of the item's shingles found in the document.
The required document sketch size depends on the item's size, so items are partitioned by size and
each partition gets its own MinHash index, as in the LSH Ensemble of
Zhu et al. (2016):

- An item's sketch contains its smallest shingle hashes. The partition's upper size bound and the
  threshold determine how many are needed for one to appear in any document containing the item.
- A document's sketch contains its hashes up to the maximum hash in the partition's index.
  It therefore grows with the document, and is sparse for a partition of long items.
- A document sharing enough min-hashes with an item is a candidate, verified by exact comparison.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    explode,
    expr,
    flatten,
    inline,
    isnotnull,
    least,
    lit,
    lower,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tramlake.llm.documents import (
    DOCUMENT_KEY,
    left_join_results,
    select_keyed_texts,
    sanitize_text,
    with_texts,
)
from tramlake.llm.expressions import let, split_terms, window_at, window_starts
from tramlake.operators.frames import union_by_name
from tramlake.operators.joins import lookup, sparse_lookup
from tramlake.storage.workspace import materialize

# False negative rate for long items. Short items get enough min-hashes to guarantee detection.
MISS_PROBABILITY = 1e-12

# A shingle found in more items than this is boilerplate, such as a common question prefix.
COMMON_SHINGLE_THRESHOLD = 16


def find_contamination(
    docs_df: DataFrame,
    benchmark: DataFrame,
    *,
    shingle_words: int = 5,
    min_percent: int = 50,
) -> DataFrame:
    """Flag documents that contain at least ``min_percent`` of any benchmark item's shingles.

    ``benchmark`` has ``item_id`` and ``text`` columns. A shingle is ``shingle_words`` consecutive
    lowercase alphanumeric terms, so matching ignores quoting and line wrapping. A shorter item is
    a single shingle that must match in full. Documents with no words, including null ones, are
    never flagged, and items with no words match nothing. Items are deduplicated.

    Adds ``contaminated``, ``leaks`` (an array of ``item_id`` and ``containment`` sorted by id),
    and the maximum ``containment`` across the leaks, which is 0 for an uncontaminated document.
    """
    if not 0 < min_percent <= 100 or shingle_words < 1:
        raise ValueError(
            "min_percent must be from 1 to 100, and a shingle needs a word"
        )
    terms = col("terms")
    short_item_shingles = when(
        size(terms) < shingle_words, array(concat_ws(" ", terms))
    )
    items_df = materialize(
        benchmark.select("item_id", _extract_terms().alias("terms"))
        .filter("SIZE(terms) > 0")
        .distinct()
        .withColumn("item", monotonically_increasing_id())
        .withColumn("width", least(size(terms), lit(shingle_words)))
        .withColumn(
            "shingles",
            short_item_shingles.otherwise(
                array_distinct(_build_shingles(terms, shingle_words))
            ),
        )
    )

    def find_leaks(width: int) -> DataFrame:
        width_items_df = items_df.filter(col("width") == width).drop("width")
        index = materialize(_sketch_items(width_items_df, width, min_percent))
        candidates_df = _candidates(select_keyed_texts(docs_df), index, width)
        return _verify_candidates(
            candidates_df, width_items_df, docs_df, width, min_percent
        )

    widths = [width for (width,) in items_df.select("width").distinct().collect()]
    leaks_df = (
        union_by_name([find_leaks(width) for width in widths or [shingle_words]])
        .groupBy(*DOCUMENT_KEY)
        .agg(sort_array(collect_list("leak")).alias("leaks"))
    )
    return left_join_results(docs_df, materialize(leaks_df)).withColumns(
        {
            "contaminated": isnotnull("leaks"),
            "containment": expr("IFNULL(ARRAY_MAX(leaks.containment), 0D)"),
            "leaks": coalesce("leaks", array()),
        }
    )


def _sketch_items(items_df: DataFrame, width: int, min_percent: int) -> DataFrame:
    """Index each item's min-hashes with the number of min-hashes and shingles a match requires.

    Partition ``p`` contains items with more than ``2 ** (p - 1)`` and at most ``2 ** p`` shingles.
    Boilerplate shingles rank last, as they would pair every document and item that contain them.
    A sketch affected by this is not a random sample, so it is sized to guarantee detection.
    """
    max_missing_fraction = 1 - min_percent / 100
    sample_size = (
        math.ceil(math.log(MISS_PROBABILITY, max_missing_fraction))
        if max_missing_fraction
        else 2
    )
    guaranteed_size = f"SHIFTLEFT(1L, partition) * {100 - min_percent} DIV 100 + 2"
    sketch_size = expr(
        f"INT(IF(ANY(is_stock), {guaranteed_size}, LEAST({guaranteed_size}, {sample_size})))"
    )
    ranked_hashes = sort_array(collect_list(struct("is_stock", "hash")))["hash"]
    terms = col("terms")
    hashes = transform(
        window_starts(terms, width),
        lambda start: _rehash_by_partition(xxhash64(*window_at(terms, start, width))),
    )
    hashes_df = (
        items_df.withColumn("size", size("shingles"))
        .withColumn("partition", expr("INT(CEIL(LOG2(size)))"))
        .select(
            "item", "partition", "size", explode(array_distinct(hashes)).alias("hash")
        )
    )
    boilerplate_flags_df = hashes_df.groupBy("hash").agg(
        (count("*") > COMMON_SHINGLE_THRESHOLD).alias("is_stock")
    )
    return (
        lookup(hashes_df, boilerplate_flags_df.filter("is_stock"), ["hash"])
        .groupBy("item", "partition", "size")
        .agg(F.slice(ranked_hashes, 1, sketch_size).alias("minima"))
        .withColumn("needs", expr(f"(size * {min_percent}L + 99) DIV 100"))
        .selectExpr(
            "item",
            "partition",
            "needs",
            "GREATEST(SIZE(minima) - (size - needs), 1) AS needs_minima",
            "EXPLODE(minima) AS minimum",
        )
    )


def _candidates(texts: DataFrame, index: DataFrame, width: int) -> DataFrame:
    """Return the (document key, ``item``) pairs whose sketches share enough min-hashes."""
    # Collects at most 32 rows, one per power of two. A document too short for a partition skips it.
    bounds = index.groupBy("partition").agg(F.max("minimum"), F.min("needs")).collect()
    partitions = array(
        *(struct(*(lit(v).cast("bigint") for v in row)) for row in bounds)
    )
    partitions = partitions.cast(
        "array<struct<partition: int, ceiling: bigint, needs: bigint>>"
    )
    terms = col("terms")
    shingle_hash = xxhash64(*window_at(terms, col("start"), width)).alias("shingle")
    sketches_df = (
        texts.select(*DOCUMENT_KEY, _extract_terms().alias("terms"))
        .withColumn("start", explode(window_starts(terms, width)))
        .select(*DOCUMENT_KEY, shingle_hash, (size(terms) - width + 1).alias("size"))
        .select("*", inline(partitions))
        .withColumn("minimum", _rehash_by_partition(col("shingle")))
        .filter("size >= needs AND minimum <= ceiling")
        .select(*DOCUMENT_KEY, "minimum")
    )
    return (
        sparse_lookup(sketches_df, index, ["minimum"])
        .groupBy(*DOCUMENT_KEY, "item", "needs_minima")
        .agg(count_distinct("minimum").alias("shared"))
        .filter("shared >= needs_minima")
        .select(*DOCUMENT_KEY, "item")
    )


def _verify_candidates(
    candidates_df: DataFrame,
    items_df: DataFrame,
    docs_df: DataFrame,
    width: int,
    min_percent: int,
) -> DataFrame:
    """Compare all shingles exactly and return each confirmed ``leak`` with its document key."""
    items_by_doc_df = (
        lookup(candidates_df, items_df.drop("terms"), ["item"], "inner")
        .groupBy(*DOCUMENT_KEY)
        .agg(collect_list(struct("item_id", "shingles")).alias("items"))
    )
    # Shingle each document only once, regardless of how many candidate items it has.
    candidate_shingles = flatten("items.shingles")
    matched_shingles = let(
        _extract_terms(),
        lambda terms: array_intersect(
            _build_shingles(terms, width), candidate_shingles
        ),
    )
    leak = expr("STRUCT(item_id, shared / SIZE(shingles) AS containment)")
    return (
        with_texts(materialize(items_by_doc_df), docs_df)
        .select(*DOCUMENT_KEY, "items", matched_shingles.alias("held"))
        .select(*DOCUMENT_KEY, "held", inline("items"))
        .withColumn("shared", size(array_intersect("held", "shingles")))
        .filter(f"100L * shared >= {min_percent}L * SIZE(shingles)")
        .select(*DOCUMENT_KEY, leak.alias("leak"))
    )


def _extract_terms() -> Column:
    return split_terms(lower(sanitize_text()))


def _build_shingles(terms: Column, width: int) -> Column:
    starts = window_starts(terms, width)
    return transform(
        starts, lambda start: concat_ws(" ", *window_at(terms, start, width))
    )


def _rehash_by_partition(shingle_hash: Column) -> Column:
    """Salt the hash with the partition number so that all partition indexes can share a table."""
    return xxhash64(shingle_hash, "partition")
