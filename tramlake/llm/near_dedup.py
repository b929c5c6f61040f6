"""Near-duplicate grouping using MinHash LSH, exact verification and connected components.

Documents with identical shingle sets collapse into one *node*, and nodes whose signatures match on
a band share a *bucket*. A bucket may hold a third of the corpus, so its pairs are never fully
enumerated. Each component only needs enough edges to connect it, and these are found in passes:

1. Compare each node with the most central node of its bucket. This resolves most buckets.
2. For buckets that still span several components, rebucket the nodes by their rarest shingles.
   This prefix filter is exact (Xiao et al., "Efficient Similarity Joins for Near Duplicate
   Detection", 2008) and prunes nodes that only have a passage in common.
3. Sample *pivots* from the remaining nodes, compare them with the other components in their bucket
   and remove them from it. Repeat with more pivots until no bucket spans two components.

The resulting groups therefore account for every edge between two nodes that share a bucket.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from tramlake.llm.batches import MEGABYTE, extend, map_slices
from tramlake.llm.documents import (
    DOCUMENT_KEY,
    left_join_results,
    document_key,
    get_unused_column_name,
    sanitize_text,
    with_texts,
)
from tramlake.llm.minhash import MinHash
from tramlake.llm.words import enumerate_runs
from tramlake.operators.frames import union_by_name
from tramlake.operators.graph import connected_components
from tramlake.operators.joins import lookup, sparse_lookup
from tramlake.storage.workspace import materialize

SET_KEY = ["set_high", "set_low"]

# Pivots are cheap because a set-size filter prunes nearly all of their pairs inside the join.
FIRST_PIVOTS = 1024
PIVOT_GROWTH = 16
MEMBERS_PER_SALT = 256


def near_duplicate_groups(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` flag.

    ``component_id`` is the smallest id among transitively connected near duplicates, and rows with
    that id are kept. Null texts and texts without words never match another document.
    """
    is_representative = col("node.doc") == col("first.doc")
    component_id = when(is_representative, col("doc_id")).otherwise(col("first.doc"))
    return _with_group_representative(docs, minhash).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        is_representative.alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Deduplicate each of the ``near_duplicate_groups`` to exactly one row with the smallest id."""
    keep_key_col = get_unused_column_name(docs)
    duplicates = (
        _with_group_representative(docs, minhash)
        .filter("in_group OR n_shingles = 0")
        .groupBy("node", "first")
        .count()
        .filter("node <> first OR count > 1")
        .select(
            "node.*", expr("IF(node = first, ARRAY(node), ARRAY())").alias(keep_key_col)
        )
    )
    flagged = left_join_results(docs, materialize(duplicates))
    deduplicated = flagged.filter(array_size(keep_key_col) > 0).dropDuplicates(
        [keep_key_col]
    )
    return flagged.filter(isnull(keep_key_col)).union(deduplicated).drop(keep_key_col)


def _with_group_representative(docs: DataFrame, minhash: MinHash) -> DataFrame:
    """Return each row's document key as ``node`` and its group's smallest key as ``first``."""

    def compute_signatures(batch: pa.RecordBatch) -> list:
        sizes, set_hashes, signatures = minhash.sign(batch["text"])
        offsets = np.arange(len(batch) + 1, dtype=np.int32) * minhash.size
        return [
            sizes,
            *set_hashes,
            pa.ListArray.from_arrays(offsets, signatures.ravel()),
        ]

    texts = docs.select(
        col("doc_id").cast("bigint"),
        struct(*document_key()).alias("node"),
        sanitize_text(),
    )
    schema = (
        "n_shingles bigint, set_high bigint, set_low bigint, signature array<smallint>"
    )
    doc_signatures = materialize(
        extend(texts, ["text"], compute_signatures, schema, MEGABYTE // 2).drop("text")
    )
    shingle_sets = materialize(
        doc_signatures.filter("n_shingles > 0")
        .groupBy(*SET_KEY, "n_shingles")
        .agg(
            *map(
                expr,
                ["MIN(node) node", "FIRST(signature) signature", "COUNT(*) copies"],
            )
        )
    )
    groups = (
        shingle_sets.join(_find_components(shingle_sets, docs, minhash), "node", "left")
        .filter("copies > 1 OR component IS NOT NULL")
        .select(*SET_KEY, coalesce("component", "node").alias("first"))
    )
    return lookup(doc_signatures.drop("signature"), groups, SET_KEY).withColumns(
        {"in_group": isnotnull("first"), "first": coalesce("first", "node")}
    )


def _find_components(
    shingle_sets: DataFrame, docs: DataFrame, minhash: MinHash
) -> DataFrame:
    """Map each connected ``node`` to its ``component`` root (the smallest node), omitting roots."""
    bucket_list = collect_list(struct("bucket", "size")).alias("buckets")
    candidates = (
        _get_bucket_members(shingle_sets, minhash)
        .groupBy("node.doc", "node.digest")
        .agg(bucket_list)
    )
    signatures = shingle_sets.select("node.*", "node", "n_shingles", "signature")
    nodes = with_texts(materialize(candidates), docs).join(signatures, DOCUMENT_KEY)
    nodes = materialize(nodes.drop(*DOCUMENT_KEY))

    components = connected_components(_links(_get_leader_pairs(nodes), nodes, minhash))
    members = _bucket_by_rare_shingles(
        _filter_multi_group_buckets(nodes, components), minhash
    )
    n_pivots = FIRST_PIVOTS
    while not members.isEmpty():
        flagged_members = materialize(_with_pivots(members, n_pivots, minhash))
        edges = materialize(
            _links(_get_pivot_pairs(flagged_members, minhash), nodes, minhash)
        )
        members = flagged_members.filter("NOT is_pivot AND NOT last_pass").select(
            members.columns
        )
        if not edges.isEmpty():
            components = connected_components(
                union_by_name([edges, components.toDF("a", "b")])
            )
            members = _with_group(members.drop("group"), components)
        n_pivots *= PIVOT_GROWTH
    return components


def _get_bucket_members(shingle_sets: DataFrame, minhash: MinHash) -> DataFrame:
    """Return one row per ``node`` and LSH ``bucket``, for buckets whose ``size`` is at least 2."""
    band = F.slice("signature", col("band") * minhash.band_size + 1, minhash.band_size)
    members = shingle_sets.withColumn(
        "band", explode(lit(list(range(minhash.bands))))
    ).select(xxhash64("band", band).alias("bucket"), "node")
    shared_buckets = (
        members.groupBy("bucket").agg(count("*").alias("size")).filter("size > 1")
    )
    return materialize(sparse_lookup(members, materialize(shared_buckets), ["bucket"]))


def _get_leader_pairs(nodes: DataFrame) -> DataFrame:
    """Pair the most central node ``a`` of each bucket with every other node ``b`` in it."""
    # A text with many derived variants falls in the largest bucket of nearly every band.
    centrality = expr(
        "AGGREGATE(buckets.size, 0L, (sum, size) -> sum + size) AS centrality"
    )
    members = nodes.select("node", centrality, "buckets").select("*", inline("buckets"))
    leader = F.min(struct(-col("centrality"), "node"))["node"].alias("a")
    with_leader = lookup(
        members, members.groupBy("bucket").agg(leader), ["bucket"], "inner"
    )
    return with_leader.selectExpr("a", "node AS b").filter("a <> b")


def _links(pairs: DataFrame, nodes: DataFrame, minhash: MinHash) -> DataFrame:
    """Filter candidate pairs ``a``, ``b`` by signature agreement, then exact Jaccard similarity."""
    candidates = pairs.distinct()
    # Only ``a`` can be a hot key. Join it last, when the rows are wide enough to expose the skew.
    for side in "ba":
        side_nodes = nodes.selectExpr(
            f"node {side}", f"signature signature_{side}", f"text text_{side}"
        )
        candidates = lookup(
            candidates, side_nodes, [side], "inner", no_larger_than=nodes
        )
    n_matches = expr(
        "SIZE(FILTER(signature_a, (minimum, at) -> minimum = signature_b[at]))"
    )
    compared = extend(
        candidates.filter(n_matches >= minhash.least_agreement),
        ["text_a", "text_b"],
        lambda batch: [minhash.are_similar(*batch.columns)],
        "similar boolean",
    )
    return compared.filter("similar").select("a", "b")


def _with_group(rows: DataFrame, components: DataFrame) -> DataFrame:
    """Add a hash of each node's component as its ``group``."""
    group = xxhash64(coalesce("component", "node")).alias("group")
    return rows.join(components, "node", "left").select(*rows.columns, group)


def _filter_multi_group_buckets(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Keep nodes sharing a bucket with another ``group``. Two-node buckets are already resolved."""
    members = _with_group(nodes.select("node", "buckets"), components)
    members = members.select("node", "group", inline("buckets")).filter("size > 2")
    buckets = members.groupBy("bucket").agg(
        (F.min("group") < F.max("group")).alias("mixed")
    )
    unresolved = lookup(members, buckets.filter("mixed"), ["bucket"], "semi")
    return nodes.join(
        unresolved.groupBy("node").agg(F.min("group").alias("group")), "node"
    )


def _bucket_by_rare_shingles(nodes: DataFrame, minhash: MinHash) -> DataFrame:
    """Assign each node a ``bucket`` per shingle that could be the rarest it shares with a match.

    ``reach`` is the upper bound on the overlap in that case: the number of the node's shingles that
    are at least as frequent as the bucket's shingle and also occur in another group.
    """

    def explode_shingles(batch: pa.RecordBatch) -> list:
        shingles, offsets = minhash.shingle_sets(batch["text"])
        row_indices, _ = enumerate_runs(np.diff(offsets))
        return [
            *batch.drop_columns("text").take(row_indices).columns,
            shingles.view(np.int64),
        ]

    texts = nodes.select("node.*", "n_shingles", "group", "text")
    schema = "doc bigint, digest bigint, n_shingles bigint, group bigint, bucket bigint"
    shingles = materialize(map_slices(texts, explode_shingles, schema))
    shared_frequency = when(F.min("group") < F.max("group"), count("*")).alias(
        "frequency"
    )
    shared_shingles = (
        shingles.groupBy("bucket").agg(shared_frequency).filter("frequency IS NOT NULL")
    )
    frequency_window = Window.partitionBy(*DOCUMENT_KEY).orderBy(
        desc("frequency"), "bucket"
    )
    members = (
        lookup(shingles, shared_shingles, ["bucket"], "inner")
        .withColumn("reach", row_number().over(frequency_window).cast("bigint"))
        .filter(f"100 * reach >= {minhash.min_percent} * n_shingles")
        .select(
            "bucket",
            struct(*DOCUMENT_KEY).alias("node"),
            "n_shingles",
            "reach",
            "group",
        )
    )
    return materialize(members, replacing=shingles)


def _with_pivots(members: DataFrame, n_pivots: int, minhash: MinHash) -> DataFrame:
    """Keep members that could still connect two groups and flag about ``n_pivots`` per bucket.

    Pivots are sampled from outside the bucket's largest group, since every edge between two groups
    has an endpoint there.
    """
    bucket_stats = (
        members.groupBy("bucket", "group")
        .agg(count("*").alias("size"), F.min("n_shingles").alias("smallest_set"))
        .groupBy("bucket")
        .agg(
            F.max(struct("size", "group"))["group"].alias("largest"),
            (F.sum("size") - F.max("size")).alias("outside"),
            F.min("smallest_set").alias("smallest_set"),
        )
        .filter("outside > 0")
    )
    uniform_hash = pmod(xxhash64("node"), 2**32) / 2**32
    n_eligible = col("outside")
    return (
        lookup(members, bucket_stats, ["bucket"], "inner")
        .filter(
            _may_meet_jaccard_threshold(
                col("reach"), expr("n_shingles + smallest_set"), minhash
            )
        )
        .withColumn(
            "is_pivot",
            (col("group") != col("largest")) & (uniform_hash * n_eligible < n_pivots),
        )
        .withColumn("last_pass", n_eligible <= n_pivots)
        .drop("largest", "outside", "smallest_set")
    )


def _get_pivot_pairs(members: DataFrame, minhash: MinHash) -> DataFrame:
    """Pair each pivot ``a`` with candidate nodes ``b`` from the other groups in its bucket."""
    pivot_struct = struct("node", "group", "n_shingles", "reach").alias("pivot")
    pivots = members.filter("is_pivot").select("bucket", pivot_struct)
    total_size = col("n_shingles") + col("pivot.n_shingles")
    return (
        lookup(members, pivots, ["bucket"], "inner", rows_per_salt=MEMBERS_PER_SALT)
        .filter(col("group") != col("pivot.group"))
        .filter(
            _may_meet_jaccard_threshold(
                least("reach", "pivot.reach"), total_size, minhash
            )
        )
        .filter(~col("is_pivot") | (col("pivot.node") < col("node")))
        .select(col("pivot.node").alias("a"), col("node").alias("b"))
    )


def _may_meet_jaccard_threshold(
    max_overlap: Column, total_size: Column, minhash: MinHash
) -> Column:
    return 100 * max_overlap >= minhash.min_percent * (total_size - max_overlap)
