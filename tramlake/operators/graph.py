"""Graph algorithms built on iterative joins. Each pass is materialized to shared storage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    greatest,
    inline,
    least,
    posexplode,
    when,
)

from tramlake.operators.joins import lookup
from tramlake.storage.workspace import materialize

LINKS_PER_PASS = 8


def connected_components(
    edges_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the ``component`` of each ``node``, given undirected edges between ``a`` and ``b``.

    A component is identified by its smallest node, which gets no row of its own. Edges that differ
    in ``group_cols`` belong to separate graphs. Large-star and small-star steps alternate until
    only stars remain (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014), so
    even a long chain converges in few passes, and the number of edges never grows.
    """
    high = col("high")
    low = col("low")
    smallest = col("smallest")

    def with_smallest_neighbour(
        pairs_df: DataFrame, node_col: str, size_bound_df: DataFrame
    ) -> DataFrame:
        neighbours_df = pairs_df.groupBy(*group_cols, "high").agg(
            F.min("low").alias("smallest")
        )
        neighbours_df = neighbours_df.withColumnRenamed("high", node_col)
        return lookup(
            pairs_df,
            neighbours_df,
            [*group_cols, node_col],
            no_larger_than=size_bound_df,
        )

    pairs_df = materialize(
        edges_df.select(
            *group_cols, greatest("a", "b").alias("high"), least("a", "b").alias("low")
        )
        .filter(high != low)
        .distinct()
    )
    while not _is_forest_of_stars(pairs_df, group_cols):
        large_star_df = with_smallest_neighbour(pairs_df, "low", pairs_df).select(
            *group_cols, high, coalesce(smallest, low).alias("low")
        )
        small_star_df = with_smallest_neighbour(large_star_df, "high", pairs_df).select(
            *group_cols,
            when(low == smallest, high).otherwise(low).alias("high"),
            smallest.alias("low"),
        )
        pairs_df = materialize(small_star_df.distinct(), replacing=pairs_df)
    return pairs_df.select(*group_cols, high.alias("node"), low.alias("component"))


def _is_forest_of_stars(pairs_df: DataFrame, group_cols: Sequence[str]) -> bool:
    """Return whether every node with a smaller neighbour has no other neighbours.

    This convergence check is much cheaper than running another pass.
    """
    endpoints_df = pairs_df.select(
        *group_cols, posexplode(array("low", "high")).alias("is_high", "node")
    )
    is_unconverged = expr("MAX(is_high) = 1 AND COUNT(*) > 1 AS tangled")
    return (
        endpoints_df.groupBy(*group_cols, "node")
        .agg(is_unconverged)
        .filter("tangled")
        .count()
        == 0
    )


def shortest_paths(edges_df: DataFrame, origins_df: DataFrame) -> DataFrame:
    """Return the shortest ``distance`` to each reachable ``node`` and its hop count, ``links``.

    Edges lead from ``node`` to ``next_node`` and have a positive ``length``; ``origins_df`` lists
    the source nodes. Ties are broken by the fewest hops. A zero-length self-loop at every node
    preserves its best path so far, so each relaxation is one join and one aggregation. Passes
    repeat until no path improves.
    """
    edge_and_self_loop = array(
        expr("STRUCT(next_node, BIGINT(length) AS length, 1 AS step)"),
        expr("STRUCT(node AS next_node, 0L AS length, 0 AS step)"),
    )
    adjacency_df = materialize(
        edges_df.select("node", inline(edge_and_self_loop)).distinct()
    )
    paths_df = origins_df.selectExpr("node", "0L AS distance", "0 AS links")
    candidate_path = expr(
        "STRUCT(distance + IFNULL(length, 0) AS distance, links + IFNULL(step, 0) AS links)"
    )
    hops_explored = 0
    while True:
        previous_df = paths_df
        for _ in range(LINKS_PER_PASS):
            paths_df = (
                paths_df.join(adjacency_df, "node", "left")
                .groupBy(coalesce("next_node", "node").alias("node"))
                .agg(F.min(candidate_path).alias("best"))
                .select("node", "best.*")
            )
        paths_df = materialize(paths_df, replacing=previous_df)
        hops_explored += LINKS_PER_PASS
        if paths_df.filter(col("links") == hops_explored).isEmpty():
            return paths_df
