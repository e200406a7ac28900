"""Graph algorithms that traverse paths of any length in a logarithmic number of iterations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfload.operators.joins import lookup
from shelfload.sources.scratch import materialize, materialize_and_count, release

# Limit the files written per iteration by edge count, so that a small graph gets a small size estimate.
LINKS_PER_FILE = 100_000


def _materialize_iteration(
    previous_df: DataFrame, current_df: DataFrame, is_active: Column
) -> tuple[DataFrame, int]:
    """Materialize the current iteration, count its active rows and release the previous iteration."""
    result = materialize_and_count(current_df, is_active)
    release(previous_df)
    return result


def build_shared_key_edges(df: DataFrame, node_col: str, keys: Column) -> DataFrame:
    """Build edges (a, b) connecting each node b to the smallest node a for every key they share in the array ``keys``.

    A group of n nodes is connected by n - 1 edges rather than pairwise. Null keys produce no edges.
    """
    node_keys_df = df.select(
        F.col(node_col).alias("b"), F.explode(keys).alias("key")
    ).dropna(subset=["key"])
    groups_df = node_keys_df.groupBy("key").agg(
        F.min("b").alias("a"), F.count("*").alias("size")
    )
    # Most keys are unique. Materialize the few shared ones to get an accurate size estimate.
    min_nodes_df = materialize(groups_df.where(F.col("size") > 1).drop("size"))
    return (
        lookup(node_keys_df, min_nodes_df, "key", "inner")
        .where(F.col("a") != F.col("b"))
        .select("a", "b")
    )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return (node, root) for each non-root node of the edges (a, b). The root is a component's smallest node.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). These steps never increase the edge count and need only each node's
    smallest neighbour, not its full adjacency list.
    """
    high = F.col("high")
    low = F.col("low")
    least = F.col("least")
    graph_df = edges_df.select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    ).where(high != low)
    graph_df, n_changed = materialize_and_count(graph_df.distinct())
    n_files = 1 + n_changed // LINKS_PER_FILE
    while n_changed:
        # Large star: replace each edge's lower endpoint with that endpoint's smallest neighbour.
        min_by_low_df = graph_df.groupBy(high.alias("node")).agg(
            F.min(low).alias("least")
        )
        large_star_df = lookup(graph_df, min_by_low_df, {"low": "node"}).select(
            high, F.coalesce(least, low).alias("low"), least.isNotNull().alias("moved")
        )
        # Small star: connect all of a node's lower neighbours to the smallest one.
        min_by_high_df = large_star_df.groupBy(high).agg(F.min(low).alias("least"))
        small_star_df = lookup(
            large_star_df, min_by_high_df, "high", "inner", like=graph_df
        ).select(
            F.when(low == least, high).otherwise(low).alias("high"),
            least.alias("low"),
            (F.col("moved") | (low != least)).alias("moved"),
        )
        deduped_df = small_star_df.groupBy(high, low).agg(
            F.bool_or("moved").alias("moved")
        )
        graph_df, n_changed = _materialize_iteration(
            graph_df, deduped_df.coalesce(n_files), F.col("moved")
        )
    return graph_df.select(high.alias("node"), low.alias("root"))


def resolve_chains(edges_df: DataFrame) -> DataFrame:
    """Follow (node, next) edges to their terminal node. Return (node, last, n_steps), with nulls on reaching a cycle.

    A terminal node has a null ``next``; every other ``next`` must reference a node. Pointer jumping doubles the
    distance covered per iteration. Once an iteration resolves no new paths, the remaining ones lead into cycles.
    """
    is_resolved = F.col("ended")
    is_terminal = F.col("next").isNull()
    paths_df = edges_df.select(
        "node",
        F.coalesce("next", "node").alias("at"),
        (~is_terminal).cast("bigint").alias("n_steps"),
        is_terminal.alias("ended"),
    )
    paths_df, n_unresolved = materialize_and_count(paths_df, ~is_resolved)
    prev_n_unresolved = None
    while n_unresolved not in (0, prev_n_unresolved):
        successors_df = paths_df.select(
            "node", F.struct("at", "n_steps", "ended").alias("onward")
        )
        extended_df = lookup(paths_df, successors_df, {"at": "node"}).select(
            "node",
            "onward.at",
            (F.col("n_steps") + F.col("onward.n_steps")).alias("n_steps"),
            "onward.ended",
        )
        prev_n_unresolved = n_unresolved
        paths_df, n_unresolved = _materialize_iteration(
            paths_df, extended_df, ~is_resolved
        )
    terminal_node = F.when(is_resolved, F.col("at"))
    n_steps = F.when(is_resolved, F.col("n_steps"))
    return paths_df.select(
        "node", terminal_node.alias("last"), n_steps.alias("n_steps")
    )
