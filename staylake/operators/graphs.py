"""Graph traversals of arbitrary depth in a logarithmic number of iterations.

Each iteration is written to the shared checkpoint directory, so losing an executor costs at most one.
Neighbours are never collected into adjacency lists, because most of the graph may point to one node.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    when,
    zeroifnull,
)

from staylake.operators.joins import lookup_join
from staylake.scratch import ScratchDir, materialize


def find_roots(edges: DataFrame) -> DataFrame:
    """Resolve ``node, parent`` edges, one per node, to ``node, root, hops`` using pointer jumping.

    ``root`` and ``hops`` are null for nodes in or leading into a cycle. Each iteration doubles the
    distance covered. Depths are contiguous, so once an iteration resolves nothing, only such nodes remain.
    """
    is_resolved = col("settled")
    with ScratchDir(edges.sparkSession) as scratch:
        initial = edges.select(
            "node",
            "parent",
            lit(1).cast("bigint").alias("hops"),
            lit(False).alias("settled"),
        )
        unresolved, resolved_dfs = scratch.keep(initial), []
        while True:
            parent_lookup = reduce(DataFrame.union, resolved_dfs, unresolved).toDF(
                "parent", "next_parent", "next_hops", "next_settled"
            )
            updated = lookup_join(unresolved, parent_lookup, ["parent"], "left").select(
                "node",
                coalesce("next_parent", "parent").alias("parent"),
                (col("hops") + zeroifnull("next_hops")).alias("hops"),
                coalesce("next_settled", lit(True)).alias("settled"),
            )
            updated, metrics = scratch.keep_measured(
                updated,
                settled=count_if(is_resolved),
                still_open=count_if(~is_resolved),
            )
            resolved_dfs.append(updated.filter(is_resolved))
            unresolved = updated.filter(~is_resolved)
            if not (metrics["settled"] and metrics["still_open"]):
                break
        return materialize(
            reduce(DataFrame.union, resolved_dfs, unresolved).select(
                "node",
                when(is_resolved, col("parent")).alias("root"),
                when(is_resolved, col("hops")).alias("hops"),
            )
        )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for edges ``a, b``, labelling each component with its smallest node.

    The smallest nodes themselves are omitted. This alternates the large-star and small-star
    steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014); neither increases
    the number of edges.
    """
    with ScratchDir(edges.sparkSession) as scratch:
        oriented_edges = edges.select(
            greatest("a", "b").alias("high"), least("a", "b").alias("low")
        )
        edges = scratch.keep(oriented_edges.filter("high != low").distinct())
        while True:
            min_neighbours, converged = _find_min_neighbours(edges, scratch)
            if converged:
                return materialize(edges.toDF("node", "component"))
            # Large star: connect each node's larger neighbours to its minimum neighbour.
            large_star = lookup_join(
                edges, min_neighbours.toDF("low", "lowest"), ["low"], "left"
            )
            edges = scratch.keep(
                large_star.select("high", coalesce("lowest", "low").alias("low"))
            )
            # Small star: connect each node and its smaller neighbours to the minimum of them.
            min_neighbours = scratch.keep(
                edges.groupBy("high").agg(F.min("low").alias("lowest"))
            )
            member = when(col("low") == col("lowest"), col("high")).otherwise(
                col("low")
            )
            small_star = (
                lookup_join(edges, min_neighbours, ["high"])
                .select(member, "lowest")
                .toDF("high", "low")
            )
            edges = scratch.keep(small_star.distinct())


def _find_min_neighbours(
    edges: DataFrame, scratch: ScratchDir
) -> tuple[DataFrame, bool]:
    """Return the minimum of each node's smaller neighbours, and whether the graph has converged to stars."""
    high_nodes = edges.select(col("high").alias("node"), col("low").alias("below"))
    low_nodes = edges.select(col("low").alias("node"))
    nodes = (
        high_nodes.unionByName(low_nodes, allowMissingColumns=True)
        .groupBy("node")
        .agg(F.min("below").alias("lowest"), count("*").alias("degree"))
        .filter(col("lowest").isNotNull())
    )
    nodes, metrics = scratch.keep_measured(nodes, inner=count_if(col("degree") > 1))
    return nodes.select("node", "lowest"), not metrics["inner"]
