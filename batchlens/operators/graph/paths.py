"""Shortest and longest paths."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchlens.operators.joins import (
    can_broadcast,
    expanding_join,
    lookup_join,
    repeated_lookup,
)
from batchlens.sources.scratch import Snapshot, union_snapshots, materialize


def transitive_closure(edges: DataFrame) -> DataFrame:
    """Return ``(src, dst, steps)`` with the shortest path length for every reachable pair.

    Uses path doubling: once all distances up to ``max_steps`` are known, a shortest path up to
    twice as long is a prefix of exactly ``max_steps`` steps followed by a known path. A chain of
    1,000 nodes takes ten iterations.
    """
    max_steps = 1
    layers = [
        materialize(edges.select("src", "dst").distinct().withColumn("steps", F.lit(1)))
    ]
    can_extend = layers[0].rows > 0
    while can_extend:
        paths = union_snapshots(layers)
        prefixes = (
            layers[-1]
            .where(F.col("steps") == max_steps)
            .select("src", "dst")
            .rename(dst="middle")
        )
        new_paths = (
            expanding_join(
                prefixes, paths.rename(src="middle"), ["middle"], ["src", "middle"]
            )
            .select("src", "dst", (F.col("steps") + max_steps).alias("steps"))
            .unionByName(paths.frame)
            .groupBy("src", "dst")
            .agg(F.min("steps").alias("steps"))
            .where(F.col("steps") > max_steps)
        )
        max_steps *= 2
        layers.append(materialize(new_paths, longest=F.max("steps")))
        can_extend = layers[-1].metrics["longest"] == max_steps
    return union_snapshots(layers).frame


def breadth_first_search(edges: Snapshot, sources: DataFrame) -> DataFrame:
    """Return ``(node, hops, via)`` for every node reachable from a ``node`` in ``sources``.

    ``edges`` must contain each edge in both directions, so only the last two levels need checking
    for visited nodes. ``via`` is the smallest neighbour that is one hop closer to a source.
    """
    null_parent = F.lit(None).cast(sources.schema["node"].dataType)
    levels = [
        materialize(
            sources.select("node", F.lit(0).alias("hops"), null_parent.alias("via"))
        )
    ]
    is_broadcastable = can_broadcast(edges)
    with repeated_lookup(
        edges.frame, ["src"], ["dst"], is_broadcastable
    ) as lookup_edges:
        while levels[-1].rows:
            reached = (
                lookup_edges(levels[-1].frame.selectExpr("node AS src", "hops"))
                .groupBy("dst")
                .agg(F.expr("min(hops) + 1 AS hops"), F.expr("min(src) AS via"))
                .withColumnRenamed("dst", "node")
            )
            visited = union_snapshots(levels[-2:]).frame
            levels.append(materialize(reached.join(visited, "node", "left_anti")))
    return union_snapshots(levels).frame


def longest_paths(edges: Snapshot) -> DataFrame:
    """Return ``(node, steps)`` with the longest path length from each node that has an out-edge.

    The graph must be acyclic. Each node tracks only the length and endpoint of its longest known
    path. Each pass tries its successors' paths and appends the path from its current endpoint, so
    a chain of 1,000 nodes takes about ten passes. Ties favour paths that can be extended.
    """
    non_sinks = materialize(
        edges.frame.selectExpr("src AS dst", "src AS end").distinct()
    )
    candidates = lookup_join(edges.frame, non_sinks, ["dst"], "left").selectExpr(
        "src node", "1L steps", "end"
    )
    total_steps = F.sum(F.col("steps").cast("decimal(38)"))
    paths = None
    while True:
        longest = candidates.groupBy("node").agg(
            F.max(F.struct("steps", "end")).alias("best")
        )
        previous = paths
        paths = materialize(longest.select("node", "best.*"), total=total_steps)
        if (paths.metrics["total"] or 0) > paths.rows**2:
            raise ValueError("the graph has a cycle")
        if previous is not None:
            previous.discard()
            if previous.metrics == paths.metrics:
                return paths.frame.drop("end")
        first_steps = edges.frame.selectExpr(
            "src AS start", "dst AS node", "1L AS before"
        )
        extendable = paths.frame.where("end IS NOT NULL").select("node", "end", "steps")
        extended = lookup_join(first_steps.union(extendable), paths, ["node"])
        candidates = paths.frame.union(
            extended.selectExpr("start", "before + steps", "end")
        )
