"""Strongly connected components by node elimination and reinsertion.

Each level trims source and sink nodes, then eliminates an independent set of nodes by adding
shortcut edges from their predecessors to their successors. This preserves reachability and shortens
a chain or cycle by a third, so few levels are needed even for long paths. Nodes whose elimination
does not increase the edge count are exhausted first, so a nearly acyclic graph never grows. Large,
dense components are the expensive case.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchlens.operators.joins import expanding_join, lookup_join
from batchlens.sources.scratch import Snapshot, run_with_scratch_cleanup, materialize


def strongly_connected_components(edges: DataFrame) -> Snapshot:
    """Return ``(node, label)`` for ``(src, dst)`` edges. An omitted node is its own label.

    Two nodes share a label if they are mutually reachable.
    """
    return run_with_scratch_cleanup(
        lambda: _restore_nodes(_eliminate_nodes(edges), edges)
    )


def _eliminate_nodes(edges: DataFrame) -> list[Snapshot]:
    """Return the ``(node, other, is_exit)`` edges of the nodes eliminated at each level."""
    graph = materialize(edges.select("src", "dst").where("src <> dst").distinct())
    levels = []
    while graph.rows:
        endpoints = graph.frame.selectExpr(
            "stack(2, src, dst, true, dst, src, false) AS (node, other, is_exit)"
        )
        inner_nodes = materialize(
            endpoints.groupBy("node")
            .agg(F.count("*").alias("degree"), F.count_if("is_exit").alias("exits"))
            .where("exits BETWEEN 1 AND degree - 1")
            .withColumn(
                "fill", F.expr("greatest(exits * double(degree - exits) - degree, 0)")
            )
            .drop("exits"),
            least_fill=F.min("fill"),
        )
        if inner_nodes.rows < 2:
            break
        neighbour_stats = inner_nodes.rename(
            node="other", degree="other_degree", fill="other_fill"
        )
        subgraph = lookup_join(endpoints, inner_nodes, ["node"], load="degree")
        subgraph = materialize(
            lookup_join(subgraph, neighbour_stats, ["other"], load="other_degree")
        )

        def sort_key(node_col: str, fill_col: str) -> str:
            return f"struct({fill_col} AS fill, xxhash64({node_col}, {len(levels)}) AS lot, {node_col} AS node)"

        is_local_min = F.expr(
            f"bool_and({sort_key('node', 'fill')} < {sort_key('other', 'other_fill')})"
        )
        low_fill = subgraph.frame.where(
            F.col("fill") <= 2 * inner_nodes.metrics["least_fill"]
        )
        local_minima = (
            low_fill.groupBy("node", "degree")
            .agg(is_local_min.alias("is_first"))
            .where("is_first")
        )
        eliminated = materialize(local_minima)
        adjacency = subgraph.frame.select("node", "other", "is_exit")
        levels.append(
            materialize(
                lookup_join(adjacency, eliminated, ["node"], "left_semi", "degree")
            )
        )

        retained = adjacency.where("is_exit").selectExpr("node AS src", "other AS dst")
        for endpoint in ("src", "dst"):
            retained = lookup_join(
                retained,
                eliminated.rename(node=endpoint),
                [endpoint],
                "left_anti",
                "degree",
            )
        in_edges = (
            levels[-1].where("NOT is_exit").select("node", "other").rename(other="src")
        )
        out_edges = (
            levels[-1].where("is_exit").select("node", "other").rename(other="dst")
        )
        shortcuts = expanding_join(in_edges, out_edges, ["node"], ["src"]).select(
            "src", "dst"
        )
        next_edges = retained.unionByName(shortcuts.where("src <> dst")).distinct()
        previous, graph = graph, materialize(next_edges)
        previous.discard()
        subgraph.discard()
    return levels


def _restore_nodes(levels: list[Snapshot], edges: DataFrame) -> Snapshot:
    """Assign each eliminated node to the component, if any, that it has edges both to and from."""
    labels = materialize(edges.limit(0).selectExpr("src AS node", "src AS label"))
    for level in reversed(levels):
        labelled = lookup_join(
            level.frame, labels.rename(node="other"), ["other"], "left"
        )
        grouped = labelled.groupBy("node", F.coalesce("label", "other").alias("label"))
        members = grouped.agg(
            F.expr("min(is_exit) <> max(is_exit) AS both_ways")
        ).where("both_ways")
        labels = materialize(labels.frame.union(members.drop("both_ways")))
    return labels
