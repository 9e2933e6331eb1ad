"""Connected components and community detection by iterative graph contraction.

Edges are ``(src, dst)``. Each level merges nodes with a chosen neighbour and shrinks the graph by a
constant factor, so few levels are needed regardless of diameter and later levels are cheap.
Edge scores are symmetric, so every chain of merge partners ends in a mutual pair.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchlens.operators.joins import can_broadcast, lookup_join
from batchlens.operators.projection import both_ways
from batchlens.sources.scratch import (
    Snapshot,
    run_with_scratch_cleanup,
    materialize,
    materialize_if_expensive,
)

# Pointer hops per job when the pointer table can be broadcast, so hops need no shuffle.
BROADCAST_HOPS = 8


def connected_components(edges: DataFrame) -> Snapshot:
    """Return ``(node, label)`` with one label per connected component, ignoring edge direction."""
    return run_with_scratch_cleanup(
        lambda: _compose_levels(_component_levels(edges))
    ).select("node", "label")


def dense_circles(edges: DataFrame, min_share: float) -> Snapshot:
    """Return ``(node, label)`` for communities whose edge weight is mostly internal.

    Each edge must be present in both directions, with an integer ``weight``.

    A cluster with mostly external weight is not yet a community and always merges with the
    neighbour that has the highest volume-normalized edge weight. This lets communities of any size
    form, even if their individual edges are weak. A community merges with another only if the
    weight between them exceeds ``min_share`` of its volume and half the weight expected by chance.
    Unlike modularity, this rule does not over-merge communities as the graph grows. Contraction
    repeats until no merges remain.
    """
    return run_with_scratch_cleanup(
        lambda: _compose_levels(_community_levels(edges, min_share))
    ).select("node", "label")


def canonicalize_labels(labels: DataFrame) -> DataFrame:
    """Return ``(node, name, members)``, replacing each label with its smallest node and size."""
    labels = materialize_if_expensive(labels)
    groups = labels.groupBy("label").agg(
        F.min("node").alias("name"), F.count("*").alias("members")
    )
    return lookup_join(labels, materialize(groups), ["label"], load="members").drop(
        "label"
    )


def _component_levels(edges: DataFrame) -> list[Snapshot]:
    graph = materialize(_to_undirected(edges))
    levels: list[Snapshot] = []
    while graph.rows or not levels:
        edge_hash = f"xxhash64(least(src, dst), greatest(src, dst), {len(levels)})"
        partner = F.expr(
            f"coalesce(max_by(dst, {edge_hash}) FILTER (WHERE src <> dst), src)"
        )
        partners = (
            both_ways(graph.frame, "src", "dst")
            .groupBy("src")
            .agg(partner, F.count("*"))
        )
        levels.append(
            _find_roots(materialize(partners.toDF("node", "label", "degree")))
        )
        contracted_edges = _relabel(graph.frame, levels[-1]).where("src <> dst")
        previous = graph
        graph = materialize(_to_undirected(contracted_edges))
        previous.discard()
    return levels


def _community_levels(edges: DataFrame, min_share: float) -> list[Snapshot]:
    levels: list[Snapshot] = []
    graph = materialize(edges)
    while True:
        partners = materialize(
            _find_merge_partners(graph.frame, min_share),
            merging=F.expr("count_if(node <> label)"),
        )
        if not partners.metrics["merging"]:
            return [*levels, partners]
        levels.append(_find_roots(partners))
        grouped_edges = _relabel(graph.frame, levels[-1]).groupBy("src", "dst")
        previous = graph
        graph = materialize(grouped_edges.agg(F.sum("weight").alias("weight")))
        previous.discard()


def _find_merge_partners(graph: DataFrame, min_share: float) -> DataFrame:
    """Return ``(node, label, degree)``, labelling each cluster with its strongest neighbour.

    A cluster that does not meet the merge criteria is its own label.
    """
    volumes = materialize(
        graph.groupBy("src").agg(
            F.expr("double(sum(weight)) volume"), F.expr("count(*) degree")
        ),
        total=F.sum("volume"),
    )
    dst_volumes = volumes.rename(src="dst", volume="dst_volume")
    with_src_volume = lookup_join(graph, volumes, ["src"], load="degree").drop("degree")
    with_volumes = lookup_join(with_src_volume, dst_volumes, ["dst"], load="degree")
    edge_score = "if(src <> dst, weight / sqrt(volume * dst_volume), NULL)"
    best_edge = F.expr(
        f"max(struct({edge_score}, dst, weight, volume, dst_volume)) AS tie"
    )
    cut_weight = F.expr("sum(if(src <> dst, weight, 0)) AS outside")
    totals = with_volumes.groupBy("src").agg(
        best_edge, cut_weight, F.count("*").alias("degree")
    )
    candidates = totals.select("*", "tie.*")
    expected_share = F.col("dst_volume") / F.lit(volumes.metrics["total"])
    is_strong = F.col("weight") / F.col("volume") > F.greatest(
        expected_share / 2, F.lit(min_share)
    )
    label = F.when(F.expr("2 * outside > volume") | is_strong, F.col("dst")).otherwise(
        F.col("src")
    )
    return candidates.select(F.col("src").alias("node"), label.alias("label"), "degree")


def _find_roots(pointers: Snapshot) -> Snapshot:
    """Resolve ``(node, label)`` pointers to their roots by pointer jumping.

    A root is a fixed point or the smaller node of a mutual pair. Each pass at least doubles the
    distance covered and updates only unresolved nodes. ``degree`` is preserved, and the input
    snapshot is discarded.
    """
    unresolved = pointers.frame
    resolved = pointers.frame.limit(0)
    while True:
        hops = BROADCAST_HOPS if can_broadcast(pointers) else 1
        next_hops = pointers.select("node", "label").rename(node="here", label="next")
        walk = unresolved.selectExpr("node", "degree", "node AS last", "label AS here")
        for _ in range(hops):
            walk = lookup_join(walk, next_hops, ["here"]).selectExpr(
                "node", "degree", "last AS before_last", "here AS last", "next AS here"
            )
        updated = walk.selectExpr(
            "node",
            "degree",
            "if(here = before_last, least(here, last), here) AS label",
            "here NOT IN (last, before_last) AS on_the_way",
        )
        all_nodes = updated.unionByName(resolved.withColumn("on_the_way", F.lit(False)))
        previous = pointers
        pointers = materialize(all_nodes, on_the_way=F.count_if("on_the_way"))
        previous.discard()
        if not pointers.metrics["on_the_way"]:
            return replace(pointers, frame=pointers.frame.drop("on_the_way"))
        unresolved = pointers.frame.where("on_the_way")
        resolved = pointers.frame.where("NOT on_the_way")


def _to_undirected(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        "least(src, dst) AS src", "greatest(src, dst) AS dst"
    ).distinct()


def _relabel(edges: DataFrame, labels: Snapshot) -> DataFrame:
    for endpoint in ("src", "dst"):
        labelled = lookup_join(
            edges, labels.rename(node=endpoint), [endpoint], load="degree"
        )
        edges = labelled.drop(endpoint, "degree").withColumnRenamed("label", endpoint)
    return edges


def _compose_levels(levels: Sequence[Snapshot]) -> Snapshot:
    """Map the original nodes to their final labels, composing levels from coarsest to finest.

    Each level is discarded once it has been composed.
    """
    labels = levels[-1]
    for level in reversed(levels[:-1]):
        coarse_labels = labels.select("node", "label").rename(
            node="label", label="later"
        )
        joined = lookup_join(level.frame, coarse_labels, ["label"], "left")
        previous = labels
        labels = materialize(joined.selectExpr("node", "nvl(later, label) AS label"))
        previous.discard()
        level.discard()
    return labels
