"""Family relationships derived from ``(child, parent)`` links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchlens.operators.graph.contraction import (
    connected_components,
    canonicalize_labels,
)
from batchlens.operators.graph.cycles import strongly_connected_components
from batchlens.operators.graph.numbering import decode_nodes, encode_edges, number_nodes
from batchlens.operators.graph.paths import longest_paths, transitive_closure
from batchlens.operators.joins import expanding_join, lookup_join
from batchlens.operators.ordering import split_counts
from batchlens.operators.pairs import count_shared_groups
from batchlens.sources.scratch import Snapshot, materialize

# Duplicate links are aggregated before the join, each row representing up to this many copies.
COPIES_PER_ROW = 256


def find_grandparents(links: DataFrame) -> DataFrame:
    """Return ``(grandchild, grandparent)`` per two-hop path. Duplicate links multiply the rows."""
    link_counts = links.groupBy("child", "parent").agg(F.count("*").alias("copies"))
    chunked = materialize(split_counts(link_counts, "copies", COPIES_PER_ROW))
    left = chunked.rename(child="grandchild", parent="middle")
    right = chunked.rename(
        child="middle", parent="grandparent", copies="times", _offset="_part"
    )
    return (
        expanding_join(left, right, ["middle"], ["grandchild", "middle", "_offset"])
        .withColumn("copy", F.expr("explode(sequence(1, copies * times))"))
        .select("grandchild", "grandparent")
    )


def sibling_pairs(links: DataFrame) -> DataFrame:
    """Return ``(person, sibling, shared_parents)`` for each pair of children sharing a parent."""
    children = links.where("child <> parent").selectExpr(
        "parent AS `group`", "child AS member"
    )
    pairs = count_shared_groups(materialize(children.distinct()))
    return pairs.toDF("person", "sibling", "shared_parents")


def find_ancestors(links: DataFrame) -> DataFrame:
    """Return ``(person, ancestor, generations)`` for ancestors at any depth.

    A person on a cycle is listed as their own ancestor.
    """
    closure = transitive_closure(links.selectExpr("child AS src", "parent AS dst"))
    return closure.toDF("person", "ancestor", "generations")


def find_families(links: DataFrame) -> DataFrame:
    """Return connected components as ``(person, family, members)``, labelled by smallest name."""
    edges = links.selectExpr("child AS src", "parent AS dst")
    node_ids = number_nodes(edges.selectExpr("explode(array(src, dst)) AS node"))
    labels = connected_components(encode_edges(edges, node_ids)).frame
    return canonicalize_labels(decode_nodes(labels, node_ids)).toDF(
        "person", "family", "members"
    )


def flag_cyclic_links(links: DataFrame) -> Snapshot:
    """Deduplicate links and flag those on a cycle, returning ``(child, parent, circular)``."""
    edges = materialize(links.select("child", "parent").distinct()).frame
    labels = strongly_connected_components(edges.toDF("src", "dst"))
    for key in ("child", "parent"):
        edges = lookup_join(
            edges, labels.rename(node=key, label=f"of_{key}"), [key], "left"
        )
    circular_expr = "nvl(of_child, child) = nvl(of_parent, parent) AS circular"
    return materialize(edges.selectExpr("child", "parent", circular_expr))


def generations(flagged: Snapshot) -> DataFrame:
    """Return ``(person, generation, parents, on_cycle)`` from :func:`flag_cyclic_links` output.

    Only acyclic links count towards ``generation`` and ``parents``. A person without parents is
    generation 0; otherwise their generation is the maximum of their parents' plus one.
    """
    dag = (
        flagged.where("NOT circular")
        .select("child", "parent")
        .rename(child="src", parent="dst")
    )
    roles = flagged.frame.selectExpr(
        "circular", "posexplode(array(child, parent)) AS (role, node)"
    )
    people = roles.groupBy("node").agg(
        F.expr("count_if(role = 0 AND NOT circular) AS parents"),
        F.expr("bool_or(circular) AS on_cycle"),
    )
    return people.join(longest_paths(dag), "node", "left").selectExpr(
        "node AS person", "int(nvl(steps, 0)) AS generation", "parents", "on_cycle"
    )
