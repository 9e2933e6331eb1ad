"""Triangle counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchlens.operators.joins import lookup_join
from batchlens.session import choose_task_count
from batchlens.sources.scratch import materialize


def triangle_counts(edges: DataFrame) -> DataFrame:
    """Return ``(node, degree, triangles)``, ignoring direction, duplicate edges and self-loops."""
    degrees, triangles = _enumerate_triangles(edges)
    vertices = triangles.selectExpr("explode(array(origin, node, third)) AS node")
    return (
        degrees.unionByName(vertices, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            F.max("degree").alias("degree"),
            F.count_if(F.isnull("degree")).alias("triangles"),
        )
    )


def shared_neighbours(edges: DataFrame) -> DataFrame:
    """Count common neighbours for each edge that belongs to a triangle.

    Returns ``(src, dst, shared)`` with ``src < dst``.
    """
    vertices = _enumerate_triangles(edges)[1].selectExpr(
        "sort_array(array(origin, node, third)) AS at"
    )
    sides = vertices.selectExpr(
        "stack(3, at[0], at[1], at[0], at[2], at[1], at[2]) AS (src, dst)"
    )
    return sides.groupBy("src", "dst").agg(F.count("*").alias("shared"))


def _enumerate_triangles(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return ``(node, degree)`` rows and one ``(origin, node, third)`` row per triangle.

    Each edge is oriented towards its higher-degree endpoint, so hubs have few out-edges and no
    out-degree exceeds ``sqrt(2 * m)`` for ``m`` edges. Each triangle is found exactly once, by
    intersecting the adjacency lists of an edge's endpoints.
    """
    simple_graph = materialize(
        edges.where("src <> dst")
        .selectExpr("least(src, dst) AS low", "greatest(src, dst) AS high")
        .distinct()
    )
    endpoints = simple_graph.frame.selectExpr("explode(array(low, high)) AS node")
    degrees = materialize(endpoints.groupBy("node").agg(F.count("*").alias("degree")))

    with_degrees = simple_graph.frame
    for endpoint in ("low", "high"):
        lookup = degrees.rename(node=endpoint, degree=f"{endpoint}_degree")
        with_degrees = lookup_join(
            with_degrees, lookup, [endpoint], load=f"{endpoint}_degree"
        )
    oriented_edges = with_degrees.selectExpr(
        "if(low_degree <= high_degree, low, high) AS node",
        "if(low_degree <= high_degree, high, low) AS target",
        "least(low_degree, high_degree) AS degree",
    )
    by_node = oriented_edges.groupBy("node", "degree")
    adjacency = materialize(by_node.agg(F.collect_list("target").alias("targets")))

    repartitioned = adjacency.frame.repartition(
        choose_task_count(edges.sparkSession, simple_graph.rows), "node"
    )
    out_edges = repartitioned.selectExpr(
        "node AS origin", "targets AS own", "explode(targets) AS node"
    )
    return degrees.frame, lookup_join(
        out_edges, adjacency, ["node"], load="degree"
    ).selectExpr("origin", "node", "explode(array_intersect(own, targets)) AS third")
