"""Encode node names as integer ids, which are much cheaper to hash, sort and shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchlens.operators.joins import lookup_join
from batchlens.sources.scratch import Snapshot, materialize


def number_nodes(endpoints: DataFrame, *aggregates: Column) -> Snapshot:
    """Return each distinct ``node`` with its ``degree``, aggregates and integer id (``number``).

    The ids are unique but non-deterministic, so the result is materialized.
    """
    nodes = endpoints.groupBy("node").agg(F.count("*").alias("degree"), *aggregates)
    return materialize(nodes.withColumn("number", F.monotonically_increasing_id()))


def encode_edges(edges: DataFrame, nodes: Snapshot) -> DataFrame:
    """Replace ``src`` and ``dst`` with integer ids and add any source node aggregates."""
    for endpoint, lookup in (
        ("src", nodes),
        ("dst", nodes.select("node", "number", "degree")),
    ):
        joined = lookup_join(
            edges, lookup.rename(node=endpoint), [endpoint], load="degree"
        )
        edges = joined.withColumn(endpoint, F.col("number")).drop("number", "degree")
    return edges


def decode_nodes(result: DataFrame, nodes: Snapshot) -> DataFrame:
    """Restore the original node names in a result with one row per encoded ``node``."""
    names = nodes.frame.select("number", "node")
    return names.join(result.withColumnRenamed("node", "number"), "number").drop(
        "number"
    )
