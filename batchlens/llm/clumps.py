"""Second-pass filtering of oversized caps, centred on their cluster's centroid.

Embeddings with a common directional bias fall in the same caps without being near duplicates.
Oversized caps that share vectors form a *cluster* (the ``clump`` column). After mean-centring, its
vectors point in all directions, so cluster-specific codes separate them well. Centring also widens
the angle of a matching pair, more so near the centroid. Vectors too close to it for the codes to
work, the *core*, are compared with their entire cluster.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchlens.llm.cap_filters import CapFilters
from batchlens.llm.vector_links import (
    to_unit_vector,
    link_across_groups,
    link_within_buckets,
    assign_filter_buckets,
)
from batchlens.operators.graph.contraction import connected_components
from batchlens.operators.joins import lookup_join
from batchlens.sources.scratch import Snapshot, materialize


@dataclass(frozen=True)
class RefilterConfig:
    """Settings for refiltering caps that contain more than ``crowd`` vectors.

    The codes have at least ``least_words`` codewords per block, and reach ``recall`` for pairs of
    similarity ``cosine`` after centring. The core radius is chosen so that every matching pair
    outside the core is at least that similar.
    """

    crowd: int = 64
    cosine: float = 0.5
    recall: float = 0.99
    least_words: int = 32


def find_dense_clusters(
    members: DataFrame,
    nodes: DataFrame,
    dim: int,
    threshold: float,
    config: RefilterConfig,
) -> Snapshot | None:
    """Return mean-centred ``(node, clump, embedding, is_core)`` for clusters worth refiltering."""
    oversized = materialize(members.where(F.col("crowd") > config.crowd))
    if not oversized.rows:
        return None
    representatives = materialize(
        oversized.frame.groupBy("bucket", "crowd").agg(F.min("node").alias("dst"))
    )
    edges = lookup_join(
        oversized.frame, representatives, ["bucket", "crowd"], load="crowd"
    )
    labels = (
        connected_components(edges.selectExpr("node AS src", "dst"))
        .rename(label="clump")
        .frame
    )
    comparison_counts = oversized.frame.groupBy("node").agg(
        F.sum("crowd").alias("meetings")
    )
    clustered = materialize(
        nodes.join(labels, "node")
        .join(comparison_counts, "node")
        .select(
            "node", "clump", "meetings", to_unit_vector("embedding", dim).alias("unit")
        )
    ).frame

    # Integer sums are order-independent, so a fixed-point mean does not depend on the partitioning.
    components = clustered.select("clump", F.posexplode("unit")).groupBy("clump", "pos")
    centroids = (
        components.agg(
            F.expr("avg(bigint(col * 65536)) / 65536 AS mean"), F.expr("count(*) AS n")
        )
        .groupBy("clump", "n")
        .agg(F.expr("sort_array(collect_list(struct(pos, mean))).mean AS mean"))
    )
    squared_radius = F.expr("aggregate(embedding, 0D, (sum, x) -> sum + x * x)")
    centred = materialize(
        lookup_join(clustered, materialize(centroids), ["clump"], load="n")
        .withColumn(
            "embedding", F.expr("zip_with(unit, mean, (x, centre) -> x - centre)")
        )
        .withColumn("is_core", squared_radius <= (1 - threshold) / (1 - config.cosine))
        .drop("unit", "mean")
    ).frame
    # Comparing core vectors with their entire cluster can cost more than using the original buckets.
    should_refilter = F.expr("count_if(is_core) * double(n) <= sum(meetings) AS pays")
    selected_clusters = materialize(
        centred.groupBy("clump", "n").agg(should_refilter).where("pays")
    )
    return materialize(
        lookup_join(centred, selected_clusters, ["clump"], "left_semi", load="n")
    )


def link_within_clusters(
    clusters: Snapshot,
    nodes: DataFrame,
    filters: CapFilters,
    dim: int,
    threshold: float,
    config: RefilterConfig,
) -> DataFrame:
    """Return ``(node, links, root)`` for the matching pairs within each cluster."""
    group_expr = "if(is_core, xxhash64(node), 0) AS group"
    all_members = clusters.frame.selectExpr("clump AS bucket", "node", group_expr)
    core_links = link_across_groups(all_members, nodes, threshold)
    non_core = materialize(clusters.frame.where("NOT is_core"))
    if not non_core.rows:
        return core_links
    # Low-similarity pairs need many codes, so each must produce far fewer false positives than usual.
    sized_filters = replace(
        filters, words=max(filters.words_for(20 * non_core.rows), config.least_words)
    )
    tuned_filters = sized_filters.reaching(config.recall, config.cosine, dim)
    members = assign_filter_buckets(non_core, tuned_filters, dim, within="clump").frame
    non_core_links = link_within_buckets(
        members.selectExpr("*", "bigint(NULL) AS clump"), nodes, threshold
    )
    return core_links.union(non_core_links)
