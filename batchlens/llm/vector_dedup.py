"""Near-duplicate embedding detection with spherical-cap filters and cosine verification.

Exact duplicates are collapsed first. The codes scale with the corpus, so evenly distributed vectors
yield few false candidates. With skewed data, the dense caps are filtered again; see ``clumps``.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchlens.llm.cap_filters import CapFilters
from batchlens.llm.clumps import (
    RefilterConfig,
    find_dense_clusters,
    link_within_clusters,
)
from batchlens.llm.vector_links import (
    FILTERS_PER_NODE,
    link_across_groups,
    link_within_buckets,
    assign_filter_buckets,
)
from batchlens.llm.vectors import is_finite
from batchlens.operators.graph.contraction import (
    connected_components,
    canonicalize_labels,
)
from batchlens.operators.joins import lookup_join
from batchlens.sources.scratch import Snapshot, run_with_scratch_cleanup, materialize

_DIGEST_EXPR = (
    "struct(xxhash64(embedding) AS low, xxhash64(size(embedding), embedding) AS high)"
)


def near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.9,
    filters: CapFilters = CapFilters(),
    recall: float = 0.998,
    refilter_config: RefilterConfig = RefilterConfig(),
) -> DataFrame:
    """Return ``(vec_id, n_links, component_id, kept)`` for each ``(vec_id, embedding)``.

    Two vectors are linked if they share a filter and their double-precision cosine similarity is at
    least ``threshold``. Words and codes are added to ``filters`` as needed to reach ``recall`` for
    pairs exactly at the threshold; pairs above it are rarely missed. A recall of 1 runs an exact
    all-pairs comparison, in tiles, at quadratic cost.
    Each connected component is labelled with its smallest id, which is the one kept.

    Vectors that are null, zero, or contain a null or non-finite element are never linked. Shorter
    vectors are zero-padded. Rows with a null id are dropped, and rows with the same id are
    deduplicated, keeping the greatest vector. Other columns are ignored, and empty input returns
    no rows.
    """
    if not (0 < threshold <= 1 and 0 < recall <= 1):
        raise ValueError(
            f"threshold and recall must lie in (0, 1], not {threshold} and {recall}"
        )
    is_valid = is_finite("embedding") & F.exists("embedding", lambda x: x != 0)
    hashed = materialize(
        vectors.where("vec_id IS NOT NULL")
        .groupBy("vec_id")
        .agg(F.max(F.when(is_valid, F.col("embedding"))).alias("embedding"))
        .withColumn("digest", F.when(F.isnotnull("embedding"), F.expr(_DIGEST_EXPR))),
        width=F.percentile_approx(F.array_size("embedding"), 0.5),
    )
    nodes = materialize(
        hashed.frame.where("digest IS NOT NULL")
        .groupBy("digest")
        .agg(
            F.min("vec_id").cast("bigint").alias("node"),
            F.count("*").alias("copies"),
            F.first("embedding").alias("embedding"),
        )
    )
    link_args = (
        hashed.metrics["width"] or 1,
        threshold,
        filters,
        recall,
        refilter_config,
    )
    links = run_with_scratch_cleanup(
        lambda: materialize(_find_links(nodes, *link_args))
    )
    edges = links.frame.selectExpr("node AS src", "root AS dst").where("src <> dst")
    linked_nodes = links.frame.groupBy("node").agg(F.sum("links").alias("links"))
    linked_nodes = linked_nodes.join(
        canonicalize_labels(connected_components(edges).frame), "node"
    )
    summary = nodes.frame.join(linked_nodes, "node", "left").selectExpr(
        "digest",
        "copies - 1 + coalesce(links, 0) AS links",
        "coalesce(name, node) AS name",
    )
    ids = hashed.frame.select("vec_id", "digest")
    return lookup_join(ids, materialize(summary), ["digest"], "left").selectExpr(
        "vec_id",
        "coalesce(links, 0) AS n_links",
        "coalesce(name, vec_id) AS component_id",
        "coalesce(name, vec_id) = vec_id AS kept",
    )


def _find_links(
    nodes: Snapshot,
    width: int,
    threshold: float,
    filters: CapFilters,
    recall: float,
    refilter_config: RefilterConfig,
) -> DataFrame:
    """Return ``(node, links, root)``: each node's link count and component root per tile."""
    node_vectors = nodes.frame.drop("digest")
    if recall == 1:
        single_bucket = node_vectors.selectExpr("0L AS bucket", "node", "node AS group")
        return link_across_groups(single_bucket, node_vectors, threshold)
    tuned_filters = replace(
        filters, words=max(filters.words, filters.words_for(nodes.rows))
    )
    tuned_filters = replace(
        tuned_filters,
        codes=max(
            filters.codes, tuned_filters.reaching(recall, threshold, width).codes
        ),
    )
    members = assign_filter_buckets(nodes, tuned_filters, width).frame
    clusters = find_dense_clusters(
        members, node_vectors, width, threshold, refilter_config
    )
    if clusters is None:
        return link_within_buckets(
            members.selectExpr("*", "bigint(NULL) AS clump"), node_vectors, threshold
        )
    with_clusters = lookup_join(
        members, clusters.select("node", "clump"), ["node"], "left", FILTERS_PER_NODE
    )
    cluster_links = link_within_clusters(
        clusters, node_vectors, filters, width, threshold, refilter_config
    )
    return link_within_buckets(with_clusters, node_vectors, threshold).union(
        cluster_links
    )
