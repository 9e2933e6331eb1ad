"""Near-duplicate text detection using weighted Jaccard similarity over bags of word shingles.

Exact duplicates are collapsed first. The remaining texts are assigned to LSH buckets, one per band
of their BagMinHash signature, and every match is verified against the exact overlap of the two bags.

Clustering needs far fewer edges than there are similar pairs, so each text is first compared with
its bucket leader. Texts that share a bucket but remain in different clusters are then compared in
tiles, where compact sketches prefilter the candidates. Only the remaining candidates have their bags
shuffled, once per tile, and each tile emits just enough edges to span its connected components.
Candidate pairs are never materialized as a table.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchlens.llm.arrays import (
    binary_array,
    list_array,
    mix,
    lengths_to_offsets,
    make_text_udf,
)
from batchlens.llm.bag_minhash import compute_signatures
from batchlens.llm.buckets import (
    Rows,
    compare_across_groups,
    label_bipartite_components,
    drop_singleton_buckets,
)
from batchlens.llm.overlaps import overlaps
from batchlens.llm.parity import parity_sketches, similarity_bounds
from batchlens.llm.words import Bags, Words
from batchlens.operators.graph.contraction import (
    connected_components,
    canonicalize_labels,
)
from batchlens.operators.joins import lookup_join
from batchlens.sources.scratch import Snapshot, run_with_scratch_cleanup, materialize

# A bag counts as one tile row per this many shingles, which bounds the size of a tile in bytes.
SHINGLES_PER_ROW = 512

_SKETCH = "struct<size: bigint, buckets: array<bigint>, parity: binary>"


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, shingle size and LSH parameters. Text is lowercased before comparison.

    A pair with similarity ``s`` shares no bucket with probability ``(1 - s**band_size)**bands``.
    By default, this false negative rate is three in a million at the threshold and far lower above it.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_size: int = 5

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_size) < 1
        ):
            raise ValueError(
                f"the threshold must lie in (0, 1] and sizes be positive: {self}"
            )

    def bags(self, texts: pa.Array) -> Bags:
        return Words.of(pc.utf8_lower(texts)).shingles(self.shingle_words)


def near_duplicate_classes(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near-duplicate documents and return ``(doc_id, class_id, kept)``.

    ``class_id`` is the smallest id in the cluster, and ``kept`` marks the document with that id.

    Only ``doc_id`` and ``text`` are read. A text shorter than a shingle counts as one shingle, a text
    without words matches only exact duplicates, and a null text matches nothing. Rows with a null id
    are dropped. Rows that share an id count as one document, using the text with the smallest digest.
    Long texts are not truncated, and empty input returns no rows.
    """
    text = F.make_valid_utf8("text").alias("text")
    docs = docs.where("doc_id IS NOT NULL").select(
        "doc_id", text, _digest().alias("digest")
    )
    sketch_udf = make_text_udf(partial(_compute_sketches, similarity), _SKETCH)
    sketches = materialize(
        docs.select("doc_id", "digest", sketch_udf("text").alias("sketch"))
    )
    doc_digests = materialize(
        sketches.frame.groupBy("doc_id").agg(F.min("digest").alias("digest"))
    )
    canonical_docs = materialize(
        doc_digests.frame.where("digest IS NOT NULL")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("node"), F.count("*").alias("copies"))
    )
    nodes = materialize(
        sketches.frame.selectExpr("doc_id AS node", "digest", "sketch.*")
        .join(canonical_docs.frame, ["node", "digest"])
        .dropDuplicates(["node", "digest"])
    )
    sketches.discard()
    clusters = run_with_scratch_cleanup(
        lambda: materialize(
            canonicalize_labels(_cluster_candidates(nodes.frame, docs, similarity))
        )
    )
    nodes.discard()

    clustered_docs = lookup_join(
        canonical_docs.frame, clusters, ["node"], "left", load=1
    )
    cluster_by_digest = materialize(
        clustered_docs.selectExpr("digest", "coalesce(name, node) AS name")
    )
    return lookup_join(
        doc_digests.frame, cluster_by_digest, ["digest"], "left"
    ).selectExpr(
        "doc_id",
        "coalesce(name, doc_id) AS class_id",
        "coalesce(name, doc_id) = doc_id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row, with all its columns, per cluster found by :func:`near_duplicate_classes`."""
    duplicates = (
        near_duplicate_classes(docs, similarity)
        .where("NOT kept")
        .select("doc_id", "kept")
    )
    repeated_ids = docs.groupBy("doc_id").count().where("count > 1")
    affected_ids = materialize(
        duplicates.join(repeated_ids, "doc_id", "full"), repeated=F.count("count")
    )
    sort_key = F.struct(F.isnull("text"), _digest()).alias("order")
    rows = docs.select("doc_id", F.struct(docs["*"]).alias("row"), sort_key).dropna(
        subset="doc_id"
    )
    deduplicated = lookup_join(
        rows.drop("order"), affected_ids, ["doc_id"], "left_anti", load="nvl(count, 1)"
    )
    if affected_ids.metrics["repeated"]:
        repeated_id_rows = lookup_join(
            rows,
            affected_ids.where("kept IS NULL"),
            ["doc_id"],
            "left_semi",
            load="count",
        )
        deduplicated = deduplicated.union(
            repeated_id_rows.groupBy("doc_id").agg(F.min_by("row", "order"))
        )
    return deduplicated.select("row.*")


def _digest() -> Column:
    return F.unhex(F.substring(F.sha2("text", 256), 1, 32))


def _cluster_candidates(
    nodes: DataFrame, docs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``(node, label)`` for texts that share a bucket, with one label per connected component."""
    # Prefer frequently duplicated texts as leaders, since they are the likely source of their variants.
    priority_expr = "copies + pmod(xxhash64(node), 1000000007) / 1000000007 AS standing"
    members = drop_singleton_buckets(
        nodes.selectExpr("explode(buckets) AS bucket", "node", priority_expr),
        leader=F.max_by("node", "standing"),
    ).frame
    sketches = materialize(nodes.drop("buckets").join(members, "node", "left_semi"))
    join_keys = ["node", "digest"]
    candidates = docs.withColumnRenamed("doc_id", "node")
    texts = lookup_join(
        candidates, sketches.select(*join_keys), join_keys, load=1
    ).dropDuplicates(join_keys)
    bag = make_text_udf(partial(_encode_shingle_bags, similarity), "binary")(
        "text"
    ).alias("bag")
    bags = materialize(texts.select("node", bag)).frame
    merge_clusters = partial(_merge_similar, bags=bags, threshold=similarity.threshold)

    def join_labels(df: DataFrame, labels: Snapshot) -> DataFrame:
        return lookup_join(df, labels, ["node"], load=similarity.bands)

    labels = materialize(sketches.frame.selectExpr("node", "size", "node AS label"))
    labels = merge_clusters(labels, join_labels(_bucket_by_leader(members), labels))
    filtered_candidates = compare_across_groups(
        join_labels(members, labels.rename(label="group")),
        sketches.frame.select("node", "size", "parity"),
        partial(_prefilter_candidates, similarity.threshold),
        "bucket bigint, node bigint, group bigint, size bigint",
    )
    return merge_clusters(labels, filtered_candidates.distinct()).frame.drop("size")


def _bucket_by_leader(members: DataFrame) -> DataFrame:
    """Bucket texts by their most frequent leader, with the leader in ``group`` 0 and the rest in 1."""
    leader_counts = members.where("node <> leader").groupBy("node", "leader").count()
    assignments = leader_counts.groupBy("node").agg(
        F.expr("max(struct(count, leader)).leader AS bucket")
    )
    group_and_node = F.posexplode(F.array("bucket", "node")).alias("group", "node")
    return assignments.select("bucket", group_and_node).distinct()


def _merge_similar(
    labels: Snapshot, members: DataFrame, bags: DataFrame, threshold: float
) -> Snapshot:
    """Compute exact similarities across groups within each bucket and merge matching clusters."""
    candidates = materialize(members)
    if not candidates.rows:
        return labels
    edges = materialize(
        compare_across_groups(
            candidates.frame,
            lookup_join(bags, labels, ["node"], load=1),
            partial(_spanning_links, threshold),
            "src bigint, dst bigint",
            bulk=f"ceil(size / {SHINGLES_PER_ROW})",
        ).distinct()
    )
    if not edges.rows:
        return labels
    label_mapping = connected_components(edges.frame).rename(
        node="label", label="merged"
    )
    relabelled = lookup_join(labels.frame, label_mapping, ["label"], "left")
    return materialize(
        relabelled.selectExpr("node", "size", "coalesce(merged, label) AS label")
    )


def _encode_shingle_bags(similarity: SimilarityConfig, texts: pa.Array) -> pa.Array:
    bags = similarity.bags(texts)
    return binary_array(
        bags.units.view(np.uint8), 8 * lengths_to_offsets(bags.sizes)
    ).cast(pa.binary())


def _compute_sketches(similarity: SimilarityConfig, texts: pa.Array) -> pa.Array:
    bags = similarity.bags(texts)
    sizes = bags.sizes
    signature_length = similarity.bands * similarity.band_size
    signatures = compute_signatures(bags, signature_length)[sizes > 0].view(np.uint32)
    positional_hashes = mix(np.arange(signature_length) << 32 | signatures)
    buckets = (
        positional_hashes.reshape(-1, similarity.band_size).sum(axis=1).view(np.int64)
    )
    columns = (
        sizes,
        list_array(buckets, (sizes > 0) * similarity.bands),
        parity_sketches(bags),
    )
    return pa.StructArray.from_arrays(columns, ["size", "buckets", "parity"])


def _prefilter_candidates(
    threshold: float, left: Rows, right: Rows, wanted: np.ndarray
) -> Rows | None:
    """Return the tile rows in any ``wanted`` pair whose size and parity bounds reach ``threshold``."""
    left_sizes = left["size"][:, None]
    right_sizes = right["size"]
    wanted = wanted & (
        np.minimum(left_sizes, right_sizes) / np.maximum(left_sizes, right_sizes)
        >= threshold
    )
    is_candidate = similarity_bounds(left, right, wanted) >= threshold
    if not is_candidate.any():
        return None
    left_mask = is_candidate.any(axis=1)
    right_mask = is_candidate.any(axis=0)
    column_names = "bucket", "node", "group", "size"
    return {
        name: np.append(left[name][left_mask], right[name][right_mask])
        for name in column_names
    }


def _spanning_links(
    threshold: float, left: Rows, right: Rows, wanted: np.ndarray
) -> Rows | None:
    """Return edges between labels that span each component of a tile's exact similarity graph."""
    left_mask = wanted.any(axis=1)
    right_mask = wanted.any(axis=0)
    if not left_mask.any():
        return None
    encoded_bags = left["bag"][left_mask], right["bag"][right_mask]
    intersection_sizes = overlaps(
        *([np.frombuffer(bag, np.int64) for bag in side] for side in encoded_bags)
    )
    is_match = (
        intersection_sizes
        / (
            left["size"][left_mask, None]
            + right["size"][right_mask]
            - intersection_sizes
        )
        >= threshold
    )
    labels = np.append(left["label"][left_mask], right["label"][right_mask])
    roots = labels[label_bipartite_components(is_match)]
    return {"src": labels[labels != roots], "dst": roots[labels != roots]}
