"""Verification of candidate vector pairs, counting each link once without materializing pairs.

Similar vectors share many filters, so each vector is assigned a ``home``: its largest bucket. Pairs
with the same home are compared only in that bucket. Any other pair is counted in its first shared
bucket. Nodes are ``(node, copies, embedding)``, and results are ``(node, links, root)``: a node's
link count and component root within one tile.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchlens.llm.arrays import list_array, mix, expand_run_indices
from batchlens.llm.buckets import (
    Rows,
    compare_across_groups,
    label_bipartite_components,
    drop_singleton_buckets,
    take,
)
from batchlens.llm.cap_filters import CapFilters
from batchlens.llm.ragged import RaggedArray
from batchlens.operators.joins import lookup_join
from batchlens.session import choose_task_count
from batchlens.sources.scratch import Snapshot, materialize

# Vectors per decoding batch, and approximate vectors per comparison when pooling small buckets.
DECODE_ROWS = 1024
POOLED_ROWS = 64

# Upper bound on the number of filters a vector belongs to.
FILTERS_PER_NODE = 10_000

_LINKS = "node bigint, links bigint, root bigint"


def assign_filter_buckets(
    nodes: Snapshot, filters: CapFilters, width: int, within: str = "0L"
) -> Snapshot:
    """Bucket nodes by filter and ``within`` as ``(bucket, node, crowd)``, dropping singletons."""
    num_tasks = choose_task_count(nodes.frame.sparkSession, nodes.rows / DECODE_ROWS)
    vectors = nodes.frame.selectExpr("node", "embedding", f"{within} AS family")
    repartitioned = vectors.repartition(num_tasks, "node")
    decode = partial(_decode_batches, filters, width)
    decoded = materialize(
        repartitioned.mapInArrow(decode, "node bigint, bucket bigint")
    )
    members = drop_singleton_buckets(decoded.frame)
    decoded.discard()
    return members


def to_unit_vector(vector: str, width: int) -> Column:
    """Project a vector to ``width`` dimensions and L2-normalize it, as the filters do."""

    def normalize_batch(vectors: pa.Array) -> pa.Array:
        return list_array(
            _to_unit_vectors(vectors, width).ravel(), np.full(len(vectors), width)
        )

    return F.arrow_udf(normalize_batch, "array<double>")(vector)


def link_within_buckets(
    members: DataFrame, nodes: DataFrame, threshold: float
) -> DataFrame:
    """Link ``(bucket, node, crowd, clump)`` rows, skipping pairs in the same non-null ``clump``."""
    home_expr = "nvl2(max(clump), xxhash64(max(clump)), max(struct(crowd, bucket)).bucket) AS home"
    filters = F.collect_list("bucket").alias("filters")
    home_buckets = materialize(members.groupBy("node").agg(F.expr(home_expr), filters))
    group_key = F.expr("if(bucket = home, xxhash64(true, node), xxhash64(false, home))")
    members_with_home = lookup_join(
        members, home_buckets.select("node", "home"), ["node"], load=FILTERS_PER_NODE
    )
    return compare_across_groups(
        members_with_home.withColumn("group", group_key),
        nodes.join(home_buckets.frame, "node"),
        partial(_link_tile, threshold),
        _LINKS,
        pool=POOLED_ROWS,
    )


def link_across_groups(
    members: DataFrame, nodes: DataFrame, threshold: float
) -> DataFrame:
    """Find all cross-group links in ``(bucket, node, group)``. Expects one row per node."""
    return compare_across_groups(members, nodes, partial(_link_tile, threshold), _LINKS)


def _decode_batches(
    filters: CapFilters, width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    codes = filters.draw(width)
    for batch in batches:
        for start in range(0, len(batch), DECODE_ROWS):
            chunk = batch.slice(start, DECODE_ROWS)
            row_indices, filter_ids = codes.decode(
                _to_unit_vectors(chunk["embedding"], width)
            )
            buckets = (
                filter_ids ^ mix(chunk["family"].to_numpy()).view(np.int64)[row_indices]
            )
            yield pa.record_batch(
                {"node": chunk["node"].take(row_indices), "bucket": buckets}
            )


def _to_unit_vectors(lists: pa.Array, width: int) -> np.ndarray:
    """L2-normalize, wrapping dimensions beyond ``width`` with random signs to preserve angles."""
    vectors = _rescale_vectors(RaggedArray.of(lists))
    row_indices, positions = expand_run_indices(vectors.lengths)
    signs = np.where((positions >= width) & (mix(positions) & 1 == 1), -1, 1)
    matrix = np.bincount(
        row_indices * width + positions % width,
        signs * vectors.values,
        len(lists) * width,
    )
    matrix = matrix.reshape(-1, width)
    matrix[~matrix.any(axis=1), 0] = 1
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _rescale_vectors(vectors: RaggedArray) -> RaggedArray:
    """Scale each vector by a power of two to avoid overflow and underflow when squaring."""
    values = vectors.values.astype(np.float64)
    exponents = np.frexp(vectors.reduce(np.maximum, np.abs(values)))[1]
    return vectors._replace(
        values=np.ldexp(values, -np.repeat(exponents, vectors.lengths))
    )


def _link_tile(
    threshold: float, left: Rows, right: Rows, wanted: np.ndarray
) -> Rows | None:
    if not wanted.any():
        return None
    left_vectors, right_vectors = (
        _rescale_vectors(RaggedArray.of(side["embedding"])) for side in (left, right)
    )
    cosines = left_vectors.products(right_vectors) / np.sqrt(
        np.outer(left_vectors.squares(), right_vectors.squares())
    )
    is_linked = wanted & (cosines >= threshold)
    if (
        "home" in left
        and (cross_home := is_linked & (left["home"][:, None] != right["home"])).any()
    ):
        row_mask = cross_home.any(axis=1)
        column_mask = cross_home.any(axis=0)
        already_counted = _shares_earlier_filter(
            take(left, row_mask), take(right, column_mask)
        )
        cross_home[np.ix_(row_mask, column_mask)] &= already_counted
        is_linked &= ~cross_home
    if not is_linked.any():
        return None
    nodes = np.concatenate([left["node"], right["node"]])
    link_counts = np.concatenate(
        [is_linked @ right["copies"], left["copies"] @ is_linked]
    )
    roots = nodes[label_bipartite_components(is_linked)]
    return {
        "node": nodes[link_counts > 0],
        "links": link_counts[link_counts > 0],
        "root": roots[link_counts > 0],
    }


def _shares_earlier_filter(left: Rows, right: Rows) -> np.ndarray:
    """Return a mask of the tile's pairs that also share a filter with a lower id."""
    bitmask_by_filter: dict[int, int] = {}
    num_columns = len(right["node"])
    for column, (bucket, filters) in enumerate(zip(right["bucket"], right["filters"])):
        for filter_id in filters[filters < bucket].tolist():
            bitmask_by_filter[filter_id] = (
                bitmask_by_filter.get(filter_id, 0) | 1 << column
            )
    packed_rows = []
    for bucket, filters in zip(left["bucket"], left["filters"]):
        bitmask = 0
        for filter_id in filters[filters < bucket].tolist():
            bitmask |= bitmask_by_filter.get(filter_id, 0)
        packed_rows.append(
            np.frombuffer(bitmask.to_bytes(num_columns // 8 + 1, "little"), np.uint8)
        )
    return np.unpackbits(
        np.stack(packed_rows), axis=1, count=num_columns, bitorder="little"
    ).astype(bool)
