"""Pairwise comparison within hash buckets of any size, without materializing a row per pair.

Members are ``(bucket, node)``. Pairs exist only as cells of a bounded matrix inside a task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchlens.operators.joins import lookup_join
from batchlens.session import choose_task_count
from batchlens.sources.scratch import Snapshot, materialize

# Approximate number of bucket members along each side of a tile.
TILE_ROWS = 1024

_TILE = ("bucket", "down", "across")

Rows = dict[str, np.ndarray]
Comparison = Callable[[Rows, Rows, np.ndarray], Rows | None]


def drop_singleton_buckets(members: DataFrame, **aggregates: Column) -> Snapshot:
    """Drop single-member buckets, and add the bucket size (``crowd``) and ``aggregates`` to rows."""
    agg_columns = (value.alias(name) for name, value in aggregates.items())
    bucket_stats = members.groupBy("bucket").agg(
        F.count("*").alias("crowd"), *agg_columns
    )
    shared_buckets = materialize(bucket_stats.where("crowd > 1"))
    result = materialize(lookup_join(members, shared_buckets, ["bucket"], load="crowd"))
    shared_buckets.discard()
    return result


def compare_across_groups(
    members: DataFrame,
    node_attributes: DataFrame,
    compare: Comparison,
    schema: str,
    bulk: str = "1",
    pool: int = 1,
) -> DataFrame:
    """Apply ``compare`` to every pair that shares a bucket but not a ``group``, once per bucket.

    ``compare`` receives two sets of rows, joined with ``node_attributes``, and a boolean mask of
    those pairs. A bucket's largest group is never compared with itself, so the cost of a bucket is
    its size times the number of members outside that group (``strays``). Single-group buckets are
    skipped. ``members`` is read twice.

    ``bulk`` is a SQL expression for how many tile rows a member with large attributes counts as.
    Buckets with fewer than ``pool`` rows are batched together to reduce the number of calls.
    """
    weighted_count = F.expr(f"sum(least({bulk}, {TILE_ROWS})) AS count")
    group_sizes = members.groupBy("bucket", "group").agg(weighted_count)
    bucket_stats = group_sizes.groupBy("bucket").agg(
        F.expr("max(struct(count, group)).group AS main"),
        F.expr("sum(count) AS total"),
        F.expr("sum(count) - max(count) AS strays"),
    )
    mixed_buckets = materialize(
        bucket_stats.where("strays > 0"), rows_in=F.sum("total")
    )
    candidates = lookup_join(
        members.select("bucket", "node", "group"),
        mixed_buckets,
        ["bucket"],
        load="total",
    )
    num_partitions = choose_task_count(
        members.sparkSession, (mixed_buckets.metrics["rows_in"] or 0) / TILE_ROWS
    )
    tiles = _assign_tiles(candidates.join(node_attributes, "node")).repartition(
        num_partitions, *_TILE
    )

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for complete_tiles in _rebatch_by_tile(batches, pool):
            results = [
                rows for tile in complete_tiles if (rows := compare(*_split_tile(tile)))
            ]
            if results:
                yield pa.record_batch(_concat_rows(results))

    return tiles.sortWithinPartitions(*_TILE).mapInArrow(compare_tiles, schema)


def label_bipartite_components(adjacency: np.ndarray) -> np.ndarray:
    """Label the rows, then the columns, with the lowest index in their connected component."""
    rows, columns = np.nonzero(adjacency)
    columns += len(adjacency)
    roots = np.arange(sum(adjacency.shape))
    while not np.array_equal(row_roots := roots[rows], column_roots := roots[columns]):
        np.minimum.at(
            roots,
            np.maximum(row_roots, column_roots),
            np.minimum(row_roots, column_roots),
        )
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
    return roots


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Split large buckets into slices, and replicate each member to the tiles that use its slice.

    Slices of members outside the largest group come first. A tile pairs one of them with any slice.
    """
    in_largest_group = f"total > {TILE_ROWS} AND group = main"
    with_slice_counts = members.withColumns(
        {
            "stray_slices": F.expr(f"ceil(strays / {TILE_ROWS})"),
            "main_slices": F.expr(
                f"if(total > {TILE_ROWS}, ceil((total - strays) / {TILE_ROWS}), 0)"
            ),
        }
    )
    sliced = with_slice_counts.selectExpr(
        "*",
        f"""if({in_largest_group}, stray_slices + pmod(xxhash64(node), main_slices),
               pmod(xxhash64(node), stray_slices)) AS slice""",
        f"explode(sequence(0, stray_slices + if({in_largest_group}, 0, main_slices) - 1)) AS other_slice",
    )
    return sliced.withColumns(
        {
            "down": F.least("slice", "other_slice"),
            "across": F.greatest("slice", "other_slice"),
        }
    ).drop("main", "total", "strays", "stray_slices", "main_slices", "other_slice")


def _rebatch_by_tile(
    batches: Iterator[pa.RecordBatch], pool: int
) -> Iterator[list[Rows]]:
    """Regroup sorted batches into tiles, buffering the last tile in case it spans batches."""
    pending: list[Rows] = []
    for batch in batches:
        columns = {
            name: batch[name].to_numpy(zero_copy_only=False)
            for name in batch.schema.names
        }
        rows = _concat_rows([*pending, columns])
        key_changed = np.any(
            [rows[name][1:] != rows[name][:-1] for name in _TILE], axis=0
        )
        starts = np.append(0, np.flatnonzero(key_changed) + 1)
        is_small = np.append(np.diff(starts) < pool, False) & (
            rows["across"][starts] == 0
        )
        is_pooled = is_small[1:] & is_small[:-1] & (np.diff(starts // pool) == 0)
        boundaries = [0, *starts[1:][~is_pooled], None]
        tiles = [take(rows, slice(*bounds)) for bounds in pairwise(boundaries)]
        pending = [tiles.pop()]
        yield tiles
    yield pending


def _split_tile(tile: Rows) -> tuple[Rows, Rows, np.ndarray]:
    if tile["down"][0] == tile["across"][0]:
        bucket, group = tile["bucket"], tile["group"]
        return tile, tile, (bucket[:, None] == bucket) & (group[:, None] < group)
    is_left = tile["slice"] == tile["down"]
    left = take(tile, is_left)
    right = take(tile, ~is_left)
    return left, right, left["group"][:, None] != right["group"]


def take(rows: Rows, indexer: slice | np.ndarray) -> Rows:
    return {name: column[indexer] for name, column in rows.items()}


def _concat_rows(parts: list[Rows]) -> Rows:
    return {name: np.concatenate([part[name] for part in parts]) for name in parts[0]}
