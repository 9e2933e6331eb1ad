"""Exact top-k inner-product search using the three-phase uniform threshold (Cao and Wang, 2004).

Vectors are sliced into dimension ranges. For each query, every slice produces a list of partial
scores, and a candidate's score is the sum across those lists.

1. Collect the top entries of each list. The k-th best score among these candidates is a safe cutoff.
   Partial scores can be negative, so this small set is scored exactly rather than lower-bounded.
2. Any candidate that reaches the cutoff must reach ``cutoff / lists`` in at least one list. Collect
   all entries at or above that threshold.
3. Use those entries to raise the cutoff and prune candidates by upper bound. Score the rest exactly.

Lists are never materialized. They are computed in tiles, each pairing a query block with a row block.
Only the first two phases scan that grid; exact scoring looks up candidates by id.

Vectors similar to the query would all pass the threshold in whichever slice holds most of their
norm. To avoid this, partial scores are *balanced*: each is offset by how far the two vectors' squared
norms in that slice deviate from an even split. A pair's offsets sum to zero, so its score is unchanged.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from batchlens.llm.arrays import limit_arrow_batch_size
from batchlens.llm.ragged import RaggedArray
from batchlens.operators.joins import lookup_join
from batchlens.operators.ranking import top_k
from batchlens.session import cores, choose_task_count
from batchlens.sources.scratch import Snapshot, materialize

# Target number of vector components per query or row block, and maximum scores in memory at once.
BLOCK_COMPONENTS = 2**21
MOST_SCORES = 2**20

# Partial scores are doubles. Pad them by this fraction of the norm product to cover rounding error.
ROUNDING_MARGIN = 1e-11

_TILE = ("query_block", "row_block")
_ENTRIES = pa.schema(
    dict(
        query_id="int64",
        vec_id="int64",
        list="int32",
        partial="double",
        margin="double",
    )
)
_LONG = np.iinfo(np.int64)

CandidateSelector = Callable[[np.ndarray, pa.Table, np.ndarray], np.ndarray]


def top_inner_products(
    queries: DataFrame, rows: DataFrame, k: int, *, lists: int = 2, head: int = 64
) -> DataFrame:
    """Return the top ``k`` rows per query as ``(query_id, rank, vec_id, score)``.

    Both inputs are ``(vec_id, vector)`` with integer components. Ties go to the smaller id, and a
    query never matches the row with its own id. ``lists`` (the number of slices) and ``head`` (the
    number of entries initially collected per list) affect only performance.

    Rows with a null id, vector or component are dropped. Rows that share an id are deduplicated,
    keeping the greatest vector. Shorter vectors are treated as zero-padded, and scores are clamped
    to the int64 range. Other columns are ignored, and empty input returns no rows.
    """
    if min(k, lists, head) < 1:
        raise ValueError("k, lists and head must be at least 1")
    limit_arrow_batch_size(rows.sparkSession)
    query_vectors = _store(_prepare_vectors(queries))
    # Only the first k copies of a vector can rank in the top k. Keep one extra in case of a self-match.
    row_vectors = _store(
        top_k(_prepare_vectors(rows), ["vector"], ["id"], k + 1).drop("rank")
    )
    grid = _BlockGrid(query_vectors, row_vectors, lists)

    depth = max(head, k)
    entries = grid.scan(
        query_vectors.frame, F.lit(1.0), partial(_select_top_partials, depth)
    )
    top_entries = top_k(
        entries, ["query_id", "list"], [F.desc("partial"), "vec_id"], depth
    )
    initial_top_k = materialize(
        _top_k_per_query(
            grid.score(top_entries.select("query_id", "vec_id").distinct()), k
        )
    )
    cutoffs = initial_top_k.where(f"rank = {k}").select("query_id", "vec_id", "score")
    cutoffs = cutoffs.rename(vec_id="last_id", score="cutoff")

    # A query with fewer than k initial results has already scored every row, so skip its second scan.
    queries_with_cutoffs = lookup_join(
        query_vectors.frame, cutoffs.rename(query_id="id"), ["id"], load=1
    )
    balance = F.expr("least(greatest(try_divide(cutoff, length * length), 0D), 1D)")
    entries = grid.scan(
        queries_with_cutoffs, balance, partial(_select_above_threshold, lists)
    )
    partial_sums = materialize(
        entries.groupBy("query_id", "vec_id").agg(
            F.sum("partial").alias("known"),
            F.sum(F.col("partial") - 2 * F.col("margin")).alias("least"),
            (lists - F.count("*")).alias("unseen"),
        )
    )
    exact_scores = grid.score(
        _prune_candidates(partial_sums.frame, cutoffs.frame, k, lists)
    )
    final_top_k = _top_k_per_query(
        initial_top_k.frame.drop("rank").unionByName(exact_scores).distinct(), k
    )
    return final_top_k.select("query_id", F.col("rank").cast("int"), "vec_id", "score")


@dataclass(frozen=True)
class _BlockGrid:
    """Grid of tiles formed by the cross product of query blocks and row blocks."""

    queries: Snapshot
    rows: Snapshot
    lists: int

    @property
    def width(self) -> int:
        """Mean row vector dimension, rounded up. Any extra dimensions go in the last slice."""
        return max(
            math.ceil((self.rows.metrics["components"] or 0) / max(self.rows.rows, 1)),
            1,
        )

    def scan(
        self, queries: DataFrame, balance: Column, selector: CandidateSelector
    ) -> DataFrame:
        """Compute partial scores for every tile and list, and return the entries ``selector`` keeps.

        ``balance``, from 0 to 1, is the expected similarity between each query and its top rows.
        """
        slice_width = math.ceil(self.width / self.lists)
        lists = self.lists
        tiles = self._tiles(queries.withColumn("balance", balance))
        slices = tiles.withColumn("list", _explode_range(lists))
        slice_length = F.when(F.col("list") < lists - 1, slice_width).otherwise(
            F.size("vector")
        )
        slices = slices.withColumn(
            "vector", F.slice("vector", F.col("list") * slice_width + 1, slice_length)
        )
        return self._by_tile(slices, *_TILE, "list").applyInArrow(
            lambda tile: _scan_tile(tile, lists, selector), from_arrow_schema(_ENTRIES)
        )

    def score(self, pairs: DataFrame) -> DataFrame:
        """Compute the exact ``score`` for each ``(query_id, vec_id)`` pair."""
        query_vectors = self.queries.select("id", "vector").rename(
            id="query_id", vector="ours"
        )
        row_vectors = self.rows.select("id", "vector").rename(
            id="vec_id", vector="theirs"
        )
        num_partitions = choose_task_count(
            pairs.sparkSession, self._blocks(self.queries) * self._blocks(self.rows)
        )
        repartitioned = pairs.select("query_id", "vec_id").repartition(
            num_partitions, "query_id", "vec_id"
        )
        vector_pairs = lookup_join(
            lookup_join(repartitioned, row_vectors, ["vec_id"]),
            query_vectors,
            ["query_id"],
        )
        min_dims = F.least(F.size("ours"), F.size("theirs"))
        truncated_vectors = (
            F.slice(name, 1, min_dims).alias(name) for name in ("ours", "theirs")
        )
        return vector_pairs.select("query_id", "vec_id", *truncated_vectors).mapInArrow(
            lambda batches: map(_score_pairs, batches),
            "query_id long, vec_id long, score long",
        )

    def _tiles(self, queries: DataFrame) -> DataFrame:
        tiled_queries = queries.select(
            "*",
            F.lit(True).alias("is_query"),
            self._block_of("id", self.queries).alias("query_block"),
            _explode_range(self._blocks(self.rows)).alias("row_block"),
        )
        tiled_rows = self.rows.frame.select(
            "*",
            F.lit(False).alias("is_query"),
            self._block_of("id", self.rows).alias("row_block"),
            _explode_range(self._blocks(self.queries)).alias("query_block"),
        )
        return tiled_queries.unionByName(tiled_rows, allowMissingColumns=True)

    def _by_tile(self, frame: DataFrame, *key: str) -> GroupedData:
        num_tiles = self._blocks(self.queries) * self._blocks(self.rows) * self.lists
        return frame.repartition(
            choose_task_count(frame.sparkSession, num_tiles), *key
        ).groupBy(*key)

    def _blocks(self, vectors: Snapshot) -> int:
        min_blocks = cores(vectors.frame.sparkSession) if vectors is self.rows else 1
        return max(
            math.ceil((vectors.metrics["components"] or 0) / BLOCK_COMPONENTS),
            min_blocks,
        )

    def _block_of(self, id_column: str, vectors: Snapshot) -> Column:
        return F.pmod(F.xxhash64(id_column), F.lit(self._blocks(vectors))).cast("int")


def _prepare_vectors(vectors: DataFrame) -> DataFrame:
    valid_vectors = vectors.where(
        "vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)"
    )
    by_id = valid_vectors.groupBy(F.col("vec_id").cast("bigint").alias("id"))
    return by_id.agg(F.max("vector").cast("array<bigint>").alias("vector"))


def _store(vectors: DataFrame) -> Snapshot:
    norm = F.expr("sqrt(aggregate(vector, 0D, (sum, x) -> sum + double(x) * x))")
    return materialize(
        vectors.withColumn("length", norm), components=F.sum(F.size("vector"))
    )


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))


def _top_k_per_query(scored: DataFrame, k: int) -> DataFrame:
    return top_k(scored, ["query_id"], [F.desc("score"), "vec_id"], k)


def _prune_candidates(
    partial_sums: DataFrame, cutoffs: DataFrame, k: int, lists: int
) -> DataFrame:
    """Raise each cutoff using candidates present in every list, then drop any that cannot reach it."""
    complete_top_k = top_k(
        partial_sums.where("unseen = 0"), ["query_id"], [F.desc("least"), "vec_id"], k
    )
    refined_cutoffs = cutoffs.join(
        complete_top_k.where(f"rank = {k}"), "query_id", "left"
    ).selectExpr(
        "query_id", f"cutoff / {lists} AS threshold", "greatest(cutoff, least) AS bar"
    )
    return lookup_join(partial_sums, materialize(refined_cutoffs), ["query_id"]).where(
        "known + unseen * threshold >= bar"
    )


def _split_tile(tile: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Split a tile into queries and rows, each sorted by id."""
    tile = tile.sort_by("id")
    return tile.filter(tile["is_query"]), tile.filter(pc.invert(tile["is_query"]))


def _scan_tile(tile: pa.Table, lists: int, selector: CandidateSelector) -> pa.Table:
    queries, rows = _split_tile(tile)
    if not len(rows):
        return _ENTRIES.empty_table()
    row_vectors, row_norms, row_excess = _slice_vectors(rows, lists)
    ids = rows["id"].to_numpy()
    batch_size = max(MOST_SCORES // len(rows), 1)
    batches = []
    for start in range(0, len(queries), batch_size):
        query_batch = queries.slice(start, batch_size)
        query_vectors, query_norms, query_excess = _slice_vectors(query_batch, lists)
        shift = -query_batch["balance"].to_numpy() / 2
        margins = ROUNDING_MARGIN * query_norms
        # Two extra components on each side add the balancing offset and the rounding margin.
        extra_components = np.column_stack(
            [margins + shift * query_excess, shift * query_norms]
        )
        partials = query_vectors.products(row_vectors) + extra_components @ np.vstack(
            [row_norms, row_excess]
        )
        is_self_match = query_batch["id"].to_numpy()[:, None] == ids
        partials[is_self_match] = -np.inf
        query_idx, row_idx = np.nonzero(
            selector(partials, query_batch, ids) & ~is_self_match
        )
        query_ids, list_ids = (
            query_batch[name].to_numpy()[query_idx] for name in ("id", "list")
        )
        scores = partials[query_idx, row_idx], margins[query_idx] * row_norms[row_idx]
        batches.append(
            pa.record_batch([query_ids, ids[row_idx], list_ids, *scores], _ENTRIES)
        )
    return pa.Table.from_batches(batches, _ENTRIES)


def _slice_vectors(
    table: pa.Table, lists: int
) -> tuple[RaggedArray, np.ndarray, np.ndarray]:
    """Return the vector slices, full-vector norms, and each slice's excess over an even share of the norm."""
    vectors = RaggedArray.of(table["vector"].cast(pa.list_(pa.float64()), safe=False))
    norms = table["length"].to_numpy()
    return vectors, norms, vectors.squares() / np.maximum(norms, 1) - norms / lists


def _select_top_partials(depth: int, partials: np.ndarray, *_: object) -> np.ndarray:
    depth = min(depth, partials.shape[1])
    cutoffs = np.partition(partials, -depth, axis=1)[:, -depth, None]
    is_above = partials > cutoffs
    is_tied = partials == cutoffs
    return is_above | is_tied & (
        is_tied.cumsum(axis=1) <= depth - is_above.sum(axis=1, keepdims=True)
    )


def _select_above_threshold(
    lists: int, partials: np.ndarray, queries: pa.Table, ids: np.ndarray
) -> np.ndarray:
    """Return a mask of partial scores that reach the per-list threshold.

    Rows that would lose the id tie-break must exceed the cutoff, so ties do not inflate the output.
    """
    loses_ties = ids > queries["last_id"].to_numpy()[:, None]
    cutoffs = queries["cutoff"].to_numpy().astype(np.float64)[:, None]
    return partials * lists >= cutoffs + loses_ties


def _score_pairs(pairs: pa.RecordBatch) -> pa.RecordBatch:
    """Compute the exact inner product for each pair of vectors of equal dimension."""
    query_vectors = RaggedArray.of(pairs["ours"])
    row_values = RaggedArray.of(pairs["theirs"]).values
    magnitude_bounds = query_vectors.reduce(
        np.add, np.abs(query_vectors.values.astype(np.float64) * row_values)
    )
    if magnitude_bounds.max(initial=0) > _LONG.max / 2:
        row_values = row_values.astype(object)
    scores = np.clip(
        query_vectors.reduce(np.add, query_vectors.values * row_values),
        _LONG.min,
        _LONG.max,
    )
    return pairs.select(["query_id", "vec_id"]).append_column(
        "score", pa.array(scores, "int64")
    )
