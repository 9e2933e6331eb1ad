"""PageRank with a guaranteed relative error bound on every score.

Let ``P`` be the transition matrix. The scores are proportional to the solution of
``x = 1 + damping * P x``. Mass reaching a dangling node is dropped, and normalizing the final
scores to sum to one is equivalent to teleporting from that node, so no step needs a global sum.

If one step changes each value by between ``low`` and ``high`` times ``1 + damping * P 1``, the
relative error of the current values is between ``2 * low`` and ``2 * high``. This is the
convergence criterion, and it holds regardless of how the current values were computed.

Nodes are partitioned into *blocks* of consecutive ids. A block's edges stay in one task, or several
if there are very many, and each step shuffles one array of partial sums per pair of linked blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F

from batchlens.operators.graph.numbering import decode_nodes, encode_edges, number_nodes
from batchlens.operators.joins import repeated_cogroup
from batchlens.session import cores
from batchlens.sources.scratch import Snapshot, materialize

STEPS_PER_TABLE = 3

# After this many steps, the remaining error comes mostly from closed components. It decays by
# exactly the damping factor per step and can be extrapolated (Haveliwala et al., "Computing
# PageRank using Power Extrapolation", 2003), which saves about a third of the steps.
EXTRAPOLATE_AFTER_STEPS = 12

# A block has at most 2 ** 16 nodes, so an offset within it fits in two bytes.
BLOCK_BITS = 16
_PLACE = np.uint16

_EDGES = "to bigint, places binary, opens binary, sources binary, shares binary"

# Each row is either a message to a block or the block's state. State rows have a non-null size,
# and their amounts hold the current, previous and first-step values.
_VALUES = """block bigint, places binary, amounts binary,
             size bigint, low double, high double, total double"""


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 0.01
) -> DataFrame:
    """Return ``(node, score)`` for ``(src, dst, weight)`` edges, within relative ``tolerance``."""
    if not (0 <= damping < 1 and 1e-12 <= tolerance < 1):
        raise ValueError("damping must be in [0, 1) and tolerance in [1e-12, 1)")
    nodes, transitions = _transition_shares(materialize(edges).frame)
    if not nodes.rows:
        return nodes.frame.selectExpr("node", "0D AS score")

    bits = min(BLOCK_BITS, (nodes.rows // (2 * cores(edges.sparkSession))).bit_length())
    block_edges = transitions.select(
        F.shiftright("node", bits).alias("block"),
        F.shiftright("dst", bits).alias("to"),
        F.expr(f"int(node % {2**bits}) AS source"),
        F.expr(f"int(dst % {2**bits}) AS place"),
        "share",
    )
    block_sizes = nodes.frame.groupBy(
        F.shiftright("number", bits).alias("block")
    ).count()
    values = block_sizes.selectExpr(
        "block", "X'' AS places", "X'' AS amounts", "count AS size"
    )
    snapshot = None
    with repeated_cogroup(
        block_edges, "block", _pack_edges, _EDGES
    ) as cogroup_with_edges:
        for step in count():
            values = _step(cogroup_with_edges(values), step, damping)
            if step == 0 or step % STEPS_PER_TABLE:
                continue
            previous, snapshot = snapshot, _store(values)
            if previous is not None:
                previous.discard()
            low, high = min(snapshot.metrics["low"], 0), max(
                snapshot.metrics["high"], 0
            )
            if 2 * (high - low) <= tolerance * (1 - 2 * high):
                return decode_nodes(_scores(snapshot, bits), nodes)
            values = snapshot.frame


def _transition_shares(edges: DataFrame) -> tuple[Snapshot, DataFrame]:
    """Return the node id mapping and the ``(node, dst, share)`` transition probabilities."""
    endpoints = edges.selectExpr(
        "stack(2, src, double(weight), dst, 0D) AS (node, weight)"
    )
    nodes = number_nodes(endpoints, F.sum("weight").alias("total"))
    transitions = encode_edges(edges, nodes).selectExpr(
        "src AS node", "dst", "weight / total AS share"
    )
    return nodes, materialize(transitions.where("share IS NOT NULL")).frame


def _pack_edges(edges: pa.Table) -> pa.Table:
    """Pack edges into one row per destination block. ``opens`` flags each node's first in-edge."""
    edges = edges.take(np.lexsort([edges[name].to_numpy() for name in ("place", "to")]))
    dst_blocks = edges["to"].to_numpy()
    offsets = edges["place"].to_numpy()
    is_block_start = np.diff(dst_blocks, prepend=-1) != 0
    is_run_start = is_block_start | (np.diff(offsets, prepend=-1) != 0)
    split_indices = np.flatnonzero(is_block_start)[1:]
    return pa.table(
        {
            "to": dst_blocks[is_block_start],
            "places": _split_to_binary(
                offsets[is_run_start].astype(_PLACE),
                np.flatnonzero(is_block_start[is_run_start])[1:],
            ),
            "opens": _split_to_binary(is_run_start, split_indices),
            "sources": _split_to_binary(
                edges["source"].to_numpy().astype(_PLACE), split_indices
            ),
            "shares": _split_to_binary(edges["share"].to_numpy(), split_indices),
        }
    )


def _step(blocks: PandasCogroupedOps, step: int, damping: float) -> DataFrame:
    """Update each block's values from its incoming messages and propagate them along its edges."""

    def update_block(
        key: tuple[pa.Scalar, ...], edges: pa.Table, rows: pa.Table
    ) -> pa.Table:
        block, shard = (value.as_py() for value in key)
        (state,) = rows.filter(rows["size"].is_valid()).to_pylist()
        messages = rows.filter(rows["size"].is_null())
        sums = np.bincount(
            _concat_from_binary(messages["places"], _PLACE),
            _concat_from_binary(messages["amounts"]),
            state["size"],
        )
        x = 1.0 + damping * sums
        prev_x, prev2_x, scale = (
            np.frombuffer(state["amounts"]).reshape(3, -1) if step else (x, x, x)
        )
        scale = x if step == 1 else scale
        residual = (x - prev_x) / scale
        state = {
            "block": block,
            "amounts": np.stack([x, prev_x, scale]).tobytes(),
            "size": len(x),
        }
        state |= {"low": residual.min(), "high": residual.max(), "total": x.sum()}
        if step == EXTRAPOLATE_AFTER_STEPS:
            x = (x - damping**2 * prev2_x) / (1 - damping**2)
        state_table = pa.Table.from_pylist([state]).slice(0, int(shard == 0))
        return pa.concat_tables(
            [_propagate_scores(x, edges), state_table], promote_options="default"
        )

    return blocks.applyInArrow(update_block, _VALUES)


def _propagate_scores(x: np.ndarray, edges: pa.Table) -> pa.Table:
    """Return one message per destination block, with contributions summed by node offset."""
    contributions = (
        _concat_from_binary(edges["shares"])
        * x[_concat_from_binary(edges["sources"], _PLACE)]
    )
    sums = np.add.reduceat(
        contributions, np.flatnonzero(_concat_from_binary(edges["opens"], np.bool))
    )
    block_ends = (
        pc.binary_length(edges["places"]).to_numpy().cumsum()
        // np.dtype(_PLACE).itemsize
    )
    packed_sums = _split_to_binary(sums, block_ends)[:-1]
    return pa.table(
        {"block": edges["to"], "places": edges["places"], "amounts": packed_sums}
    )


def _store(values: DataFrame) -> Snapshot:
    return materialize(
        values, low=F.min("low"), high=F.max("high"), total=F.sum("total")
    )


def _scores(snapshot: Snapshot, bits: int) -> DataFrame:
    """Unpack block state rows into normalized ``(node, score)`` rows."""
    total = snapshot.metrics["total"]

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for state in (row for batch in batches for row in batch.to_pylist()):
            x = np.frombuffer(state["amounts"], count=state["size"])
            node_ids = (state["block"] << bits) + np.arange(len(x))
            yield pa.record_batch({"node": node_ids, "score": x / total})

    return snapshot.frame.where("size IS NOT NULL").mapInArrow(
        unpack, "node bigint, score double"
    )


def _split_to_binary(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    return pa.array([chunk.tobytes() for chunk in np.split(values, cuts)], pa.binary())


def _concat_from_binary(chunks: pa.ChunkedArray, kind: type = np.float64) -> np.ndarray:
    return np.frombuffer(b"".join(chunks.to_pylist()), kind)
