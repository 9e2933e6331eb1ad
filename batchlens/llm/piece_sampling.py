"""Sample and decode SentencePiece segmentations for subword regularization (Kudo, 2018).

Forward filtering sums the probabilities of all segmentations of each prefix. Backward sampling then
draws a text's pieces from last to first, so each segmentation is drawn with its exact probability.
Random draws are hashes of the row key and the text offset, so results are deterministic regardless
of partitioning or task retries.
"""

from __future__ import annotations

import math
from array import array
from bisect import bisect_left
from collections.abc import Sequence
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchlens.llm.arrays import SPLITMIX_GAMMA, list_array, mix, make_text_udf, uniform
from batchlens.llm.pieces import PieceMatches, Lattice, PieceModel, PreTokens

_ENCODED_SCHEMA = "struct<piece_ids: array<int>, lossless: boolean>"


def encode(
    docs: DataFrame,
    model: PieceModel,
    key: Sequence[str] = ("doc_id",),
    alpha: float = 0.2,
    seed: int = 0,
) -> DataFrame:
    """Tokenize ``text`` into ``piece_ids``, with a ``lossless`` flag for whether they round-trip.

    A segmentation is sampled in proportion to its probability raised to ``alpha``, so a larger
    ``alpha`` favors the most likely one. Rows with the same key and text get the same pieces, even
    if the key is null. Empty text gives no pieces, null text gives null, and long texts are sampled
    from their full lattice. Existing ``piece_ids`` and ``lossless`` columns are overwritten, all
    others are preserved, and empty input gives empty output.
    """
    if not alpha > 0:
        raise ValueError(f"alpha must be positive, not {alpha}")
    encode_udf = make_text_udf(partial(_encode, model, alpha), _ENCODED_SCHEMA)
    encoded = encode_udf("text", F.xxhash64(F.lit(seed), *key))
    return docs.withColumns({name: encoded[name] for name in ("piece_ids", "lossless")})


def decode(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode ``piece_ids`` into a ``text`` column, overwriting any existing one.

    A null list decodes to null. Control pieces and null or unknown IDs are skipped, and invalid
    UTF-8 bytes become the Unicode replacement character.
    """

    def to_text(ids: pa.Array) -> pa.Array:
        return _decode(model, ids)

    decoded = F.arrow_udf(to_text, "binary")("piece_ids")
    return encoded.withColumn("text", F.make_valid_utf8(decoded.cast("string")))


def _encode(
    model: PieceModel, alpha: float, texts: pa.Array, seeds: pa.Array
) -> pa.Array:
    pre_tokens = PreTokens.of(model, texts)
    lattice = Lattice.of(model, pre_tokens.distinct)
    text_offsets = pre_tokens.text_offsets
    offsets = pre_tokens.offsets
    walk = model.walker()
    text_seeds = seeds.to_numpy().view(np.uint64) - SPLITMIX_GAMMA * text_offsets[
        :-1
    ].view(np.uint64)
    streams = np.repeat(text_seeds, np.diff(pre_tokens.first_of_text))
    terminals = lattice.terminals[pre_tokens.index]

    edge_cdf = _filter_forward(model, lattice, alpha)
    piece_ending_at = _sample_backward(lattice, edge_cdf, terminals, offsets, streams)
    for run in np.flatnonzero(terminals == 0):
        ends = np.arange(offsets[run], offsets[run + 1]) + 1
        matches = list(walk(pre_tokens.distinct[pre_tokens.index[run]].as_py()))
        piece_ending_at[ends] = _sample_long_run(
            matches, alpha, _draw_uniforms(streams[run], ends)
        )

    ends = np.flatnonzero(piece_ending_at >= 0)
    ids = list_array(
        piece_ending_at[ends], np.diff(np.searchsorted(ends, text_offsets, "right"))
    )
    ids = pc.if_else(texts.is_valid(), ids, None)
    lossless = pc.equal(_decode(model, ids), texts.cast(pa.binary())).fill_null(True)
    return pa.StructArray.from_arrays([ids, lossless], ["piece_ids", "lossless"])


def _filter_forward(model: PieceModel, lattice: Lattice, alpha: float) -> np.ndarray:
    """Return each edge's cumulative probability among the incoming edges of its end node."""
    forward = np.zeros(lattice.nodes)
    edge_cdf = np.empty(len(lattice.edge_piece))
    scaled_scores = alpha * model.scores
    for nodes, edges, starts, sizes in lattice.levels():
        scores = (
            forward[lattice.edge_start[edges]]
            + scaled_scores[lattice.edge_piece[edges]]
        )
        max_scores = np.maximum.reduceat(scores, starts)
        cum_weights = np.exp(scores - np.repeat(max_scores, sizes))
        for offset in range(1, sizes.max()):
            indices = starts[sizes > offset] + offset
            cum_weights[indices] += cum_weights[indices - 1]
        totals = cum_weights[starts + sizes - 1]
        forward[nodes] = max_scores + np.log(totals)
        edge_cdf[edges] = cum_weights / np.repeat(totals, sizes)
    return edge_cdf


def _draw_uniforms(streams: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return uniform(mix(streams + SPLITMIX_GAMMA * ends.view(np.uint64)))


def _sample_backward(
    lattice: Lattice,
    edge_cdf: np.ndarray,
    terminals: np.ndarray,
    offsets: np.ndarray,
    streams: np.ndarray,
) -> np.ndarray:
    """Sample all pre-tokens in the trie, returning the piece ID ending at each offset, or -1."""
    node, end, stream = (
        column[terminals > 0] for column in (terminals, offsets[1:], streams)
    )
    piece_ending_at = np.full(offsets[-1] + 1, -1, np.int32)
    while len(node):
        draw = _draw_uniforms(stream, end)
        edge = lattice.first_edge[node]
        pending = np.flatnonzero(edge_cdf[edge] < draw)
        while len(pending):
            edge[pending] += 1
            pending = pending[edge_cdf[edge[pending]] < draw[pending]]
        piece_ending_at[end] = lattice.edge_piece[edge]
        node = lattice.edge_start[edge]
        active = np.flatnonzero(node)
        end = end[active] - lattice.edge_length[edge[active]]
        node, stream = node[active], stream[active]
    return piece_ending_at


def _sample_long_run(
    matches: list[PieceMatches], alpha: float, draws: np.ndarray
) -> np.ndarray:
    """Filter and sample one long pre-token, returning the piece ID ending at each byte, or -1."""
    forward = array("d", [0.0])

    def compute_cum_weights(end: int) -> tuple[float, list[float]]:
        scores = [
            forward[end - length] + alpha * score
            for length, score, _ in matches[end - 1]
        ]
        max_score = max(scores)
        return max_score, list(
            accumulate([math.exp(score - max_score) for score in scores])
        )

    for end in range(1, len(matches) + 1):
        max_score, cum_weights = compute_cum_weights(end)
        forward.append(max_score + math.log(cum_weights[-1]))
    pieces, end = np.full(len(matches), -1, np.int32), len(matches)
    while end:
        _, cum_weights = compute_cum_weights(end)
        length, _, piece = matches[end - 1][
            bisect_left(cum_weights, draws[end - 1] * cum_weights[-1])
        ]
        pieces[end - 1] = piece
        end -= length
    return pieces


def _decode(model: PieceModel, ids: pa.Array) -> pa.Array:
    flat_ids = ids.flatten().fill_null(-1).to_numpy()
    valid_ids = pa.array(
        flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(model.pieces))
    )
    pieces = model.pieces.take(valid_ids).fill_null(b"")
    joined = pc.binary_join(
        list_array(pieces, ids.value_lengths().fill_null(0).to_numpy()), b""
    )
    stripped = pc.binary_replace_slice(joined, 0, 1, "")
    texts = pc.if_else(pc.starts_with(joined, " "), stripped, joined)
    return pc.if_else(ids.is_valid(), texts, None)
