"""Token counts for the most likely (Viterbi) unigram segmentation of each text.

The distinct pre-tokens in a batch of texts share a trie. The best forward score and its token count
are computed once per trie node, so a text's count is the sum over its pre-tokens' terminal nodes.
This requires no shuffle and never materializes piece ids.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from batchlens.llm.arrays import lengths_to_offsets, make_text_udf
from batchlens.llm.pieces import PieceMatches, Lattice, PieceModel, PreTokens


def count_tokens(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Add or replace the ``n_tokens`` column. Null or empty texts have a count of 0.

    Counts are exact regardless of text or pre-token length. Duplicate rows are each counted, other
    columns are preserved, and empty input returns no rows.
    """
    return docs.withColumn("n_tokens", token_count("text", model))


def token_count(text: Column | str, model: PieceModel) -> Column:
    """Return the token count of the most likely segmentation, breaking ties by fewest tokens."""
    return make_text_udf(partial(_count, model), "bigint")(text)


def _count(model: PieceModel, texts: pa.Array) -> pa.Array:
    pre_tokens = PreTokens.of(model, texts)
    lattice = Lattice.of(model, pre_tokens.distinct)
    match_pieces = model.walker()
    counts = _terminal_counts(model, lattice)
    max_piece_length = pc.max(pc.binary_length(model.pieces)).as_py()
    for pre_token_idx in np.flatnonzero(lattice.terminals == 0):
        counts[pre_token_idx] = _count_run_tokens(
            match_pieces(pre_tokens.distinct[pre_token_idx].as_py()), max_piece_length
        )
    return pa.array(
        np.diff(lengths_to_offsets(counts[pre_tokens.index])[pre_tokens.first_of_text])
    )


def _terminal_counts(model: PieceModel, lattice: Lattice) -> np.ndarray:
    best_scores = np.zeros(lattice.nodes)
    token_counts = np.zeros(lattice.nodes, np.int64)
    for nodes, edges, edge_offsets, edge_counts in lattice.levels():
        start_nodes = lattice.edge_start[edges]
        scores = best_scores[start_nodes] + model.scores[lattice.edge_piece[edges]]
        best_scores[nodes] = np.maximum.reduceat(scores, edge_offsets)
        is_best = scores == np.repeat(best_scores[nodes], edge_counts)
        path_lengths = np.where(is_best, token_counts[start_nodes] + 1, lattice.nodes)
        token_counts[nodes] = np.minimum.reduceat(path_lengths, edge_offsets)
    return token_counts[lattice.terminals]


def _count_run_tokens(
    matches_by_position: Iterable[PieceMatches], max_piece_length: int
) -> int:
    """Count tokens in a streaming Viterbi pass, keeping only the last ``max_piece_length`` states."""
    states = deque([(0.0, 0)], max_piece_length)
    for matches in matches_by_position:
        cost, num_tokens = min(
            [(states[-n][0] - score, states[-n][1]) for n, score, _ in matches]
        )
        states.append((cost, num_tokens + 1))
    return states[-1][1]
