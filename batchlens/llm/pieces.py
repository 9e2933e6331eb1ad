"""Unigram model and segmentation lattice built from a SentencePiece vocabulary.

All operations use UTF-8 bytes without normalisation, so tokenisation is lossless. As in
SentencePiece, a space is prepended to each non-empty text.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache
from itertools import accumulate, islice, pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from batchlens.llm.arrays import binary_array, lengths_to_offsets, string_bytes

DEFAULT_MODEL = "piece_bpe_32k.model"

# SentencePiece's whitespace marker.
SPACE_MARK = "▁"

# Low enough that byte fallback is only used where no regular piece covers the byte.
BYTE_SCORE = -1000.0

# The trie is vectorised by level, which is only efficient while many pre-tokens reach that depth.
# Longer pre-tokens (e.g. a long run of one letter) are processed individually with the same result.
TRIE_DEPTH = 256

# (length, score, id) of each piece that ends at a given byte.
PieceMatches = list[tuple[int, float, int]]


@dataclass(frozen=True)
class PieceModel:
    """Piece bytes and log-probabilities, with an Aho-Corasick automaton for matching pieces.

    Each state is the longest suffix of the input so far that is a prefix of some piece. ``endings``
    lists the pieces that end at each state. Model size depends on the vocabulary, not the corpus.
    """

    pieces: pa.Array
    scores: np.ndarray
    moves: pd.Index
    shorter: np.ndarray
    endings: pa.ListArray
    joinable: np.ndarray

    @classmethod
    def load(cls, path: str | None = None) -> PieceModel:
        """Load a model file, defaulting to ``DEFAULT_MODEL`` in the ``TOKENIZER_DIR`` directory.

        BPE models store merge ranks instead of log-probabilities. Merges are ordered by
        frequency, so their ranks are converted to probabilities using Zipf's law.
        """
        import sentencepiece

        if not path and "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                f"name a model file, or set TOKENIZER_DIR to where {DEFAULT_MODEL} is"
            )
        model_path = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        )
        model = sentencepiece.SentencePieceProcessor(
            model_proto=model_path.read_bytes()
        )
        ids = range(model.get_piece_size())
        byte_ids = [i for i in ids if model.is_byte(i)]
        if len(byte_ids) != 256:
            raise ValueError(
                f"{model_path} has no byte fallback, so it cannot encode every text"
            )
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        regular_ids = [i for i in ids if not any(check(i) for check in special_checks)]

        scores = np.full(len(ids), BYTE_SCORE)
        scores[regular_ids] = [model.get_score(i) for i in regular_ids]
        if np.array_equal(scores, np.round(scores)):
            frequencies = 1 / np.arange(1, len(regular_ids) + 1)
            scores[regular_ids] = np.log(frequencies / frequencies.sum())
        pieces = {i: bytes.fromhex(model.id_to_piece(i)[3:5]) for i in byte_ids}
        pieces |= {
            i: model.id_to_piece(i).replace(SPACE_MARK, " ").encode()
            for i in regular_ids
        }
        return cls.of(pieces, scores)

    @classmethod
    def of(cls, pieces: dict[int, bytes], scores: np.ndarray) -> PieceModel:
        """Build a model from pieces keyed by id, which must include every single byte.

        Duplicate pieces resolve to the last id.
        """
        ids = {piece: i for i, piece in pieces.items()}
        prefixes = sorted(
            {piece[:end] for piece in ids for end in range(len(piece) + 1)}
        )
        states = {prefix: state for state, prefix in enumerate(prefixes)}
        failure_links, matches = [], []
        for prefix in prefixes:
            suffixes = [prefix[start:] for start in range(len(prefix))]
            failure_links.append(
                next((states[suffix] for suffix in suffixes[1:] if suffix in states), 0)
            )
            matches.append([ids[suffix] for suffix in suffixes if suffix in ids])
        joinable = np.zeros(2**16, bool)
        joinable[
            [first << 8 | second for piece in ids for first, second in pairwise(piece)]
        ] = True
        return cls(
            pa.array([pieces.get(i, b"") for i in range(len(scores))]),
            scores,
            pd.Index(
                [
                    -1,
                    *(states[prefix[:-1]] << 8 | prefix[-1] for prefix in prefixes[1:]),
                ]
            ),
            np.array(failure_links),
            pa.array(matches, pa.list_(pa.int32())),
            joinable,
        )

    def advance(self, states: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
        """Advance each state by one byte, following failure links where no transition exists."""
        next_states = self.moves.get_indexer(states << 8 | next_bytes)
        misses = np.flatnonzero(next_states < 0)
        if len(misses):
            next_states[misses] = self.advance(
                self.shorter[states[misses]], next_bytes[misses]
            )
        return next_states

    def walker(self) -> Callable[[bytes], Iterator[PieceMatches]]:
        """Return a function that yields the pieces ending at each input byte, longest first."""

        @cache
        def transition(state: int, byte: int) -> int:
            return int(self.advance(np.array([state]), np.array([byte]))[0])

        @cache
        def get_matches(state: int) -> PieceMatches:
            ids = self.endings[state].as_py()
            return [
                (len(self.pieces[i].as_py()), float(self.scores[i]), i) for i in ids
            ]

        return lambda data: map(
            get_matches, islice(accumulate(data, transition, initial=0), 1, None)
        )


@dataclass(frozen=True)
class PreTokens:
    """Texts split between bytes that are never adjacent in a piece, preserving all segmentations.

    ``offsets`` holds the byte boundaries of pre-token occurrences, ``text_offsets`` those of texts.
    """

    distinct: pa.Array
    index: np.ndarray
    offsets: np.ndarray
    text_offsets: np.ndarray

    @classmethod
    def of(cls, model: PieceModel, texts: pa.Array) -> PreTokens:
        texts = texts.fill_null("")
        prefixed = pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
        )
        data, text_offsets = string_bytes(prefixed)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~model.joinable[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[text_offsets] = True
        offsets = np.flatnonzero(is_boundary)
        encoded = binary_array(data, offsets).dictionary_encode()
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), offsets, text_offsets
        )

    @property
    def first_of_text(self) -> np.ndarray:
        """Index of each text's first pre-token occurrence, followed by the total count."""
        return np.searchsorted(self.offsets, self.text_offsets)


@dataclass(frozen=True)
class Lattice:
    """A trie of pre-tokens, with an edge for each piece that ends at one of its nodes.

    Nodes are numbered in level order, with the root at 0. The edges of node ``i`` span
    ``first_edge[i]:first_edge[i + 1]``; each stores a piece id and the ancestor where it starts.
    Per-node results are shared by all pre-tokens with that prefix. Pre-tokens longer than
    ``TRIE_DEPTH`` use the root as their terminal node.
    """

    terminals: np.ndarray
    level_starts: np.ndarray
    first_edge: np.ndarray
    edge_piece: np.ndarray
    edge_length: np.ndarray
    edge_start: np.ndarray

    @classmethod
    def of(cls, model: PieceModel, pre_tokens: pa.Array) -> Lattice:
        data, offsets = string_bytes(pre_tokens)
        prev_node = np.zeros(len(data), np.int64)
        terminals = np.zeros(len(pre_tokens), np.int64)
        level_starts = [0, 1]
        states = [np.zeros(1, np.int64)]
        end_positions = [np.zeros(1, np.int64)]
        # Insert all pre-tokens as a batch, one byte per iteration.
        active = np.flatnonzero(np.diff(offsets) <= TRIE_DEPTH)
        pos, parent = offsets[active], terminals[active]
        while len(active):
            prev_node[pos] = level_starts[-2] + parent
            child, transitions = pd.factorize(parent << 8 | data[pos])
            states.append(
                model.advance(states[-1][transitions >> 8], transitions & 255)
            )
            end_positions.append(np.empty(len(transitions), np.int64))
            end_positions[-1][child] = pos
            terminals[active] = level_starts[-1] + child
            level_starts.append(level_starts[-1] + len(transitions))
            has_next = pos + 1 < offsets[active + 1]
            active = active[has_next]
            pos = pos[has_next] + 1
            parent = child[has_next]

        matches = model.endings.take(np.concatenate(states))
        edge_counts = matches.value_lengths().to_numpy()
        piece_ids = matches.flatten().to_numpy()
        lengths = pc.binary_length(model.pieces).to_numpy()[piece_ids]
        start_nodes = prev_node[
            np.repeat(np.concatenate(end_positions), edge_counts) - lengths + 1
        ]
        return cls(
            terminals,
            np.array(level_starts),
            lengths_to_offsets(edge_counts),
            piece_ids,
            lengths,
            start_nodes,
        )

    @property
    def nodes(self) -> int:
        return len(self.first_edge) - 1

    def levels(self) -> Iterator[tuple[slice, slice, np.ndarray, np.ndarray]]:
        """Yield (node slice, edge slice, relative edge offsets, edge counts) per non-root level."""
        for start, stop in pairwise(self.level_starts[1:]):
            offsets = self.first_edge[start : stop + 1]
            edges = slice(offsets[0], offsets[-1])
            yield slice(start, stop), edges, offsets[:-1] - edges.start, np.diff(
                offsets
            )
