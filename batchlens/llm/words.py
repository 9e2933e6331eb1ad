"""Word tokenization and n-gram hashing for a chunk of texts, using flat arrays."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from batchlens.llm.arrays import CHUNK_ROW_BITS, mix, string_bytes, expand_run_indices

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_ELEMENT_BITS = 64 - CHUNK_ROW_BITS


class Bags(NamedTuple):
    """One multiset per text. Keys pack the text index (high bits) and element hash (low bits)."""

    keys: np.ndarray
    weights: np.ndarray
    texts: int

    @property
    def owners(self) -> np.ndarray:
        return (self.keys >> _ELEMENT_BITS).view(np.int64)

    @property
    def elements(self) -> np.ndarray:
        return self.keys & np.uint64(2**_ELEMENT_BITS - 1)

    @property
    def sizes(self) -> np.ndarray:
        return np.bincount(self.owners, self.weights, self.texts).astype(np.int64)

    @property
    def units(self) -> np.ndarray:
        """One hash per element occurrence, in bag order, so set overlap equals multiset overlap."""
        element_indices, occurrence_indices = expand_run_indices(self.weights)
        return mix(
            mix(self.elements)[element_indices] + occurrence_indices.view(np.uint64)
        ).view(np.int64)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded texts: the vocabulary, each token's ``index``, and tokens per text."""

    distinct: pa.Array
    index: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        """Tokenize texts consistently with ``WORD_PATTERN``. Null texts have no tokens."""
        token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
        tokens = token_lists.flatten()
        is_word = pc.not_equal(tokens, "")
        encoded = tokens.filter(is_word).dictionary_encode()
        text_indices = pc.list_parent_indices(token_lists).filter(is_word).to_numpy()
        lengths = np.bincount(text_indices, minlength=len(texts))
        return cls(encoded.dictionary, encoded.indices.to_numpy(), lengths)

    @cached_property
    def _unrolled(self) -> tuple[np.ndarray, np.ndarray]:
        return expand_run_indices(self.lengths)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each token."""
        return self._unrolled[0]

    @property
    def places(self) -> np.ndarray:
        """The zero-based position of each token within its text."""
        return self._unrolled[1]

    @property
    def distinct_hashes(self) -> np.ndarray:
        """A 64-bit hash of each distinct word, stable across chunks."""
        data, offsets = string_bytes(self.distinct)
        _, byte_positions = expand_run_indices(np.diff(offsets))
        return mix(np.add.reduceat(mix(byte_positions << 8 | data), offsets[:-1]))

    @cached_property
    def hashes(self) -> np.ndarray:
        """The hash of each token."""
        return self.distinct_hashes[self.index]

    def ngrams(self, n: int) -> np.ndarray:
        """Hash the n-gram ending at each token, using fewer words at the start of a text."""
        ngram_hashes = self.hashes
        is_first = self.places == 0
        for _ in range(n - 1):
            prefix_hashes = mix(np.roll(ngram_hashes, 1))
            prefix_hashes[is_first] = 0
            ngram_hashes = prefix_hashes + self.hashes
        return ngram_hashes

    def shingles(self, n: int) -> Bags:
        """Return each text's multiset of word n-grams. A text under ``n`` words is one shingle."""
        is_complete = self.places >= np.minimum(self.lengths, n)[self.owners] - 1
        keys = (
            self.owners.view(np.uint64) << _ELEMENT_BITS
            | self.ngrams(n) >> CHUNK_ROW_BITS
        )
        return Bags(
            *np.unique(keys[is_complete], return_counts=True), len(self.lengths)
        )


class HashedWords(Words):
    """A ``Words`` variant whose ``distinct`` holds word hashes instead of strings."""

    @property
    def distinct_hashes(self) -> np.ndarray:
        return self.distinct.to_numpy().view(np.uint64)
