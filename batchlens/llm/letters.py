"""Encode text as a letters-only stream, one byte per letter, with a flag bit marking word starts."""

from __future__ import annotations

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from batchlens.llm.arrays import code_points

# Letter ids are 0 for padding and 1-26 for a-z. Other letters are bucketed by code point modulo a
# prime, which avoids collisions within any one alphabet.
_OTHER_LETTER_BUCKETS = 97
ALPHABET_SIZE = 1 + 26 + _OTHER_LETTER_BUCKETS

# Added to the id of a letter that is not preceded by another letter.
WORD_START_FLAG = 128


def letter_stream(texts: pa.Array, padding: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowercase letter ids, with ``padding`` zeros after each text, and text offsets."""
    codepoints, offsets = code_points(pc.utf8_lower(texts.fill_null("")))
    letter_ids = _numbers(codepoints)[codepoints]
    is_word_start = np.append(True, letter_ids == 0)
    is_word_start[offsets] = True
    letter_positions = np.flatnonzero(letter_ids)
    symbols = (letter_ids + np.uint8(WORD_START_FLAG) * is_word_start[:-1])[
        letter_positions
    ]
    offsets = np.searchsorted(letter_positions, offsets)
    padded = np.insert(symbols, np.repeat(offsets[1:], padding), 0)
    return padded, offsets + padding * np.arange(len(offsets))


def _numbers(codepoints: np.ndarray) -> np.ndarray:
    """Build a lookup table from code point to letter id; 0 unless a letter or combining mark."""
    lookup = np.zeros(codepoints.max(initial=0) + 1, np.uint8)
    for codepoint in np.flatnonzero(np.bincount(codepoints)).tolist():
        if ord("a") <= codepoint <= ord("z"):
            lookup[codepoint] = 1 + codepoint - ord("a")
        elif unicodedata.category(chr(codepoint))[0] in "LM":
            lookup[codepoint] = 27 + codepoint % _OTHER_LETTER_BUCKETS
    return lookup
