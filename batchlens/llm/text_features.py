"""Document-level text quality features for any language with whitespace-delimited words."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from batchlens.llm.arrays import string_bytes
from batchlens.llm.words import Words

# Byte categories. All non-ASCII bytes are treated as letters.
_BYTE_KINDS = {
    "letters": bytes([*range(65, 91), *range(97, 123), *range(128, 256)]),
    "digits": b"0123456789",
    "punctuation": b".,;:'\"()-",
    "emphasis": b"!?",
    "symbols": b"#$%&*+/<=>@[\\]^_`{|}~",
}
_WORD_KINDS = ("upper_case", "short", "letterless", "with_symbol")
_REPEATS = (
    "stutters",
    "top_word",
    "repeated_words",
    "repeated_pairs",
    "repeated_phrases",
)
_RATIO_FEATURES = (*_BYTE_KINDS, *_WORD_KINDS, *_REPEATS, "line_breaks")

# Include the square root of each ratio so a linear model can fit a steep rise that levels off.
FEATURE_NAMES = (
    *_RATIO_FEATURES,
    *(f"root_{name}" for name in _RATIO_FEATURES),
    "log_words",
    "log_word_length",
)


def features(texts: pa.Array) -> np.ndarray:
    """Return one row per text in ``FEATURE_NAMES`` order, with all zeros for null or blank texts."""
    words = Words.of(texts)
    word_count = np.maximum(words.lengths, 1)

    def sum_per_text(vocab_values: np.ndarray) -> np.ndarray:
        return np.bincount(
            words.owners, vocab_values.astype(np.float64)[words.index], len(texts)
        )

    data, offsets = string_bytes(words.distinct)
    category_counts = {
        category: np.add.reduceat(
            np.isin(np.arange(256), list(byte_values))[data], offsets[:-1], dtype=int
        )
        for category, byte_values in _BYTE_KINDS.items()
    }
    byte_count = sum_per_text(np.diff(offsets))
    word_masks = (
        pc.utf8_is_upper(words.distinct).to_numpy(zero_copy_only=False)
        & (category_counts["letters"] > 1),
        (pc.utf8_length(words.distinct).to_numpy() <= 3)
        & (category_counts["letters"] > 0),
        category_counts["letters"] + category_counts["digits"] == 0,
        category_counts["symbols"] > 0,
    )
    ratios = np.column_stack(
        [
            *(
                sum_per_text(counts) / np.maximum(byte_count, 1)
                for counts in category_counts.values()
            ),
            *(sum_per_text(mask) / word_count for mask in word_masks),
            *(counts / word_count for counts in _count_repeated_words(words)),
            np.minimum(pc.count_substring(texts, "\n").fill_null(0), words.lengths)
            / word_count,
        ]
    )
    length_features = (
        np.log1p(words.lengths) / 10,
        np.log1p(byte_count / word_count) / 2,
    )
    return np.column_stack([ratios, np.sqrt(ratios), *length_features]).astype(
        np.float32
    )


def _count_repeated_words(words: Words) -> list[np.ndarray]:
    """Return per-text counts for each repetition feature in ``_REPEATS``."""
    num_texts = len(words.lengths)
    is_consecutive_repeat = (words.index == np.roll(words.index, 1)) & (
        words.places > 0
    )
    bags = [words.shingles(n) for n in (1, 2, 5)]
    max_word_repeats = np.zeros(num_texts, np.int64)
    np.maximum.at(max_word_repeats, bags[0].owners, bags[0].weights - 1)
    ngram_repeats = (
        np.bincount(bag.owners, bag.weights - 1, num_texts) for bag in bags
    )
    return [
        np.bincount(words.owners[is_consecutive_repeat], minlength=num_texts),
        max_word_repeats,
        *ngram_repeats,
    ]
