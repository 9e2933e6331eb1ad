"""Detect and remove consecutively repeated word sequences, as produced by looping text generators.

A *run* is a span of words with smallest period ``q`` that cannot be extended in either direction.
Each row is processed independently, so no shuffle is needed. A prefilter discards words that cannot
be part of a run because their bigrams do not occur often enough.
"""

from __future__ import annotations

import string
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from batchlens.llm.arrays import (
    binary_array,
    list_array,
    mix,
    string_bytes,
    make_text_udf,
)
from batchlens.llm.lyndon import maximal_repetitions
from batchlens.llm.words import Words

_RUN_FIELDS = ["start", "length", "period"]
_RESULT_SCHEMA = """struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>,
                    collapsed: string>"""


def find_runs(docs: DataFrame, min_repeats: int = 4, min_words: int = 6) -> DataFrame:
    """Add the ``runs`` found in each ``text``, and a ``collapsed`` text without the repetitions.

    Runs are ``(start, length, period)`` in words, sorted by start and then period; they may overlap
    or nest. A run needs at least ``min_words`` words and ``min_repeats`` periods. Collapsing drops
    every word after the first period of any run and joins the rest with single spaces.

    Words are split on ASCII whitespace and compared exactly. Null or blank texts have no runs and
    collapse to an empty string, and long texts are not truncated. Duplicate rows are processed
    independently, and empty input gives empty output. Existing ``runs`` and ``collapsed`` columns
    are overwritten; all others are preserved.
    """
    _validate_run_limits(min_repeats, min_words)
    result = make_text_udf(
        partial(_find_runs_kernel, min_repeats, min_words), _RESULT_SCHEMA
    )("text")
    return docs.withColumns({name: result[name] for name in ("runs", "collapsed")})


def remove_repetitions(
    docs: DataFrame, min_repeats: int = 4, min_words: int = 6
) -> DataFrame:
    """Remove from ``text`` the repeated words that :func:`find_runs` drops when collapsing.

    Each word is removed with its preceding whitespace. All other whitespace is kept, preserving
    line breaks and indentation. Texts without runs, including null and blank ones, are unchanged,
    and long texts are not truncated. All rows and all other columns are preserved.
    """
    _validate_run_limits(min_repeats, min_words)
    remove_udf = make_text_udf(
        partial(_remove_repetitions_kernel, min_repeats, min_words), "string"
    )
    return docs.withColumn("text", remove_udf("text"))


def _validate_run_limits(min_repeats: int, min_words: int) -> None:
    if min_repeats < 2 or min_words < 2:
        raise ValueError("a run needs at least two periods and two words")


def _detect_runs(
    words: Words, min_repeats: int, min_words: int
) -> tuple[np.ndarray, ...]:
    """Return each run's start (a word index across all texts), period and length."""
    symbols, word_positions = _find_candidate_spans(words, min_repeats, min_words)
    start, period, length = maximal_repetitions(symbols).T
    is_long_enough = length >= np.maximum(min_words, min_repeats * period)
    return (
        word_positions[start[is_long_enough]],
        period[is_long_enough],
        length[is_long_enough],
    )


def _find_runs_kernel(min_repeats: int, min_words: int, texts: pa.Array) -> pa.Array:
    words = Words.of(texts)
    start, period, length = _detect_runs(words, min_repeats, min_words)
    runs = pa.StructArray.from_arrays(
        [words.places[start], length, period], _RUN_FIELDS
    )
    run_lists = list_array(runs, np.bincount(words.owners[start], minlength=len(texts)))
    keep_mask = ~_coverage_mask(start + period, start + length, len(words.index))
    lengths = np.bincount(words.owners[keep_mask], minlength=len(texts))
    kept_words = list_array(
        words.distinct.take(words.index[keep_mask]).cast(pa.string()), lengths
    )
    return pa.StructArray.from_arrays(
        [run_lists, pc.binary_join(kept_words, " ")], ["runs", "collapsed"]
    )


def _remove_repetitions_kernel(
    min_repeats: int, min_words: int, texts: pa.Array
) -> pa.Array:
    start, period, length = _detect_runs(Words.of(texts), min_repeats, min_words)
    data, offsets = string_bytes(texts.fill_null(""))
    is_space = np.isin(data, list(string.whitespace.encode()))
    is_boundary = np.append(is_space, True)
    is_boundary[offsets] = True
    ends = np.flatnonzero(~is_space & is_boundary[1:]) + 1
    drop_mask = _coverage_mask(
        ends[start + period - 1], ends[start + length - 1], len(data)
    )
    cleaned = binary_array(
        data[~drop_mask], offsets - np.searchsorted(np.flatnonzero(drop_mask), offsets)
    )
    return pc.if_else(texts.is_valid(), cleaned.cast(pa.string()), None)


def _find_candidate_spans(
    words: Words, min_repeats: int, min_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the words that could be part of a run, along with their original positions.

    Candidate spans are separated by unique sentinels. Every bigram in a run of ``r`` periods occurs
    at least ``r - 1`` times in its text. Bigrams are counted by hash; collisions can only cause
    false positives.
    """
    word_ids = words.index.astype(np.int64)
    num_buckets = 4 * len(words.index) + 1
    bucket = (
        mix(mix(words.owners[1:] << 32 | word_ids[1:]) + word_ids[:-1].view(np.uint64))
    ) % num_buckets
    bucket = bucket.view(np.int64)
    is_frequent = (np.bincount(bucket)[bucket] >= min_repeats - 1) & (
        words.places[1:] > 0
    )
    first, last = (
        np.flatnonzero(np.diff(is_frequent, prepend=False, append=False))
        .reshape(-1, 2)
        .T
    )
    is_long = last - first + 1 >= min_words
    positions = np.flatnonzero(
        _coverage_mask(first[is_long], last[is_long] + 1, len(word_ids))
    )
    starts = np.searchsorted(positions, first[is_long])
    return np.insert(word_ids[positions], starts, -1 - starts), np.insert(
        positions, starts, -1
    )


def _coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking positions in any of the half-open ranges."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return deltas.cumsum()[:-1] > 0
