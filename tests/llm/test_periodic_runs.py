"""Tests for Lyndon arrays and periodic runs against brute force. All texts are synthetic."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from batchlens.llm.lyndon import lyndon_array, maximal_repetitions
from batchlens.llm.periodic_runs import remove_repetitions, find_runs
from tests.helpers import rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_clashing_columns

SEQUENCES = st.lists(st.integers(0, 2), max_size=60)


def brute_force_runs(words, min_repeats=4, min_words=6):
    """Return ``(start, length, period)`` for every run by checking all possible periods."""
    symbols = np.unique(words, return_inverse=True)[1]
    min_periods = {}
    for period in range(1, len(words) // min_repeats + 1):
        boundaries = np.diff(
            symbols[period:] == symbols[:-period], prepend=False, append=False
        )
        for start, end in np.flatnonzero(boundaries).reshape(-1, 2).tolist():
            if end - start + period >= max(min_words, min_repeats * period):
                min_periods.setdefault((start, end - start + period), period)
    return sorted(
        ((*span, period) for span, period in min_periods.items()),
        key=lambda run: run[::2],
    )


def collapse_runs(words, runs, separator=" "):
    dropped = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return separator.join(word for i, word in enumerate(words) if i not in dropped)


def words_of(text):
    return [word.decode() for word in (text or "").encode().split()]


def make_nested_repeats(rng, depth):
    if not depth:
        return rng.choices("abc", k=rng.randint(1, 3))
    parts = (
        make_nested_repeats(rng, depth - 1) * rng.randint(1, 5)
        for _ in range(rng.randint(1, 3))
    )
    return [word for part in parts for word in part]


def search(docs, **thresholds):
    results = rows(find_runs(docs, **thresholds).select("doc_id", "runs", "collapsed"))
    return [
        ([tuple(run.values()) for run in runs], collapsed)
        for _, runs, collapsed in results
    ]


@settings(max_examples=500, deadline=None)
@given(SEQUENCES)
def test_lyndon_array_finds_longest_lyndon_word_at_each_position(symbols):
    ends = range(len(symbols) + 1)
    expected = [
        next(j for j in ends[i + 1 :] if symbols[j:] < symbols[i:]) - i
        for i in ends[:-1]
    ]
    assert lyndon_array(np.array(symbols, int)).tolist() == expected


@settings(max_examples=500, deadline=None)
@given(SEQUENCES)
def test_maximal_repetitions_match_brute_force(symbols):
    actual = maximal_repetitions(np.array(symbols, int))[:, [0, 2, 1]]
    assert list(map(tuple, actual.tolist())) == brute_force_runs(symbols, 2, 2)


@pytest.mark.parametrize(("min_repeats", "min_words"), [(4, 6), (2, 2), (3, 10)])
def test_nested_and_overlapping_runs_match_brute_force(spark, min_repeats, min_words):
    rng = random.Random(min_repeats)
    texts = [
        f"{prose(i, i % 9)} {' '.join(make_nested_repeats(rng, i % 4))}"
        for i in range(200)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a",
        "a\ta\na  a\x0ba a",
        "a a a A a a",
        "x y " * 4,
    ]
    expected = []
    for words in map(words_of, texts):
        runs = brute_force_runs(words, min_repeats, min_words)
        expected.append((runs, collapse_runs(words, runs)))
    docs = with_clashing_columns(documents(spark, texts)).withColumn("runs", F.lit(1))
    assert (
        search(docs.union(docs), min_repeats=min_repeats, min_words=min_words)[::2]
        == expected
    )


def test_remove_repetitions_preserves_surrounding_words_and_whitespace(spark):
    rng = random.Random(0)
    separators = [" ", "\n", "\t ", "\r\n\n", "é\x0b"]
    texts = [
        "".join(w + rng.choice(separators) for w in make_nested_repeats(rng, i % 4))
        for i in range(200)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a",
        "  Song\n\n" + "la lá\n" * 4 + "\nEnd ",
    ]
    expected = []
    for text in texts:
        spaced_words = re.findall(r"(?a)\s*\S+|\s+", text or "")
        expected.append(
            text and collapse_runs(spaced_words, brute_force_runs(words_of(text)), "")
        )
    docs = with_clashing_columns(documents(spark, texts))
    cleaned_df = remove_repetitions(docs.union(docs))
    assert cleaned_df.columns == docs.columns
    assert [
        text for _, text in rows(cleaned_df.select("doc_id", "text"))[::2]
    ] == expected
    assert expected[-1] == "  Song\n\nla lá\n\nEnd "


def test_handles_very_long_runs_and_periods(spark):
    phrase = " ".join(f"w{i}" for i in range(50_000))
    texts = ["la " * 500_000, f"intro {f'{phrase} ' * 4}w0 outro"]
    assert search(documents(spark, texts)) == [
        ([(0, 500_000, 1)], "la"),
        ([(1, 200_001, 50_000)], f"intro {phrase} outro"),
    ]


@pytest.mark.parametrize("texts", [[], [None], ["one"]])
def test_input_without_repetitions_is_unchanged(spark, texts):
    assert search(documents(spark, texts)) == [([], text or "") for text in texts]
    assert rows(remove_repetitions(documents(spark, texts)).select("text")) == [
        (text,) for text in texts
    ]
