"""Tests for stupid backoff scoring against a recursive reference implementation."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from batchlens.llm import language_model
from batchlens.llm.language_model import stupid_backoff_scores
from batchlens.session import SHUFFLE_PARTITIONS, setting
from tests.helpers import frame, get_physical_plan, rows, capture_write_plans
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    prose,
    with_clashing_columns,
)


def ngrams(text, order):
    words = (text or "").encode().split()
    counts = Counter({(): len(words)})
    for n in range(1, order + 1):
        counts.update(zip(*(words[start:] for start in range(n))))
    return words, counts


def brute_force_log_score(text, corpus_counts, order, leave_out):
    words, doc_counts = ngrams(text, order)

    def count(gram):
        return corpus_counts[gram] - leave_out * doc_counts[gram]

    def score(gram):
        if not gram:
            return 1 / max(count(()), 1)
        return count(gram) / count(gram[:-1]) if count(gram) else 0.4 * score(gram[1:])

    grams = (
        tuple(words[max(end - order, 0) : end]) for end in range(1, len(words) + 1)
    )
    return sum(math.log(score(gram)) for gram in grams)


def count_ngrams(texts, order):
    counts = Counter()
    for text in texts:
        counts.update(ngrams(text, order)[1])
    return counts


@pytest.mark.parametrize("order", [1, 3, 4])
def test_leave_one_out_scores_match_brute_force(spark, monkeypatch, order):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 20_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *map(prose, range(60)),
        prose(0),
        replace_random_words(prose(1), 0, 9),
    ]
    texts.append(prose(99, 30_000))
    corpus_counts = count_ngrams(texts, order)
    docs = with_clashing_columns(documents(spark, texts))
    scored = rows(stupid_backoff_scores(docs, order=order))
    expected = [
        brute_force_log_score(text, corpus_counts, order, leave_out=True)
        for text in texts
    ]
    assert [row[3] for row in scored] == pytest.approx(expected)
    assert scored[0] == (0, 0, 0, 0.0, None)


def test_scoring_uses_native_operators_and_splits_skewed_keys(spark, monkeypatch):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 2_000)
    monkeypatch.setattr(language_model, "SLICE_BLOCKS", 3)
    texts = [*map(prose, range(60)), prose(0)]
    plans = []
    capture_write_plans(monkeypatch, plans.append)
    with setting(spark, SHUFFLE_PARTITIONS, "2"):
        scored_df = stupid_backoff_scores(documents(spark, texts), order=2)
    assert re.search(
        r"(?s)Join \[cell#\w+, ngram#\w+\].*Window.*HashAggregate", plans[-1]
    )
    (num_partitions,) = set(re.findall(r"hashpartitioning\([^)]*, (\d+)\)", plans[-1]))
    assert int(num_partitions) > 2
    assert "sum((ln(" in get_physical_plan(scored_df)
    expected = [
        brute_force_log_score(text, count_ngrams(texts, 2), 2, leave_out=True)
        for text in texts
    ]
    assert [row[3] for row in rows(scored_df)] == pytest.approx(expected)


def test_count_table_contains_only_repeated_ngrams(spark):
    data = [(0, [-5, 1, 2, 9], [1, 1, 4, 1]), (0, [-5, 3, 9], [1, 1, 2]), (0, [9], [1])]
    data += [(1, [3], [1]), (2, [7], [2])]
    partial_counts_df = frame(
        spark, "cell bigint, ngrams array<bigint>, counts array<bigint>", data
    )
    counts_df = language_model._count_repeated_ngrams(partial_counts_df, F.lit(True))
    assert rows(counts_df) == [(0, -5, 2), (0, 2, 4), (0, 9, 4), (2, 7, 2)]


def test_argsort_distinguishes_hashes_differing_only_in_low_bits():
    ends, is_new = language_model._argsort_by_hash(
        np.array([9, 3, 2, 3, 2], np.uint64), np.arange(1, 5)
    )
    assert (ends.tolist(), is_new.tolist()) == (
        [2, 4, 1, 3],
        [True, False, True, False],
    )


def test_word_order_seen_in_reference_corpus_has_lower_perplexity(spark):
    corpus = [prose(seed) for seed in range(20)]
    texts = [corpus[0], " ".join(reversed(corpus[0].split())), "quite unheard words"]
    scored = rows(
        stupid_backoff_scores(documents(spark, texts), documents(spark, corpus))
    )
    expected = [
        brute_force_log_score(text, count_ngrams(corpus, 3), 3, leave_out=False)
        for text in texts
    ]
    assert [row[3] for row in scored] == pytest.approx(expected)
    assert scored[0][2] == 0 and scored[2][2] == 1 + 2 + 3
    assert scored[0][4] < scored[1][4] < scored[2][4]


def test_leave_one_out_counts_include_duplicate_rows(spark):
    docs = frame(spark, "doc_id bigint, text string", [(None, "a b"), (None, "a b")])
    assert (
        rows(stupid_backoff_scores(docs).drop("perplexity"))
        == [(None, 2, 0, math.log(0.5))] * 2
    )


@pytest.mark.parametrize("leave_out", [True, False])
def test_heavily_duplicated_row_is_counted_once_per_occurrence(
    spark, monkeypatch, leave_out
):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 5_000)
    data = (
        [(0, prose(0))] * 300
        + [(1, replace_random_words(prose(0), 1, 5))] * 2
        + [(2, None)] * 40
    )
    data += [(seed, prose(seed)) for seed in range(3, 30)]
    docs = frame(spark, "doc_id bigint, text string", data)
    blocks = language_model._partition_into_blocks(docs).rows
    assert blocks.selectExpr("max(size(doc_ids))").first()[0] < 30

    scored = rows(stupid_backoff_scores(docs, None if leave_out else docs))
    corpus_counts = count_ngrams([text for _, text in data], 3)
    assert [row[0] for row in scored] == [doc_id for doc_id, _ in data]
    expected = [
        brute_force_log_score(text, corpus_counts, 3, leave_out) for _, text in data
    ]
    assert [row[3] for row in scored] == pytest.approx(expected)


@pytest.mark.parametrize("texts", [[], [None]])
def test_handles_empty_or_null_input(spark, texts):
    scored_df = stupid_backoff_scores(documents(spark, texts))
    assert rows(scored_df) == [(0, 0, 0, 0.0, None)] * len(texts)
