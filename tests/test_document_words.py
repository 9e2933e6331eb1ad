"""Tests that per-document word counts are computed map-side and few words are shuffled."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import pytest

from batchlens.analytics import text
from batchlens.operators import joins
from tests.helpers import frame, get_physical_plan, rows, capture_write_plans

DOCUMENTS_SCHEMA = "doc_id bigint, text string"
TEXTS = [
    (n, " ".join(f"w{i % 30}" for i in range(n % 7, 32)) + f" own{n}")
    for n in range(100)
]
DUPLICATE_ID_ROWS = [
    TEXTS[0],
    (1, "w1 more"),
    (None, "w2 a"),
    (None, "a b"),
    (2, None),
    (100, " "),
]


def count_words_by_id(records):
    counts = defaultdict(Counter)
    for doc_id, line in records:
        for word in (line or "").split():
            counts[doc_id][word] += 1
    return counts


@pytest.mark.parametrize(
    "given", [TEXTS, TEXTS + DUPLICATE_ID_ROWS], ids=["own ids", "shared ids"]
)
def test_large_vocabulary_join_shuffles_only_candidate_keywords(
    spark, monkeypatch, given
):
    shuffled_row_counts = []
    original_lookup = joins.shuffled_lookup

    def lookup_spy(facts, *args):
        shuffled_row_counts.append(facts.count())
        return original_lookup(facts, *args)

    monkeypatch.setattr(joins, "shuffled_lookup", lookup_spy)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 2_000)
    actual = rows(text.extract_keywords(frame(spark, DOCUMENTS_SCHEMA, given), k=3))

    counts, expected = count_words_by_id(given), {}
    doc_freq = Counter(word for tf in counts.values() for word in tf)
    # Rows that share an id count as one document per distinct first word.
    num_docs = len(
        {(doc_id, word) for doc_id, line in given for word in (line or "").split()[:1]}
    )
    for doc_id, tf in counts.items():
        scores = {
            w: (1 + math.log(n)) * math.log(num_docs / doc_freq[w])
            for w, n in tf.items()
        }
        for rank, word in enumerate(sorted(tf, key=lambda w: (-scores[w], w))[:3], 1):
            expected[doc_id, rank, word, tf[word], doc_freq[word]] = scores[word]
    assert len(actual) == len(expected)
    assert {row[:5]: row[5] for row in actual} == pytest.approx(expected)
    assert 0 < sum(shuffled_row_counts) <= 5 * len(counts)


@pytest.mark.parametrize(
    ("broadcast_bytes", "slice_rows"),
    [(2_000, 100), (2_000, 2), (-1, 100)],
    ids=["some common words", "hot rare words", "no common words"],
)
def test_keywords_are_independent_of_vocabulary_join_strategy(
    spark, monkeypatch, broadcast_bytes, slice_rows
):
    records = [(n, f"{line} pair{n // 2} five{n // 5} {n + 1}") for n, line in TEXTS]
    documents = frame(
        spark, DOCUMENTS_SCHEMA, [*records, *DUPLICATE_ID_ROWS, (101, ""), (102, "w3")]
    )
    expected = rows(text.extract_keywords(documents, k=5))
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(joins, "LOOKUP_SLICE_ROWS", slice_rows)
    assert rows(text.extract_keywords(documents, k=5)) == expected
    assert rows(text.extract_keywords(documents.where("text IS NULL"))) == []


def test_large_vocabulary_is_written_once_and_read_with_two_pushed_filters(
    spark, monkeypatch
):
    write_plans = []
    capture_write_plans(monkeypatch, write_plans.append)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 2_000)
    records = [(n, f"{line} pair{n // 2}") for n, line in TEXTS]
    plan = get_physical_plan(
        text.extract_keywords(frame(spark, DOCUMENTS_SCHEMA, records))
    )
    assert len(write_plans) == 1 and "Sort [docs" in write_plans[0]
    pushed_filters = re.findall(r"PushedFilters: \[.*?(Greater\w+\(docs,\d+\))", plan)
    assert pushed_filters == ["GreaterThanOrEqual(docs,4)", "GreaterThan(docs,1)"]


def test_postings_are_shuffled_once_as_preaggregated_lists(spark):
    records = [*TEXTS, TEXTS[3], (-5, "w1 w1"), (2**40, "w1"), (101, None)]
    index = text.document_index(frame(spark, DOCUMENTS_SCHEMA, records))
    assert len(re.findall(r"Exchange \w+\(word", get_physical_plan(index))) == 1

    postings = defaultdict(dict)
    for doc_id, word_counts in sorted(count_words_by_id(records).items()):
        for word, n in word_counts.items():
            postings[word][doc_id] = n
    assert rows(index) == [
        (
            word,
            len(tf),
            sum(tf.values()),
            ",".join(f"{doc_id}:{n}" for doc_id, n in tf.items()),
        )
        for word, tf in sorted(postings.items())
    ]


def test_posting_segments_cover_fixed_doc_id_ranges(spark):
    records = [(doc_id, "a") for doc_id in (-1, 9, 10, 2**14 - 1, 2**14)]
    assert rows(text.posting_segments(frame(spark, DOCUMENTS_SCHEMA, records))) == [
        ("a", -1, 1, 1, "-1:1"),
        ("a", 0, 3, 3, "9:1,10:1,16383:1"),
        ("a", 1, 1, 1, "16384:1"),
    ]
