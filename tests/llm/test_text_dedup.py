"""Test BagMinHash signatures and compare near-duplicate clusters with brute force."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from batchlens.llm import buckets, text_dedup
from batchlens.llm.bag_minhash import compute_signatures
from batchlens.llm.overlaps import overlaps
from batchlens.llm.parity import parity_sketches, similarity_bounds
from batchlens.llm.text_dedup import drop_near_duplicates, near_duplicate_classes
from batchlens.llm.words import Words
from batchlens.sources.scratch import materialize
from tests.helpers import frame, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    prose,
    find_connected_components,
    with_clashing_columns,
)


def bag(text, n=5):
    words = text.lower().encode().split()
    return Counter(
        tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, bool(words)))
    )


def weighted_jaccard(left, right):
    return (left & right).total() / max((left | right).total(), 1)


def brute_force_duplicates(texts):
    bags = {i: bag(text) for i, text in enumerate(texts) if text is not None}
    edges = [
        (i, j)
        for i, j in combinations(bags, 2)
        if texts[i] == texts[j] or weighted_jaccard(bags[i], bags[j]) >= 0.8
    ]
    components = find_connected_components(range(len(texts)), edges)
    return [
        (i, component_id, i == component_id) for i, component_id in components.items()
    ]


def sign(texts, signature_size):
    return compute_signatures(Words.of(pa.array(texts)).shingles(1), signature_size)


@pytest.mark.parametrize(
    "ours, theirs",
    [
        ({"a": 1}, {"a": 3}),
        ({"a": 700, "b": 5}, {"a": 1000, "c": 90}),
        ({"a": 5, "b": 6, "c": 1}, {"a": 7, "b": 3, "d": 2}),
        (
            {f"w{i}": 1 for i in range(900)},
            {f"w{i}": 1 + i % 2 for i in range(100, 1000)},
        ),
    ],
)
def test_signature_match_rate_approximates_weighted_jaccard(ours, theirs):
    ours, theirs = Counter(ours), Counter(theirs)
    left_sig, right_sig = sign(
        [" ".join(counts.elements()) for counts in (ours, theirs)], 8192
    )
    assert (left_sig == right_sig).mean() == pytest.approx(
        weighted_jaccard(ours, theirs), abs=0.02
    )


def test_signature_is_independent_of_other_texts_in_batch():
    texts = ["a a a b", prose(1, 30_000), "", prose(2)]
    assert np.array_equal(
        sign(texts, 160), np.vstack([sign([text], 160) for text in texts])
    )


def test_parity_sketch_upper_bound_holds_and_is_tight_at_high_similarity():
    words = prose(1, 1100).split()
    texts = [
        replace_random_words(" ".join(words[: 950 + 5 * seed]), seed, seed)
        for seed in range(30)
    ]
    texts += ["la " * 20, "la " * 23]
    bags = Words.of(pa.array(texts)).shingles(5)
    sketches = {
        "size": bags.sizes,
        "parity": parity_sketches(bags).to_numpy(zero_copy_only=False),
    }
    bounds = similarity_bounds(sketches, sketches, np.ones((32, 32), bool))
    shingle_counts = list(map(bag, texts))
    exact = np.array(
        [
            [weighted_jaccard(left, right) for right in shingle_counts]
            for left in shingle_counts
        ]
    )
    assert (bounds >= exact).all() and (bounds - exact)[exact > 0.75].max() < 0.04


def test_clusters_match_brute_force_near_similarity_threshold(spark, monkeypatch):
    monkeypatch.setattr(buckets, "TILE_ROWS", 16)
    shared_prefix = prose(0, 120)
    texts = [
        replace_random_words(prose(1, 200), seed, 1 + seed % 6) for seed in range(90)
    ]
    texts += [
        f"{shared_prefix} {prose(seed, 5 + seed % 40)}" for seed in range(100, 150)
    ]
    texts += [prose(2)] * 70 + [prose(seed) for seed in range(200, 220)]
    for step in range(15):
        texts.append(replace_random_words(texts[-1], step, 1))
    expected = brute_force_duplicates(texts)
    assert 40 < sum(is_kept for _, _, is_kept in expected) < 120
    assert (
        rows(near_duplicate_classes(documents(spark, texts).repartition(3))) == expected
    )


@pytest.mark.parametrize("shape", [(1, 1), (1, 300), (40, 70)])
def test_overlaps_are_exact_for_rare_and_common_elements(monkeypatch, shape):
    monkeypatch.setattr("batchlens.llm.overlaps._BATCH", 500)
    rng = np.random.default_rng(0)
    left, right = ([np.unique(rng.zipf(1.2, 200)) for _ in range(n)] for n in shape)
    expected = [[len(np.intersect1d(a, b)) for b in right] for a in left]
    assert overlaps(left, right).tolist() == expected


def test_boilerplate_just_below_threshold_does_not_materialize_pairs(
    spark, monkeypatch
):
    materialized = []

    def spy_materialize(df, **metrics):
        materialized.append(materialize(df, **metrics))
        return materialized[-1]

    monkeypatch.setattr(text_dedup, "materialize", spy_materialize)
    n_pages, boilerplate = 1500, prose(0, 227)
    texts = [
        " ".join([boilerplate, *(f"p{i}w{k}" for k in range(28))])
        for i in range(n_pages)
    ]
    texts.append(texts[700].replace("p700w27", "other"))
    assert 0.79 < weighted_jaccard(bag(texts[0]), bag(texts[1])) < 0.8
    clusters_df = near_duplicate_classes(documents(spark, texts))
    assert rows(clusters_df.where("NOT kept")) == [(n_pages, 700, False)]
    assert max(
        table.rows for table in materialized
    ) <= text_dedup.SimilarityConfig().bands * len(texts)


def test_edge_case_texts_on_large_table_code_paths(spark, everything_is_large):
    long_text = prose(3, 60_000)
    phrase = "row row row your boat "
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        replace_random_words(long_text, 0, 50),
        "Two  Words",
        "two words",
    ]
    # These texts have the same set of shingles but different shingle counts.
    texts += [phrase * 10, phrase * 11, phrase * 30]
    texts += ["a b c d e f g h", "a b c d e f g h i", "b c d e f g h i j"]
    docs = with_clashing_columns(documents(spark, texts))
    assert rows(near_duplicate_classes(docs)) == brute_force_duplicates(texts)


def test_deduplication_keeps_one_complete_row_per_cluster(spark):
    text = prose(4, 200)
    data = [
        (5, text),
        (5, text),
        (5, None),
        (9, replace_random_words(text, 0, 1)),
        (7, None),
        (None, prose(5)),
    ]
    docs = with_clashing_columns(frame(spark, "doc_id bigint, text string", data))
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert rows(deduped_df.select("doc_id", "text", "first")) == [
        (5, text, "extra"),
        (7, None, "extra"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert rows(drop_near_duplicates(documents(spark, []))) == []
