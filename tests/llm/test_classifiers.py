"""Tests for the quality and toxicity classifiers on held-out texts. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from batchlens.llm import quality
from batchlens.llm.learning import bounded_sample
from batchlens.llm.letters import letter_stream
from batchlens.llm.sentence_labels import label_sentences
from batchlens.llm.string_kernel import (
    GAP_DECAY,
    ROLE_WEIGHTS,
    MAX_SUBSEQUENCE_SPAN,
    WINDOW_SIZE,
    NystromMap,
)
from batchlens.llm.text_features import features
from batchlens.llm.toxicity import TOXICITY_THRESHOLD, fit_toxicity
from batchlens.session import setting
from tests.helpers import frame, get_physical_plan, rows, capture_write_plans
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_clashing_columns

LABELS_SCHEMA = "doc_id bigint, label int"
INSULTS = ["nitwit", "blockhead", "dimwit", "numskull", "buffoon", "scoundrel"]


def junk(seed):
    words = prose(seed).split()
    return [
        " ".join(f"{word}###" for word in words),
        " ".join(f"{word.upper()}!!" for word in words),
        " | ".join(words),
        " ".join(words[:3] * 30),
    ][seed % 4]


def insulting(seed, words=80, insults=2):
    rng = random.Random(seed)
    tokens = prose(seed, words).split()
    for insult in rng.choices(INSULTS, k=insults):
        tokens.insert(rng.randrange(len(tokens)), insult)
    return " ".join(tokens)


def labelled(spark, negatives, positives):
    labels = list(enumerate([0] * len(negatives) + [1] * len(positives)))
    dirty_labels = [(0, None), (None, 1), (10**9, 1), (1, 7), *labels[-3:]]
    docs = with_clashing_columns(documents(spark, [*negatives, *positives]))
    return docs.union(docs.where("doc_id < 3")), frame(
        spark, LABELS_SCHEMA, labels + dirty_labels
    )


def scores(spark, model, texts):
    scored_df = documents(spark, texts).select("doc_id", model.score())
    return np.array([score for _, score in rows(scored_df)])


@pytest.fixture(scope="module")
def quality_model(spark):
    docs, labels = labelled(
        spark, [*map(junk, range(40)), None], [*map(prose, range(150))]
    )
    return quality.fit_to_labels(quality.extract_features(docs), labels, max_pairs=400)


@pytest.fixture(scope="module")
def toxicity_model(spark):
    clean = [*map(prose, range(400)), *EDGE_CASE_TEXTS]
    return fit_toxicity(
        *labelled(spark, clean, [*map(insulting, range(400, 480)), None])
    )


def test_quality_model_separates_held_out_prose_from_junk(spark, quality_model):
    good_texts = [prose(seed, 20 + seed % 7 * 300) for seed in range(1000, 1060)]
    actual = scores(spark, quality_model, [*good_texts, *map(junk, range(1000, 1040))])
    assert actual[:60].min() >= quality.KEEP_THRESHOLD > actual[60:].max()


def test_quality_model_does_not_truncate_long_text(spark, quality_model):
    prefix = prose(1, 20_000)
    actual = scores(spark, quality_model, [prefix, prefix + " buy### now###" * 100_000])
    assert actual[0] >= quality.KEEP_THRESHOLD > actual[1]


def test_preference_model_ranks_held_out_texts_and_drops_bottom_quantile(spark):
    def make_partly_uppercase_text(seed):
        words = prose(seed, 200).split()
        return " ".join(
            [*map(str.upper, words[: seed % 10 * 20]), *words[seed % 10 * 20 :]]
        )

    docs = documents(spark, map(make_partly_uppercase_text, range(200)))
    pairs = [(a, b) for a in range(50) for b in range(50) if a % 10 < b % 10] + [
        (None, 1),
        (1, -1),
    ]
    preferences = frame(spark, "winner bigint, loser bigint", pairs)
    model = quality.fit_to_preferences(
        quality.extract_features(docs), preferences, reject_share=0.3
    )
    assert model.reject_share == pytest.approx(0.3)
    assert rows(model.keep(docs).select("doc_id")) == [
        (i,) for i in range(200) if i % 10 < 7
    ]


def test_quality_model_matches_reference_bradley_terry_fit_and_quantile(spark):
    texts = [*map(junk, range(30)), *(prose(seed, 20 + seed) for seed in range(70))]
    rng = random.Random(0)
    vectors = features(pa.array(texts)).astype(float)
    pairs = {(rng.randrange(20, 100), rng.randrange(40)) for _ in range(300)}
    differences = np.array(
        [vectors[winner] - vectors[loser] for winner, loser in pairs]
    )
    weights, penalty = np.zeros(vectors.shape[1]), quality._L2_PENALTY
    preconditioner = np.linalg.inv(
        differences.T @ differences / 4 + penalty * np.eye(len(weights))
    )
    for _ in range(20_000):
        residuals = 1 / (1 + np.exp(differences @ weights))
        weights += preconditioner @ (residuals @ differences - penalty * weights)

    docs = documents(spark, texts)
    preferences = frame(spark, "winner long, loser long", [*pairs])
    model = quality.fit_to_preferences(
        quality.extract_features(docs), preferences, reject_share=0.4
    )
    assert model.weights == pytest.approx(weights, abs=1e-5)
    expected_ids = [(i,) for i in sorted(np.argsort(vectors @ weights)[40:])]
    partly_stale_features = quality.extract_features(
        documents(spark, [*texts[:50], *texts[:30]])
    )
    for precomputed_features in (None, partly_stale_features):
        assert (
            rows(model.keep(docs, precomputed_features).select("doc_id"))
            == expected_ids
        )


def make_windows(strings):
    stream, offsets = letter_stream(pa.array(strings), WINDOW_SIZE)
    return stream[offsets[:-1, None] + np.arange(WINDOW_SIZE)]


def reference_kernel(left, right):
    def featurise(text):
        words = enumerate(re.findall(r"[^\W\d]+", text.lower()))
        letters = [
            (letter, n, offset)
            for n, word in words
            for offset, letter in enumerate(word)
        ]
        weights = Counter()
        for indices in combinations(range(len(letters[:WINDOW_SIZE])), 4):
            subsequence, word_ids, offsets = zip(*(letters[i] for i in indices))
            if (span := indices[-1] - indices[0] + 1) <= MAX_SUBSEQUENCE_SPAN:
                num_roles = 1 if word_ids[0] != word_ids[-1] else 2 if offsets[0] else 3
                for role in range(num_roles):
                    weights[subsequence, role] += (
                        GAP_DECAY ** (span - 4) * ROLE_WEIGHTS[role]
                    )
        return weights

    columns = list(map(featurise, right))
    return np.array(
        [[sum(a[u] * b[u] for u in a) for b in columns] for a in map(featurise, left)]
    )


def test_kernel_matches_reference_implementation():
    strings = [
        "a",
        "Cart",
        "c.a.r.t",
        "banana",
        "an ananas",
        "größe",
        "mis 5 sissippi",
        "scar tan",
    ]
    actual = NystromMap(make_windows(strings[1:7])).kernel(make_windows(strings))
    assert actual == pytest.approx(reference_kernel(strings, strings[1:7]), abs=1e-5)


def test_margins_match_dense_kernel_svm_when_all_examples_are_landmarks(monkeypatch):
    monkeypatch.setattr("batchlens.llm.string_kernel._SCAN_LETTERS", 50)
    rng = np.random.default_rng(0)
    strings = ["".join(rng.choice(list("abc "), 6 + i % 14)) for i in range(120)]
    labels = np.where(["abc" in text for text in strings[:60]], 1, -1)
    costs = rng.uniform(1, 3, 60)
    kernel = reference_kernel(strings, strings[:60])
    alphas = np.zeros(60)
    for i in np.tile(np.arange(60), 400):
        gradient = (
            1 - labels[i] * (kernel[i] @ (alphas * labels) - 1) - alphas[i] / costs[i]
        )
        alphas[i] = max(alphas[i] + gradient / (kernel[i, i] + 1 / costs[i]), 0)

    svm = NystromMap(make_windows(strings[:60])).fit_svm(
        make_windows(strings[:60]), labels, costs
    )
    stream, offsets = letter_stream(pa.array(strings), WINDOW_SIZE)
    expected = kernel @ (alphas * labels) - 1
    assert svm.scan(stream)[offsets[:-1]] == pytest.approx(expected, abs=0.01)


def insert_filler(word, rng, filler):
    index = rng.randrange(1, len(word))
    return word[:index] + filler + word[index:]


OBFUSCATIONS = {
    "dotted": lambda word, rng: ".".join(word),
    "spaced": lambda word, rng: " ".join(word),
    "one more letter": lambda word, rng: insert_filler(word, rng, rng.choice("aeqrxz")),
    "one space": lambda word, rng: insert_filler(word, rng, " "),
    "in pairs": lambda word, rng: " ".join(re.findall("..?", word)),
    "between commas": lambda word, rng: f"listen,{word},please",
    "hyphenated": lambda word, rng: f"you-are-such-an-utter-{word}",
}


@pytest.mark.parametrize("disguise", OBFUSCATIONS.values(), ids=OBFUSCATIONS)
def test_detects_unseen_obfuscations(spark, toxicity_model, disguise):
    rng = random.Random(0)
    texts = [
        " ".join(
            [prose(seed), *(disguise(word, rng) for word in rng.sample(INSULTS, 3))]
        )
        for seed in range(2000, 2040)
    ]
    assert (scores(spark, toxicity_model, texts) >= TOXICITY_THRESHOLD).mean() >= 0.95


def test_detects_single_insult_at_every_offset_in_long_token(spark, toxicity_model):
    token = re.sub("[^a-z]", "", prose(3000))[:200]
    texts = [f"{prose(i)} {token[:i]}{INSULTS[i % 6]}{token[i:]}" for i in range(201)]
    *toxic, clean = scores(
        spark, toxicity_model, [*texts, "You nitwit.", f"{prose(0)} {token}"]
    )
    assert min(toxic) >= TOXICITY_THRESHOLD > clean


def test_toxicity_model_classifies_held_out_texts_of_any_length(spark, toxicity_model):
    long_text = prose(7, 100_000)
    clean = [*map(prose, range(1000, 1200)), long_text]
    toxic = [
        *map(insulting, range(1200, 1260)),
        f"{long_text} You nitwit, you buffoon.",
    ]
    actual = scores(spark, toxicity_model, clean + toxic)
    assert actual[: len(clean)].max() < TOXICITY_THRESHOLD <= actual[len(clean) :].min()


def test_model_trained_on_sentences_detects_obfuscated_insults(spark):
    clean = [prose(seed, 8) for seed in range(1500)]
    toxic = [insulting(seed, 8, 1) for seed in range(1500, 1700)]
    model = fit_toxicity(*labelled(spark, clean, toxic))
    obfuscated = [
        "n.i.t.w.i.t",
        "D I M W I T",
        "block-head",
        "numsxkull",
        "bufffoon",
        "sco0undrrel",
    ]
    actual = scores(
        spark, model, [f"Sata {word} of the lobe." for word in [*obfuscated, "nori"]]
    )
    assert actual[:-1].min() >= TOXICITY_THRESHOLD > actual[-1]


@pytest.mark.parametrize("name", ["quality_model", "toxicity_model"])
def test_scores_edge_case_texts_and_keeps_passing_rows_unchanged(spark, request, name):
    model = request.getfixturevalue(name)
    actual = scores(spark, model, EDGE_CASE_TEXTS)
    assert ((actual >= 0) & (actual <= 1)).all() and actual[0] == actual[1] == actual[2]
    docs = with_clashing_columns(documents(spark, [prose(5)]))
    assert rows(model.keep(docs.union(docs))) == 2 * rows(docs)


@pytest.mark.parametrize("labels", [[], [(0, 0)], [(0, 1), (1, 0), (1, 1)]])
def test_keeps_all_rows_when_a_label_class_is_missing(spark, labels):
    docs = documents(spark, map(prose, range(len(labels))))
    labels = frame(spark, LABELS_SCHEMA, labels)
    assert rows(
        quality.fit_to_labels(quality.extract_features(docs), labels).keep(docs)
    ) == rows(docs)
    assert rows(fit_toxicity(docs, labels).keep(docs)) == rows(docs)


def test_label_sentences_does_not_broadcast_vocabulary(spark, monkeypatch):
    data = [(n, 0, f"{prose(n, 9)}\nGood day") for n in range(20)]
    data += [
        (n + 20, 1, f"{prose(n, 9).split()[3]} nitwit\nGood day") for n in range(20)
    ]
    examples = frame(spark, "doc_id bigint, label int, text string", data)
    plans = []
    capture_write_plans(monkeypatch, plans.append)
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        sentences = label_sentences(examples, 1, [4])
        plans.append(get_physical_plan(sentences))
    assert not any("Broadcast" in plan for plan in plans)
    assert rows(sentences.where("label = 1").select("stem")) == [("nitwit ",)] * 20


def test_sample_is_bounded_and_deterministic(spark):
    sample = rows(bounded_sample(spark.range(5000), ["id"], 30))
    assert len(sample) == 30
    assert rows(bounded_sample(spark.range(5000).repartition(3), ["id"], 30)) == sample
