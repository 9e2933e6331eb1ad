"""Test token counts and sampled segmentations against brute force and reference tokenizers."""

from __future__ import annotations

import math
import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers.models import Unigram

from batchlens.llm.piece_sampling import decode, encode
from batchlens.llm.pieces import BYTE_SCORE, DEFAULT_MODEL, PieceModel
from batchlens.llm.token_counts import count_tokens
from tests.helpers import frame, rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_clashing_columns

TOY_VOCAB = {
    " ": -2,
    "a": -3,
    "b": -3,
    " a": -4,
    "ab": -2,
    "ba": -4,
    "aba": -7,
    " ab": -4,
    "b a": -1,
}


@pytest.fixture(scope="module")
def model():
    return PieceModel.load()


@pytest.fixture(scope="module")
def toy():
    pieces = [*(bytes([byte]) for byte in range(256)), *map(str.encode, TOY_VOCAB)]
    return PieceModel.of(
        dict(enumerate(pieces)), np.array([BYTE_SCORE] * 256 + [*TOY_VOCAB.values()])
    )


def enumerate_segmentations(text):
    if not text:
        yield ()
    for piece in filter(text.startswith, TOY_VOCAB):
        yield from (
            (piece, *rest) for rest in enumerate_segmentations(text[len(piece) :])
        )


def test_token_counts_match_brute_force_best_segmentation(spark, toy):
    rng = np.random.default_rng(0)
    texts = ["".join(rng.choice(list("aab "), rng.integers(1, 11))) for _ in range(300)]
    expected = [
        min(
            (-sum(map(TOY_VOCAB.get, pieces)), len(pieces))
            for pieces in enumerate_segmentations(f" {text}")
        )[1]
        for text in texts
    ]
    counts_df = count_tokens(documents(spark, texts), toy).select("doc_id", "n_tokens")
    assert rows(counts_df) == list(enumerate(expected))


def test_token_counts_match_huggingface_unigram(spark, model):
    piece_scores = zip(model.pieces.to_pylist(), model.scores.tolist())
    vocabulary = [
        (piece.decode(), score) for piece, score in piece_scores if score > BYTE_SCORE
    ]
    fallback = [("<unk>", -20.0), *((f"<0x{byte:02X}>", -20.0) for byte in range(256))]
    reference = Unigram(fallback + vocabulary, 0, True)
    texts = [
        *EDGE_CASE_TEXTS,
        *map(prose, range(40)),
        prose(0, 50_000),
        "ab" * 2000,
        "def f(x):\n  1",
    ]
    expected = [len(reference.tokenize(f" {text}")) if text else 0 for text in texts]
    docs = with_clashing_columns(documents(spark, texts))
    counts_df = count_tokens(docs.union(docs), model).select("doc_id", "n_tokens")
    assert rows(counts_df) == sorted(2 * list(enumerate(expected)))


def reference_viterbi(model, text):
    """Return the Viterbi token count, assuming every piece occurs in the first 200 bytes."""
    data = f" {text}".encode()
    piece_scores = zip(model.pieces.to_pylist(), model.scores.tolist())
    pieces = {piece: score for piece, score in piece_scores if piece in data[:200]}
    lengths = {*map(len, pieces)} - {0}
    best = [(0.0, 0)]
    for end in range(1, len(data) + 1):
        suffixes = (data[end - n : end] for n in lengths if n <= end)
        candidates = (
            (best[end - len(piece)], pieces[piece])
            for piece in suffixes
            if piece in pieces
        )
        best.append(
            min((cost - score, count + 1) for (cost, count), score in candidates)
        )
    return best[-1][1]


def test_long_character_runs_are_counted_exactly_and_encoded_losslessly(spark, model):
    texts = ["x" * 10**6, "é" + "—" * 10**5, "=" * 30_000, "x" * 30_000]
    result = encode(count_tokens(documents(spark, texts), model), model)
    actual = rows(result.select("doc_id", "n_tokens", "lossless", "piece_ids"))
    assert [row[1:3] for row in actual] == [
        (reference_viterbi(model, text), True) for text in texts
    ]
    assert model.scores[actual[1][3]].min() > BYTE_SCORE


def test_tokenization_is_independent_of_trie_depth(spark, model, monkeypatch):
    docs = documents(
        spark, [*EDGE_CASE_TEXTS, *map(prose, range(30)), "ab" * 100, " " * 200] * 2
    )
    expected = rows(encode(count_tokens(docs, model), model))
    monkeypatch.setattr("batchlens.llm.pieces.TRIE_DEPTH", 3)
    assert rows(encode(count_tokens(docs, model), model)) == expected


def test_load_raises_when_tokenizer_dir_is_unset(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        PieceModel.load()


def test_sampled_segmentations_match_exact_distribution(spark, toy):
    text, n_samples, alpha = "abab aba", 20_000, 0.5
    weights = {
        s: math.exp(alpha * sum(map(TOY_VOCAB.get, s)))
        for s in enumerate_segmentations(f" {text}")
    }
    sampled = encode(documents(spark, [text] * n_samples), toy, alpha=alpha).select(
        "piece_ids"
    )
    observed = Counter(
        tuple(list(TOY_VOCAB)[i - 256] for i in ids) for (ids,) in rows(sampled)
    )
    assert observed.keys() <= weights.keys()
    for pieces, weight in weights.items():
        expected = n_samples * weight / sum(weights.values())
        assert abs(observed[pieces] - expected) <= 4 * math.sqrt(expected) + 2


def test_sampling_depends_on_key_and_seed_but_not_partitioning(spark, model):
    docs = documents(spark, [prose(i % 20) for i in range(40)])

    def sample_piece_ids(df, seed=0):
        encoded = encode(df, model, seed=seed)
        return [ids for _, ids in rows(encoded.select("doc_id", "piece_ids"))]

    baseline = sample_piece_ids(docs.coalesce(1))
    assert sample_piece_ids(docs.repartition(7)) == baseline
    assert baseline[0] != baseline[20]
    assert sample_piece_ids(docs, seed=1) != baseline


def test_encoding_round_trips_through_decode_and_sentencepiece(spark, model):
    rng = np.random.default_rng(1)
    random_texts = ["".join(map(chr, rng.integers(0, 0xD800, 50))) for _ in range(20)]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        "<s> <0x41> </s>",
        prose(0, 400_000),
        "=" * 3000,
    ]
    encoded = encode(with_clashing_columns(documents(spark, texts)), model).drop("text")
    decoded = rows(
        decode(encoded, model).select("doc_id", "text", "lossless", "piece_ids")
    )
    assert [row[:3] for row in decoded] == [
        (i, text, True) for i, text in enumerate(texts)
    ]
    assert [row[3] for row in decoded[:2]] == [None, []]
    reference = sentencepiece.SentencePieceProcessor(
        f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_MODEL}"
    )
    assert [reference.decode(row[3]) for row in decoded[2:]] == texts[2:]


def test_decode_skips_special_and_invalid_ids(spark, model):
    letter_id, invalid_utf8_id = (3 + byte for byte in b"a\xff")
    ids_df = frame(
        spark,
        "piece_ids array<int>",
        [([1, letter_id, None, -5, 10**6, invalid_utf8_id, 2],)],
    )
    assert rows(decode(ids_df, model).select("text")) == [("a\ufffd",)]


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_empty_or_null_input_has_no_tokens(spark, model, texts):
    result = encode(count_tokens(documents(spark, texts), model), model)
    assert rows(result.select("n_tokens", "lossless")) == [(0, True)] * len(texts)
