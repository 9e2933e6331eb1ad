"""Test top-k inner product search against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from batchlens.llm import threshold_search
from batchlens.llm.threshold_search import top_inner_products
from batchlens.llm.vectors import quantize
from batchlens.sources.scratch import materialize
from tests.helpers import frame, get_physical_plan, rows, capture_write_plans
from tests.llm.corpus import make_vectors_at_cosine, with_clashing_columns

SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(queries, vectors, k):
    top_k = []
    for query_id, query in queries:
        scores = [
            (
                -max(
                    min(sum(a * b for a, b in zip(query, vector)), 2**63 - 1), -(2**63)
                ),
                vec_id,
            )
            for vec_id, vector in vectors
            if vec_id != query_id
        ]
        ranked = enumerate(sorted(scores)[:k], 1)
        top_k += [(query_id, rank, vec_id, -score) for rank, (score, vec_id) in ranked]
    return sorted(top_k)


@pytest.mark.parametrize("lists", [2, 5])
def test_matches_brute_force_across_tiles_with_ties(spark, monkeypatch, lists):
    monkeypatch.setattr(threshold_search, "BLOCK_COMPONENTS", 400)
    matrix = np.random.default_rng(0).integers(-3, 4, (400, 9))
    matrix[100:230] = matrix[0]
    matrix[7] = 0
    vectors = [(i - 50, vector) for i, vector in enumerate(matrix.tolist())]
    queries = vectors[::7]
    result = top_inner_products(
        frame(spark, SCHEMA, queries),
        frame(spark, SCHEMA, vectors),
        4,
        lists=lists,
        head=1,
    )
    assert rows(result) == brute_force_top_k(queries, vectors, 4)


def test_near_duplicate_cluster_materializes_few_candidates(spark, monkeypatch):
    materialized = []

    def spy_materialize(df, **metrics):
        materialized.append(materialize(df, **metrics))
        return materialized[-1]

    monkeypatch.setattr(threshold_search, "materialize", spy_materialize)
    matrix = np.random.default_rng(1).standard_normal((6000, 64))
    matrix[:2000] = matrix[0]
    vectors = list(
        enumerate(
            np.floor(256 * make_vectors_at_cosine(matrix, 0.995, 2))
            .astype(int)
            .tolist()
        )
    )
    queries = vectors[:10]
    result = top_inner_products(
        frame(spark, SCHEMA, queries), frame(spark, SCHEMA, vectors), 5
    )
    assert rows(result) == brute_force_top_k(queries, vectors, 5)
    (n_candidates,) = (
        table.rows for table in materialized if "unseen" in table.frame.columns
    )
    assert n_candidates < 0.1 * 2000 * len(queries)


def test_oversized_vectors_do_not_pad_other_rows_and_search_takes_two_passes(
    spark, monkeypatch
):
    rng, plans = np.random.default_rng(2), []
    capture_write_plans(monkeypatch, plans.append)
    lengths = [1_000_000, 600_000, *[8] * 20_000]
    vectors = [
        (i, rng.integers(0, 9, length).tolist()) for i, length in enumerate(lengths)
    ]
    result = top_inner_products(
        frame(spark, SCHEMA, vectors[:4]), frame(spark, SCHEMA, vectors), 3
    )
    assert "".join([*plans, get_physical_plan(result)]).count("GroupsInArrow") == 2
    assert rows(result) == brute_force_top_k(vectors[:4], vectors, 3)


def test_edge_case_vectors(spark, everything_is_large):
    valid_rows = [
        (1, [5, -5, 1]),
        (2, []),
        (3, [-7]),
        (4, [2**40, 2**40 + 1, 0]),
        (5, [2**62, -(2**62), 3]),
        (6, [2**20, -(2**20), 1]),
        (7, [2**40 + 1, 2**40, 0]),
    ]
    ignored_rows = [
        (8, None),
        (9, [1, None, 1]),
        (None, [9, 9, 9]),
        valid_rows[0],
        (1, [0, 0, 0]),
    ]
    df = with_clashing_columns(frame(spark, SCHEMA, valid_rows + ignored_rows))
    assert rows(top_inner_products(df, df, 2, head=1)) == brute_force_top_k(
        valid_rows, valid_rows, 2
    )


@pytest.mark.parametrize("vectors", [[], [(1, [1])], [(1, [1]), (2, [-3])]])
def test_fewer_rows_than_k(spark, vectors):
    df = frame(spark, SCHEMA, vectors)
    assert rows(top_inner_products(df, df, 5)) == brute_force_top_k(vectors, vectors, 5)


def test_quantize_rounds_down_and_returns_null_for_invalid_vectors(spark):
    embeddings = [[0.5, -0.001], [float("nan")], [float("-inf")], [1.0, None], None]
    df = frame(spark, "i int, embedding array<float>", list(enumerate(embeddings)))
    quantized = [
        vector for _, vector in rows(df.select("i", quantize("embedding", 256)))
    ]
    assert quantized == [[128, -1], None, None, None, None]
