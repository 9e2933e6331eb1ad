"""Test spherical-cap filters and compare near-duplicate vector detection with brute force."""

from __future__ import annotations

import numpy as np
import pytest

from batchlens.llm import buckets, vector_links
from batchlens.llm.cap_filters import CapFilters, list_decode
from batchlens.llm.vector_dedup import near_duplicate_vectors
from tests.helpers import frame, rows
from tests.llm.corpus import (
    make_vectors_at_cosine,
    find_connected_components,
    with_clashing_columns,
)

SCHEMA = "vec_id bigint, embedding array<float>"


def test_list_decode_matches_brute_force_thresholding():
    products = np.random.default_rng(0).standard_normal((3, 50, 6))
    first, second, third = products
    totals = (
        first[:, :, None, None] + second[:, None, :, None] + third[:, None, None, :]
    )
    totals = totals.reshape(50, -1)
    expected_mask = totals >= np.minimum(totals.max(axis=1, keepdims=True), 3.0)
    assert np.array_equal(list_decode(products, 3.0), np.nonzero(expected_mask))


@pytest.mark.parametrize("dimensions", [3, 64, 256, 4096])
def test_filters_have_high_recall_at_similarity_threshold(dimensions):
    vectors = make_vectors_at_cosine(
        np.random.default_rng(0).standard_normal((1000, dimensions)), 1.0, 1
    )
    codes = CapFilters().draw(dimensions)

    def collision_rate(cosine):
        decoded = (
            codes.decode(side)
            for side in (vectors, make_vectors_at_cosine(vectors, cosine, 2))
        )
        collisions = np.intersect1d(
            *(row_ids << 40 | filter_ids for row_ids, filter_ids in decoded)
        )
        return len(np.unique(collisions >> 40)) / len(vectors)

    assert collision_rate(0.9) > 0.99
    assert collision_rate(0.2) < 0.01


@pytest.mark.parametrize("settings", [{}, {"recall": 1}], ids=["filtered", "exact"])
def test_links_and_components_match_brute_force_with_large_cluster(
    spark, monkeypatch, settings
):
    monkeypatch.setattr(buckets, "TILE_ROWS", 40)
    rng = np.random.default_rng(3)
    base_vectors = rng.standard_normal((150, 64))
    cluster = make_vectors_at_cosine(
        np.tile(base_vectors[0], (150, 1)), rng.uniform(0.97, 0.999, (150, 1)), 4
    )
    near_threshold = make_vectors_at_cosine(
        base_vectors[1:61], np.repeat([0.89, 0.93], 30)[:, None], 5
    )
    chain = [base_vectors[70:71]]
    for step in range(12):
        chain.append(make_vectors_at_cosine(chain[-1], 0.93, 10 + step))
    matrix = np.vstack(
        [base_vectors, cluster, near_threshold, *chain, cluster[:9], cluster[:9]]
    ).astype(np.float32)

    normalized = matrix / np.linalg.norm(matrix.astype(float), axis=1, keepdims=True)
    adjacency = (normalized @ normalized.T >= 0.9) & ~np.eye(
        len(normalized), dtype=bool
    )
    components = find_connected_components(
        range(len(normalized)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (i, adjacency[i].sum(), component_id, i == component_id)
        for i, component_id in components.items()
    ]
    df = frame(spark, SCHEMA, list(enumerate(matrix.tolist())))
    assert rows(near_duplicate_vectors(df, **settings)) == expected


def test_anisotropic_vectors_produce_few_candidate_pairs(spark, monkeypatch):
    pair_counts = []

    def spy_compare_across_groups(members, *args, **kwargs):
        group_sizes = members.groupBy("bucket", "group").count().toPandas()
        bucket_sizes = group_sizes.groupby("bucket")["count"].sum()
        pair_counts.append(
            ((bucket_sizes**2).sum() - (group_sizes["count"] ** 2).sum()) / 2
        )
        return buckets.compare_across_groups(members, *args, **kwargs)

    monkeypatch.setattr(
        vector_links, "compare_across_groups", spy_compare_across_groups
    )
    anisotropic = np.random.default_rng(0).normal(0.7**0.5, 0.3**0.5, (3500, 64))
    matrix = np.vstack(
        [anisotropic, make_vectors_at_cosine(anisotropic[:500], 0.901, 1)]
    ).astype(np.float32)
    normalized = matrix / np.linalg.norm(matrix.astype(float), axis=1, keepdims=True)
    expected_links = (normalized @ normalized.T >= 0.9).sum(axis=1) - 1
    result = near_duplicate_vectors(
        frame(spark, SCHEMA, list(enumerate(matrix.tolist())))
    )
    actual_links = np.array([row[1] for row in rows(result)])
    assert (
        actual_links <= expected_links
    ).all() and actual_links.sum() >= 0.99 * expected_links.sum() >= 990
    assert sum(pair_counts) < 0.05 * len(matrix) ** 2 / 2


def test_oversized_vectors_are_linked_without_padding_other_rows(spark):
    rng = np.random.default_rng(0)
    oversized = rng.standard_normal((1, 300_000))
    vectors = [
        *oversized,
        *make_vectors_at_cosine(oversized, 0.97, 1),
        *rng.standard_normal((5000, 32)),
    ]
    df = frame(
        spark, SCHEMA, [(i, vector.tolist()) for i, vector in enumerate(vectors)]
    )
    result = near_duplicate_vectors(df).where("n_links > 0")
    assert rows(result) == [(0, 1, 0, True), (1, 1, 0, False)]


def test_edge_case_vectors_on_large_table_code_paths(spark, everything_is_large):
    singletons = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf")],
    ]
    near_duplicates = [[3e38, 1e37], [1e-40], [1.0, 0.0, 0.1], [1.0, 0.0, 0.1]]
    data = [
        *enumerate(singletons + near_duplicates),
        (7, near_duplicates[0]),
        (8, None),
        (None, [1.0]),
    ]
    result = near_duplicate_vectors(with_clashing_columns(frame(spark, SCHEMA, data)))
    expected = [(i, 0, i, True) for i in range(7)] + [
        (i, 3, 7, i == 7) for i in range(7, 11)
    ]
    assert rows(result) == expected


def test_empty_input_returns_no_rows(spark):
    assert rows(near_duplicate_vectors(frame(spark, SCHEMA, []))) == []
