"""Test rank-one updates and whitening against a dense eigendecomposition."""

from __future__ import annotations

import numpy as np
import pytest

from batchlens.llm import whitening
from batchlens.llm.secular import add_outer_product
from batchlens.llm.whitening import fit_whitening, identity_error
from batchlens.session import setting
from tests.helpers import frame, rows, capture_write_plans
from tests.llm.corpus import with_clashing_columns

SCHEMA = "vec_id bigint, embedding array<double>"
NOISE = np.random.default_rng(0).standard_normal((300, 24))


def table(spark, vectors):
    return frame(spark, SCHEMA, list(enumerate(vectors)))


@pytest.mark.parametrize(
    "updates",
    [
        pytest.param(NOISE, id="even"),
        pytest.param(NOISE * np.logspace(0, -14, 24), id="graded columns"),
        pytest.param(NOISE * np.logspace(-40, 40, 300)[:, None], id="growing rows"),
        pytest.param(NOISE[:, :2] @ NOISE[:2], id="two directions"),
        pytest.param(
            np.vstack([np.eye(24), np.zeros(24), np.ones(24), np.eye(24)]), id="ties"
        ),
        pytest.param(
            np.vstack([np.eye(24) + 1e-14 * NOISE[:24], NOISE[:3]]), id="near ties"
        ),
    ],
)
def test_rank_one_updates_preserve_accuracy_and_orthogonality(updates):
    eigvals, eigvecs = np.zeros(24), np.eye(24)
    for row in updates:
        eigvals, eigvecs = add_outer_product(eigvals, eigvecs, row)
    scatter = updates.T @ updates
    assert np.abs(eigvecs.T @ eigvecs - np.eye(24)).max() < 1e-12
    assert np.abs(eigvecs * eigvals @ eigvecs.T - scatter).max() < 1e-12 * eigvals[-1]
    assert np.abs(eigvals - np.linalg.eigvalsh(scatter)).max() < 1e-12 * eigvals[-1]


@pytest.mark.parametrize("partitions", [1, 7])
def test_components_match_dense_pca_with_large_mean_offset(
    spark, monkeypatch, partitions
):
    monkeypatch.setattr(whitening, "MERGE_FAN_IN", 3)
    monkeypatch.setattr(whitening, "GUARD_VECTORS", 0)
    drift = np.linspace(0, 9, 2000)[:, None]
    matrix = (
        np.random.default_rng(1).standard_normal((2000, 24)) @ NOISE[:24] + drift + 1e7
    )
    centred = matrix - matrix[0] - (matrix - matrix[0]).mean(axis=0)
    eigvals, eigvecs = (
        part[..., ::-1] for part in np.linalg.eigh(centred.T @ centred / 2000)
    )

    df = table(spark, matrix.tolist()).repartitionByRange(partitions, "vec_id")
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "100"):
        model = fit_whitening(df, 5)
    assert model.variances == pytest.approx(eigvals[:5], rel=1e-9)
    assert model.explained == pytest.approx(eigvals[:5] / eigvals.sum(), rel=1e-8)
    signs = np.sign((eigvecs[:, :5] * model.components).sum(axis=0))
    whitened = np.array([row for _, _, row in rows(model.apply(df))])
    assert whitened == pytest.approx(
        centred @ eigvecs[:, :5] * signs / eigvals[:5] ** 0.5, abs=1e-7
    )
    assert identity_error(model.apply(df), 5) < 1e-10


def test_wide_vectors_in_many_small_partitions_need_one_merge_round(spark, monkeypatch):
    matrix = np.random.default_rng(2).standard_normal((800, 160))
    df = table(spark, matrix.tolist()).repartition(80)
    plans = []
    capture_write_plans(monkeypatch, plans.append)
    model = fit_whitening(df, 8)
    eigvals, eigvecs = (
        part[..., ::-1] for part in np.linalg.eigh(np.cov(matrix.T, bias=True))
    )
    assert model.explained == pytest.approx(eigvals[:8] / eigvals.sum(), rel=1e-10)
    assert np.abs(model.components) == pytest.approx(np.abs(eigvecs[:, :8]), abs=1e-9)
    assert sum("_merge(" in plan for plan in plans) == 1


def test_ignores_invalid_vectors_and_drops_zero_variance_components(spark):
    collinear = [[1.0, 2.0, 5.0], [3.0, 2.0, 5.0]] * 2
    invalid = [
        None,
        [],
        [1.0, None, 0.0],
        [float("nan")] * 3,
        [float("inf")] * 3,
        [1.0] * 100_000,
    ]
    df = with_clashing_columns(table(spark, collinear + invalid))
    model = fit_whitening(df)
    assert (model.count, model.explained.tolist()) == (4, [pytest.approx(1)])
    whitened = [row for _, row in rows(model.apply(df).select("vec_id", "whitened"))]
    assert whitened == [pytest.approx([x]) for x in (-1, 1, -1, 1)] + [None] * len(
        invalid
    )


def test_whitens_components_with_equal_variances(spark):
    df = table(spark, np.vstack([np.eye(6), -np.eye(6)]).tolist())
    assert identity_error(fit_whitening(df, 4).apply(df), 4) < 1e-12


@pytest.mark.parametrize("vectors", [[], [None], [[0.1, 0.7]] * 7])
def test_zero_variance_input_has_no_components(spark, vectors):
    model = fit_whitening(table(spark, vectors))
    whitened = model.apply(table(spark, vectors)).select("whitened")
    assert rows(whitened) == [(vector and [],) for vector in vectors]
