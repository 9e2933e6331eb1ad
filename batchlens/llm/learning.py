"""Shared classifier utilities: label cleaning, bounded sampling and a small logistic regression."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_HASH_RANGE = 2**40


def clean_labels(labels: DataFrame) -> DataFrame:
    """Return one ``(doc_id, label)`` per document, dropping non-binary and conflicting labels."""
    valid_labels = labels.select("doc_id", F.col("label").cast("int")).where(
        "label IN (0, 1)"
    )
    unanimous_label = F.expr("if(min(label) = max(label), min(label), NULL) AS label")
    return valid_labels.groupBy("doc_id").agg(unanimous_label).dropna()


def bounded_sample(
    df: DataFrame, key_columns: Sequence[str], max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` rows with the smallest key hashes. Reads ``df`` twice."""
    key_hash = F.pmod(F.xxhash64(*key_columns), F.lit(_HASH_RANGE))
    # Prefilter by hash so that the final sort only sees about twice the sample size.
    fraction = min((2 * max_rows + 100) / max(df.count(), 1), 1.0)
    return (
        df.where(key_hash < fraction * _HASH_RANGE)
        .orderBy(key_hash, *key_columns)
        .limit(max_rows)
    )


def sigmoid(value: Column) -> Column:
    return 1 / (1 + F.exp(-value))


def fit_logistic(signed_features: np.ndarray, penalty: float) -> np.ndarray:
    """Fit L2-regularised logistic regression with Newton's method and return the weights.

    Minimises ``sum(log(1 + exp(-signed_features @ w))) + penalty * sum(w**2) / 2``.
    """
    weights = np.zeros(signed_features.shape[1])

    def loss(candidate: np.ndarray) -> float:
        return (
            np.logaddexp(0, -signed_features @ candidate).sum()
            + penalty * candidate @ candidate / 2
        )

    for _ in range(100):
        error_prob = np.exp(-np.logaddexp(0, signed_features @ weights))
        hessian = signed_features.T * (
            error_prob * (1 - error_prob)
        ) @ signed_features + penalty * np.eye(len(weights))
        step = np.linalg.solve(
            hessian, error_prob @ signed_features - penalty * weights
        )
        current_loss = loss(weights)
        while loss(weights + step) > current_loss:
            step /= 2
        weights = weights + step
        if np.abs(step).max() < 1e-7:
            break
    return weights
