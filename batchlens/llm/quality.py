"""Document quality filtering with a Bradley-Terry model, thresholded at a corpus score quantile.

A text's strength is linear in its features, and it is preferred to another with probability
``sigmoid(strength - other strength)``. Fitting therefore reduces to logistic regression on the
feature differences between preferred and rejected texts.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchlens.llm import text_features
from batchlens.llm.arrays import as_matrix, list_array, make_text_udf
from batchlens.llm.learning import bounded_sample, clean_labels, fit_logistic, sigmoid
from batchlens.operators.joins import lookup_join
from batchlens.sources.scratch import materialize

# Minimum score (inclusive) to keep a text. A text exactly at the cutoff gets this score.
KEEP_THRESHOLD = 0.3

# Maximum number of preference pairs used for training.
MAX_PAIRS = 40_000

# Number of opposite-label documents that each labelled document is paired with.
PAIRS_PER_DOCUMENT = 4

# Number of equal-width bins over the strength range. The cutoff is chosen from the bin edges.
QUANTILE_BINS = 2**14

_L2_PENALTY = 0.05
_NUM_FEATURES = len(text_features.FEATURE_NAMES)


@dataclass(frozen=True)
class QualityModel:
    """Feature weights and the strength cutoff that rejected ``reject_share`` of the corpus."""

    weights: tuple[float, ...]
    cutoff: float
    reject_share: float

    def score(self, text: Column | str = "text") -> Column:
        """Score the full, untruncated text from 0 to 1, with ``KEEP_THRESHOLD`` at the cutoff.

        Null text is treated as empty, and duplicate rows get the same score.
        """
        return self.score_features(_features(text))

    def score_features(self, features: Column) -> Column:
        threshold_logit = math.log(KEEP_THRESHOLD / (1 - KEEP_THRESHOLD))
        return sigmoid(
            _linear_score(features, self.weights) - self.cutoff + threshold_logit
        )

    def keep(self, docs: DataFrame, features_df: DataFrame | None = None) -> DataFrame:
        """Filter to rows whose ``text`` scores at least ``KEEP_THRESHOLD``, keeping all columns.

        Features are reused for rows whose id and text digest match a row in ``features_df``.
        Empty input gives an empty result.
        """
        if features_df is None:
            return docs.where(self.score() >= KEEP_THRESHOLD)
        join_keys = ["doc_id", "digest"]
        score = self.score_features(F.col("features"))
        scores = features_df.groupBy(*join_keys).agg(
            F.max(score).alias("score"), F.count("*").alias("rows")
        )
        packed = docs.select("doc_id", _digest(), F.struct(docs["*"]).alias("row"))
        joined = lookup_join(
            packed, materialize(scores), join_keys, "left", load="rows"
        )
        fallback_score = self.score(F.when(F.isnull("score"), F.col("row.text")))
        return joined.where(
            F.coalesce("score", fallback_score) >= KEEP_THRESHOLD
        ).select("row.*")


def extract_features(docs: DataFrame) -> DataFrame:
    """Return ``(doc_id, digest, features)`` per row, materialised because fitting rereads it."""
    return materialize(
        docs.select("doc_id", _digest(), _features("text").alias("features"))
    ).frame


def fit_to_preferences(
    features_df: DataFrame,
    preferences: DataFrame,
    reject_share: float,
    max_pairs: int = MAX_PAIRS,
    num_bins: int = QUANTILE_BINS,
) -> QualityModel:
    """Fit on ``(winner, loser)`` id pairs, rejecting the lowest-scoring ``reject_share`` of rows.

    Pairs with an id missing from ``features_df`` are ignored. Identical texts always fall on the
    same side of the cutoff.
    """
    if not 0 <= reject_share <= 1:
        raise ValueError(f"reject_share must lie between 0 and 1, not {reject_share}")
    weights = _fit_weights(features_df, preferences, max_pairs)
    unlabelled = features_df.withColumn("label", F.lit(None).cast("int"))
    cutoffs, reject_shares, _ = _evaluate_cutoffs(unlabelled, weights, num_bins)
    return _select_best_cutoff(
        np.abs(reject_shares - reject_share), weights, cutoffs, reject_shares
    )


def fit_to_labels(
    features_df: DataFrame,
    labels: DataFrame,
    max_pairs: int = MAX_PAIRS,
    num_bins: int = QUANTILE_BINS,
) -> QualityModel:
    """Fit on ``(doc_id, label)`` rows, ranking label 1 above label 0.

    The cutoff is the corpus score quantile with the fewest misclassified labels. Null and
    conflicting labels are ignored. If either class is missing, all texts score the same and are kept.
    """
    valid_labels = materialize(
        clean_labels(labels).join(features_df, "doc_id", "left_semi")
    )
    weights = _fit_weights(
        features_df, _sample_preference_pairs(valid_labels.frame, max_pairs), max_pairs
    )
    cutoffs, reject_shares, errors = _evaluate_cutoffs(
        lookup_join(features_df, valid_labels, ["doc_id"], "left"), weights, num_bins
    )
    return _select_best_cutoff(
        errors if any(weights) else reject_shares, weights, cutoffs, reject_shares
    )


def _digest() -> Column:
    return F.xxhash64("text").alias("digest")


def _features(text: Column | str) -> Column:
    def extract_batch(texts: pa.Array) -> pa.Array:
        return list_array(
            text_features.features(texts).ravel(), np.full(len(texts), _NUM_FEATURES)
        )

    return make_text_udf(extract_batch, "array<float>")(text)


def _linear_score(features: Column, weights: tuple[float, ...]) -> Column:
    products = F.zip_with(
        features, F.lit(list(weights)), lambda value, weight: value * weight
    )
    return F.aggregate(products, F.lit(0.0), lambda acc, product: acc + product)


def _sample_preference_pairs(labels: DataFrame, max_pairs: int) -> DataFrame:
    """Build ``(winner, loser)`` pairs from a sample of each class, cycling the smaller sample."""
    max_per_class = max(max_pairs // PAIRS_PER_DOCUMENT, 1)
    positives, negatives = (
        bounded_sample(
            labels.where(F.col("label") == label), ["doc_id"], max_per_class
        ).toArrow()["doc_id"]
        for label in (1, 0)
    )
    indices = np.arange(
        PAIRS_PER_DOCUMENT * max(len(positives), len(negatives))
        if len(positives) and len(negatives)
        else 0
    )
    shuffled = np.random.default_rng(0).permutation(indices)
    pairs = {
        "winner": positives.take(indices % len(positives)),
        "loser": negatives.take(shuffled % len(negatives)),
    }
    return labels.sparkSession.createDataFrame(pa.table(pairs))


def _fit_weights(
    features_df: DataFrame, preferences: DataFrame, max_pairs: int
) -> tuple[float, ...]:
    id_cols = ["winner", "loser"]
    pairs = materialize(
        bounded_sample(preferences.select(*id_cols), id_cols, max_pairs)
    ).frame
    doc_ids = materialize(
        pairs.select(F.explode(F.array(*id_cols)).alias("doc_id")).distinct()
    )
    matched = lookup_join(features_df, doc_ids, ["doc_id"], "left_semi", load=1)
    doc_features = (
        matched.groupBy("doc_id").agg(F.min("features").alias("features")).toArrow()
    )
    sorted_pairs = pairs.toArrow().sort_by([(col, "ascending") for col in id_cols])
    indices = pa.table(
        {col: pc.index_in(sorted_pairs[col], doc_features["doc_id"]) for col in id_cols}
    ).drop_null()
    features = as_matrix(doc_features["features"], _NUM_FEATURES).astype(np.float64)
    differences = features[indices["winner"]] - features[indices["loser"]]
    return tuple(fit_logistic(differences, _L2_PENALTY).tolist())


def _evaluate_cutoffs(
    df: DataFrame, weights: tuple[float, ...], num_bins: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return evenly spaced cutoffs with the rejected share and misclassification count of each."""
    strengths = materialize(
        df.select("label", _linear_score(F.col("features"), weights).alias("strength")),
        low=F.min("strength") - 1,
        high=F.max("strength") + 1,
    )
    low, high = (
        (strengths.metrics[bound] for bound in ("low", "high"))
        if strengths.rows
        else (-1, 0)
    )
    bin_id = F.floor((F.col("strength") - low) / (high - low) * num_bins)
    histogram = strengths.frame.groupBy(bin_id).agg(
        F.count("*"), F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)
    )
    bin_ids, *counts = (column.to_numpy() for column in histogram.toArrow().columns)
    cum_total, cum_positive, cum_negative = (
        np.bincount(bin_ids + 1, n, num_bins + 1).cumsum() for n in counts
    )
    cutoffs = np.linspace(low, high, num_bins + 1)
    return (
        cutoffs,
        cum_total / max(strengths.rows, 1),
        cum_positive + cum_negative[-1] - cum_negative,
    )


def _select_best_cutoff(
    cost: np.ndarray,
    weights: tuple[float, ...],
    cutoffs: np.ndarray,
    reject_shares: np.ndarray,
) -> QualityModel:
    best_indices = np.flatnonzero(cost == cost.min())
    median_idx = best_indices[len(best_indices) // 2]
    return QualityModel(
        weights, float(cutoffs[median_idx]), float(reject_shares[median_idx])
    )
