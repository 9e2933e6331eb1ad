"""Toxicity classification using a subsequence-kernel SVM trained on labelled sentences.

Each sentence is a bag of overlapping letter windows and takes the score of its most toxic window.
This is a multiple-instance SVM (Andrews et al., 2002): each toxic sentence contributes one positive,
its most discriminative stem, and every window of a clean sentence is a negative. There are too many
negatives to enumerate, so hard negatives are mined from the clean sentences between fits.

A text is classified as toxic if it has one high-confidence hit (a window scoring above those seen in
clean texts), or more borderline hits than expected by chance for its length.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchlens.llm.arrays import (
    as_matrix,
    list_array,
    make_text_udf,
    expand_run_indices,
)
from batchlens.llm.learning import bounded_sample, clean_labels, fit_logistic
from batchlens.llm.letters import letter_stream
from batchlens.llm.sentence_labels import label_sentences
from batchlens.llm.string_kernel import WINDOW_SIZE, KernelMachine, NystromMap
from batchlens.operators.joins import lookup_join
from batchlens.session import cores
from batchlens.sources.scratch import materialize

# Texts scoring at or above this threshold are classified as toxic.
TOXICITY_THRESHOLD = 0.5

# Windows below this margin are considered clean. Consecutive windows above it count as one *hit*.
HIT_MARGIN_THRESHOLD = -0.75

# Log-odds per unit of margin for a single high-confidence hit.
CLEAR_INSULT_SLOPE = 8.0

_TOP_WINDOW_SCHEMA = "struct<margin: float, letters: array<smallint>>"
_NUM_TOP_HITS = 3
_NUM_SUMMARY_FEATURES = _NUM_TOP_HITS + 3


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters and sampling limits. The limits do not apply at inference time."""

    # Maximum labelled texts per class, and maximum sentences per text labelled as toxic.
    max_texts: int = 3_000
    toxic_sentences: int = 6
    # Stem lengths. Evidence is pooled across words that share a prefix of any of these lengths.
    stem_letters: Sequence[int] = (4, 5, 6, 7, 8)
    landmarks: int = 768
    # Number of hard negative mining rounds, and negatives mined per round.
    searches: int = 6
    negatives_per_search: int = 2_000
    # Misclassification costs for a toxic sentence with full evidence and for a clean sentence.
    toxic_cost: float = 0.5
    clean_cost: float = 0.5
    # Target false positive rate: the fraction of clean texts allowed a high-confidence hit.
    false_alarms: float = 0.001


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted SVM with its high-confidence margin threshold and summary feature weights."""

    machine: KernelMachine
    clear_margin: float
    calibration: np.ndarray

    def score(self, text: Column | str = "text") -> Column:
        """Return a toxicity score from 0 to 1 for the full text, without truncation.

        Null texts and texts without letters are scored as empty strings. The score depends only on
        the text, so duplicate rows get the same score.
        """
        return make_text_udf(self._scores, "double")(text)

    def keep(self, docs: DataFrame) -> DataFrame:
        """Filter out rows with toxic ``text``, preserving all columns. Empty input returns no rows."""
        return docs.where(self.score() < TOXICITY_THRESHOLD)

    def _scores(self, texts: pa.Array) -> pa.Array:
        features = _compute_summary_features(self.machine, texts)
        top_hit_logits = CLEAR_INSULT_SLOPE * (features[:, 0] - self.clear_margin)
        logits = np.maximum(top_hit_logits, (features * self.calibration).sum(axis=1))
        return pa.array(np.exp(-np.logaddexp(0, -logits)))


_ALWAYS_CLEAN_MODEL = ToxicityModel(
    KernelMachine(np.zeros(0, int), np.zeros((0, 1)), -1),
    0.0,
    -10 * np.eye(_NUM_SUMMARY_FEATURES)[-1],
)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model on ``(doc_id, text)`` sentences or documents and ``(doc_id, label)`` labels.

    Label 1 means toxic. Null or conflicting labels, texts without letters and other columns are
    ignored. Rows that share an id are deduplicated, keeping the text that sorts first. If either
    class is missing, as with empty input, the returned model classifies every text as clean.
    """
    texts = docs.select("doc_id", "text")
    max_texts = config.max_texts
    valid_labels = materialize(
        clean_labels(labels).join(texts, "doc_id", "semi"), toxic=F.sum("label")
    )
    examples = _sample_training_examples(texts, valid_labels.frame, max_texts)
    machine = _fit_with_hard_negatives(examples, config)
    if machine is None:
        return _ALWAYS_CLEAN_MODEL

    def extract_features(batch: pa.Array) -> pa.Array:
        return list_array(
            _compute_summary_features(machine, batch).ravel(),
            np.full(len(batch), _NUM_SUMMARY_FEATURES),
        )

    features_col = make_text_udf(extract_features, "array<double>")("text").alias(
        "summary"
    )
    rows = examples.select("doc_id", "label", features_col).toArrow().sort_by("doc_id")
    features = as_matrix(rows["summary"], _NUM_SUMMARY_FEATURES)
    is_toxic = rows["label"].to_numpy() == 1
    clear_margin, calibration = _calibrate(features, is_toxic, config)
    # The classes are downsampled at different rates, so correct the intercept for the shift in log-odds.
    num_toxic = valid_labels.metrics["toxic"]
    num_clean = valid_labels.rows - valid_labels.metrics["toxic"]
    calibration[-1] += math.log(max(num_toxic, max_texts) / max(num_clean, max_texts))
    return ToxicityModel(machine, clear_margin, calibration)


def _sample_training_examples(
    texts: DataFrame, labels: DataFrame, max_texts: int
) -> DataFrame:
    clean_sample, toxic_sample = (
        bounded_sample(labels.where(F.col("label") == label), ["doc_id"], max_texts)
        for label in (0, 1)
    )
    sampled_texts = lookup_join(
        texts, materialize(clean_sample.union(toxic_sample)), ["doc_id"], load=1
    )
    repartitioned = sampled_texts.repartition(cores(texts.sparkSession), "doc_id")
    examples = repartitioned.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
    return materialize(examples.where(F.col("text").rlike(r"\p{L}"))).frame


def _fit_with_hard_negatives(
    examples: DataFrame, config: TrainingConfig
) -> KernelMachine | None:
    """Fit on toxic sentences only, then alternate between mining hard negatives and refitting."""
    labelled = label_sentences(examples, config.toxic_sentences, config.stem_letters)
    sentences = materialize(
        labelled.distinct().repartition(cores(examples.sparkSession), "text")
    )
    positives = (
        sentences.frame.where("label = 1")
        .select("stem", "evidence")
        .toArrow()
        .sort_by("stem")
    )
    if len(positives) in (0, sentences.rows):
        return None
    stream, offsets = letter_stream(positives["stem"].combine_chunks(), WINDOW_SIZE)
    stems = _extract_windows(stream, offsets[:-1])
    evidence = positives["evidence"].to_numpy()

    negatives: Counter[bytes] = Counter()
    machine = _fit_svm(stems, evidence, negatives, config)
    for _ in range(config.searches):
        top_window = make_text_udf(
            partial(_max_margin_windows, machine), _TOP_WINDOW_SCHEMA
        )("text")
        candidates = (
            sentences.frame.where("label = 0")
            .select(top_window.alias("worst"))
            .select("worst.*")
        )
        hard_negatives = candidates.orderBy(F.desc("margin"), "letters").limit(
            config.negatives_per_search
        )
        windows = as_matrix(hard_negatives.toArrow()["letters"], WINDOW_SIZE).astype(
            np.uint8
        )
        # Trim each window to its core so the model does not learn from incidental surrounding letters.
        negatives |= Counter(map(bytes, machine.cores(windows)))
        machine = _fit_svm(stems, evidence, negatives, config)
    return machine


def _fit_svm(
    stems: np.ndarray,
    evidence: np.ndarray,
    negatives: Counter[bytes],
    config: TrainingConfig,
) -> KernelMachine:
    """Fit the SVM using the most frequent stems and negatives as Nystrom landmarks.

    Sentences with weak evidence may actually be clean, so they get a lower misclassification cost.
    """
    clean_windows = np.frombuffer(b"".join(negatives), np.uint8).reshape(
        -1, WINDOW_SIZE
    )
    clean_counts = np.fromiter(negatives.values(), float)
    toxic_landmarks = _most_frequent_windows(
        stems, evidence, math.ceil(config.landmarks / 2)
    )
    clean_landmarks = _most_frequent_windows(
        clean_windows, clean_counts, config.landmarks - len(toxic_landmarks)
    )
    toxic_windows, inverse = np.unique(stems, axis=0, return_inverse=True)
    targets = np.repeat([1, -1], [len(toxic_windows), len(clean_windows)])
    toxic_weights = np.bincount(inverse, evidence**2)
    costs = np.append(
        config.toxic_cost * toxic_weights, config.clean_cost * clean_counts
    )
    feature_map = NystromMap(np.vstack([toxic_landmarks, clean_landmarks]))
    return feature_map.fit_svm(
        np.vstack([toxic_windows, clean_windows]), targets, costs
    )


def _most_frequent_windows(
    windows: np.ndarray, weights: np.ndarray, limit: int
) -> np.ndarray:
    unique_windows, inverse = np.unique(windows, axis=0, return_inverse=True)
    return unique_windows[
        np.argsort(-np.bincount(inverse, weights), kind="stable")[:limit]
    ]


def _calibrate(
    features: np.ndarray, is_toxic: np.ndarray, config: TrainingConfig
) -> tuple[float, np.ndarray]:
    """Return the high-confidence margin threshold and the logistic calibration weights.

    The threshold lies a quarter of the way from the ``1 - false_alarms`` quantile of clean texts'
    top margins to the median for toxic texts, and is never below that quantile or zero.
    """
    clean_quantile = np.quantile(features[~is_toxic, 0], 1 - config.false_alarms)
    clear_margin = max(
        0.0, clean_quantile, (3 * clean_quantile + np.median(features[is_toxic, 0])) / 4
    )
    signed_features = np.where(is_toxic, 1, -1)[:, None] * features
    return float(clear_margin), fit_logistic(signed_features, penalty=0.1)


def _extract_windows(stream: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return stream[starts[:, None] + np.arange(WINDOW_SIZE)]


def _scan(
    machine: KernelMachine, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the letter stream, the margin at each position, and each text's window offset.

    Texts are padded on both sides so their first and last letters appear in as many windows as the rest.
    """
    stream, offsets = letter_stream(texts, WINDOW_SIZE)
    stream = np.pad(stream, (WINDOW_SIZE, 0))
    return stream, machine.scan(stream)[: offsets[-1]], offsets


def _max_margin_windows(machine: KernelMachine, texts: pa.Array) -> pa.Array:
    stream, margins, offsets = _scan(machine, texts)
    max_margins = np.maximum.reduceat(margins, offsets[:-1])
    max_positions = np.flatnonzero(margins == np.repeat(max_margins, np.diff(offsets)))
    starts, ends = (
        np.searchsorted(max_positions, bounds) for bounds in (offsets[:-1], offsets[1:])
    )
    windows = _extract_windows(stream, max_positions[(starts + ends) // 2]).astype(
        np.int16
    )
    letters = list_array(windows.ravel(), np.full(len(texts), WINDOW_SIZE))
    return pa.StructArray.from_arrays([max_margins, letters], ["margin", "letters"])


def _compute_summary_features(machine: KernelMachine, texts: pa.Array) -> np.ndarray:
    """Return per-text features: top hit margins, log total hit strength, log length and an intercept."""
    _, margins, offsets = _scan(machine, texts)
    hit_starts = np.flatnonzero(np.diff(margins > HIT_MARGIN_THRESHOLD, prepend=False))[
        ::2
    ]
    peaks = np.maximum.reduceat(margins, hit_starts)
    text_idx = np.searchsorted(offsets, hit_starts) - 1
    peaks = peaks[np.lexsort((-peaks, text_idx))].astype(np.float64)
    _, ranks = expand_run_indices(np.bincount(text_idx, minlength=len(texts)))
    top_margins = np.full((len(texts), _NUM_TOP_HITS), HIT_MARGIN_THRESHOLD)
    is_top = ranks < _NUM_TOP_HITS
    top_margins[text_idx[is_top], ranks[is_top]] = peaks[is_top]
    hit_strength = np.bincount(
        text_idx, (peaks - HIT_MARGIN_THRESHOLD) ** 2, len(texts)
    )
    return np.column_stack(
        [
            top_margins,
            np.log1p(hit_strength),
            np.log(np.diff(offsets)),
            np.ones(len(texts)),
        ]
    )
