"""A gap-weighted subsequence kernel (Lodhi et al., 2002), and a Nyström SVM over it.

The kernel compares *windows* of a letter stream, which can span word boundaries. Similarity is
based on shared four-letter subsequences, with a decay penalty for each skipped letter. Spaces,
digits and punctuation incur no gap penalty, but a subsequence gets a small bonus if it lies within
one word in both windows, and another if it starts that word. Splitting or padding a word therefore
down-weights its subsequences without removing them.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np

from batchlens.llm.arrays import expand_run_indices
from batchlens.llm.letters import ALPHABET_SIZE, WORD_START_FLAG

# Window length and maximum subsequence span, in letters.
WINDOW_SIZE = 12
MAX_SUBSEQUENCE_SPAN = 6

# Factor applied to a subsequence's weight for each skipped letter.
GAP_DECAY = 0.7

# Weight of each subsequence role: anywhere, within a single word, and at the start of that word.
ROLE_WEIGHTS = np.array([1.0, 0.3, 0.3])

_NUM_ROLES = len(ROLE_WEIGHTS)
_SUBSEQUENCE_POSITIONS = np.array(
    [
        pos
        for pos in combinations(range(WINDOW_SIZE), 4)
        if pos[3] - pos[0] < MAX_SUBSEQUENCE_SPAN
    ]
).T
_GAP_COUNTS = _SUBSEQUENCE_POSITIONS[3] - _SUBSEQUENCE_POSITIONS[0] - 3

# Weights are quantised to this step so sliding sums carry no rounding error from earlier input.
_QUANTIZATION_STEP = 2.0**-20

# Batch sizes: letters per scan, and windows per kernel evaluation against the landmarks.
_SCAN_LETTERS = 2**15
_KERNEL_ROWS = 512


@dataclass(frozen=True)
class KernelMachine:
    """A weighted sum of kernel values against landmarks, collapsed to per-subsequence weights.

    ``weights[i, r]`` is the contribution of subsequence ``codes[i]`` with roles 0 through ``r``.
    """

    codes: np.ndarray
    weights: np.ndarray
    bias: float

    def scan(self, stream: np.ndarray) -> np.ndarray:
        """Return the margin of the window starting at each position of a letter stream."""
        prefixes, row = np.unique(self.codes // ALPHABET_SIZE, return_inverse=True)
        prefix_offsets = np.zeros(ALPHABET_SIZE**3, np.int32)
        prefix_offsets[prefixes] = (
            np.arange(1, len(prefixes) + 1) * ALPHABET_SIZE * _NUM_ROLES
        )
        weight_table = np.zeros(
            (len(prefixes) + 1, ALPHABET_SIZE, _NUM_ROLES), np.int32
        )
        weight_table[row + 1, self.codes % ALPHABET_SIZE] = np.round(
            self.weights / _QUANTIZATION_STEP
        )

        padded = np.pad(stream, (0, WINDOW_SIZE + MAX_SUBSEQUENCE_SPAN))
        margins = np.empty(len(stream), np.float32)
        for start in range(0, len(stream), _SCAN_LETTERS):
            batch = padded[
                start : start + _SCAN_LETTERS + WINDOW_SIZE + MAX_SUBSEQUENCE_SPAN
            ]
            sums = _sliding_sums(batch, prefix_offsets, weight_table.ravel())
            margins[start : start + _SCAN_LETTERS] = (
                sums * _QUANTIZATION_STEP + self.bias
            )
        return margins

    def cores(self, windows: np.ndarray) -> np.ndarray:
        """Return the shortest maximum-scoring span of each window, left-aligned and zero-padded."""
        codes, role_counts = _encode_subsequences(windows)
        code_idx = np.searchsorted(self.codes, codes).clip(max=len(self.codes) - 1)
        contributions = (
            self.weights[code_idx, role_counts - 1]
            * (self.codes[code_idx] == codes)
            * GAP_DECAY**_GAP_COUNTS
        )
        spans = [
            (pos, n)
            for n in range(4, WINDOW_SIZE + 1)
            for pos in range(WINDOW_SIZE - n + 1)
        ]
        start, length = np.array(spans).T
        span_scores = contributions @ (
            (_SUBSEQUENCE_POSITIONS[0, :, None] >= start)
            & (_SUBSEQUENCE_POSITIONS[3, :, None] < start + length)
        )
        best_span = (
            span_scores >= span_scores.max(axis=1, keepdims=True) - 1e-6
        ).argmax(axis=1)[:, None]
        aligned = np.take_along_axis(
            windows, (start[best_span] + np.arange(WINDOW_SIZE)) % WINDOW_SIZE, axis=1
        )
        return aligned * (np.arange(WINDOW_SIZE) < length[best_span])


class NystromMap:
    """Nyström feature map: kernel values against landmarks, whitened by their kernel matrix."""

    def __init__(self, landmarks: np.ndarray) -> None:
        landmark_ids, features, values = _features(landmarks)
        order = np.argsort(features, kind="stable")
        self._owners = landmark_ids[order]
        self._features = features[order]
        self._values = values[order]
        self._count = len(landmarks)
        eigvals, eigvecs = np.linalg.eigh(self.kernel(landmarks).astype(np.float64))
        is_significant = eigvals > 1e-3
        self._whitening = (
            eigvecs[:, is_significant] / np.sqrt(eigvals[is_significant])
        ).astype(np.float32)

    def kernel(self, windows: np.ndarray) -> np.ndarray:
        """Compute the kernel matrix between ``windows`` and the landmarks."""
        matrix = np.empty((len(windows), self._count), np.float32)
        for start in range(0, len(windows), _KERNEL_ROWS):
            block = matrix[start : start + _KERNEL_ROWS]
            window_ids, features, values = _features(
                windows[start : start + _KERNEL_ROWS]
            )
            first_match = np.searchsorted(self._features, features)
            query_idx, match_offset = expand_run_indices(
                np.searchsorted(self._features, features, "right") - first_match
            )
            match_idx = first_match[query_idx] + match_offset
            flat_idx = window_ids[query_idx] * self._count + self._owners[match_idx]
            block.flat = np.bincount(
                flat_idx, values[query_idx] * self._values[match_idx], block.size
            )
        return matrix

    def fit_svm(
        self, windows: np.ndarray, signs: np.ndarray, sample_weights: np.ndarray
    ) -> KernelMachine:
        """Minimise the squared hinge loss, weighted by ``sample_weights``, with Newton's method.

        The bias is fixed at -1 so that windows unlike any landmark are classified as clean.
        """
        signed_features = np.empty((len(windows), self._whitening.shape[1]), np.float32)
        for start in range(0, len(windows), _KERNEL_ROWS):
            batch = slice(start, start + _KERNEL_ROWS)
            signed_features[batch] = self.kernel(windows[batch]) @ self._whitening
        signed_features *= signs[:, None]
        target_margins = (1 + signs).astype(np.float32)

        def loss(weights: np.ndarray) -> float:
            return (
                sample_weights
                @ np.maximum(target_margins - signed_features @ weights, 0) ** 2
                + weights @ weights
            )

        weights = np.zeros(signed_features.shape[1], np.float32)
        for _ in range(30):
            is_active = signed_features @ weights <= target_margins
            active_rows = signed_features[is_active]
            sqrt_weights = np.sqrt(sample_weights[is_active]).astype(np.float32)
            active_rows *= sqrt_weights[:, None]
            rhs = sqrt_weights * target_margins[is_active] @ active_rows
            solution = np.linalg.solve(
                active_rows.T @ active_rows + np.eye(len(weights)), rhs
            )
            del active_rows
            step = solution.astype(np.float32) - weights
            prev_loss = loss(weights)
            while loss(weights + step) > prev_loss:
                step /= 2
            weights += step
            if loss(weights) > prev_loss * (1 - 1e-4):
                break
        return self._fold(self._whitening @ weights)

    def _fold(self, landmark_weights: np.ndarray) -> KernelMachine:
        codes, row = np.unique(self._features // _NUM_ROLES, return_inverse=True)
        weights = np.zeros((len(codes), _NUM_ROLES))
        contributions = self._values * landmark_weights[self._owners]
        np.add.at(weights, (row, self._features % _NUM_ROLES), contributions)
        return KernelMachine(codes, (weights * ROLE_WEIGHTS).cumsum(axis=1), -1.0)


def _encode_subsequences(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each subsequence's integer code and role count (0 if it contains padding)."""
    word_starts, letters = np.divmod(windows.astype(np.int32), WORD_START_FLAG)
    codes = sum(
        letters[:, pos] * ALPHABET_SIZE ** (3 - i)
        for i, pos in enumerate(_SUBSEQUENCE_POSITIONS)
    )
    word_ids = word_starts.cumsum(axis=1)
    first = _SUBSEQUENCE_POSITIONS[0]
    last = _SUBSEQUENCE_POSITIONS[3]
    role_counts = 1 + (word_ids[:, first] == word_ids[:, last]) * (
        1 + word_starts[:, first]
    )
    return codes, role_counts * (letters[:, _SUBSEQUENCE_POSITIONS] > 0).all(axis=1)


def _features(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the feature map as sparse COO ``(window, feature, value)``; duplicates are additive."""
    codes, role_counts = _encode_subsequences(windows)
    window_ids, subseq_idx, role = np.nonzero(
        role_counts[:, :, None] > np.arange(_NUM_ROLES)
    )
    values = GAP_DECAY ** _GAP_COUNTS[subseq_idx] * ROLE_WEIGHTS[role]
    return window_ids, codes[window_ids, subseq_idx] * _NUM_ROLES + role, values


def _sliding_sums(
    stream: np.ndarray, prefix_offsets: np.ndarray, weight_table: np.ndarray
) -> np.ndarray:
    """Sum the subsequence weights in each window, sharing lookups across overlapping windows."""
    word_starts, letters = np.divmod(stream.astype(np.int32), WORD_START_FLAG)
    word_ids = word_starts.cumsum()
    size = len(stream) - MAX_SUBSEQUENCE_SPAN

    def lead(values: np.ndarray, offset: int) -> np.ndarray:
        return values[offset : offset + size]

    rows = []
    for second, third in combinations(range(1, MAX_SUBSEQUENCE_SPAN - 1), 2):
        pair_code = lead(letters, 0) * ALPHABET_SIZE + lead(letters, second)
        rows.append(
            (
                third,
                prefix_offsets.take(pair_code * ALPHABET_SIZE + lead(letters, third)),
            )
        )
    sums = np.zeros(size - WINDOW_SIZE)
    for last in range(3, MAX_SUBSEQUENCE_SPAN):
        role = (lead(word_ids, 0) == lead(word_ids, last)) * (1 + lead(word_starts, 0))
        column = lead(letters, last) * _NUM_ROLES + role
        weights = sum(
            weight_table.take(row + column) for third, row in rows if third < last
        )
        cum_weights = np.append(0, weights.cumsum(dtype=np.int64))
        window_sums = (
            cum_weights[WINDOW_SIZE - last :] - cum_weights[: last - WINDOW_SIZE]
        )
        sums += GAP_DECAY ** (last - 3) * window_sums[: len(sums)]
    return sums
