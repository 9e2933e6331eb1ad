"""Compute exact pairwise intersection sizes between two lists of sets."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd

from batchlens.llm.arrays import lengths_to_offsets, expand_run_indices

# Cost of counting one match individually, measured in matrix product cells.
CELLS_PER_MATCH = 256

# Approximate number of values processed per batch.
_BATCH = 2**21


def overlaps(
    left_sets: Sequence[np.ndarray], right_sets: Sequence[np.ndarray]
) -> np.ndarray:
    """Return the intersection size of every pair of left and right integer sets.

    Elements shared by many pairs, such as boilerplate, are counted with a dense matrix product. The
    rest are counted by enumerating the pairs that contain them.
    """
    (rows, _), (columns, _) = (
        expand_run_indices(np.array([*map(len, sets)]))
        for sets in (left_sets, right_sets)
    )
    codes, distinct = pd.factorize(np.concatenate([*left_sets, *right_sets]))
    left, right = np.split(codes, [len(rows)])
    right_counts = np.bincount(right, minlength=len(distinct))
    match_counts = np.bincount(left, minlength=len(distinct)) * right_counts
    result = np.zeros((len(left_sets), len(right_sets)), np.int64)
    is_frequent = match_counts > max(
        result.size / CELLS_PER_MATCH, sum(result.shape) / 2
    )

    frequent = np.flatnonzero(is_frequent)
    for batch in np.array_split(
        frequent, len(frequent) * sum(result.shape) // _BATCH + 1
    ):
        code_to_col = np.full(len(distinct), len(batch))
        code_to_col[batch] = np.arange(len(batch))
        left_matrix, right_matrix = (
            np.zeros((n, len(batch) + 1), np.float32) for n in result.shape
        )
        left_matrix[rows, code_to_col[left]] = right_matrix[
            columns, code_to_col[right]
        ] = 1
        result += (left_matrix[:, :-1] @ right_matrix[:, :-1].T).astype(np.int64)

    is_rare = (match_counts > 0) & ~is_frequent
    left_rare = np.flatnonzero(is_rare[left])
    right_rare = np.flatnonzero(is_rare[right])
    postings = columns[right_rare[np.argsort(right[right_rare])]]
    offsets = lengths_to_offsets(right_counts * is_rare)
    for batch in np.array_split(left_rare, match_counts[is_rare].sum() // _BATCH + 1):
        entry, match = expand_run_indices(right_counts[left[batch]])
        cells = (
            rows[batch][entry] * len(right_sets)
            + postings[offsets[left[batch]][entry] + match]
        )
        result += np.bincount(cells, minlength=result.size).reshape(result.shape)
    return result
