"""Variable-length vectors for use within a task. Shorter vectors are implicitly zero-padded."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from batchlens.llm.arrays import lengths_to_offsets


class RaggedArray(NamedTuple):
    """Vectors stored as a flat array of values plus the length of each vector."""

    values: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(
        cls, vectors: pa.Array | pa.ChunkedArray | Sequence[np.ndarray]
    ) -> RaggedArray:
        if isinstance(vectors, (pa.Array, pa.ChunkedArray)):
            return cls(
                pc.list_flatten(vectors).to_numpy(),
                pc.list_value_length(vectors).to_numpy(),
            )
        return cls(np.concatenate(vectors), np.array([*map(len, vectors)]))

    def columns(self, start: int, stop: int) -> np.ndarray:
        """Return columns ``start:stop`` of vectors longer than ``start`` as a float64 matrix."""
        if (self.lengths == stop).all():
            return self.values.reshape(-1, stop)[:, start:].astype(
                np.float64, copy=False
            )
        col_indices = np.arange(start, stop)
        offsets = lengths_to_offsets(self.lengths)[:-1]
        row_mask = self.lengths > start
        is_stored = col_indices < self.lengths[row_mask, None]
        matrix = np.zeros(is_stored.shape)
        matrix[is_stored] = self.values[
            (offsets[row_mask, None] + col_indices)[is_stored]
        ]
        return matrix

    def reduce(self, ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Reduce the flat ``values`` per vector with ``ufunc``, returning 0 for empty vectors."""
        result = np.zeros(len(self.lengths), values.dtype)
        is_nonempty = self.lengths > 0
        result[is_nonempty] = ufunc.reduceat(
            values, lengths_to_offsets(self.lengths)[:-1][is_nonempty]
        )
        return result

    def squares(self) -> np.ndarray:
        """Return the squared L2 norm of each vector."""
        return self.reduce(np.add, self.values.astype(np.float64) ** 2)

    def products(self, other: RaggedArray) -> np.ndarray:
        """Compute pairwise inner products with ``other``, using mostly dense column blocks."""
        products = np.zeros((len(self.lengths), len(other.lengths)))
        start = 0
        while (left_mask := self.lengths > start).any() and (
            right_mask := other.lengths > start
        ).any():
            stop = int(
                min(
                    np.median(self.lengths[left_mask]),
                    np.median(other.lengths[right_mask]),
                )
            )
            block = self.columns(start, stop) @ other.columns(start, stop).T
            if block.shape == products.shape:
                products += block
            else:
                products[np.ix_(left_mask, right_mask)] += block
            start = stop
        return products
