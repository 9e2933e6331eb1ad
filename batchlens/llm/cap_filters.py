"""Spherical-cap filters from random product codes (Becker, Ducas, Gama and Laarhoven, 2016).

A filter is a direction that matches the unit vectors in a small cap around it. A code rotates the
space, splits it into blocks and samples a few hundred codewords per block. Each combination of one
codeword per block is a filter. There are millions of them, but those that match a vector can be
enumerated from its inner products with the codewords alone.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np

# Number of synthetic pairs and codes used to estimate how many codes a target recall requires.
_TRIAL_PAIRS = 1000
_TRIAL_CODES = 8


@dataclass(frozen=True)
class CapFilters:
    """Parameters for ``codes`` independent codes of ``words ** blocks`` filters each.

    A vector matches about ``passes`` filters per code. Increasing ``codes`` or ``passes`` improves
    recall. Increasing ``words`` reduces the false positives in each cap.

    Vectors with fewer than ``least_dimensions`` are padded, as their caps would be too narrow for a
    close pair. Those with more than ``most_dimensions`` are reduced by random projection, which
    keeps the codes small and approximately preserves angles.
    """

    codes: int = 32
    blocks: int = 3
    words: int = 256
    passes: float = 3.0
    least_dimensions: int = 48
    most_dimensions: int = 384
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.codes * self.words**self.blocks < 2**63 or self.passes <= 0:
            raise ValueError(
                f"sizes must be positive, and filter numbers fit 63 bits: {self}"
            )

    def words_for(self, num_vectors: int) -> int:
        """Return the codebook size that gives about one vector per cap, assuming uniform data."""
        return math.ceil((num_vectors * self.passes) ** (1 / self.blocks))

    def reaching(self, recall: float, cosine: float, dim: int) -> CapFilters:
        """Return a copy with enough codes to reach ``recall`` for pairs of similarity ``cosine``."""
        rng = np.random.default_rng(self.seed + 1)
        dim = max(dim, 2)
        planes = np.linalg.qr(rng.standard_normal((_TRIAL_PAIRS, dim, 2))).Q
        pair_vectors = planes[:, :, 0], planes @ [cosine, math.sqrt(1 - cosine**2)]
        decoded = map(replace(self, codes=_TRIAL_CODES).draw(dim).decode, pair_vectors)
        collisions = set.intersection(
            *({*zip(rows, filter_ids)} for rows, filter_ids in decoded)
        )
        hits = len({(row, filter_id % _TRIAL_CODES) for row, filter_id in collisions})
        miss_rate = 1 - (hits + 0.5) / (_TRIAL_PAIRS * _TRIAL_CODES + 1)
        return replace(self, codes=math.ceil(math.log(1 - recall, miss_rate)))

    def draw(self, dim: int) -> ProductCodes:
        """Sample codes for ``dim``-dimensional vectors, seeded so every task gets the same ones."""
        rng = np.random.default_rng(self.seed)
        projection = None
        if dim > self.most_dimensions:
            projection = rng.standard_normal((dim, self.most_dimensions))
            dim = self.most_dimensions
        block_dim = -(-max(dim, self.least_dimensions) // self.blocks)
        padded_dim = block_dim * self.blocks
        rotations = [
            np.linalg.qr(rng.standard_normal((padded_dim, dim))).Q.T.astype(np.float32)
            for _ in range(self.codes)
        ]
        shape = self.codes, self.blocks, block_dim, self.words
        codewords = rng.standard_normal(shape, np.float32)
        codewords /= np.linalg.norm(codewords, axis=2, keepdims=True) * self.blocks**0.5
        threshold = cap_height(padded_dim, self.passes / self.words**self.blocks)
        return ProductCodes(projection, rotations, codewords, threshold)


@dataclass(frozen=True)
class ProductCodes:
    """Each code's rotation and codewords, and the inner product threshold for a filter match."""

    projection: np.ndarray | None
    rotations: list[np.ndarray]
    words: np.ndarray
    height: float

    def decode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return every ``(row, filter)`` where the filter's cap contains the row's unit vector.

        A vector outside all caps of a code falls back to that code's nearest filter.
        """
        if self.projection is not None:
            vectors = vectors @ self.projection
            vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        rows, filter_ids = [], []
        for code_idx, (rotation, codewords) in enumerate(
            zip(self.rotations, self.words)
        ):
            subvectors = (vectors.astype(np.float32) @ rotation).reshape(
                len(vectors), len(codewords), -1
            )
            row_idx, combinations = list_decode(
                subvectors.transpose(1, 0, 2) @ codewords, self.height
            )
            rows.append(row_idx)
            filter_ids.append(combinations * len(self.words) + code_idx)
        return np.concatenate(rows), np.concatenate(filter_ids)


def list_decode(
    products: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """List each row's combinations of one codeword per block that score at least ``threshold``.

    The score is the sum of ``products[block, row, word]``. A partial combination is pruned once the
    best codewords of the remaining blocks cannot reach the threshold, so the cost scales with the
    output size. A row's best combination is always included.
    """
    max_products = products.max(axis=2)
    rows = np.arange(products.shape[1])
    combinations = np.zeros(len(rows), np.int64)
    slack = np.maximum(max_products.sum(axis=0) - threshold, 0)
    for shortfall in max_products[:, :, None] - products:
        prefix_idx, word_idx = np.nonzero(shortfall[rows] <= slack[:, None])
        rows = rows[prefix_idx]
        combinations = combinations[prefix_idx] * products.shape[2] + word_idx
        slack = slack[prefix_idx] - shortfall[rows, word_idx]
    return rows, combinations


def cap_height(dim: int, fraction: float) -> float:
    """Return the inner product with a fixed direction that ``fraction`` of unit vectors exceed."""
    heights = np.linspace(1, -1, 20_001)
    tail_mass = np.cumsum((1 - heights**2) ** ((dim - 3) / 2))
    return float(np.interp(fraction, tail_mass / tail_mass[-1], heights))
