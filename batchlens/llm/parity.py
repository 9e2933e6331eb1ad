"""Parity sketches: small bitmaps that upper-bound the weighted Jaccard similarity of two bags.

Each occurrence of an element flips one bit. Shared elements flip the same bits in both sketches, so
the Hamming distance between sketches is a lower bound on the size of the bags' symmetric
difference. Lengths are powers of two, so a longer sketch can be XOR-folded to match a shorter one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from batchlens.llm.arrays import binary_array, lengths_to_offsets
from batchlens.llm.buckets import Rows
from batchlens.llm.words import Bags

# Minimum sketch size in bits, per element and in total.
BITS_PER_ELEMENT = 4
MIN_SKETCH_BITS = 256


def parity_sketches(bags: Bags) -> pa.Array:
    """Compute the parity sketch of each bag."""
    min_bits = np.maximum(BITS_PER_ELEMENT * bags.sizes, MIN_SKETCH_BITS)
    num_bits = 1 << np.frexp(min_bits - 1)[1].astype(np.int64)
    offsets = lengths_to_offsets(num_bits)
    bag_ids = np.repeat(bags.owners, bags.weights)
    flip_counts = np.zeros(offsets[-1], np.uint8)
    np.add.at(
        flip_counts,
        offsets[bag_ids] + (bags.units & num_bits[bag_ids] - 1),
        np.uint8(1),
    )
    return binary_array(np.packbits(flip_counts & 1), offsets // 8).cast(pa.binary())


def similarity_bounds(
    left: Rows, right: Rows, candidate_mask: np.ndarray
) -> np.ndarray:
    """Return the similarity upper bound for each candidate pair, and 0 for all other pairs.

    Both sides must have a ``size`` column and a ``parity`` sketch column.
    """
    left_lens, right_lens = (
        [len(sketch) for sketch in side["parity"]] for side in (left, right)
    )
    common_length = np.minimum.outer(left_lens, right_lens)
    bounds = np.zeros(candidate_mask.shape)
    for length in np.unique(common_length[candidate_mask]):
        mask = candidate_mask & (common_length == length)
        folded = _fold(right["parity"], length)
        for row in np.flatnonzero(mask.any(axis=1)):
            diff_bits = _fold(left["parity"][row : row + 1], length) ^ folded[mask[row]]
            distance = np.bitwise_count(diff_bits).sum(axis=1, dtype=np.int64)
            total = left["size"][row] + right["size"][mask[row]]
            bounds[row, mask[row]] = (total - distance) / (total + distance)
    return bounds


def _fold(sketches: np.ndarray, length: int) -> np.ndarray:
    """XOR-fold sketches to ``length`` bytes. Shorter sketches produce all-zero rows."""
    folded = np.zeros((len(sketches), length // 8), np.uint64)
    for row, sketch in zip(folded, sketches):
        if len(sketch) >= length:
            np.bitwise_xor.reduce(
                np.frombuffer(sketch, np.uint64).reshape(-1, len(row)), out=row
            )
    return folded
