"""BagMinHash signatures of multisets (Ertl, 2018).

Each unit of an element's weight has its own Poisson process, whose points are assigned to random
signature components, and each component keeps its minimum point. Two bags then agree on a
component with a probability equal to their weighted Jaccard similarity.

To avoid iterating over every unit of weight, a single process represents a range of units. It is
split in two only while its next point is small enough to lower some component.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from batchlens.llm.arrays import SPLITMIX_GAMMA, mix, uniform, expand_run_indices
from batchlens.llm.words import Bags

# Target number of points per iteration. Once few processes remain, each samples several at a time.
_POINTS_PER_STEP = 2**14


class _PoissonProcesses(NamedTuple):
    """Processes over ``width`` weight levels, of which the first ``held`` lie within the weight."""

    owner: np.ndarray
    state: np.ndarray
    point: np.ndarray
    width: np.ndarray
    held: np.ndarray

    def where(self, condition: np.ndarray) -> _PoissonProcesses:
        indices = np.flatnonzero(condition)
        return _PoissonProcesses(*(column[indices] for column in self))


def compute_signatures(bags: Bags, num_hashes: int) -> np.ndarray:
    """Return one signature of ``num_hashes`` components per bag, all infinite for an empty bag."""
    signatures = np.full((bags.texts, num_hashes), np.inf)
    active = _init_root_processes(bags)
    while len(active.owner):
        is_range = active.width > 1
        if is_range.any():
            parts = _update_signatures(
                active.where(~is_range), signatures
            ), *_split_processes(active.where(is_range))
            active = _PoissonProcesses(*map(np.concatenate, zip(*parts)))
        else:
            active = _update_signatures(active, signatures)
        active = active.where(
            (active.held > 0) & (active.point < signatures.max(axis=1)[active.owner])
        )
    # Round to float32, because the last digit of a logarithm can differ between machines.
    return signatures.astype(np.float32)


def _init_root_processes(bags: Bags) -> _PoissonProcesses:
    """Create a process for each of the ranges (0, 1], (1, 2], (2, 4], ... that a weight reaches."""
    element_idx, exponent = expand_run_indices(np.frexp(bags.weights - 1)[1] + 1)
    lower_bound = (1 << exponent) >> 1
    width = np.maximum(lower_bound, 1).astype(np.int32)
    state = mix(bags.elements[element_idx] << 6 | exponent.view(np.uint64))
    remaining_weight = (bags.weights[element_idx] - lower_bound).astype(np.int32)
    return _PoissonProcesses(
        bags.owners[element_idx],
        state,
        _sample_interarrival_times(state) / width,
        width,
        remaining_weight,
    )


def _split_processes(parents: _PoissonProcesses) -> list[_PoissonProcesses]:
    """Halve each range. A random half inherits the pending point; the other samples a later one."""
    width = parents.width // 2
    random_bit = mix(parents.state) & 1
    children = []
    for half in (0, 1):
        state = mix(parents.state + np.uint64(half + 1))
        point = parents.point + np.where(
            random_bit == half, 0, _sample_interarrival_times(state) / width
        )
        children.append(
            _PoissonProcesses(
                parents.owner, state, point, width, parents.held - half * width
            )
        )
    return children


def _update_signatures(
    leaves: _PoissonProcesses, signatures: np.ndarray
) -> _PoissonProcesses:
    """Update ``signatures`` in place from single-level processes, and advance those processes."""
    num_hashes = signatures.shape[1]
    steps = int(np.clip(_POINTS_PER_STEP // max(len(leaves.owner), 1), 1, num_hashes))
    states = (
        leaves.state + SPLITMIX_GAMMA * np.arange(steps + 1, dtype=np.uint64)[:, None]
    )
    bits = mix(states[:-1])
    points = np.vstack([leaves.point, _sample_interarrival_times(bits)])
    for step in range(steps):
        points[step + 1] += points[step]
    components = (bits.view(np.int64) & 0xFFFFFF) * num_hashes >> 24
    np.minimum.at(
        signatures.ravel(),
        (leaves.owner * num_hashes + components).ravel(),
        points[:-1].ravel(),
    )
    return leaves._replace(state=states[-1], point=points[-1])


def _sample_interarrival_times(bits: np.ndarray) -> np.ndarray:
    """Sample the exponential interarrival times of a unit-rate Poisson process."""
    return -np.log(uniform(bits))
