"""Find all maximal repetitions (runs) in a sequence using Lyndon arrays (Bannai et al., 2017).

A Lyndon word is lexicographically smaller than all its proper suffixes. Under one of two opposite
symbol orderings, every run contains a period that is the longest Lyndon word starting at its
position. Each position therefore yields one candidate period per ordering, which is extended in
both directions for as long as it repeats.
"""

from __future__ import annotations

import numpy as np
import pandas as pd


def maximal_repetitions(symbols: np.ndarray) -> np.ndarray:
    """Return sorted ``(start, period, length)`` rows for all runs of at least two periods."""
    ranks = pd.factorize(symbols)[0]
    block_ids = _compute_block_ids(ranks)
    root = np.arange(len(ranks))
    runs = []
    for ordering in (ranks, ranks.max(initial=0) - ranks):
        period = lyndon_array(ordering)
        left_lce = _longest_common_extension(
            block_ids, root, root + period, backwards=True
        )
        length = (
            left_lce
            + period
            + _longest_common_extension(block_ids, root, root + period, backwards=False)
        )
        # A run has a Lyndon root in every period; keep only the first to avoid duplicates.
        is_run = (length >= 2 * period) & (left_lce < period)
        runs.append(np.column_stack([root - left_lce, period, length])[is_run])
    return np.unique(np.vstack(runs), axis=0)


def lyndon_array(ranks: np.ndarray) -> np.ndarray:
    """Return the length of the longest Lyndon word starting at each position.

    Implements phase one of Baier's suffix sorting algorithm. Positions are grouped by *context*, a
    Lyndon word starting there, initially a single symbol. Groups are processed in descending order.
    Each member's context is appended to that of the nearest unprocessed position before it, and
    positions with the same extended context form a new group directly above their old one. A
    context is final once its group is processed; no suffixes are actually sorted.
    """
    group_ids = ranks.tolist()
    alphabet_size = int(ranks.max(initial=0)) + 1
    members: list[list[int]] = [[] for _ in range(alphabet_size + 1)]
    for pos, group in enumerate(group_ids):
        members[group].append(pos)
    prev_group = list(range(-1, alphabet_size))
    next_group = list(range(1, alphabet_size + 2))
    context_lengths = [1] * len(ranks)
    prev_unprocessed = list(range(-1, len(ranks)))

    group = alphabet_size
    while (group := prev_group[group]) >= 0:
        extended_lengths = {}
        for pos in members[group]:
            if group_ids[pos] == group:
                end = pos + context_lengths[pos]
                prev_unprocessed[end] = parent = prev_unprocessed[pos]
                if parent >= 0:
                    extended_lengths[parent] = end - parent
        members[group].clear()
        subgroups: dict[tuple[int, int], list[int]] = {}
        for parent, length in extended_lengths.items():
            context_lengths[parent] = length
            subgroups.setdefault((length, group_ids[parent]), []).append(parent)
        for (_, old_group), parents in sorted(subgroups.items(), reverse=True):
            new_group = len(members)
            members.append(parents)
            prev_group.append(old_group)
            next_group.append(next_group[old_group])
            prev_group[next_group[old_group]] = new_group
            next_group[old_group] = new_group
            for parent in parents:
                group_ids[parent] = new_group
    return np.array(context_lengths, np.int64)


def _compute_block_ids(ranks: np.ndarray) -> list[np.ndarray]:
    """Assign equal IDs to equal blocks of length 1, 2, 4, ..., until no block repeats."""
    block_ids = [ranks.astype(np.int32)]
    while block_ids[-1].max(initial=-1) + 1 < len(block_ids[-1]):
        half = 1 << len(block_ids) - 1
        pair_keys = block_ids[-1][:-half].astype(np.int64) << 32 | block_ids[-1][half:]
        block_ids.append(pd.factorize(pair_keys)[0].astype(np.int32))
    return block_ids[:-1]


def _longest_common_extension(
    block_ids: list[np.ndarray], first: np.ndarray, second: np.ndarray, backwards: bool
) -> np.ndarray:
    """Count matching symbols starting at each position pair, or just before it if ``backwards``."""
    match_lengths = np.zeros(len(first), np.int64)
    for level, blocks in reversed(list(enumerate(block_ids))):
        shift = -match_lengths - (1 << level) if backwards else match_lengths
        left, right = first + shift, second + shift
        in_bounds = (left >= 0) & (right < len(blocks))
        is_match = blocks.take(left, mode="clip") == blocks.take(right, mode="clip")
        match_lengths = match_lengths + ((in_bounds & is_match) << level)
    return match_lengths
