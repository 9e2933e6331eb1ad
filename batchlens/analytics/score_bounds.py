"""Prune each user's top-n candidates using score bounds from their rated items' top neighbours.

This runs on executors. Each input row is one rating with its item's *head*: the most frequently
co-rated items (``partners``) and their ``counts``. Any omitted neighbour has a count below ``cut``,
or an equal count and an id above ``cut_id``. An untruncated head has a ``cut`` of 0.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

CONTENDERS = """user_id bigint, item_id bigint, known double, rated_id bigint, term double,
                missing array<struct<rated_id: bigint, rating: double>>"""

# Target number of products per chunk.
_PRODUCTS = 2**17

# Relative tolerance for floating-point differences caused by summation order.
_ROUNDING = 1e-9


def contenders(
    top_n: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield candidates guaranteed to include each user's ``top_n``, from rows grouped by user.

    ``known`` is the partial score from the heads. ``term`` is its largest contribution and comes
    from ``rated_id``, with ties broken by the smaller id. ``missing`` lists the ratings whose
    co-occurrence counts with the item are still unknown. A user whom the bounds do not resolve gets
    one sentinel row with a null ``item_id``.
    """
    for rows in _rebatch_by_user(batches):
        yield _compute_score_bounds(top_n, rows)


def _rebatch_by_user(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch on user boundaries, buffering the last user, whose rows may span the next batch."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.Table.from_batches([*buffered, batch])
        starts = np.flatnonzero(_run_start_mask(rows["user_id"].to_numpy()))
        chunk_ids = (
            pc.list_value_length(rows["partners"]).to_numpy().cumsum()[starts]
            // _PRODUCTS
        )
        boundaries = np.union1d(starts[_run_start_mask(chunk_ids)], starts[-1:])
        yield from (rows[start:end] for start, end in zip(boundaries, boundaries[1:]))
        buffered = rows[boundaries[-1] :].to_batches()
    if buffered:
        yield pa.Table.from_batches(buffered)


def _compute_score_bounds(top_n: int, rows: pa.Table) -> pa.RecordBatch:
    """Bound each score and prune against the user's ``top_n``-th largest lower bound."""
    columns = "user_id", "rated_id", "rating", "cut", "cut_id"
    user_id, rated_id, rating, cutoff, cutoff_id = (
        rows[name].to_numpy() for name in columns
    )
    user_starts = np.flatnonzero(_run_start_mask(user_id))
    row_user = _run_start_mask(user_id).cumsum() - 1

    # Pack each (user, item) pair into one key. Rated items get keys too, so they can be masked out.
    row_idx = pc.list_parent_indices(rows["partners"].combine_chunks()).to_numpy()
    item_idx, item_ids = pd.factorize(
        np.append(pc.list_flatten(rows["partners"]), rated_id), sort=True
    )
    keys, pair_idx = np.unique(
        np.append(row_user[row_idx], row_user) << 32 | item_idx, return_inverse=True
    )
    pair_idx, rated_pairs = np.split(pair_idx, [len(row_idx)])
    pair_user = keys >> 32
    item_id = item_ids[keys & 0xFFFFFFFF]

    def sum_by_pair(terms: np.ndarray) -> np.ndarray:
        return np.bincount(pair_idx, terms, len(keys)).astype(np.float64)

    def sum_omitted(terms: np.ndarray) -> np.ndarray:
        return np.add.reduceat(terms, user_starts)[pair_user] - sum_by_pair(
            terms[row_idx]
        )

    max_gain = np.maximum(rating, 0) * cutoff
    max_loss = np.minimum(rating, 0) * cutoff
    products = rating[row_idx] * pc.list_flatten(rows["counts"]).to_numpy()
    known_score = sum_by_pair(products)
    lower = known_score + sum_omitted(max_loss)
    upper = known_score + sum_omitted(max_gain)
    lower[rated_pairs] = upper[rated_pairs] = -np.inf

    order = np.lexsort((-lower, pair_user))
    pair_offsets = np.searchsorted(pair_user, np.arange(len(user_starts) + 1))
    nth = order[np.minimum(pair_offsets[:-1] + top_n, pair_offsets[1:]) - 1]
    threshold = np.where(np.diff(pair_offsets) >= top_n, lower[nth], -np.inf)
    nth_id = item_id[nth]
    is_top_n = (lower > threshold[pair_user]) | (lower == threshold[pair_user]) & (
        item_id <= nth_id[pair_user]
    )
    is_candidate = is_top_n | (upper > lower) & (
        upper >= (threshold - _ROUNDING * np.abs(threshold))[pair_user]
    )
    is_candidate[rated_pairs] = False

    # An item in none of the heads scores at most tail_bound, and only reaches it if its id is above
    # the cutoff ids.
    tail_bound = np.add.reduceat(max_gain, user_starts)
    is_truncated = np.maximum.reduceat(cutoff, user_starts) > 0
    max_cutoff_id = np.maximum.reduceat(
        np.where(max_gain > 0, cutoff_id, np.iinfo(np.int64).min), user_starts
    )
    is_resolved = (
        ~is_truncated
        | (threshold > tail_bound)
        | (threshold == tail_bound) & (nth_id <= max_cutoff_id)
    )
    # Looking up the missing counts must not cost more than processing the heads did.
    num_missing = sum_omitted(np.sign(cutoff)).astype(np.int64) * is_candidate
    is_resolved &= np.bincount(pair_user, num_missing) <= np.bincount(
        row_user[row_idx], minlength=len(user_starts)
    )

    is_selected = is_candidate & is_resolved[pair_user]
    selected = np.flatnonzero(is_selected)
    term_idx = np.flatnonzero(is_selected[pair_idx])
    term_idx = term_idx[
        np.lexsort(
            (rated_id[row_idx[term_idx]], -products[term_idx], pair_idx[term_idx])
        )
    ]
    max_term_idx = term_idx[np.searchsorted(pair_idx[term_idx], selected)]

    num_ratings = np.diff(user_starts, append=len(row_user))[pair_user[selected]] * (
        num_missing[selected] > 0
    )
    term_pair = np.repeat(selected, num_ratings)
    term_row = (
        user_starts[pair_user[term_pair]]
        + np.arange(len(term_pair))
        - np.searchsorted(term_pair, term_pair)
    )
    known_keys = (pair_idx << 32 | row_idx)[num_missing[pair_idx] > 0]
    term_row = term_row[
        (cutoff[term_row] > 0) & ~pd.Index(term_pair << 32 | term_row).isin(known_keys)
    ]

    output_pairs = np.append(selected, pair_offsets[:-1][~is_resolved])
    is_sentinel = np.arange(len(output_pairs)) >= len(selected)
    list_offsets = np.append(
        0, (num_missing[output_pairs] * ~is_sentinel).cumsum()
    ).astype(np.int32)
    missing = pa.StructArray.from_arrays(
        [rated_id[term_row], rating[term_row]], ["rated_id", "rating"]
    )
    return pa.record_batch(
        {
            "user_id": user_id[user_starts][pair_user[output_pairs]].astype(np.int64),
            "item_id": pa.array(item_id[output_pairs], mask=is_sentinel),
            "known": known_score[output_pairs],
            "rated_id": np.pad(rated_id[row_idx[max_term_idx]], (0, is_sentinel.sum())),
            "term": np.pad(products[max_term_idx], (0, is_sentinel.sum())),
            "missing": pa.ListArray.from_arrays(list_offsets, missing),
        }
    )


def _run_start_mask(values: np.ndarray) -> np.ndarray:
    return np.append(True, values[1:] != values[:-1])
