"""Base class for incremental stores, with helpers for refreshes, upserts and backfills."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchlens.operators.joins import lookup_join
from batchlens.sources.batch_table import BatchTable
from batchlens.sources.scratch import materialize

BACKFILL_BATCHES = 3

# A batch is small if it accounts for at most this fraction of the partitions it appends to.
SMALL_BATCH_SHARE = 0.2


class Store(ABC):
    """A result table stored under ``path``, along with any state needed for incremental updates."""

    path: str
    result: BatchTable

    @abstractmethod
    def load(self, batch_id: str, batch: DataFrame) -> None:
        """Update the result with a batch of raw input, skipping batch IDs already loaded."""

    def read(self) -> DataFrame:
        """Return the result over all batches loaded so far."""
        return self.result.read()


def refresh_partitions(
    target: BatchTable,
    source: BatchTable,
    batch_id: str,
    transform: Callable[[DataFrame], DataFrame],
    key: Sequence[str] = (),
) -> None:
    """Refresh the ``target`` partitions that a batch changed in ``source``.

    If ``transform`` processes each ``key`` value independently, a small batch recomputes only the
    affected keys. For a large batch, filtering to those keys would cost more than it saves.
    """
    if target.has(batch_id):
        return
    changed_partitions = source.changed_by(batch_id)
    if not key or source.share_written_by(batch_id) > SMALL_BATCH_SHARE:
        target.replace(
            batch_id, transform(source.read(changed_partitions)), changed_partitions
        )
        return
    affected_keys = materialize(
        source.read_written_by(batch_id).select(*key).distinct()
    )
    unchanged_rows = lookup_join(
        target.read(changed_partitions), affected_keys, key, "left_anti"
    )
    recomputed_rows = transform(
        lookup_join(source.read(changed_partitions), affected_keys, key, "left_semi")
    )
    target.replace(
        batch_id, unchanged_rows.unionByName(recomputed_rows), changed_partitions
    )
    affected_keys.discard()


def upsert_changed(
    target: BatchTable,
    source: BatchTable,
    batch_id: str,
    transform: Callable[[DataFrame], DataFrame],
    key: Sequence[str],
) -> None:
    """Recompute and append ``target`` rows for only the keys that a batch wrote to ``source``.

    The target's merge rule must let these rows supersede earlier rows with the same key.
    """
    if target.has(batch_id):
        return
    affected_keys = materialize(
        source.read_written_by(batch_id).select(*key).distinct()
    )
    source_rows = source.read(source.changed_by(batch_id)).where(
        source.near(affected_keys.frame)
    )
    target.append(
        batch_id, transform(lookup_join(source_rows, affected_keys, key, "left_semi"))
    )
    affected_keys.discard()


def assign_batches_by_order(
    history: DataFrame, order_col: Column, num_batches: int = BACKFILL_BATCHES
) -> Column:
    """Assign batch numbers in ascending order of the integer ``order_col``, nulls first.

    Each batch gets about the same number of distinct values, so skew does not leave batches empty.
    If there are fewer distinct values than batches, rows sharing a value are split by row hash.
    """
    probabilities = [(i + 1) / num_batches for i in range(num_batches)]
    for sort_key in (
        order_col,
        order_col + assign_batches_by_hash(history, num_batches) / num_batches,
    ):
        upper_bounds = (
            history.select(sort_key.alias("value"))
            .distinct()
            .approxQuantile("value", probabilities, 0.01)
        )
        if len(set(upper_bounds)) == num_batches:
            return sum(
                (
                    F.when(sort_key > bound, 1).otherwise(0)
                    for bound in upper_bounds[:-1]
                ),
                F.lit(0),
            )
    return assign_batches_by_hash(history, num_batches)


def assign_batches_by_arrival(
    lines: DataFrame, num_batches: int = BACKFILL_BATCHES
) -> Column:
    """Assign batch numbers in order of file arrival time."""
    return assign_batches_by_order(lines, F.unix_micros("arrived_at"), num_batches)


def assign_batches_by_hash(
    history: DataFrame, num_batches: int = BACKFILL_BATCHES
) -> Column:
    """Assign batch numbers by row hash, for historical data with no natural ordering."""
    return F.pmod(F.xxhash64(*history.columns), num_batches)


def backfill(
    store: Store,
    history: DataFrame,
    batch_number: Column,
    num_batches: int = BACKFILL_BATCHES,
) -> DataFrame:
    """Load historical data in batches numbered 0 to ``num_batches - 1`` and return the result."""
    for batch_index in range(num_batches):
        store.load(
            f"backfill-{batch_index}", history.where(batch_number == batch_index)
        )
    return store.read()
