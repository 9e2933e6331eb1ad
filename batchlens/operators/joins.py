"""Skew-aware equi-joins that distribute hot keys across partitions.

Adaptive query execution (AQE) splits a skewed join only when it reads two plain shuffles. It also
detects skew by input size, so it misses small keys that fan out to billions of rows. These joins
broadcast a side whose measured size is small, and otherwise count rows per key and salt the hot
keys. Salts are hashes of row content, so partitioning is deterministic across task retries.
Duplicate rows get the same salt, so aggregate them into a count before joining.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F

from batchlens.session import cores, choose_task_count
from batchlens.sources.scratch import Snapshot, materialize, materialize_if_expensive

# Broadcast threshold, compared with a table's measured, uncompressed size.
BROADCAST_BYTES = 32 * 2**20

# Target rows per key per task: for a lookup join, and for each side of a many-to-many join.
LOOKUP_SLICE_ROWS = 100_000
TILE_ROWS = 512

# Maximum number of keys to salt, which bounds the size of the broadcast key list. Each remaining
# key accounts for less than 1/10,000 of the work and is joined without salting.
MAX_SPLIT_KEYS = 10_000

# Target rows per task when each row may match hundreds of broadcast rows.
EXPANDING_ROWS = 10_000

# Target fact rows per cached partition in an iterative job.
PLACED_ROWS = 500_000


def can_broadcast(table: Snapshot) -> bool:
    return table.bytes <= BROADCAST_BYTES


def hot_keys(frame: DataFrame, key: Sequence[str], slice_rows: int) -> DataFrame | None:
    """Return the top keys with over ``slice_rows`` rows and their salt counts (``_slices``)."""
    counts = frame.groupBy(*key).agg(
        F.expr(f"ceil(count(*) / {slice_rows}) AS _slices")
    )
    return _heaviest_keys(counts.where("_slices > 1"), F.col("_slices"))


def cluster_by_key(frame: DataFrame, key: Sequence[str]) -> DataFrame:
    """Repartition by key and sort within partitions, salting any hot keys."""
    hot_df = hot_keys(frame, key, LOOKUP_SLICE_ROWS)
    return _repartition_by_salt(
        frame, hot_df, key, choose_task_count(frame.sparkSession)
    ).drop("_slice")


def lookup_join(
    facts: DataFrame,
    table: Snapshot,
    key: Sequence[str],
    how: str = "inner",
    load: str | int | None = None,
) -> DataFrame:
    """Join facts to a lookup table with few rows per key, using an inner or any left join.

    Hot keys are salted unless the table can be broadcast. ``load`` estimates the fact rows per key,
    as a number or a SQL expression over the table's columns. If it is omitted, the facts are
    counted, after being materialized if they are expensive to recompute.
    """
    if can_broadcast(table):
        return facts.join(F.broadcast(table.frame), list(key), how)
    return shuffled_lookup(facts, table, key, how, load)


def shuffled_lookup(
    facts: DataFrame,
    table: Snapshot,
    key: Sequence[str],
    how: str = "inner",
    load: str | int | None = None,
) -> DataFrame:
    """Run :func:`lookup_join` as a sort-merge join.

    This avoids broadcasting the table, which would keep several copies in driver memory.
    """
    if load is None:
        facts = materialize_if_expensive(facts)
        hot_df = hot_keys(facts, key, LOOKUP_SLICE_ROWS)
    elif isinstance(load, int) and load <= LOOKUP_SLICE_ROWS:
        hot_df = None
    else:
        salt_counts = table.frame.selectExpr(
            *key, f"ceil(({load}) / {LOOKUP_SLICE_ROWS}) AS _slices"
        )
        hot_df = _heaviest_keys(
            salt_counts.where("_slices > 1").dropDuplicates(list(key)), F.col("_slices")
        )
    if hot_df is None:
        return facts.join(table.frame.hint("merge"), list(key), how)
    replicated = _replicate_for_salts(table.frame, hot_df, key).hint("merge")
    return (
        _salt_facts(facts, hot_df, key)
        .join(replicated, [*key, "_slice"], how)
        .drop("_slice")
    )


@contextmanager
def repeated_lookup(
    facts: DataFrame, key: Sequence[str], together: Sequence[str], broadcast: bool
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that inner-joins the same facts to a new table on each iteration.

    The facts are partitioned once and cached. Set ``broadcast`` if every table is known to be
    small: the facts are then partitioned by ``together``, the downstream grouping columns, so no
    iteration shuffles. Otherwise they are salted and sorted by the join key, and only the table is
    shuffled. Task overhead recurs on every iteration, so the partition count is sized to the facts.
    """
    if broadcast:
        cached_facts = facts.repartition(cores(facts.sparkSession), *together).persist()
    else:
        hot_df = hot_keys(facts, key, LOOKUP_SLICE_ROWS)
        num_partitions = _target_partition_count(facts)
        cached_facts = _repartition_by_salt(
            facts, hot_df, key, num_partitions
        ).persist()

    def join(table: DataFrame) -> DataFrame:
        if broadcast:
            return cached_facts.join(F.broadcast(table), list(key))
        if hot_df is None:
            return cached_facts.join(
                table.repartition(num_partitions, *key).hint("merge"), list(key)
            )
        replicated = (
            _replicate_for_salts(table, hot_df, key)
            .repartition(num_partitions, *key, "_slice")
            .hint("merge")
        )
        return cached_facts.join(replicated, [*key, "_slice"]).drop("_slice")

    try:
        yield join
    finally:
        cached_facts.unpersist()


@contextmanager
def repeated_cogroup(
    facts: DataFrame, key: str, pack: Callable[[pa.Table], pa.Table], schema: str
) -> Iterator[Callable[[DataFrame], PandasCogroupedOps]]:
    """Yield a function that cogroups the same facts with a new table on each iteration.

    Like :func:`repeated_lookup`, but for processing arrays of many facts per ``bigint`` key. The
    facts are grouped by key and salt, and ``pack`` converts each group to a few rows of ``schema``,
    which are cached. Table rows are replicated for every salt of their key; salts start at 0.
    """
    hot_df = hot_keys(facts, [key], PLACED_ROWS)
    num_partitions = _target_partition_count(facts)
    group_cols = [key, "_slice"]

    def salt_and_repartition(
        frame: DataFrame, salt_fn: Callable[..., DataFrame]
    ) -> DataFrame:
        salted = (
            frame.selectExpr("*", "0L AS _slice")
            if hot_df is None
            else salt_fn(frame, hot_df, [key])
        )
        return salted.repartition(num_partitions, *group_cols)

    def pack_with_key(group: pa.Table) -> pa.Table:
        packed = pack(group)
        for name in group_cols:
            packed = packed.append_column(name, pa.repeat(group[name][0], len(packed)))
        return packed

    groups = salt_and_repartition(facts, _salt_facts).groupBy(*group_cols)
    packed_facts = materialize(
        groups.applyInArrow(pack_with_key, f"{schema}, {key} long, _slice long")
    )
    cached_facts = (
        packed_facts.frame.repartition(num_partitions, *group_cols)
        .sortWithinPartitions(*group_cols)
        .persist()
    )

    def cogroup(table: DataFrame) -> PandasCogroupedOps:
        return cached_facts.groupBy(*group_cols).cogroup(
            salt_and_repartition(table, _replicate_for_salts).groupBy(*group_cols)
        )

    try:
        yield cogroup
    finally:
        cached_facts.unpersist()


def expanding_join(
    left: Snapshot, right: Snapshot, key: Sequence[str], together: Sequence[str]
) -> DataFrame:
    """Run a high-fan-out inner join ahead of an aggregation whose keys include ``together``.

    If both sides are small, neither the join nor the aggregation shuffles the joined rows.
    """
    if can_broadcast(left) and can_broadcast(right):
        return broadcast_expansion(left, right, key, together)
    return tiled_join(left.frame, right.frame, key)


def broadcast_expansion(
    left: Snapshot, right: Snapshot, key: Sequence[str], together: Sequence[str]
) -> DataFrame:
    """Repartition ``left`` by ``together`` and broadcast-join ``right`` to it.

    The caller must check that ``right`` is small enough to broadcast.
    """
    num_partitions = choose_task_count(
        left.frame.sparkSession, left.rows / EXPANDING_ROWS
    )
    partitioned = left.frame.repartition(
        num_partitions, *together
    ).sortWithinPartitions(*together)
    return partitioned.join(F.broadcast(right.frame), list(key))


def tiled_join(left: DataFrame, right: DataFrame, key: Sequence[str]) -> DataFrame:
    """Inner-join on keys that are skewed on either or both sides. Both inputs are read twice.

    Each hot key's Cartesian product is split into tiles that are distributed across tasks.
    """
    return _join_tiles(*_split_into_tiles(left, right, key), key).drop(
        "_down", "_across"
    )


def packed_join(
    left: DataFrame, right: DataFrame, key: Sequence[str], together: Sequence[str]
) -> DataFrame:
    """Run :func:`tiled_join` ahead of an aggregation within the left-side columns ``together``.

    Each key's right rows are shuffled as arrays of about ``TILE_ROWS`` elements. The arrays are
    exploded only after repartitioning by ``together`` (salted for hot keys), so the joined rows
    can be partially aggregated before the next shuffle.
    """
    value_cols = [name for name in right.columns if name not in key]
    batch_counts = materialize(
        right.groupBy(*key).agg(F.expr(f"ceil(count(*) / {TILE_ROWS}) AS _packs"))
    )
    batches = materialize(
        lookup_join(right, batch_counts, key, load=f"_packs * {TILE_ROWS}")
        .groupBy(*key, _hash_salt(right, "_packs"))
        .agg(F.collect_list(F.struct(*value_cols)).alias("_rows"))
        .select(*key, *(F.col("_rows")[name].alias(name) for name in value_cols))
    )
    hot_df = hot_keys(left, together, EXPANDING_ROWS)
    salted_left, partition_cols = left, list(together)
    if hot_df is not None:
        salted_left = _salt_facts(left, hot_df, together)
        partition_cols = [*together, "_slice"]
    joined = tiled_join(salted_left, batches.frame, key).repartition(
        choose_task_count(left.sparkSession), *partition_cols
    )
    exploded = joined.select("*", F.posexplode(value_cols[0]).alias("_entry", "_first"))
    return exploded.select(
        *left.columns, *(F.get(name, "_entry").alias(name) for name in value_cols)
    )


def tiled_pairs(
    rows: DataFrame, key: Sequence[str], name: str, other: str
) -> DataFrame:
    """Return each unordered pair of ``name`` values once per key, with ``name <= other``.

    Only the tiles on and above the diagonal are joined. Other columns must depend on the key alone.
    """
    left, right = (
        side.where("_down <= _across") for side in _split_into_tiles(rows, rows, key)
    )
    renamed_right = right.select(*key, "_down", "_across", F.col(name).alias(other))
    return (
        _join_tiles(left, renamed_right, key)
        .where(f"_down < _across OR {name} <= {other}")
        .withColumns({name: F.least(name, other), other: F.greatest(name, other)})
        .drop("_down", "_across")
    )


def _split_into_tiles(
    left: DataFrame, right: DataFrame, key: Sequence[str]
) -> list[DataFrame]:
    tile_counts = _tile_counts(left, right, key)
    if tile_counts is None:
        return [
            side.selectExpr("*", "0 AS _down", "0 AS _across") for side in (left, right)
        ]
    return [
        _assign_tiles(left, tile_counts, key, own="_down", other="_across"),
        _assign_tiles(right, tile_counts, key, own="_across", other="_down"),
    ]


def _join_tiles(left: DataFrame, right: DataFrame, key: Sequence[str]) -> DataFrame:
    join_keys = [*key, "_down", "_across"]
    num_partitions = choose_task_count(left.sparkSession)
    return left.repartition(num_partitions, *join_keys).join(
        right.repartition(num_partitions, *join_keys).hint("merge"), join_keys
    )


def _heaviest_keys(keys_df: DataFrame, cost: Column) -> DataFrame | None:
    """Return the highest-cost keys with a broadcast hint, or None if there are no keys."""
    top_keys = keys_df.orderBy(cost.desc()).limit(MAX_SPLIT_KEYS).toArrow()
    if not top_keys.num_rows:
        return None
    return F.broadcast(keys_df.sparkSession.createDataFrame(top_keys, keys_df.schema))


def _tile_counts(
    left: DataFrame, right: DataFrame, key: Sequence[str]
) -> DataFrame | None:
    tagged_keys = left.select(*key, F.expr("true AS _is_left")).unionByName(
        right.select(*key, F.expr("false AS _is_left"))
    )
    tile_counts = tagged_keys.groupBy(*key).agg(
        F.expr(f"greatest(ceil(count_if(_is_left) / {TILE_ROWS}), 1) AS _down"),
        F.expr(f"greatest(ceil(count_if(NOT _is_left) / {TILE_ROWS}), 1) AS _across"),
    )
    return _heaviest_keys(
        tile_counts.where("_down > 1 OR _across > 1"), F.expr("double(_down) * _across")
    )


def _assign_tiles(
    side: DataFrame, tile_counts: DataFrame, key: Sequence[str], own: str, other: str
) -> DataFrame:
    return (
        side.join(tile_counts, list(key), "left")
        .withColumn(own, _hash_salt(side, own))
        .withColumn(other, _explode_salts(other))
    )


def _target_partition_count(facts: DataFrame) -> int:
    return max(math.ceil(facts.count() / PLACED_ROWS), cores(facts.sparkSession))


def _repartition_by_salt(
    frame: DataFrame, hot: DataFrame | None, key: Sequence[str], num_partitions: int
) -> DataFrame:
    partition_cols = list(key)
    if hot is not None:
        frame = _salt_facts(frame, hot, key)
        partition_cols = [*key, "_slice"]
    return frame.repartition(num_partitions, *partition_cols).sortWithinPartitions(
        *partition_cols
    )


def _salt_facts(facts: DataFrame, hot: DataFrame, key: Sequence[str]) -> DataFrame:
    with_salt_counts = facts.join(hot, list(key), "left")
    return with_salt_counts.withColumn("_slice", _hash_salt(facts, "_slices")).drop(
        "_slices"
    )


def _replicate_for_salts(
    table: DataFrame, hot: DataFrame, key: Sequence[str]
) -> DataFrame:
    with_salt_counts = table.join(hot, list(key), "left")
    return with_salt_counts.withColumn("_slice", _explode_salts("_slices")).drop(
        "_slices"
    )


def _hash_salt(frame: DataFrame, salt_count_col: str) -> Column:
    # Exclude floating-point columns from the hash because their sums can change on a task retry.
    hash_cols = [
        name
        for name, dtype in frame.dtypes
        if "double" not in dtype and "float" not in dtype
    ]
    return F.pmod(
        F.xxhash64(F.lit(0), *hash_cols), F.coalesce(salt_count_col, F.lit(1))
    )


def _explode_salts(salt_count_col: str) -> Column:
    return F.expr(f"explode(sequence(0, coalesce({salt_count_col}, 1) - 1))")
