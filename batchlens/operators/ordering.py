"""Global row numbers and running totals without shuffling to a single partition."""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from batchlens.operators.joins import EXPANDING_ROWS, lookup_join
from batchlens.session import choose_task_count
from batchlens.sources.scratch import Snapshot, materialize, materialize_if_expensive

# Maximum number of rows a task generates from a single run-length-encoded row.
EXPANSION_ROWS = 250_000


def running_totals(
    frame: DataFrame, order: Sequence[Column | str], **amounts: Column
) -> Snapshot:
    """Add an inclusive cumulative sum column for each integer expression in ``amounts``.

    The result's ``metrics`` hold the grand totals. Rows are range-partitioned by ``order`` and
    summed within each range. Range boundaries are sampled, so the rows are materialized before the
    range totals (one row per task) are converted to offsets. Rows that tie in ``order`` share a
    range; aggregate them into a count first if there can be many.
    """
    partitioned = (
        frame.repartitionByRange(*order)
        .withColumn("_range", F.spark_partition_id())
        .repartitionById(choose_task_count(frame.sparkSession), "_range")
    )
    window = Window.partitionBy("_range").orderBy(*order)
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local_sums = {
        name: F.sum(amount).over(cumulative_window) for name, amount in amounts.items()
    }
    with_local_sums = partitioned.withColumns(
        {**local_sums, "_is_last": F.lead("_range").over(window).isNull()}
    )
    range_totals = F.collect_list(
        F.when(F.col("_is_last"), F.struct("_range", *amounts))
    )
    snapshot = materialize(with_local_sums, ends=F.to_json(range_totals))

    totals_by_range = {
        row["_range"]: row for row in json.loads(snapshot.metrics["ends"])
    }
    range_ids = range(max(totals_by_range, default=0) + 1)
    result_df, totals = snapshot.frame, {}
    for name in amounts:
        subtotals = (
            totals_by_range[index][name] if index in totals_by_range else 0
            for index in range_ids
        )
        offsets = list(accumulate(subtotals, initial=0))
        offsets_sql = ", ".join(f"{offset}L" for offset in offsets)
        result_df = result_df.withColumn(
            name, F.expr(f"{name} + array({offsets_sql})[_range]")
        )
        totals[name] = offsets[-1]
    return Snapshot(
        result_df.drop("_range", "_is_last"), snapshot.rows, snapshot.bytes, totals
    )


def number_rows(
    frame: DataFrame, order: Sequence[Column | str], name: str = "rownum"
) -> DataFrame:
    """Number all rows from 1 in the given order; duplicate rows get consecutive numbers.

    Only distinct rows are sorted. Heavily duplicated rows are then expanded across multiple tasks.
    """
    row_counts = frame.groupBy(*frame.columns).agg(F.count("*").alias("_copies"))
    cumulative_counts = running_totals(row_counts, order, _end=F.col("_copies"))
    runs = cumulative_counts.frame.withColumn("_start", F.expr("_end - _copies + 1"))
    numbered = expand_runs(
        runs, "_start", "_copies", name, total=cumulative_counts.metrics["_end"]
    )
    return numbered.select(name, *frame.columns)


def split_counts(frame: DataFrame, count: str, most: int) -> DataFrame:
    """Split each positive ``count`` into rows of up to ``most``, identified by ``_offset``."""
    offsets = F.sequence(F.lit(0), F.col(count) - 1, F.lit(most))
    return frame.withColumn("_offset", F.explode(offsets)).withColumn(
        count, F.least(F.col(count) - F.col("_offset"), F.lit(most))
    )


def expand_runs(
    runs: DataFrame, start: str, length: str, name: str, total: float = math.inf
) -> DataFrame:
    """Repeat each row ``length`` times, with column ``name`` incrementing from ``start``.

    Lengths must be at least 1. Short runs are exploded without a shuffle; long runs are split and
    repartitioned. Pass ``total``, the sum of the lengths, if known to avoid unnecessary tasks.
    """
    runs = materialize_if_expensive(runs)
    is_short = F.col(length) <= EXPANSION_ROWS // EXPANDING_ROWS
    chunks = split_counts(runs.where(~is_short), length, EXPANSION_ROWS)
    num_partitions = choose_task_count(runs.sparkSession, total / EXPANSION_ROWS)
    split_runs = chunks.withColumn(start, F.col(start) + F.col("_offset")).drop(
        "_offset"
    )
    balanced_runs = runs.where(is_short).unionByName(
        split_runs.repartition(num_partitions, *split_runs.columns)
    )
    numbers = F.explode(F.sequence(F.col(start), F.col(start) + F.col(length) - 1))
    return balanced_runs.withColumn(name, numbers).drop(start, length)


def join_top_entries(
    requests: DataFrame,
    entries: DataFrame,
    key: Sequence[str],
    order: Sequence[Column | str],
    depth: str,
) -> DataFrame:
    """Join each request to the top ``depth`` entries for its key, sorted by ``order``.

    ``depth`` names a column of positive limits in ``requests``. Entries are numbered once and
    looked up by row number, so the join scales with the requested limits, not the list lengths.
    """
    numbered = running_totals(entries, [*key, *order], _entry=F.lit(1))
    key_ranges = numbered.frame.groupBy(*key).agg(
        F.min("_entry").alias("_start"), F.count("*").alias("_length")
    )
    runs = lookup_join(requests, materialize(key_ranges), key).withColumn(
        "_length", F.least("_length", depth)
    )
    requested_entries = expand_runs(runs, "_start", "_length", "_entry")
    value_cols = [name for name in entries.columns if name not in key]
    return lookup_join(
        requested_entries, numbered.select("_entry", *value_cols), ["_entry"]
    ).drop("_entry")
