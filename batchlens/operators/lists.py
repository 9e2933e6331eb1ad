"""Aggregations that collect a sorted list for each key.

Long lists are built as consecutive segments, each sorted and formatted in its own task. The final
step only concatenates the segments. Spark limits a single value to 2 GB, so larger lists must be
stored as separate segments.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchlens.operators.joins import hot_keys
from batchlens.operators.ordering import running_totals, split_counts
from batchlens.session import choose_task_count

# A list with more entries than this is built in segments.
SEGMENT_ROWS = 100_000

# Maximum size of a list written as one row. A task holds several copies during concatenation.
WHOLE_LIST_BYTES = 256 * 2**20


def check_list_sizes(entries: DataFrame, key: str, text_col: str) -> None:
    """Fail before building any lists if a key's concatenated text is too large for one row."""
    sizes = entries.groupBy(key).agg(F.sum(F.octet_length(text_col) + 1).alias("bytes"))
    for key_value, size in sizes.where(F.col("bytes") > WHOLE_LIST_BYTES).take(1):
        raise ValueError(
            f"the list of {key_value!r} takes {size:,} bytes; write it with --segments"
        )


def collect_sorted_lists(
    rows: DataFrame,
    key: str,
    entry: Column,
    sep: str | None = None,
    segments: bool = False,
) -> DataFrame:
    """Return ``(key, entries)`` with each key's ``entry`` values in ascending order.

    ``entries`` is an array, or a delimited string if ``sep`` is given. With ``segments``, the
    result is ``(key, segment, entries)``, and long lists span several rows numbered in list order.
    """

    def format_entries(entries: Column) -> Column:
        return (entries if sep is None else F.array_join(entries, sep)).alias("entries")

    rows = rows.select(key, entry.alias("entry"))
    hot_df = hot_keys(rows, [key], SEGMENT_ROWS)
    short_list_rows = rows if hot_df is None else rows.join(hot_df, key, "left_anti")
    short_lists = short_list_rows.groupBy(key).agg(
        format_entries(F.sort_array(F.collect_list("entry")))
    )
    if segments:
        short_lists = short_lists.select(key, F.lit(0).alias("segment"), "entries")
    if hot_df is None:
        return short_lists

    sorted_entries = F.sort_array(F.collect_list(F.struct("entry", "copies")))
    expanded_entries = F.flatten(
        F.transform(sorted_entries, lambda x: F.array_repeat(x["entry"], x["copies"]))
    )
    entry_counts = (
        rows.join(hot_df, key, "left_semi")
        .groupBy(key, "entry")
        .agg(F.expr("count(*) copies"))
    )
    chunks = split_counts(entry_counts, "copies", SEGMENT_ROWS)
    cumulative_counts = running_totals(
        chunks, [key, "entry", "_offset"], end=F.col("copies")
    ).frame
    long_lists = (
        cumulative_counts.selectExpr(
            key, "entry", "int(copies) copies", f"int(end DIV {SEGMENT_ROWS}) segment"
        )
        .repartition(choose_task_count(rows.sparkSession), key, "segment")
        .groupBy(key, "segment")
        .agg(format_entries(expanded_entries))
    )
    if not segments:
        long_lists = long_lists.groupBy(key).agg(
            concat_segments("entries", sep).alias("entries")
        )
    return short_lists.unionByName(long_lists)


def concat_segments(value_col: str, sep: str | None = None) -> Column:
    """Return an aggregate concatenating arrays, or strings with ``sep``, in ``segment`` order."""
    sorted_segments = F.sort_array(F.collect_list(F.struct("segment", value_col)))[
        value_col
    ]
    return (
        F.flatten(sorted_segments)
        if sep is None
        else F.array_join(sorted_segments, sep)
    )
