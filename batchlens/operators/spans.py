"""Gap-based sessionization of time spans."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

LagAccessor = Callable[[str], Column]


def group_close_spans(
    spans: DataFrame,
    key: Sequence[str],
    max_gap_seconds: int,
    split_condition: Callable[[LagAccessor], Column] | None = None,
) -> GroupedData:
    """Group each key's ``(started_at, ended_at)`` rows into sessions.

    Spans may overlap. A new session starts when the gap exceeds ``max_gap_seconds`` or the optional
    ``split_condition`` is true. That callback receives a function that reads a column of the
    previous span. Each key is processed in one sorted pass by a single task, so the caller must
    bound the rows per key. Aggregating the groups requires no additional shuffle.
    """
    window = Window.partitionBy(*key).orderBy("started_at", "ended_at")
    prev_max_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = (
        F.unix_seconds("started_at") - F.unix_seconds(prev_max_end) > max_gap_seconds
    )
    if split_condition is not None:
        is_new_session |= split_condition(lambda name: F.lag(name).over(window))
    session_id = F.count_if("_breaks").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        spans.withColumn("_breaks", is_new_session)
        .withColumn("_chain", session_id)
        .groupBy(*key, "_chain")
    )
