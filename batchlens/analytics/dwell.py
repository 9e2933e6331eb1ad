"""Subscriber dwell time per cell, computed from ``(imsi, position, ts)`` pings.

Pings are first deduplicated to one per subscriber per second. This uses map-side aggregation and
bounds skew: even a placeholder IMSI has at most one row for each second of a time slot.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from batchlens.functions.times import DAY, HOUR, hour_of_day, period_number, utc_day
from batchlens.operators.ranking import top_k

# End hour of each time slot. Pings at or after the last boundary belong to no slot.
DEFAULT_SLOT_BOUNDARIES = (9, 17)
FULL_DAY_SLOT_BOUNDARIES = (9, 17, 24)

# A longer gap between pings is assumed to mean the phone was switched off.
MAX_GAP_MINUTES = 60


def slot_labels(cuts: Sequence[int]) -> list[str]:
    """Return labels for the slots ending at ``cuts``, e.g. ``00-9`` and ``9-17`` for 9 and 17."""
    if (
        not cuts
        or cuts[-1] > 24
        or any(start >= end for start, end in pairwise([0, *cuts]))
    ):
        raise ValueError(f"cuts must be rising hours from 1 to 24, not {list(cuts)}")
    return [f"{start}-{end}" for start, end in pairwise(["00", *cuts])]


def deduplicate_pings(pings: DataFrame) -> DataFrame:
    """Keep one ``(imsi, position, ts)`` ping per subscriber per second, using the max position."""
    second = F.timestamp_seconds(F.unix_seconds("ts")).alias("ts")
    deduplicated = pings.groupBy(second, "imsi").agg(
        F.max("position").alias("position")
    )
    return deduplicated.select("imsi", "position", "ts")


def assign_time_slots(
    pings: DataFrame, cuts: Sequence[int] = DEFAULT_SLOT_BOUNDARIES
) -> DataFrame:
    """Add ``day``, ``slot`` and ``slot_end``, and drop pings outside all slots."""
    hour = hour_of_day("ts")
    labels = slot_labels(cuts)
    slot = F.coalesce(*(F.when(hour < cut, label) for cut, label in zip(cuts, labels)))
    end_offset = F.coalesce(*(F.when(hour < cut, cut * HOUR) for cut in cuts))
    slot_end = F.timestamp_seconds(period_number("ts", DAY) * DAY + end_offset)
    return pings.where(hour < cuts[-1]).withColumns(
        {"day": utc_day("ts"), "slot": slot, "slot_end": slot_end}
    )


def add_ping_gaps(slotted_pings: DataFrame) -> DataFrame:
    """Add ``gap_s`` to deduplicated pings: seconds until the slot's next ping, or until its end."""
    next_ts = F.lead("ts").over(Window.partitionBy("imsi", "day", "slot").orderBy("ts"))
    gap_end = F.coalesce(next_ts, "slot_end")
    return slotted_pings.withColumn(
        "gap_s", F.unix_seconds(gap_end) - F.unix_seconds("ts")
    )


def dwell_time(gaps: DataFrame, max_gap_minutes: int = MAX_GAP_MINUTES) -> DataFrame:
    """Sum ping gaps into ``(imsi, day, slot, position, minutes)``.

    Gaps longer than ``max_gap_minutes`` are dropped, not capped.
    """
    return (
        _drop_long_gaps(gaps, max_gap_minutes)
        .groupBy("imsi", "day", "slot", "position")
        .agg((F.sum("gap_s") / 60).alias("minutes"))
    )


def dwell_minutes(
    pings: DataFrame, cuts: Sequence[int], max_gap_minutes: int = MAX_GAP_MINUTES
) -> DataFrame:
    """Compute :func:`dwell_time` directly from raw pings."""
    return dwell_time(
        add_ping_gaps(assign_time_slots(deduplicate_pings(pings), cuts)),
        max_gap_minutes,
    )


def top_dwell_positions(dwell: DataFrame, k: int = 3) -> DataFrame:
    """Return the top ``k`` positions by dwell time per subscriber, day and slot.

    Ties are broken by ascending position.
    """
    return top_k(dwell, ["imsi", "day", "slot"], [F.desc("minutes"), "position"], k)


def infer_home_and_work(
    pings: DataFrame,
    work_hours: tuple[int, int] = (9, 17),
    max_gap_minutes: int = MAX_GAP_MINUTES,
) -> DataFrame:
    """Return ``(imsi, home_position, work_position)`` for each subscriber.

    Home is the position with the most dwell time outside work hours, and work the most within them.
    """
    start, end = work_hours
    cuts = sorted({start, end, 24} - {0})
    gaps = _drop_long_gaps(
        add_ping_gaps(assign_time_slots(deduplicate_pings(pings), cuts)),
        max_gap_minutes,
    )
    at_work = hour_of_day("ts").between(start, end - 1).alias("at_work")
    dwell_seconds = gaps.groupBy("imsi", at_work, "position").agg(
        F.sum("gap_s").alias("seconds")
    )
    longest_first = F.struct(-F.col("seconds"), "position")
    return dwell_seconds.groupBy("imsi").agg(
        F.min(F.when(~F.col("at_work"), longest_first))["position"].alias(
            "home_position"
        ),
        F.min(F.when(F.col("at_work"), longest_first))["position"].alias(
            "work_position"
        ),
    )


def _drop_long_gaps(gaps: DataFrame, max_gap_minutes: int) -> DataFrame:
    return gaps.where(F.col("gap_s") <= max_gap_minutes * 60)
