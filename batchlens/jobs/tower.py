"""Jobs that process the cell-tower feeds, whose files are named pos* and net*."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from batchlens.analytics import dwell
from batchlens.jobs.registry import RejectCounts, job
from batchlens.operators.quality import audit, get_rejected_lines
from batchlens.records import tower
from batchlens.sources.sinks import REPLACE, write_delimited, write_table
from batchlens.sources.text import Paths, scan_by_filename, scan_lines


@job
def dwell_top_positions(
    spark: SparkSession,
    inputs: Paths,
    output: str,
    *,
    day: date,
    cuts: Sequence[int] = dwell.DEFAULT_SLOT_BOUNDARIES,
    top_n: int = 3,
    max_gap_minutes: int = dwell.MAX_GAP_MINUTES,
) -> RejectCounts:
    """Find each subscriber's top positions by dwell time for each time slot of one day.

    Writes imsi|position|slot|minutes, longest first. Fails if a file name matches neither feed.
    """
    lines = scan_by_filename(spark, inputs, tower.FEED_LAYOUTS)
    dwell_times = dwell.dwell_minutes(
        tower.parse_pings_for_day(lines, day), cuts, max_gap_minutes
    )
    top_positions = dwell.top_dwell_positions(dwell_times, top_n).sortWithinPartitions(
        "imsi", "slot", "rank"
    )
    write_delimited(
        top_positions.select("imsi", "position", "slot", "minutes"),
        output,
        "|",
        REPLACE,
    )
    zero_counts = dict.fromkeys(
        [tower.LINESKIP, tower.OUTOFTIMESKIP, tower.TIMESKIP], 0
    )
    return zero_counts | audit(
        tower.reject_outside_time_range(tower.parse_pings(lines), day, cuts[-1])
    )


@job
def tower_ping_table(spark: SparkSession, inputs: Paths, output: str) -> RejectCounts:
    """Union both feeds into the Parquet table OUTPUT/pings, partitioned by day.

    Rejected lines are written to OUTPUT/quarantine with their file name and reject reason.
    """
    lines = scan_lines(spark, inputs)
    write_table(tower.build_ping_table(lines), f"{output}/pings", ["day"], REPLACE)
    write_table(
        get_rejected_lines(tower.parse_pings(lines)),
        f"{output}/quarantine",
        mode=REPLACE,
    )
    return audit(spark.read.parquet(f"{output}/quarantine"))
