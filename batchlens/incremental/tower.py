"""Ping tables and dwell times updated incrementally from raw lines of both tower feeds."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.analytics.dwell import (
    FULL_DAY_SLOT_BOUNDARIES,
    dwell_minutes,
    slot_labels,
)
from batchlens.functions.times import HOUR, utc_day
from batchlens.incremental.store import Store, refresh_partitions
from batchlens.operators.quality import REASON_COLUMN
from batchlens.records.tower import parse_pings, build_ping_table
from batchlens.sources.batch_table import DEFAULT_BUCKETS, BatchTable
from batchlens.sources.scratch import materialize

LATE_AFTER_HOURS = 12

_PING_SCHEMA = "imsi string, position string, ts timestamp, day date"


class DailyDwell(Store):
    """Dwell minutes per subscriber, day, slot and position.

    Intervals between pings never cross midnight, so a late-arriving ping only requires recomputing
    that subscriber's day.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        cuts: Sequence[int] = FULL_DAY_SLOT_BOUNDARIES,
    ) -> None:
        self.path = path
        self._cuts = cuts
        slot_config = f"slots {', '.join(slot_labels(cuts))}"
        self._pings = BatchTable(
            spark, f"{path}/pings", _PING_SCHEMA, "day", slot_config
        )
        self.result = BatchTable(
            spark,
            f"{path}/dwell",
            "imsi string, day date, slot string, position string, minutes double",
            "day",
            slot_config,
        )

    def load(self, batch_id: str, batch: DataFrame) -> None:
        self._pings.append(batch_id, build_ping_table(batch))
        compute_dwell = partial(dwell_minutes, cuts=self._cuts)
        refresh_partitions(
            self.result, self._pings, batch_id, compute_dwell, key=["imsi", "day"]
        )


class PingArchive(Store):
    """Deduplicated pings by day with their earliest arrival time. Invalid lines are quarantined."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self.result = BatchTable(
            spark,
            f"{path}/pings",
            f"feed string, {_PING_SCHEMA}, arrived_at timestamp",
            "day",
            merge={"arrived_at": "min(arrived_at)"},
        )
        self.quarantine = BatchTable(
            spark,
            f"{path}/quarantine",
            f"file_name string, {REASON_COLUMN} string, line string, arrival_day date",
            "arrival_day",
        )

    def load(self, batch_id: str, batch: DataFrame) -> None:
        if self.result.has(batch_id):
            return
        is_valid = F.isnull(REASON_COLUMN)
        pruned = parse_pings(batch).withColumn("line", F.when(~is_valid, F.col("line")))
        parsed = materialize(pruned.drop("time_text"))
        rejected = parsed.frame.where(~is_valid).withColumn(
            "arrival_day", utc_day("arrived_at")
        )
        self.quarantine.append(batch_id, rejected)
        self.result.append(batch_id, parsed.frame.where(is_valid))
        parsed.discard()

    def lateness(self, late_after_hours: int = LATE_AFTER_HOURS) -> DataFrame:
        """Return ``(feed, day, pings, late_pings)`` based on each ping's earliest arrival time."""
        delay_micros = F.unix_micros("arrived_at") - F.unix_micros("ts")
        is_late = delay_micros > late_after_hours * HOUR * 1_000_000
        return (
            self.read()
            .groupBy("feed", "day")
            .agg(F.count("*").alias("pings"), F.count_if(is_late).alias("late_pings"))
        )


class LastPositions(Store):
    """Each subscriber's latest position, with first-seen and last-seen timestamps."""

    def __init__(
        self, spark: SparkSession, path: str, buckets: int = DEFAULT_BUCKETS
    ) -> None:
        self.path = path
        self.result = BatchTable.hashed(
            spark,
            f"{path}/positions",
            "imsi string, position string, first_seen_at timestamp, last_seen_at timestamp",
            "imsi",
            buckets,
            {
                "position": "max(struct(last_seen_at, position)).position",
                "first_seen_at": "min(first_seen_at)",
                "last_seen_at": "max(last_seen_at)",
            },
        )

    def load(self, batch_id: str, batch: DataFrame) -> None:
        position_updates = build_ping_table(batch).selectExpr(
            "imsi", "position", "ts AS first_seen_at", "ts AS last_seen_at"
        )
        self.result.append(batch_id, position_updates)
