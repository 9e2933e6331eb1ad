"""Subscriber stays, movements and cell load, computed from ``(imsi, position, ts)`` pings.

A ``timeline`` is pings deduplicated to one per subscriber and second. It is partitioned by
subscriber and day, so no task sorts more than about 90,000 rows of one subscriber.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from batchlens.analytics.dwell import MAX_GAP_MINUTES
from batchlens.functions.times import DAY, HOUR, hour_start, period_number, utc_day
from batchlens.operators.joins import expanding_join
from batchlens.operators.spans import group_close_spans
from batchlens.sources.scratch import materialize

MAX_GAP_SECONDS = MAX_GAP_MINUTES * 60


def detect_stays(
    timeline: DataFrame, max_gap_seconds: int = MAX_GAP_SECONDS
) -> DataFrame:
    """Return ``(imsi, started_at, ended_at, position, pings)`` per continuous stay at a position.

    Pings are first sessionized within each day. Only stays within ``max_gap_seconds`` of midnight
    can span days, so only those are sorted per subscriber and merged.
    """
    ping_spans = timeline.select(
        "imsi",
        "position",
        period_number("ts", DAY).alias("day"),
        F.col("ts").alias("started_at"),
        F.col("ts").alias("ended_at"),
        F.lit(1).alias("pings"),
    )
    daily_stays = _aggregate_stays(
        group_close_spans(
            ping_spans,
            ["imsi", "day"],
            max_gap_seconds,
            lambda previous: previous("position") != F.col("position"),
        )
    )
    day_start = F.col("day") * DAY
    is_within_day = (F.unix_seconds("started_at") - max_gap_seconds >= day_start) & (
        F.unix_seconds("ended_at") + max_gap_seconds < day_start + DAY
    )
    merged_stays = _aggregate_stays(
        group_close_spans(
            daily_stays.withColumn(
                "settled_at", F.when(is_within_day, F.col("started_at"))
            ),
            ["settled_at", "imsi"],
            max_gap_seconds,
            lambda previous: (previous("position") != F.col("position"))
            | (previous("day") == F.col("day")),
        )
    )
    return merged_stays.select("imsi", "started_at", "ended_at", "position", "pings")


def encounters(stays: DataFrame, min_seconds: int = HOUR) -> DataFrame:
    """Return ``(imsi, other_imsi, encounters, positions, seconds, first_met_at)`` per pair.

    An encounter is two stays at one position that overlap by at least ``min_seconds``. Each is
    matched once, in the hour bucket where the later stay starts, which avoids a cross join of a
    cell's stays. Skewed ``(position, hour)`` keys are split into tiles.
    """
    if min_seconds < 1:
        raise ValueError(f"min_seconds must be at least 1, not {min_seconds}")
    intervals = stays.selectExpr(
        "position",
        "imsi",
        "unix_seconds(started_at) AS start",
        "unix_seconds(ended_at) AS end",
    ).where(f"end - start >= {min_seconds}")
    hours_expr = (
        f"sequence(floor(start / {HOUR}), floor((end - {min_seconds}) / {HOUR}))"
    )
    hourly_stays = materialize(
        intervals.selectExpr("*", f"explode({hours_expr}) AS hour")
    )
    arrivals = hourly_stays.where(f"hour = floor(start / {HOUR})")
    active_stays = hourly_stays.rename(imsi="host", start="since", end="until")
    return (
        expanding_join(arrivals, active_stays, ["position", "hour"], ["imsi"])
        .withColumn("overlap", F.expr("least(end, until) - start"))
        .where("since < start AND host <> imsi OR since = start AND host < imsi")
        .where(F.col("overlap") >= min_seconds)
        .groupBy(
            F.least("imsi", "host").alias("imsi"),
            F.expr("greatest(imsi, host) other_imsi"),
        )
        .agg(
            F.count("*").alias("encounters"),
            F.count_distinct("position").alias("positions"),
            F.sum("overlap").alias("seconds"),
            F.timestamp_seconds(F.min("start")).alias("first_met_at"),
        )
    )


def moves(timeline: DataFrame, max_gap_seconds: int = MAX_GAP_SECONDS) -> DataFrame:
    """Return ``(imsi, moved_at, from_position, to_position, seconds)`` per position change.

    Pings shortly before midnight are replicated into the next day's window partition, so that
    moves across midnight are detected.
    """
    ping_day = period_number("ts", DAY)
    last_day = F.floor((F.unix_seconds("ts") + max_gap_seconds) / DAY)
    window = Window.partitionBy("imsi", "day").orderBy("ts")
    return (
        timeline.withColumn("day", F.explode(F.sequence(ping_day, last_day)))
        .select(
            "imsi",
            F.col("ts").alias("moved_at"),
            F.lag("position").over(window).alias("from_position"),
            F.col("position").alias("to_position"),
            (F.unix_seconds("ts") - F.unix_seconds(F.lag("ts").over(window))).alias(
                "seconds"
            ),
            (F.col("day") == ping_day).alias("is_own"),
        )
        .where(
            f"is_own AND from_position <> to_position AND seconds <= {max_gap_seconds}"
        )
        .drop("is_own")
    )


def origin_destination(position_moves: DataFrame) -> DataFrame:
    """Return moves, distinct subscribers and mean travel time per origin-destination pair."""
    return position_moves.groupBy("from_position", "to_position").agg(
        F.count("*").alias("moves"),
        F.count_distinct("imsi").alias("subscribers"),
        F.avg("seconds").alias("mean_seconds"),
    )


def commuter_flows(home_work_positions: DataFrame) -> DataFrame:
    """Return ``(home_position, work_position, commuters)`` where home and work differ."""
    commuters = home_work_positions.where("home_position <> work_position")
    return commuters.groupBy("home_position", "work_position").agg(
        F.count("*").alias("commuters")
    )


def hourly_load(pings: DataFrame) -> DataFrame:
    """Count distinct pings and subscribers per position and hour.

    ``busiest`` flags each position's peak hour of the day by subscriber count.
    """
    hourly_counts = (
        pings.select("imsi", "position", "ts")
        .distinct()
        .groupBy("position", hour_start("ts").alias("hour_start"))
        .agg(F.count("*").alias("pings"), F.count_distinct("imsi").alias("subscribers"))
    )
    rank_window = Window.partitionBy("position", utc_day("hour_start")).orderBy(
        F.desc("subscribers"), "hour_start"
    )
    return hourly_counts.withColumn("busiest", F.row_number().over(rank_window) == 1)


def _aggregate_stays(grouped_spans: GroupedData) -> DataFrame:
    return grouped_spans.agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.min("position").alias("position"),
        F.sum("pings").alias("pings"),
    )
