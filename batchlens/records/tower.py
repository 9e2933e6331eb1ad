"""Parse cell-tower pings from two tab-separated feeds, identified by file name prefix."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import UTC, date, datetime, time, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchlens.functions.text import is_missing, split_fields
from batchlens.functions.times import hour_of_day, parse_utc, utc_day
from batchlens.operators.projection import compute_once
from batchlens.operators.quality import REASON_COLUMN, accepted, first_matching_reason
from batchlens.sources.text import match_file_prefix


class FeedLayout(NamedTuple):
    """Field indexes of the subscriber ID, cell and timestamp within a line."""

    imsi: int
    position: int
    time: int


# Location updates and internet traffic records.
FEED_LAYOUTS = {
    "pos": FeedLayout(imsi=0, position=3, time=4),
    "net": FeedLayout(imsi=0, position=2, time=3),
}

# Reject reasons: missing field, unparseable timestamp, or timestamp outside the requested range.
LINESKIP = "LINESKIP"
TIMESKIP = "TIMESKIP"
OUTOFTIMESKIP = "OUTOFTIMESKIP"
UNKNOWN_FEED = "UNKNOWN_FEED"


def union_feeds(
    lines: DataFrame, layouts: Mapping[str, FeedLayout] = FEED_LAYOUTS
) -> DataFrame:
    """Extract ``feed``, ``imsi``, ``position`` and ``time_text`` from all feeds in a single scan.

    Trailing empty fields are treated as missing and become null.
    """
    max_fields = max(max(layout) for layout in layouts.values()) + 1
    line = F.col("line")
    trimmed_line = F.when(
        line.endswith("\t"), F.expr(r"trim(TRAILING '\t' FROM line)")
    ).otherwise(line)
    with_feed = lines.withColumn("feed", match_file_prefix(layouts))

    def get_field(name: str) -> Column:
        indexes = (
            F.when(F.col("feed") == feed, getattr(layout, name))
            for feed, layout in layouts.items()
        )
        return F.get("_fields", F.coalesce(*indexes))

    fields = {
        "imsi": get_field("imsi"),
        "position": get_field("position"),
        "time_text": get_field("time"),
    }
    tokenized = compute_once(
        with_feed, "_fields", split_fields(trimmed_line, "\t", max_fields)
    )
    return tokenized.withColumns(fields).drop("_fields")


def parse_pings(
    lines: DataFrame, layouts: Mapping[str, FeedLayout] = FEED_LAYOUTS
) -> DataFrame:
    """Parse the ping fields and ``ts`` timestamp, adding a reject ``reason`` to invalid lines."""
    parsed = compute_once(
        union_feeds(lines, layouts), "ts", parse_utc(F.col("time_text"))
    )
    is_incomplete = (
        is_missing(F.col("imsi"))
        | is_missing(F.col("position"))
        | F.isnull("time_text")
    )
    reason = first_matching_reason(
        (F.isnull("feed"), UNKNOWN_FEED),
        (is_incomplete, LINESKIP),
        (F.isnull("ts"), TIMESKIP),
    )
    return parsed.withColumns({"day": utc_day("ts"), REASON_COLUMN: reason})


def build_ping_table(lines: DataFrame) -> DataFrame:
    """Return ``(feed, imsi, position, ts, day)`` for every valid ping, keeping duplicates."""
    return accepted(parse_pings(lines)).select("feed", "imsi", "position", "ts", "day")


def reject_outside_time_range(parsed: DataFrame, day: date, end_hour: int) -> DataFrame:
    """Update ``reason`` to also reject lines outside ``day``, or at or after ``end_hour``.

    A ``time_text`` that does not start with ``day`` counts as out of range even if it is unparseable.
    """
    reason = first_matching_reason(
        (F.col(REASON_COLUMN) == UNKNOWN_FEED, UNKNOWN_FEED),
        (F.col(REASON_COLUMN) == LINESKIP, LINESKIP),
        (~F.col("time_text").startswith(day.isoformat()), OUTOFTIMESKIP),
        (F.isnull("ts"), TIMESKIP),
        (hour_of_day("ts") >= end_hour, OUTOFTIMESKIP),
    )
    return parsed.withColumn(REASON_COLUMN, reason)


def count_parse_outcomes(parsed: DataFrame) -> DataFrame:
    """Return ``(feed, reason, n)`` line counts for known feeds, reporting valid lines as ``ACCEPTED``."""
    outcome = F.coalesce(REASON_COLUMN, F.lit("ACCEPTED")).alias(REASON_COLUMN)
    return (
        parsed.where(F.isnotnull("feed"))
        .groupBy("feed", outcome)
        .agg(F.count("*").alias("n"))
    )


def filter_by_day(pings: DataFrame, day: date) -> DataFrame:
    """Filter pings to one day, using a ``ts`` range to allow Parquet predicate pushdown."""
    day_start = datetime.combine(day, time(), UTC)
    return pings.where(
        (F.col("ts") >= day_start) & (F.col("ts") < day_start + timedelta(days=1))
    )


def parse_pings_for_day(lines: DataFrame, day: date) -> DataFrame:
    """Parse one day's pings, pre-filtering raw lines on the date string to avoid splitting the rest."""
    return filter_by_day(
        build_ping_table(lines.where(F.col("line").contains(day.isoformat()))), day
    )
