"""Visitor analytics: sessionization, cohort retention and page co-occurrence."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from batchlens.functions.times import period_number, utc_day
from batchlens.operators.joins import lookup_join
from batchlens.operators.ordering import running_totals
from batchlens.operators.pairs import PairCounts
from batchlens.operators.ranking import top_k
from batchlens.operators.spans import group_close_spans
from batchlens.sources.scratch import materialize

SESSION_GAP_SECONDS = 1800


def aggregate_bursts(
    views: DataFrame, gap_seconds: int, *extra_aggs: Column
) -> DataFrame:
    """Return ``(remote_addr, started_at, ended_at, pv)`` per IP and period of ``gap_seconds``.

    An IP's views within one period always share a session. At the default gap, pre-aggregating them
    caps even the busiest proxy at 48 rows per day, regardless of request volume.
    """
    return (
        views.groupBy(period_number("ts", gap_seconds).alias("period"), "remote_addr")
        .agg(
            F.min("ts").alias("started_at"),
            F.max("ts").alias("ended_at"),
            F.count("*").alias("pv"),
            *extra_aggs,
        )
        .drop("period")
    )


def merge_bursts(bursts: DataFrame, gap_seconds: int, *extra_aggs: Column) -> DataFrame:
    """Merge each IP's bursts or existing sessions that are at most ``gap_seconds`` apart."""
    return (
        group_close_spans(bursts, ["remote_addr"], gap_seconds)
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("pv").alias("pv"),
            *extra_aggs,
        )
        .drop("_chain")
    )


def sessions(views: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Return sessions with entry and exit paths, splitting on inactivity over ``gap_seconds``."""
    view = F.struct("ts", "request")
    bursts = aggregate_bursts(
        views, gap_seconds, F.min(view).alias("entry"), F.max(view).alias("exit")
    )
    return merge_bursts(
        bursts,
        gap_seconds,
        F.min("entry")["request"].alias("entry_path"),
        F.max("exit")["request"].alias("exit_path"),
    )


def session_summary(visitor_sessions: DataFrame) -> DataFrame:
    """Compute engagement metrics by session start date. A single-view session is a bounce."""
    duration_seconds = F.unix_seconds("ended_at") - F.unix_seconds("started_at")
    return visitor_sessions.groupBy(utc_day("started_at").alias("day")).agg(
        F.count("*").alias("sessions"),
        (F.count_if(F.col("pv") == 1) / F.count("*")).alias("bounce_rate"),
        F.avg("pv").alias("mean_pv"),
        F.avg(duration_seconds).alias("mean_seconds"),
    )


def retention(views: DataFrame) -> DataFrame:
    """Compute retention by first-visit cohort as ``(first_day, days_later, visitors, share)``."""
    cohorts = (
        views.select("remote_addr", "day")
        .distinct()
        .withColumn("first_day", F.min("day").over(Window.partitionBy("remote_addr")))
        .groupBy("first_day", F.datediff("day", "first_day").alias("days_later"))
        .agg(F.count("*").alias("visitors"))
    )
    cohort_size = F.max("visitors").over(Window.partitionBy("first_day"))
    return cohorts.withColumn("share", F.col("visitors") / cohort_size)


def related_pages(views: DataFrame, k: int = 5) -> DataFrame:
    """Return ``(page, rank, other_page, visitors)``: each page's top ``k`` pages by shared IPs.

    Pairs far outnumber views, so pages are encoded as integer IDs and names are joined back only for
    the top ``k``. IDs are assigned in name order, which preserves tie-breaking.
    """
    visitor_pages = materialize(views.select("remote_addr", "page").distinct()).frame
    visitor_counts = visitor_pages.groupBy("page").agg(F.count("*").alias("audience"))
    page_ids = running_totals(visitor_counts, ["page"], member=F.lit(1))
    encoded_views = lookup_join(visitor_pages, page_ids, ["page"], load="audience")
    memberships = materialize(
        encoded_views.select(F.col("remote_addr").alias("group"), "member")
    )
    pages = page_ids.frame.selectExpr("member", f"{k} AS depth", "0 AS cost")
    candidate_pairs = PairCounts.of(memberships).best_partners(pages)
    top_pairs = top_k(candidate_pairs, ["member"], [F.desc("shared"), "other"], k)
    page_lookup = page_ids.select("member", "page")
    decoded_pairs = lookup_join(
        top_pairs, page_lookup.rename(member="other", page="other_page"), ["other"]
    )
    decoded_pairs = lookup_join(decoded_pairs, page_lookup, ["member"], load=k)
    return decoded_pairs.selectExpr("page", "rank", "other_page", "shared AS visitors")
