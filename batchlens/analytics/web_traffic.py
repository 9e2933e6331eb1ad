"""Web traffic aggregations.

``views`` holds parsed, successful requests. The daily reports expect views with a valid timestamp.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchlens.functions.times import HOUR, hour_label, hour_start, period_number
from batchlens.operators.ranking import top_k
from batchlens.records.access_log import (
    MIN_ERROR_STATUS,
    MIN_SERVER_ERROR_STATUS,
    Pages,
    is_tracked,
    filter_timestamped_requests,
    tracked_pages,
)
from batchlens.sources.scratch import materialize


def page_views(views: DataFrame, pages: Pages) -> DataFrame:
    """Return ``(request, pv)`` for each tracked page with at least one view.

    For a small page list, Spark pushes the filter below the aggregation. If the list is too large
    to broadcast, aggregating first gives the join one row per path, avoiding skew on popular pages.
    """
    return tracked_pages(_count_views(views, "request"), pages)


def page_unique_ips(views: DataFrame, pages: Pages) -> DataFrame:
    """Return ``(request, ips)`` with the exact distinct IP count for each tracked page."""
    ip_counts = views.groupBy("request").agg(
        F.count_distinct("remote_addr").alias("ips")
    )
    return tracked_pages(ip_counts, pages)


def views_by_browser(views: DataFrame) -> DataFrame:
    """Return ``(http_user_agent, pv)`` across all pages."""
    return _count_views(views, "http_user_agent")


def views_by_referer(views: DataFrame) -> DataFrame:
    """Return ``(referer_domain, pv)`` across all pages."""
    return _count_views(views, "referer_domain")


def views_by_hour(views: DataFrame) -> DataFrame:
    """Return ``(hour, pv)`` across all pages, excluding views without a valid timestamp."""
    hourly_counts = _count_views(
        filter_timestamped_requests(views), hour_start("ts").alias("start")
    )
    return hourly_counts.select(hour_label("start").alias("hour"), "pv")


def daily_report(views: DataFrame, pages: Pages) -> DataFrame:
    """Compute the five reports above per day in a single pass, as ``(day, metric, label, n)``."""
    facts = views.withColumn("tracked", is_tracked(pages)).selectExpr(
        "day",
        """inline(array(
            struct('pv' AS metric, if(tracked, request, NULL) AS label, remote_addr AS visitor),
            struct('hour' AS metric, hour AS label, '' AS visitor),
            struct('browser' AS metric, http_user_agent AS label, '' AS visitor),
            struct('referer' AS metric, referer_domain AS label, '' AS visitor)))""",
    )
    counts = (
        facts.where(F.isnotnull("label"))
        .groupBy("day", "metric", "label")
        .agg(F.count("*").alias("pv"), F.count_distinct("visitor").alias("ips"))
    )
    metrics_expr = "if(metric = 'pv', map('pv', pv, 'ips', ips), map(metric, pv))"
    report = counts.selectExpr(
        "day", "label", f"explode({metrics_expr}) AS (metric, n)"
    )
    return report.select("day", "metric", "label", "n")


def daily_views(views: DataFrame, group_col: str = "request") -> DataFrame:
    """Return ``(day, <group_col>, pv, ips)`` with view counts and exact distinct IP counts."""
    return views.groupBy("day", group_col).agg(
        F.count("*").alias("pv"), F.count_distinct("remote_addr").alias("ips")
    )


def top_pages_by_day(views: DataFrame, k: int = 10) -> DataFrame:
    """Return each day's top ``k`` pages and their ``share`` of views, ignoring query strings."""
    page_counts = materialize(daily_views(views, "page")).frame
    daily_totals = page_counts.groupBy("day").agg(F.sum("pv").alias("day_pv"))
    return (
        top_k(page_counts, ["day"], [F.desc("pv"), "page"], k)
        .join(daily_totals, "day")
        .selectExpr("day", "rank", "page", "pv", "ips", "pv / day_pv AS share")
    )


def hourly_error_rates(access_log: DataFrame, lookback_hours: int = 24) -> DataFrame:
    """Compute hourly error counts and rates over all parsed lines, plus the trailing error rate.

    Each hour's totals are exploded into the following hours to avoid an unpartitioned window.
    """
    status = F.col("status")
    hourly_counts = (
        filter_timestamped_requests(access_log.where(status.isNotNull()))
        .groupBy(period_number("ts", HOUR).alias("number"))
        .agg(
            F.count("*").alias("requests"),
            F.count_if(status >= MIN_ERROR_STATUS).alias("errors"),
            F.count_if(status >= MIN_SERVER_ERROR_STATUS).alias("server_errors"),
        )
    )
    is_current_hour = F.col("later") == 0

    def sum_if(col_name: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(col_name)))

    count_cols = ("requests", "errors", "server_errors")
    return (
        hourly_counts.withColumn(
            "later", F.explode(F.sequence(F.lit(0), F.lit(lookback_hours)))
        )
        .groupBy(F.expr("number + later AS number"))
        .agg(
            *(
                sum_if(col_name, is_current_hour).alias(col_name)
                for col_name in count_cols
            ),
            (
                sum_if("errors", ~is_current_hour)
                / sum_if("requests", ~is_current_hour)
            ).alias("prior_error_rate"),
        )
        .where(F.isnotnull("requests"))
        .select(
            hour_label(F.timestamp_seconds(F.col("number") * HOUR)).alias("hour"),
            *count_cols,
            F.expr("errors / requests AS error_rate"),
            "prior_error_rate",
        )
    )


def _count_views(views: DataFrame, group_col: Column | str) -> DataFrame:
    return views.groupBy(group_col).agg(F.count("*").alias("pv"))
