"""Queries over web server logs."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from batchlens.analytics import web_estimates, web_journeys, web_traffic, web_visitors
from batchlens.incremental.store import backfill, assign_batches_by_arrival
from batchlens.incremental.web import DailyPageViews, HourlyPageKpis, WebSessions
from batchlens.models import crawlers
from batchlens.records import access_log
from batchlens.sources.scratch import materialize, allocate_scratch_folder
from batchlens.sources.tables import load_table
from batchlens.streaming.replay import replay
from batchlens.streaming.runner import keep_current

# Domain of the site that produced the logs in the data directory.
OWN_DOMAIN = "blog.example"


def access_log_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every log line into a typed row with a validity flag, hour and referrer domain."""
    return access_log.access_log_table(_load_lines(spark, data_dir))


def valid_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed rows for successful requests."""
    return access_log.filter_valid_requests(access_log_table(spark, data_dir))


def tracked_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all parsed requests for tracked pages, including failed requests."""
    return access_log.tracked_pages(
        access_log_table(spark, data_dir), _pages(spark, data_dir)
    )


def page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successful requests per tracked page."""
    return web_traffic.page_views(_views(spark, data_dir), _pages(spark, data_dir))


def page_unique_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct client IPs per tracked page."""
    return web_traffic.page_unique_ips(_views(spark, data_dir), _pages(spark, data_dir))


def views_by_browser(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successful requests per browser."""
    return web_traffic.views_by_browser(_views(spark, data_dir))


def views_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successful requests per hour."""
    return web_traffic.views_by_hour(_views(spark, data_dir))


def views_by_referer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successful requests per referrer domain."""
    return web_traffic.views_by_referer(_views(spark, data_dir))


def web_kpi_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily report of page views, visitors and views by browser, hour and referrer."""
    return web_traffic.daily_report(
        _load_timed_views(spark, data_dir), _pages(spark, data_dir)
    )


def top_pages_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most viewed pages per day, with visitor counts and traffic share."""
    return web_traffic.top_pages_by_day(_load_timed_views(spark, data_dir))


def hourly_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the request error rate for each hour and for the preceding 24 hours."""
    return web_traffic.hourly_error_rates(_load_access_log(spark, data_dir))


def web_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's sessions with their length, entry page and exit page."""
    return web_visitors.sessions(_load_timed_views(spark, data_dir))


def daily_session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily session count, bounce rate, mean page depth and mean duration."""
    return web_visitors.session_summary(web_sessions(spark, data_dir))


def visitor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute day-N retention for each daily cohort of new visitors."""
    return web_visitors.retention(_load_timed_views(spark, data_dir))


def related_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five related pages for each page, ranked by shared visitors."""
    return web_visitors.related_pages(_views(spark, data_dir))


def referrer_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each tracked page's views to first-touch and last-touch external referrers."""
    views = _load_timed_views(spark, data_dir)
    return web_journeys.referrer_attribution(views, _pages(spark, data_dir), OWN_DOMAIN)


def frequent_click_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous click paths of any length that occur frequently across sessions."""
    return web_journeys.frequent_routes(_load_timed_views(spark, data_dir))


def approx_unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and overall unique visitors per page from materialized daily sketches."""
    sketches = web_estimates.daily_visitor_sketches(_load_timed_views(spark, data_dir))
    return web_estimates.visitors_by_period(materialize(sketches).frame)


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent IPs, paths and referrers, with approximate counts."""
    return web_estimates.heavy_hitters(_views(spark, data_dir))


def approx_response_size_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of response size per day."""
    return web_estimates.response_size_percentiles(_load_timed_views(spark, data_dir))


def crawler_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each client IP behaves like a crawler."""
    return crawlers.detect_crawlers(_load_access_log(spark, data_dir))


def human_page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views per page, excluding detected crawlers."""
    return crawlers.human_page_views(
        _load_access_log(spark, data_dir), crawler_detection(spark, data_dir)
    )


def daily_page_views_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily page-view table by merging log batches in arrival order."""
    lines = _load_lines(spark, data_dir)
    store = DailyPageViews(spark, allocate_scratch_folder(spark, "page-views").uri)
    return backfill(store, lines, assign_batches_by_arrival(lines))


def stream_hourly_page_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the logs as a stream and return hourly views and visitors per tracked page."""
    lines = _load_lines(spark, data_dir)
    store = HourlyPageKpis(
        spark, allocate_scratch_folder(spark, "hourly").uri, _pages(spark, data_dir)
    )
    replay(lines, assign_batches_by_arrival(lines), partial(keep_current, store))
    return store.read()


def stream_web_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the logs as a stream in arrival order and return the session table."""
    lines = _load_lines(spark, data_dir)
    store = WebSessions(spark, allocate_scratch_folder(spark, "sessions").uri)
    replay(lines, assign_batches_by_arrival(lines), partial(keep_current, store))
    return store.read()


def _load_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "access_log")


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "tracked_pages")


def _load_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return access_log.parse_access_log(_load_lines(spark, data_dir))


def _views(spark: SparkSession, data_dir: str) -> DataFrame:
    return access_log.views(_load_lines(spark, data_dir))


def _load_timed_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return access_log.parse_timestamped_views(_load_lines(spark, data_dir))
