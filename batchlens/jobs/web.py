"""Jobs that process web server logs in Combined Log Format."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from batchlens.analytics import web_estimates, web_journeys, web_traffic
from batchlens.jobs.registry import job
from batchlens.operators.sets import union_all
from batchlens.records import access_log
from batchlens.records.access_log import Pages
from batchlens.sources.sinks import (
    APPEND,
    FAIL_IF_EXISTS,
    REPLACE,
    write_delimited,
    write_table,
)
from batchlens.sources.text import Paths, listed, scan_lines


@job
def page_views(
    spark: SparkSession, inputs: Paths, output: str, *, pages: Pages
) -> None:
    """Count the successful requests for each tracked page.

    Writes tab-separated (path, count) pairs. Fails if the output directory exists.
    """
    counts = web_traffic.page_views(_views(spark, inputs), pages)
    write_delimited(counts, output, mode=FAIL_IF_EXISTS)


@job
def page_unique_ips(
    spark: SparkSession, inputs: Paths, output: str, *, pages: Pages
) -> None:
    """Write a tab-separated (path, distinct IP count) pair for each tracked page."""
    write_delimited(
        web_traffic.page_unique_ips(_views(spark, inputs), pages), output, mode=REPLACE
    )


@job
def views_by_browser(spark: SparkSession, inputs: Paths, output: str) -> None:
    """Write tab-separated (browser, successful request count) pairs."""
    write_delimited(
        web_traffic.views_by_browser(_views(spark, inputs)), output, mode=REPLACE
    )


@job
def views_by_hour(spark: SparkSession, inputs: Paths, output: str) -> None:
    """Write tab-separated (hour as yyyyMMddHH, successful request count) pairs."""
    write_delimited(
        web_traffic.views_by_hour(_views(spark, inputs)), output, mode=REPLACE
    )


@job
def views_by_referer(spark: SparkSession, inputs: Paths, output: str) -> None:
    """Write tab-separated (referring domain, successful request count) pairs."""
    write_delimited(
        web_traffic.views_by_referer(_views(spark, inputs)), output, mode=REPLACE
    )


@job
def access_log_table(spark: SparkSession, inputs: Paths, output: str) -> None:
    """Write all log lines, including invalid ones, as a typed Parquet table."""
    write_table(
        access_log.access_log_table(scan_lines(spark, inputs)), output, mode=REPLACE
    )


@job
def web_kpi_daily_report(
    spark: SparkSession, inputs: Paths, output: str, *, pages: Pages
) -> None:
    """Write the five web metrics as one Parquet table, partitioned by day and metric."""
    report = web_traffic.daily_report(
        access_log.filter_timestamped_requests(_views(spark, inputs)), pages
    )
    write_table(report, output, ["day", "metric"], REPLACE)


@job
def referrer_attribution(
    spark: SparkSession, inputs: Paths, output: str, *, pages: Pages, own_domain: str
) -> None:
    """Write first-touch and last-touch view counts per tracked page and external referrer."""
    views = access_log.filter_timestamped_requests(_views(spark, inputs))
    attribution = web_journeys.referrer_attribution(views, pages, own_domain)
    write_delimited(attribution, output, mode=REPLACE)


@job
def visitor_summaries(spark: SparkSession, inputs: Paths, output: str) -> None:
    """Append each page's daily visitor sketches to a table partitioned by day.

    Existing sketches are retained. Sketches for the same page and day are merged on read, so
    late-arriving logs can be appended and reprocessed logs are not double-counted.
    """
    views = access_log.filter_timestamped_requests(_views(spark, inputs))
    write_table(web_estimates.daily_visitor_sketches(views), output, ["day"], APPEND)


@job
def visitors_between(
    spark: SparkSession, inputs: Paths, output: str, *, first_day: date, last_day: date
) -> None:
    """Write tab-separated (page, estimated visitors) for a date range, from stored sketches."""
    reader = spark.read.schema("page string, visitors binary, day date")
    sketches = union_all(reader.parquet(path) for path in listed(inputs))
    estimates = web_estimates.visitors_between(sketches, first_day, last_day)
    write_delimited(estimates, output, mode=REPLACE)


def _views(spark: SparkSession, inputs: Paths) -> DataFrame:
    return access_log.views(scan_lines(spark, inputs))
