"""Web reports updated incrementally from batches of raw log lines."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.analytics.web_traffic import daily_views
from batchlens.analytics.web_visitors import (
    SESSION_GAP_SECONDS,
    aggregate_bursts,
    merge_bursts,
)
from batchlens.functions.times import DAY, utc_day
from batchlens.incremental.store import Store, refresh_partitions
from batchlens.operators.joins import lookup_join
from batchlens.records.access_log import (
    Pages,
    filter_timestamped_requests,
    parse_timestamped_views,
    tracked_pages,
    views,
)
from batchlens.sources.batch_table import BatchTable
from batchlens.sources.scratch import materialize


class DailyPageViews(Store):
    """Page views and unique visitors per day and path, with redelivered lines deduplicated.

    Each line's SHA-256 digest is stored in its day partition, so a batch reads and recomputes only
    the partitions it has views for.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._views = BatchTable(
            spark,
            f"{path}/views",
            "day date, request string, remote_addr string, digest binary",
            "day",
        )
        self.result = BatchTable(
            spark,
            f"{path}/daily",
            "day date, request string, pv bigint, ips bigint",
            "day",
        )

    def load(self, batch_id: str, batch: DataFrame) -> None:
        digest = F.unhex(F.sha2("line", 256)).alias("digest")
        page_views = parse_timestamped_views(batch).select(
            "day", "request", "remote_addr", digest
        )
        self._views.append(batch_id, page_views)
        refresh_partitions(
            self.result, self._views, batch_id, self._daily, key=["day", "request"]
        )

    @staticmethod
    def _daily(page_views: DataFrame) -> DataFrame:
        return daily_views(page_views.distinct())


class HourlyPageKpis(Store):
    """Views and exact distinct visitors per hour for the tracked pages."""

    def __init__(self, spark: SparkSession, path: str, pages: Pages) -> None:
        self.path = path
        self._pages = pages
        key_ddl = "day date, hour string, request string"
        fingerprint = _fingerprint_pages(spark, pages)
        self._visits = BatchTable(
            spark,
            f"{path}/visits",
            f"{key_ddl}, remote_addr string, pv bigint",
            "day",
            fingerprint,
        )
        self.result = BatchTable(
            spark,
            f"{path}/hourly",
            f"{key_ddl}, pv bigint, ips bigint",
            "day",
            fingerprint,
        )

    def load(self, batch_id: str, batch: DataFrame) -> None:
        tracked_views = filter_timestamped_requests(
            tracked_pages(views(batch), self._pages)
        )
        visits = tracked_views.groupBy("day", "hour", "request", "remote_addr")
        self._visits.append(batch_id, visits.agg(F.count("*").alias("pv")))
        refresh_partitions(
            self.result, self._visits, batch_id, self._hourly, key=["hour"]
        )

    def read(self) -> DataFrame:
        return self.result.read().drop("day")

    @staticmethod
    def _hourly(visits: DataFrame) -> DataFrame:
        return visits.groupBy("day", "hour", "request").agg(
            F.sum("pv").alias("pv"), F.count_distinct("remote_addr").alias("ips")
        )


class WebSessions(Store):
    """Sessions per IP address, extended or merged as late-arriving views are loaded.

    Sessions are partitioned by end date. Each batch writes only a delta: new sessions with a
    ``balance`` of 1, and retractions of the sessions they supersede with a balance of -1.
    """

    def __init__(
        self, spark: SparkSession, path: str, gap_seconds: int = SESSION_GAP_SECONDS
    ) -> None:
        self.path = path
        self._gap_seconds = gap_seconds
        self.result = BatchTable(
            spark,
            f"{path}/sessions",
            "remote_addr string, started_at timestamp, ended_at timestamp, pv bigint, "
            "balance bigint",
            f"date_from_unix_date(int(floor(unix_seconds(ended_at) / {DAY})))",
            f"gaps of up to {gap_seconds} seconds",
            merge={"balance": "sum(balance)"},
            keep="balance <> 0",
            lookup_by="remote_addr",
        )

    def load(self, batch_id: str, batch: DataFrame) -> None:
        if self.result.has(batch_id):
            return
        gap = self._gap_seconds
        new_bursts = materialize(aggregate_bursts(parse_timestamped_views(batch), gap))
        bounds = materialize(
            new_bursts.frame.groupBy("remote_addr").agg(
                F.expr(f"unix_seconds(min(started_at)) - {gap} AS since"),
                F.expr(f"unix_seconds(max(ended_at)) + {gap} AS until"),
            ),
            first_day=F.min(utc_day(F.timestamp_seconds("since"))),
            until=F.coalesce(F.max("until"), F.lit(0)),
        )
        first_day = str(bounds.metrics["first_day"] or date.max)
        stored = self.result.read(
            day for day in self.result.partitions() if day >= first_day
        )
        candidates = stored.where(
            f"started_at <= timestamp_seconds({bounds.metrics['until']})"
        )
        affected = (
            lookup_join(
                candidates.where(self.result.near(bounds.frame)),
                bounds,
                ["remote_addr"],
                load=1,
            )
            .where(
                "unix_seconds(ended_at) >= since AND unix_seconds(started_at) <= until"
            )
            .select(*new_bursts.frame.columns)
        )
        merged = merge_bursts(affected.unionByName(new_bursts.frame), gap).withColumn(
            "balance", F.lit(1)
        )
        self.result.append(
            batch_id, merged.unionByName(affected.withColumn("balance", F.lit(-1)))
        )
        new_bursts.discard()
        bounds.discard()

    def read(self) -> DataFrame:
        return self.result.read().drop("balance")


def _fingerprint_pages(spark: SparkSession, pages: Pages) -> str:
    """Return an order-independent fingerprint of the distinct pages in a list or DataFrame."""
    if not isinstance(pages, DataFrame):
        page_array = F.lit(list(pages)).cast("array<string>")
        pages = spark.range(1).select(F.explode(page_array).alias("page_path"))
    distinct_pages = pages.select("page_path").distinct()
    count, digest = distinct_pages.selectExpr(
        "count(*)", "bit_xor(xxhash64(page_path))"
    ).first()
    return f"{count} tracked pages with digest {digest}"
