"""Jobs that update a store incrementally, from scheduled batches or a file stream."""

from __future__ import annotations

import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from batchlens.incremental import mail, ratings, text, tower, web
from batchlens.incremental.store import Store
from batchlens.jobs.registry import job
from batchlens.jobs.tables import read_raw
from batchlens.records.access_log import Pages
from batchlens.sources.batch_table import BatchTable
from batchlens.sources.sinks import REPLACE, write_table
from batchlens.sources.tables import LINE_TABLES
from batchlens.sources.text import Paths
from batchlens.streaming.first_seen import append_new_lines
from batchlens.streaming.runner import ONCE, keep_current, read_line_stream

# Maps each store name to its class and the source table whose raw files it loads.
STORES: dict[str, tuple[type[Store], str]] = {
    "archived-messages": (mail.ArchivedMessages, "mail_pages"),
    "cooccurrence-counts": (ratings.CooccurrenceCounts, "ratings"),
    "daily-dwell": (tower.DailyDwell, "tower_lines"),
    "daily-page-views": (web.DailyPageViews, "access_log"),
    "hourly-page-kpis": (web.HourlyPageKpis, "access_log"),
    "last-positions": (tower.LastPositions, "tower_lines"),
    "latest-ratings": (ratings.LatestRatings, "ratings"),
    "ping-archive": (tower.PingArchive, "tower_lines"),
    "thread-replies": (mail.ThreadReplies, "mail_lines"),
    "web-sessions": (web.WebSessions, "access_log"),
    "word-counts": (text.WordCounts, "text_lines"),
}


@job
def load(
    spark: SparkSession,
    store: str,
    inputs: Paths,
    output: str,
    *,
    batch_id: str,
    buckets: int | None = None,
    cuts: Sequence[int] | None = None,
    pages: Pages | None = None,
    year: int | None = None,
) -> None:
    """Load one batch of raw files into the store at OUTPUT.

    Idempotent per batch ID: a rerun completes an interrupted load and is otherwise a no-op.
    """
    target = _open(
        spark, store, output, buckets=buckets, cuts=cuts, pages=pages, year=year
    )
    target.load(batch_id, read_raw(spark, STORES[store][1], inputs))


@job
def stream(
    spark: SparkSession,
    store: str,
    input_path: str,
    output: str,
    *,
    every: str | None = ONCE,
    max_files: int | None = None,
    buckets: int | None = None,
    cuts: Sequence[int] | None = None,
    pages: Pages | None = None,
    year: int | None = None,
) -> None:
    """Stream line-delimited files from a directory into the store at OUTPUT."""
    if STORES[store][1] not in LINE_TABLES:
        raise ValueError(f"{store} is loaded in batches and cannot be streamed")
    target = _open(
        spark, store, output, buckets=buckets, cuts=cuts, pages=pages, year=year
    )
    keep_current(
        target, read_line_stream(spark, input_path, max_files), every
    ).awaitTermination()


@job
def stream_distinct_lines(
    spark: SparkSession,
    input_path: str,
    output: str,
    *,
    every: str | None = ONCE,
    max_files: int | None = None,
) -> None:
    """Deduplicate a stream of lines and append the new ones to the Parquet table OUTPUT/lines."""
    append_new_lines(
        read_line_stream(spark, input_path, max_files), output, every
    ).awaitTermination()


@job
def export(spark: SparkSession, input_path: str, output: str) -> None:
    """Export the current rows of a store table to a plain Parquet directory."""
    write_table(BatchTable.open(spark, input_path).read(), output, mode=REPLACE)


def _open(spark: SparkSession, store: str, path: str, **options: object) -> Store:
    store_cls, _ = STORES[store]
    kwargs = {name: value for name, value in options.items() if value is not None}
    try:
        inspect.signature(store_cls).bind(spark, path, **kwargs)
    except TypeError as error:
        raise ValueError(f"wrong options for {store}: {error}") from None
    return store_cls(spark, path, **kwargs)
