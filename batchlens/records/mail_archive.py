"""Extract messages from the HTML pages of a mailing-list archive."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.functions.times import parse_utc_in_year
from batchlens.operators.projection import compute_once
from batchlens.records import archive_page
from batchlens.records.archive_page import extract_messages
from batchlens.records.mail import DEFAULT_YEAR
from batchlens.session import repartition_small_input
from batchlens.sources.text import Paths, scan_whole_files

# Dates look like "Fri, 13 Nov, 20:24". The weekday is skipped without validation.
WEEKDAY_PREFIX_LENGTH = len("Fri, ")
DATE_PATTERN = "dd MMM, HH:mm"

# Pickle the page parser by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(archive_page)


def read_pages(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read each HTML file as one ``(page_id, html)`` row."""
    return scan_whole_files(spark, paths).toDF("page_id", "html")


def build_mail_archive_table(pages: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Return ``(page_id, sender, subject, sent_at)`` for each message with no missing fields.

    Spark's XML functions cannot parse typical HTML, so pages are parsed in Python in batches.
    """

    def parse_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [
                (page_id, *message)
                for page_id, html in zip(batch["page_id"], batch["html"])
                for message in extract_messages(html)
            ]
            if rows:
                yield pd.DataFrame(
                    rows, columns=["page_id", "sender", "subject", "date"]
                )

    messages = (
        repartition_small_input(
            pages.select("page_id", "html").dropna(subset="html"), "page_id"
        )
        .select("page_id", F.make_valid_utf8("html").alias("html"))
        .mapInPandas(
            parse_batches, "page_id bigint, sender string, subject string, date string"
        )
    )
    sent_at = parse_utc_in_year(
        F.substr("date", F.lit(WEEKDAY_PREFIX_LENGTH + 1)), DATE_PATTERN, year
    )
    return (
        compute_once(messages, "sent_at", sent_at)
        .where("sender <> '' AND subject <> '' AND sent_at IS NOT NULL")
        .drop("date")
    )
