"""Jobs that process mailing-list archives and "sender$$subject$$date" files."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from batchlens.analytics import mail
from batchlens.jobs.registry import RejectCounts, job
from batchlens.operators.quality import accepted, audit
from batchlens.records.mail import (
    DEFAULT_YEAR,
    SEPARATOR,
    parse_mail,
    parse_undated_mail,
)
from batchlens.records.mail_archive import build_mail_archive_table, read_pages
from batchlens.sources.scratch import materialize
from batchlens.sources.sinks import REPLACE, write_delimited
from batchlens.sources.text import Paths, scan_lines


@job
def mail_archive_extract(
    spark: SparkSession, inputs: Paths, output: str, *, year: int = DEFAULT_YEAR
) -> RejectCounts:
    """Convert an archive's HTML pages to the input format of the other mail jobs.

    Writes sender$$subject$$epoch milliseconds. The format has no escaping, so downstream jobs will
    reject or misparse a message whose sender or subject contains "$$" or ends in "$". Such messages
    are still written, and their count is reported.
    """
    fields = F.concat("sender", F.lit("$ "), "subject", F.lit("$"))
    messages = materialize(
        build_mail_archive_table(read_pages(spark, inputs), year),
        HOLDS_SEPARATOR=F.count_if(fields.contains(SEPARATOR)),
    )
    lines = messages.frame.select(
        "sender", "subject", F.unix_millis("sent_at").alias("date")
    )
    write_delimited(lines, output, SEPARATOR, REPLACE)
    return messages.metrics


@job
def thread_replies(
    spark: SparkSession,
    inputs: Paths,
    output: str,
    *,
    year: int = DEFAULT_YEAR,
    marker: str = mail.REPLY_MARKER,
    strict: bool = False,
) -> RejectCounts:
    """Write each thread's topic, owner and reply count, separated by tabs."""
    parsed = parse_mail(scan_lines(spark, inputs), year)
    reject_counts = audit(parsed, strict)
    write_delimited(mail.thread_replies(accepted(parsed), marker), output, mode=REPLACE)
    return reject_counts


@job
def replies_received(
    spark: SparkSession,
    inputs: Paths,
    output: str,
    *,
    year: int = DEFAULT_YEAR,
    marker: str = mail.REPLY_MARKER,
    strict: bool = False,
) -> RejectCounts:
    """Write each owner and the total replies to the threads they started, separated by a tab."""
    parsed = parse_mail(scan_lines(spark, inputs), year)
    reject_counts = audit(parsed, strict)
    write_delimited(
        mail.replies_received(accepted(parsed), marker), output, mode=REPLACE
    )
    return reject_counts


@job
def replies_sent(
    spark: SparkSession,
    inputs: Paths,
    output: str,
    *,
    marker: str = mail.REPLY_MARKER,
    strict: bool = False,
) -> RejectCounts:
    """Write each sender and the number of replies they sent, separated by a tab."""
    parsed = parse_undated_mail(scan_lines(spark, inputs))
    reject_counts = audit(parsed, strict)
    write_delimited(mail.replies_sent(accepted(parsed), marker), output, mode=REPLACE)
    return reject_counts
