"""Queries over mailing-list messages and archive pages."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.analytics import mail
from batchlens.incremental.mail import ArchivedMessages, ThreadReplies
from batchlens.incremental.store import (
    backfill,
    assign_batches_by_arrival,
    assign_batches_by_order,
)
from batchlens.operators.quality import accepted
from batchlens.operators.sets import union_distinct
from batchlens.records.mail import messages, parse_undated_mail
from batchlens.records.mail_archive import build_mail_archive_table
from batchlens.sources.scratch import allocate_scratch_folder
from batchlens.sources.tables import load_table
from batchlens.streaming.replay import replay
from batchlens.streaming.runner import keep_current


def mail_archive_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the sender, subject and timestamp of each message on the archive pages."""
    return build_mail_archive_table(load_table(spark, data_dir, "mail_pages"))


def mail_archive_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge archive pages in fetch order and return the deduplicated messages."""
    pages = load_table(spark, data_dir, "mail_pages")
    store = ArchivedMessages(spark, allocate_scratch_folder(spark, "archive").uri)
    return backfill(store, pages, assign_batches_by_order(pages, F.col("page_id")))


def mail_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message with its thread topic."""
    return mail.add_topics(_messages(spark, data_dir))


def mail_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages marked as replies."""
    return mail.filter_replies(_messages(spark, data_dir))


def thread_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each thread's owner, the sender of its first message."""
    return mail.thread_owners(_messages(spark, data_dir))


def thread_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each thread's owner and the number of messages from other senders."""
    return mail.thread_replies(_messages(spark, data_dir))


def replies_received(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages from other senders in the threads each member started."""
    return mail.replies_received(_messages(spark, data_dir))


def replies_sent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count replies per sender, including those with unparseable dates."""
    lines = load_table(spark, data_dir, "mail_lines")
    return mail.replies_sent(accepted(parse_undated_mail(lines)))


def mail_reply_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return edges from senders to thread owners, with reply counts in both directions."""
    return mail.reply_graph(_messages(spark, data_dir))


def thread_response_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time to first response for each thread."""
    return mail.response_times(_messages(spark, data_dir))


def mail_member_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise member activity over the deduplicated union of the mail files and archive."""
    archived = mail_archive_extract(spark, data_dir).drop("page_id")
    return mail.member_report(union_distinct(_messages(spark, data_dir), archived))


def stream_thread_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the mail in arrival order and return thread owners and reply counts."""
    lines = load_table(spark, data_dir, "mail_lines")
    store = ThreadReplies(spark, allocate_scratch_folder(spark, "threads").uri)
    replay(lines, assign_batches_by_arrival(lines), partial(keep_current, store))
    return store.read()


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return messages(load_table(spark, data_dir, "mail_lines"))
