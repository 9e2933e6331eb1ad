"""Mail tables updated incrementally from batches of message lines or archive pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.analytics.mail import thread_participation, thread_totals
from batchlens.incremental.store import Store, upsert_changed
from batchlens.records.mail import DEFAULT_YEAR, messages
from batchlens.records.mail_archive import build_mail_archive_table
from batchlens.sources.batch_table import DEFAULT_BUCKETS, BatchTable

_MESSAGE_KEY = ("sender", "subject", "sent_at")


class ThreadReplies(Store):
    """The owner and reply count of each thread.

    Counts are stored per sender because a late-arriving first message can change the owner. A
    thread's message count only increases, so the row with the highest count is the latest version.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        year: int = DEFAULT_YEAR,
        buckets: int = DEFAULT_BUCKETS,
    ) -> None:
        self.path = path
        self._year = year
        self._participants = BatchTable.hashed(
            spark,
            f"{path}/participants",
            "topic string, sender string, messages bigint, first_at timestamp",
            "topic",
            buckets,
            {"messages": "sum(messages)", "first_at": "min(first_at)"},
        )
        self.result = BatchTable.hashed(
            spark,
            f"{path}/threads",
            "topic string, owner string, replies bigint, messages bigint",
            "topic",
            self._participants.buckets,
            {
                name: f"max_by({name}, messages)"
                for name in ("owner", "replies", "messages")
            },
        )

    def load(self, batch_id: str, batch: DataFrame) -> None:
        self._participants.append(
            batch_id, thread_participation(messages(batch, self._year))
        )
        upsert_changed(
            self.result, self._participants, batch_id, thread_totals, ["topic"]
        )

    def read(self) -> DataFrame:
        return self.result.read().drop("messages")


class ArchivedMessages(Store):
    """Deduplicated archive messages, with the ID range and count of the pages that list each one.

    Page-to-message mappings are also stored, so a page redelivered in another batch counts once.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        year: int = DEFAULT_YEAR,
        buckets: int = DEFAULT_BUCKETS,
    ) -> None:
        self.path = path
        self._year = year
        message_schema = "sender string, subject string, sent_at timestamp"
        bucket_key = ", ".join(_MESSAGE_KEY)
        self._listings = BatchTable.hashed(
            spark,
            f"{path}/listings",
            f"{message_schema}, page_id bigint",
            bucket_key,
            buckets,
        )
        self.result = BatchTable.hashed(
            spark,
            f"{path}/messages",
            f"{message_schema}, first_page_id bigint, last_page_id bigint, pages bigint",
            bucket_key,
            self._listings.buckets,
            {
                "first_page_id": "min(first_page_id)",
                "last_page_id": "max(last_page_id)",
                "pages": "max(pages)",
            },
        )

    def load(self, batch_id: str, batch: DataFrame) -> None:
        self._listings.append_new(batch_id, build_mail_archive_table(batch, self._year))
        upsert_changed(
            self.result, self._listings, batch_id, self._messages, _MESSAGE_KEY
        )

    @staticmethod
    def _messages(listings: DataFrame) -> DataFrame:
        return listings.groupBy(*_MESSAGE_KEY).agg(
            F.min("page_id").alias("first_page_id"),
            F.max("page_id").alias("last_page_id"),
            F.count("*").alias("pages"),
        )
