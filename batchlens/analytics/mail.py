"""Mailing list thread analytics over ``(sender, subject, sent_at)`` messages.

Messages are first aggregated to one row per topic and sender. This reduces a busy thread to as many
rows as it has senders, and all thread metrics can use map-side aggregation before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchlens.functions.text import trim_blanks
from batchlens.operators.joins import lookup_join
from batchlens.operators.ranking import top_k
from batchlens.sources.scratch import materialize

# Substring that identifies a reply. Matched case-sensitively anywhere in the subject.
REPLY_MARKER = "Re:"


def add_topics(mail: DataFrame, marker: str = REPLY_MARKER) -> DataFrame:
    """Add ``topic``: the subject with all reply markers removed, then trimmed."""
    return mail.withColumn("topic", trim_blanks(F.replace("subject", F.lit(marker))))


def filter_replies(mail: DataFrame, marker: str = REPLY_MARKER) -> DataFrame:
    """Return messages whose subject contains the reply marker."""
    return mail.where(F.col("subject").contains(marker))


def replies_sent(mail: DataFrame, marker: str = REPLY_MARKER) -> DataFrame:
    """Count marked replies as ``(sender, replies)``, including those in a sender's own threads."""
    return (
        filter_replies(mail, marker)
        .groupBy("sender")
        .agg(F.count("*").alias("replies"))
    )


def thread_participation(mail: DataFrame, marker: str = REPLY_MARKER) -> DataFrame:
    """Return ``(topic, sender, messages, marked, first_at, last_at)`` per thread and sender."""
    return (
        add_topics(mail, marker)
        .groupBy("topic", "sender")
        .agg(
            F.count("*").alias("messages"),
            F.count_if(F.col("subject").contains(marker)).alias("marked"),
            F.min("sent_at").alias("first_at"),
            F.max("sent_at").alias("last_at"),
        )
    )


def threads(participants: DataFrame) -> DataFrame:
    """Aggregate :func:`thread_participation` rows into ``(topic, owner, replies)``.

    The owner is the sender of the earliest message, with ties broken by ascending name. All
    messages from other senders count as replies, with or without a reply marker.
    """
    return thread_totals(participants).drop("messages")


def thread_totals(participants: DataFrame) -> DataFrame:
    """Return the :func:`threads` columns plus each thread's total ``messages`` count."""
    totals = participants.groupBy("topic").agg(
        F.min(F.struct("first_at", "sender", "messages")).alias("opener"),
        F.sum("messages").alias("messages"),
    )
    return totals.selectExpr(
        "topic",
        "opener.sender AS owner",
        "messages - opener.messages AS replies",
        "messages",
    )


def thread_replies(mail: DataFrame, marker: str = REPLY_MARKER) -> DataFrame:
    """Return ``(topic, owner, replies)`` for each thread, including threads with no replies."""
    return threads(thread_participation(mail, marker))


def thread_owners(mail: DataFrame, marker: str = REPLY_MARKER) -> DataFrame:
    """Return ``(topic, owner)`` using the sender of the earliest message, even if it is a reply."""
    owner = F.min(F.struct("sent_at", "sender"))["sender"]
    return add_topics(mail, marker).groupBy("topic").agg(owner.alias("owner"))


def replies_received(mail: DataFrame, marker: str = REPLY_MARKER) -> DataFrame:
    """Return ``(owner, replies)``, summed over all threads each member started."""
    return (
        thread_replies(mail, marker)
        .groupBy("owner")
        .agg(F.sum("replies").alias("replies"))
    )


def response_times(mail: DataFrame, marker: str = REPLY_MARKER) -> DataFrame:
    """Return each thread's time span, participant count and time to first response.

    ``wait_seconds`` is null if no one other than the owner posted.
    """
    participants = materialize(
        thread_participation(mail, marker).select(
            "topic", "sender", "first_at", "last_at"
        )
    ).frame
    thread_stats = participants.groupBy("topic").agg(
        F.max("last_at").alias("last_at"), F.count("*").alias("participants")
    )
    wait_expr = "(unix_millis(max(first_at)) - unix_millis(min(first_at))) DIV 1000"
    first_responses = (
        top_k(participants, ["topic"], ["first_at", "sender"], 2)
        .groupBy("topic")
        .agg(
            F.min_by("sender", "rank").alias("owner"),
            F.min("first_at").alias("opened_at"),
            F.when(F.count("*") > 1, F.expr(wait_expr)).alias("wait_seconds"),
        )
    )
    return first_responses.join(thread_stats, "topic").select(
        "topic", "owner", "opened_at", "last_at", "participants", "wait_seconds"
    )


def reply_graph(mail: DataFrame, marker: str = REPLY_MARKER) -> DataFrame:
    """Build ``(sender, owner, replies, topics, replies_back)`` edges from repliers to owners."""
    participants = materialize(
        thread_participation(mail, marker).select(
            "topic", "sender", "messages", "first_at"
        )
    ).frame
    owners = materialize(
        threads(participants).where("replies > 0").select("topic", "owner")
    )
    edges = (
        lookup_join(participants, owners, ["topic"])
        .where("sender <> owner")
        .groupBy("sender", "owner")
        .agg(F.sum("messages").alias("replies"), F.count("*").alias("topics"))
    )
    pair_window = "PARTITION BY least(sender, owner), greatest(sender, owner)"
    return edges.withColumn(
        "replies_back", F.expr(f"sum(replies) OVER ({pair_window}) - replies")
    )


def member_report(mail: DataFrame, marker: str = REPLY_MARKER) -> DataFrame:
    """Return ``(sender, messages, replies_sent, topics_owned, replies_received)`` per member."""
    participants = materialize(thread_participation(mail, marker).drop("last_at")).frame
    sender_stats = participants.selectExpr(
        "sender", "messages", "marked AS replies_sent"
    )
    owner_stats = threads(participants).selectExpr(
        "owner AS sender", "1L AS topics_owned", "replies AS replies_received"
    )
    stats = sender_stats.unionByName(owner_stats, allowMissingColumns=True).fillna(0)
    return stats.groupBy("sender").agg(
        *(F.sum(name).alias(name) for name in stats.columns[1:])
    )
