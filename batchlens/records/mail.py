"""Parse mailing-list messages from ``sender$$subject$$date`` lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchlens.functions.text import is_missing, split_fields, trim_blanks
from batchlens.functions.times import parse_utc_in_year
from batchlens.operators.projection import compute_once
from batchlens.operators.quality import REASON_COLUMN, accepted, first_matching_reason

SEPARATOR = "$$"

# Dates are either epoch milliseconds or a short format whose year is supplied by the caller.
EPOCH_MILLIS_PATTERN = r"\A[0-9]{1,13}\z"
SHORT_DATE_PATTERN = "dd MM HH:mm"
DEFAULT_YEAR = 2015


def parse_mail(lines: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Parse ``sender``, ``subject`` and ``sent_at``, adding a reject ``reason`` to invalid lines."""
    date = F.col("_date")
    sent_at = F.when(
        date.rlike(EPOCH_MILLIS_PATTERN), F.timestamp_millis(date.try_cast("bigint"))
    ).otherwise(parse_utc_in_year(date, SHORT_DATE_PATTERN, year))
    parsed = compute_once(
        _with_fields(lines, "sender", "subject", "_date"), "sent_at", sent_at
    )
    reason = first_matching_reason(
        (F.isnull(date), "TOO_FEW_FIELDS"),
        (is_missing(F.col("sender")), "NO_SENDER"),
        (is_missing(F.col("subject")), "NO_SUBJECT"),
        (F.isnull("sent_at"), "BAD_DATE"),
    )
    return parsed.withColumn(REASON_COLUMN, reason).drop("_date")


def parse_undated_mail(lines: DataFrame) -> DataFrame:
    """Like :func:`parse_mail`, but allow missing or invalid dates for jobs that need no timestamp."""
    reason = first_matching_reason(
        (F.isnull("subject"), "TOO_FEW_FIELDS"),
        (is_missing(F.col("sender")), "NO_SENDER"),
    )
    return _with_fields(lines, "sender", "subject").withColumn(REASON_COLUMN, reason)


def messages(lines: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Return ``(sender, subject, sent_at)`` for every valid line, keeping duplicates."""
    return accepted(parse_mail(lines, year)).select("sender", "subject", "sent_at")


def _with_fields(lines: DataFrame, *col_names: str) -> DataFrame:
    parsed = compute_once(
        lines, "_fields", split_fields("line", SEPARATOR, len(col_names))
    )
    for index, col_name in enumerate(col_names):
        parsed = compute_once(parsed, col_name, trim_blanks(F.get("_fields", index)))
    return parsed.drop("_fields")
