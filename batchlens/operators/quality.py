"""Data quality helpers. Parsers keep every input row and set ``reason`` on rejected rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REASON_COLUMN = "reason"


class RejectedRowsError(ValueError):
    """Raised in strict mode when the input contains rows that would otherwise be skipped."""

    def __init__(self, counts: Mapping[str, int]) -> None:
        summary = ", ".join(f"{reason}={n}" for reason, n in sorted(counts.items()))
        super().__init__(f"the input has rejected rows: {summary}")
        self.counts = dict(counts)


def first_matching_reason(*rules: tuple[Column, str]) -> Column:
    """Return the rejection reason for the first matching rule, or null if none match."""
    (condition, name), *remaining_rules = rules
    reason = F.when(condition, name)
    for condition, name in remaining_rules:
        reason = reason.when(condition, name)
    return reason


def accepted(parsed_df: DataFrame) -> DataFrame:
    """Return the valid rows, dropping the rejection reason column."""
    return parsed_df.where(F.isnull(REASON_COLUMN)).drop(REASON_COLUMN)


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return ``(file_name, reason, line)`` for rejected lines so they can be fixed and reloaded."""
    return parsed_df.where(F.isnotnull(REASON_COLUMN)).select(
        "file_name", REASON_COLUMN, "line"
    )


def reject_counts(parsed_df: DataFrame, *group_cols: str) -> DataFrame:
    """Return rejected row counts as ``(reason, n)``, optionally also grouped by ``group_cols``."""
    return (
        parsed_df.where(F.isnotnull(REASON_COLUMN))
        .groupBy(*group_cols, REASON_COLUMN)
        .agg(F.count("*").alias("n"))
    )


def audit(parsed_df: DataFrame, strict: bool = False) -> dict[str, int]:
    """Count rejected rows by reason, raising an error in ``strict`` mode if there are any.

    This runs as a separate pass. Observed metrics double-count rows when a stage is sampled or
    retried, and arrive too late to stop a strict run from modifying its output.
    """
    counts = {
        row[REASON_COLUMN]: row["n"] for row in reject_counts(parsed_df).collect()
    }
    if strict and counts:
        raise RejectedRowsError(counts)
    return counts
