"""Parse ``caller callee`` call records. Phone numbers are strings to preserve leading zeros."""

from __future__ import annotations

from pyspark.sql import DataFrame

from batchlens.functions.text import split_fields
from batchlens.operators.projection import compute_once


def parse_valid_calls(lines: DataFrame) -> DataFrame:
    """Parse ``(caller, callee)`` from lines with two distinct numbers separated by a single space."""
    return (
        compute_once(lines, "_numbers", split_fields("line", " ", 2))
        .where("size(_numbers) = 2")
        .selectExpr("get(_numbers, 0) AS caller", "get(_numbers, 1) AS callee")
        .where("caller <> '' AND callee <> '' AND caller <> callee")
    )
