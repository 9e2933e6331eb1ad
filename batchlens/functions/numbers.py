"""Strict numeric parsing and validation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"


def parse_integer(text: Column, data_type: str = "int") -> Column:
    """Parse an optional sign and ASCII digits as ``data_type``, or null if invalid or out of range.

    Unlike a plain cast, this rejects surrounding whitespace.
    """
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))


def is_finite(value: Column) -> Column:
    """Return false for null, NaN and both infinities. Spark orders NaN above infinity."""
    return value.isNotNull() & (F.abs(value) < float("inf"))
