"""Parse files with one 32-bit integer per line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchlens.functions.numbers import parse_integer
from batchlens.operators.projection import compute_once
from batchlens.operators.quality import REASON_COLUMN, accepted, first_matching_reason

NUM_FMT = "NUM_FMT"


def parse_integers(lines: DataFrame) -> DataFrame:
    """Add the parsed ``value`` or a reject ``reason``. ``+7`` and ``007`` parse as 7; ``7.0`` is rejected."""
    parsed = compute_once(lines, "value", parse_integer(F.col("line")))
    return parsed.withColumn(
        REASON_COLUMN, first_matching_reason((F.isnull("value"), NUM_FMT))
    )


def parse_valid_ints(lines: DataFrame) -> DataFrame:
    """Return the ``value`` of every line that parses as an integer, keeping duplicates."""
    return accepted(parse_integers(lines)).select("value")
