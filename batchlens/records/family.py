"""Read and validate child-parent records. People are identified by name only."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.functions.text import is_missing, trim_blanks
from batchlens.operators.projection import compute_once
from batchlens.operators.quality import REASON_COLUMN, accepted, first_matching_reason
from batchlens.sources.tables import SCHEMAS
from batchlens.sources.text import Paths, scan_delimited


def read_links(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read space-separated ``child parent`` files."""
    return scan_delimited(spark, paths, " ", SCHEMAS["family_links"])


def validate_links(links: DataFrame) -> DataFrame:
    """Trim both names and add a reject ``reason`` if either is missing."""
    for col_name in ("child", "parent"):
        links = compute_once(links, col_name, trim_blanks(col_name))
    reason = first_matching_reason(
        (is_missing(F.col("child")), "NO_CHILD"),
        (is_missing(F.col("parent")), "NO_PARENT"),
    )
    return links.withColumn(REASON_COLUMN, reason)


def filter_valid_links(links: DataFrame) -> DataFrame:
    """Return trimmed ``(child, parent)`` rows that have both names, keeping duplicates."""
    return accepted(validate_links(links))
