"""Read and validate user-item ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.functions.numbers import is_finite
from batchlens.operators.quality import REASON_COLUMN, accepted, first_matching_reason
from batchlens.sources.tables import SCHEMAS
from batchlens.sources.text import Paths, scan_delimited


def read_ratings(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read tab-separated ``user item rating`` files. A fourth field, epoch seconds, is optional."""
    return scan_delimited(spark, paths, "\t", SCHEMAS["ratings"])


def validate_ratings(ratings: DataFrame) -> DataFrame:
    """Add a reject ``reason`` to rows missing either ID or a finite rating. Range is not checked."""
    reason = first_matching_reason(
        (F.isnull("user_id"), "BAD_USER"),
        (F.isnull("item_id"), "BAD_ITEM"),
        (~is_finite(F.col("rating")), "BAD_RATING"),
    )
    return ratings.withColumn(REASON_COLUMN, reason)


def filter_valid_ratings(ratings: DataFrame) -> DataFrame:
    """Return the ratings that pass validation, keeping duplicates."""
    return accepted(validate_ratings(ratings))


def get_max_ratings(ratings: DataFrame) -> DataFrame:
    """Deduplicate validated ratings by user and item, keeping the highest ``rating``."""
    return ratings.groupBy("user_id", "item_id").agg(F.max("rating").alias("rating"))
