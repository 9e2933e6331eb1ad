"""Queries over files of integers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from batchlens.analytics import integers
from batchlens.records import integers as records
from batchlens.sources.tables import load_table


def valid_ints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse lines as 32-bit integers, dropping invalid lines."""
    return records.parse_valid_ints(load_table(spark, data_dir, "number_lines"))


def sorted_distinct_integers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct values in ascending order."""
    return integers.sorted_distinct(valid_ints(spark, data_dir))


def number_ascending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row numbers to all values in ascending order."""
    return integers.number_ascending(valid_ints(spark, data_dir))


def number_descending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row numbers to all values in descending order."""
    return integers.number_descending(valid_ints(spark, data_dir))


def integer_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles 1 to 100 over all values."""
    return integers.percentiles(valid_ints(spark, data_dir))
