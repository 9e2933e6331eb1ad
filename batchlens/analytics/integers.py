"""Sorting, row numbering and exact percentiles of a ``value`` column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchlens.operators.ordering import number_rows, running_totals


def sorted_distinct(values: DataFrame) -> DataFrame:
    """Return distinct values in ascending order across partitions."""
    return values.select("value").distinct().orderBy("value")


def number_ascending(values: DataFrame) -> DataFrame:
    """Return ``(rownum, value)`` numbered by ascending value, including duplicates."""
    return number_rows(values.select("value"), [F.asc("value")])


def number_descending(values: DataFrame) -> DataFrame:
    """Return ``(rownum, value)`` numbered by descending value, including duplicates."""
    return number_rows(values.select("value"), [F.desc("value")])


def percentiles(values: DataFrame) -> DataFrame:
    """Return ``(percentile, value, at_or_below)`` for percentiles 1 to 100.

    Uses the nearest-rank method without interpolation. Each distinct value spans a contiguous
    range of ranks, which determines the percentiles it covers.
    """
    counts = values.groupBy("value").agg(F.count("*").alias("n"))
    cumulative = running_totals(counts, ["value"], at_or_below=F.col("n"))
    total_count = max(cumulative.metrics["at_or_below"], 1)
    return (
        cumulative.frame.selectExpr(
            "value",
            "at_or_below",
            f"int((at_or_below - n) * 100 DIV {total_count}) + 1 AS lowest",
            f"int(at_or_below * 100 DIV {total_count}) AS highest",
        )
        .where("lowest <= highest")
        .selectExpr(
            "explode(sequence(lowest, highest)) AS percentile", "value", "at_or_below"
        )
    )
