"""Unions and exact deduplication."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same column names, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def deduplicate(df: DataFrame) -> DataFrame:
    """Remove duplicate rows. Each task deduplicates its own rows before the shuffle."""
    return df.distinct()


def union_distinct(*dfs: DataFrame) -> DataFrame:
    """Union the DataFrames and remove duplicate rows."""
    return deduplicate(union_all(dfs))
