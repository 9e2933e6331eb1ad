"""Projection helpers that avoid redundant computation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def compute_once(df: DataFrame, col_name: str, expr: Column | None = None) -> DataFrame:
    """Add or keep the column ``col_name``, ensuring it is evaluated only once per row.

    Predicate pushdown inlines projected expressions into filters, so a line would be split again
    for every field a filter checks. Filters on a generated column stay above the generator, while
    filters on other columns are still pushed down to the scan.
    """
    return df.withColumn(
        col_name, F.explode(F.array(F.col(col_name) if expr is None else expr))
    )


def both_ways(pairs: DataFrame, left_col: str, right_col: str) -> DataFrame:
    """Return each row, plus a copy with the two columns swapped unless their values are equal."""
    left, right = F.col(left_col), F.col(right_col)
    swap_flags = F.explode(
        F.when(left == right, F.expr("array(false)")).otherwise(
            F.expr("array(false, true)")
        )
    )
    is_swapped = F.col("_swapped")
    return (
        pairs.withColumn("_swapped", swap_flags)
        .withColumns(
            {
                left_col: F.when(is_swapped, right).otherwise(left),
                right_col: F.when(is_swapped, left).otherwise(right),
            }
        )
        .drop("_swapped")
    )
