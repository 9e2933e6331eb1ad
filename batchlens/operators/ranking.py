"""Top-k ranking within groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column | str],
    k: int | None,
) -> DataFrame:
    """Add a 1-based ``rank`` per group and keep the top ``k`` rows, or all if ``k`` is None.

    For ``k`` under 1,000, Spark applies the group limit map-side before the shuffle, so even a very
    large group shuffles only a few rows per task. ``order`` must break all ties.
    """
    if k is not None and k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    window = Window.partitionBy(*group_cols).orderBy(*order)
    ranked = df.withColumn("rank", F.row_number().over(window))
    if k is not None:
        ranked = ranked.where(F.col("rank") <= k)
    return ranked.withColumn("rank", F.col("rank").cast("bigint"))
