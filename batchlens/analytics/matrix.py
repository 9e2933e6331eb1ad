"""Sparse matrices as ``(row_idx, col_idx, cell_value)`` rows. Duplicate coordinates are summed."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchlens.operators.joins import (
    can_broadcast,
    expanding_join,
    lookup_join,
    repeated_lookup,
)
from batchlens.operators.sets import union_all
from batchlens.sources.scratch import materialize

# Approximate number of columns per block when generating zero cells.
ZERO_FILL_COLUMNS = 1024


def sum_cells(cells: DataFrame) -> DataFrame:
    """Sum duplicate cells into one row per ``(row_idx, col_idx)``."""
    return cells.groupBy("row_idx", "col_idx").agg(
        F.sum("cell_value").alias("cell_value")
    )


def matrix_multiply(
    a: DataFrame, b: DataFrame, shape: tuple[int, int] | None = None
) -> DataFrame:
    """Multiply ``a`` by ``b``, emitting a cell wherever their stored cells share an inner index.

    If the output ``shape`` is given, also zero-fill every other coordinate whose row is non-empty
    in ``a`` or whose column is non-empty in ``b``.
    """
    parts = [_compute_partial_products(a, b)]
    if shape is not None:
        rows, columns = (a.sparkSession.range(size) for size in shape)
        parts += [
            _build_zero_grid(a, columns.toDF("col_idx")),
            _build_zero_grid(rows.toDF("row_idx"), b),
        ]
    return sum_cells(union_all(parts))


def multiply_zero_filled(a: DataFrame, b: DataFrame) -> DataFrame:
    """Return the product, zero-filled over all stored rows of ``a`` and stored columns of ``b``."""
    return sum_cells(
        _compute_partial_products(a, b).unionByName(_build_zero_grid(a, b))
    )


def gram_matrix(a: DataFrame) -> DataFrame:
    """Return the upper triangle of ``a.T @ a`` as ``(left_col, right_col, dot)``."""
    cells = materialize(sum_cells(a))
    left = cells.rename(col_idx="left_col", cell_value="left_value")
    right = cells.rename(col_idx="right_col", cell_value="right_value")
    return (
        expanding_join(left, right, ["row_idx"], together=["left_col"])
        .where("left_col <= right_col")
        .groupBy("left_col", "right_col")
        .agg(F.expr("sum(left_value * right_value) AS dot"))
    )


def power_iteration(a: DataFrame, num_iterations: int = 10) -> DataFrame:
    """Estimate the dominant eigenvector of ``a``, returning ``(idx, weight)``.

    Starts from a vector of ones. Each iteration multiplies by ``a`` and normalizes the result by
    its maximum absolute value.
    """
    cells = materialize(sum_cells(a)).frame
    indexes = materialize(
        cells.selectExpr("explode(array(row_idx, col_idx)) AS idx").distinct()
    )
    vector = indexes.frame.selectExpr("idx", "1D AS weight")
    snapshot = None
    with repeated_lookup(
        cells, ["col_idx"], ["row_idx"], can_broadcast(indexes)
    ) as join_cells:
        for _ in range(num_iterations):
            product = (
                join_cells(vector.withColumnRenamed("idx", "col_idx"))
                .groupBy("row_idx")
                .agg(F.expr("sum(cell_value * weight) AS weight"))
            )
            previous, snapshot = snapshot, materialize(
                product, peak=F.expr("max(abs(weight))")
            )
            if previous is not None:
                previous.discard()
            normalized = F.col("weight") / (snapshot.metrics["peak"] or 1.0)
            vector = snapshot.frame.select("row_idx", normalized).toDF("idx", "weight")
    return indexes.frame.join(vector, "idx", "left").selectExpr(
        "idx", "coalesce(weight, 0D) AS weight"
    )


def _compute_partial_products(a: DataFrame, b: DataFrame) -> DataFrame:
    """Return the partial products. Both inputs are aggregated and materialized in one pass."""
    left = a.selectExpr(
        "true AS is_left", "col_idx AS k", "row_idx AS free", "cell_value"
    )
    right = b.selectExpr(
        "false AS is_left", "row_idx AS k", "col_idx AS free", "cell_value"
    )
    grouped_cells = left.unionByName(right).groupBy("is_left", "k", "free")
    factors = materialize(grouped_cells.agg(F.sum("cell_value").alias("value")))
    return expanding_join(
        factors.where("is_left").rename(free="row_idx", value="left_value"),
        factors.where("NOT is_left").rename(free="col_idx", value="right_value"),
        ["k"],
        together=["row_idx"],
    ).selectExpr("row_idx", "col_idx", "left_value * right_value AS cell_value")


def _build_zero_grid(row_source: DataFrame, column_source: DataFrame) -> DataFrame:
    """Generate zero cells for the cross product of row and column indexes, in column blocks."""
    columns = materialize(column_source.select("col_idx").distinct())
    num_blocks = max(1, math.ceil(columns.rows / ZERO_FILL_COLUMNS))
    blocks = columns.frame.groupBy(
        F.pmod(F.hash("col_idx"), num_blocks).alias("strip")
    ).agg(F.collect_list("col_idx").alias("columns"))
    rows = materialize(row_source.select("row_idx").distinct())
    expanded = rows.frame.selectExpr(
        "row_idx", f"explode(sequence(0, {num_blocks - 1})) AS strip"
    )
    return lookup_join(
        expanded, materialize(blocks), ["strip"], load=rows.rows
    ).selectExpr("row_idx", "explode(columns) AS col_idx", "0D AS cell_value")
