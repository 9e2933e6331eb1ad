"""Read two sparse matrices from one input. Tag ``A`` marks left-matrix cells; any other, the right."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.functions.numbers import is_finite
from batchlens.operators.quality import REASON_COLUMN, accepted, first_matching_reason
from batchlens.sources.tables import SCHEMAS
from batchlens.sources.text import Paths, scan_delimited

LEFT_TAG = "A"


def read_cells(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read comma-separated ``tag,row,column,value`` files."""
    return scan_delimited(spark, paths, ",", SCHEMAS["matrix_cells"])


def validate_cells(cells: DataFrame) -> DataFrame:
    """Add a reject ``reason`` to cells with a null field or a non-finite value."""
    reason = first_matching_reason(
        (F.isnull("matrix_tag"), "NO_TAG"),
        (F.isnull("row_idx") | F.isnull("col_idx"), "BAD_INDEX"),
        (~is_finite(F.col("cell_value")), "BAD_VALUE"),
    )
    return cells.withColumn(REASON_COLUMN, reason)


def split_matrices(cells: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split valid cells into left and right ``(row_idx, col_idx, cell_value)`` DataFrames."""
    valid_cells = accepted(validate_cells(cells))
    is_left = F.col("matrix_tag") == LEFT_TAG
    return valid_cells.where(is_left).drop("matrix_tag"), valid_cells.where(
        ~is_left
    ).drop("matrix_tag")
