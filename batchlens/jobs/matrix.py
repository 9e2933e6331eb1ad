"""Jobs that process files of matrix cells."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from batchlens.analytics.matrix import matrix_multiply
from batchlens.jobs.registry import RejectCounts, job
from batchlens.operators.quality import audit
from batchlens.records.matrix import validate_cells, read_cells, split_matrices
from batchlens.sources.sinks import REPLACE, write_delimited
from batchlens.sources.text import Paths


@job
def matrix_product(
    spark: SparkSession,
    inputs: Paths,
    output: str,
    *,
    shape: tuple[int, int] | None = None,
    strict: bool = False,
) -> RejectCounts:
    """Multiply the sparse matrices A and B, given as "tag,row,column,value" lines.

    Writes tab-separated ("row,column", value) pairs.
    """
    cells = read_cells(spark, inputs)
    reject_counts = audit(validate_cells(cells), strict)
    product = matrix_multiply(*split_matrices(cells), shape)
    lines = product.select(
        F.concat_ws(",", "row_idx", "col_idx").alias("place"), "cell_value"
    )
    write_delimited(lines, output, mode=REPLACE)
    return reject_counts
