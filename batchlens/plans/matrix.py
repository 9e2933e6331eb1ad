"""Queries over the cells of the sparse matrices A and B."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from batchlens.analytics import matrix
from batchlens.analytics.singular_values import top_singular_values
from batchlens.records.matrix import split_matrices
from batchlens.sources.tables import load_table


def matrix_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiply A by B and return the product in sparse coordinate format."""
    return matrix.matrix_multiply(*_load_matrices(spark, data_dir))


def matrix_product_zero_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiply A by B, zero-filling the product over the stored rows of A and columns of B."""
    return matrix.multiply_zero_filled(*_load_matrices(spark, data_dir))


def matrix_gram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dot product of each pair of columns of A that share a stored row."""
    a, _ = _load_matrices(spark, data_dir)
    return matrix.gram_matrix(a)


def matrix_power_iteration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the dominant eigenvector of A with ten power iterations."""
    a, _ = _load_matrices(spark, data_dir)
    return matrix.power_iteration(a)


def matrix_top_singular_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the five largest singular values of A to within 1%."""
    a, _ = _load_matrices(spark, data_dir)
    return top_singular_values(a)


def _load_matrices(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return split_matrices(load_table(spark, data_dir, "matrix_cells"))
