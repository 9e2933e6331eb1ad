"""Compute the largest singular values of a sparse matrix of any shape.

They are the square roots of the eigenvalues of ``M = A'A``, found by a block Lanczos method with
thick restarts (Stathopoulos, Saad and Wu, 1998). ``M`` is never materialized: applying it takes two
joins with the cells of ``A``. The search vectors and their images under ``M`` are stored in a table
with one row per column of ``A``. Only their dot products, a few thousand numbers, are collected to
the driver.

Multiplying a vector shuffles about two numbers per cell, and retaining it two per column. Each
iteration therefore multiplies about one new vector per requested value, and retains the best Ritz
vectors so far.

Squaring loses precision for values far below the largest. If such values are requested, the
converged vectors are locked and projected out (deflation), and the search restarts at the remaining
scale.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchlens.analytics.matrix import sum_cells
from batchlens.operators import joins
from batchlens.sources.scratch import Snapshot, materialize

# Tracking more vectors than requested speeds up convergence when values are clustered.
EXTRA_VECTORS = 11
MAX_ITERATIONS = 200

# Multiply a few more vectors than requested, or a random start might nearly miss a repeated value.
OVERSAMPLING = 2

# Relative thresholds below which a search direction is linearly dependent, an eigenvalue is
# deferred to a later search, and a singular value is within the rounding error of the cells.
DEPENDENT = 1e-11
OUT_OF_SCALE = 1e-8
ROUNDING = 1e-15

Join = Callable[[DataFrame], DataFrame]


class _RitzEstimate(NamedTuple):
    """Ritz values, the coefficients of their vectors in the search basis, and residual norms."""

    values: np.ndarray
    combinations: np.ndarray
    residuals: np.ndarray


def top_singular_values(a: DataFrame, k: int = 5, tolerance: float = 0.01) -> DataFrame:
    """Return ``(rank, singular_value)`` for the ``k`` largest, or as many as the matrix has.

    Iteration stops when each residual guarantees a true value within ``tolerance``. A minimum
    number of iterations lets a larger value emerge even if the random start barely contains its
    direction. Double precision distinguishes values from zero down to about 1e-15 of the largest.
    """
    cells = materialize(sum_cells(a), peak=F.expr("max(abs(cell_value))"))
    shape = cells.frame.agg(
        F.count_distinct("row_idx"), F.count_distinct("col_idx")
    ).first()
    num_values = min(k, *shape)
    max_abs = cells.metrics["peak"]
    values = np.zeros(num_values)
    if max_abs:
        scaled = cells.frame.withColumn("cell_value", F.col("cell_value") / max_abs)
        eigenvalues = _top_eigenvalues(
            scaled, max(shape), num_values, 1 - (1 + tolerance) ** -2
        )
        values[: len(eigenvalues)] = np.sqrt(eigenvalues) * max_abs
    values_array = F.lit(values.tolist()).cast("array<double>")
    return (
        a.sparkSession.range(1, numPartitions=1)
        .select(F.posexplode(values_array))
        .selectExpr("pos + 1L AS rank", "col AS singular_value")
    )


def _top_eigenvalues(
    cells: DataFrame, max_dim: int, k: int, tolerance: float
) -> list[float]:
    locked = (
        cells.select("col_idx").distinct().selectExpr("col_idx", "array() AS locked")
    )
    eigenvalues: list[float] = []
    with (
        joins.repeated_lookup(
            cells, ["col_idx"], ["row_idx"], broadcast=False
        ) as col_join,
        joins.repeated_lookup(
            cells, ["row_idx"], ["col_idx"], broadcast=False
        ) as row_join,
    ):
        while True:
            remaining, noise_floor = k - len(eigenvalues), ROUNDING**2 * max(
                eigenvalues, default=0.0
            )
            width = remaining + OVERSAMPLING
            steps = _iterate_subspace(
                col_join, row_join, locked, len(eigenvalues), width
            )
            for iteration, (table, estimate) in enumerate(steps):
                values, residuals = (
                    estimate.values[:remaining],
                    estimate.residuals[:remaining],
                )
                significant = np.flatnonzero(
                    values > max(OUT_OF_SCALE * values[0], noise_floor)
                )
                is_converged = np.all(
                    residuals[significant] <= tolerance * values[significant]
                )
                if is_converged and iteration >= np.log(max_dim / width) / 2:
                    break
            eigenvalues += values[significant].tolist()
            if len(significant) in (0, remaining):
                return eigenvalues
            # Lock each vector's image, in which components from smaller eigenvalues are damped.
            coeffs = estimate.combinations[:, significant] / values[significant]
            vectors = _apply_linear_combinations(
                table, more=np.vstack([np.zeros_like(coeffs), coeffs])
            )
            joined = locked.join(vectors.hint("merge"), "col_idx")
            locked = materialize(
                joined.selectExpr("col_idx", "concat(locked, more) locked")
            ).frame


def _iterate_subspace(
    col_join: Join, row_join: Join, locked: DataFrame, num_locked: int, width: int
) -> Iterator[tuple[DataFrame, _RitzEstimate]]:
    """Yield each iteration's vector table and Ritz estimate, orthogonal to the locked vectors."""
    random_exprs = ", ".join(
        f"xxhash64(col_idx, {i}, {num_locked}) / 1e19D" for i in range(width)
    )
    subspace = locked.selectExpr(
        "col_idx",
        "array() AS kept",
        "array() AS kept_images",
        f"array({random_exprs}) AS x",
    )
    to_discard: list[Snapshot] = []
    for _ in range(MAX_ITERATIONS):
        subspace = _project_out(subspace, locked, num_locked, to_discard)
        a_times_x = _multiply(
            col_join, subspace.select("col_idx", "x"), "row_idx", width
        )
        images = _project_out(
            _multiply(row_join, a_times_x, "col_idx", width),
            locked,
            num_locked,
            to_discard,
        )
        joined = subspace.withColumnRenamed("x", "new").join(
            images.hint("merge"), "col_idx"
        )
        snapshot = materialize(
            joined.selectExpr("col_idx", "concat(kept, new, kept_images, x) AS entries")
        )
        for table in to_discard:
            table.discard()
        to_discard = [snapshot]
        estimate = _rayleigh_ritz(_dot_products(snapshot.frame), width + EXTRA_VECTORS)
        yield snapshot.frame, estimate
        subspace = _build_next_subspace(snapshot.frame, estimate, width)
    raise ArithmeticError(
        f"singular values did not settle in {MAX_ITERATIONS} iterations"
    )


def _project_out(
    vectors: DataFrame, locked: DataFrame, num_locked: int, to_discard: list[Snapshot]
) -> DataFrame:
    """Orthogonalize ``x`` against any locked vectors, appending a snapshot to ``to_discard``."""
    if not num_locked:
        return vectors
    to_discard.append(materialize(vectors.join(locked.hint("merge"), "col_idx")))
    gram = _dot_products(
        to_discard[-1].frame.selectExpr("concat(locked, x) AS entries")
    )
    coeffs = np.linalg.solve(
        gram[:num_locked, :num_locked], gram[:num_locked, num_locked:]
    )
    exprs = (
        " - ".join(
            [
                f"x[{j}]",
                *(f"locked[{i}] * {coeff!r}D" for i, coeff in enumerate(column)),
            ]
        )
        for j, column in enumerate(coeffs.T.tolist())
    )
    return (
        to_discard[-1]
        .frame.withColumn("x", F.expr(f"array({', '.join(exprs)})"))
        .drop("locked")
    )


def _multiply(with_cells: Join, vectors: DataFrame, onto: str, width: int) -> DataFrame:
    sum_exprs = ", ".join(f"sum(cell_value * get(x, {i}))" for i in range(width))
    return with_cells(vectors).groupBy(onto).agg(F.expr(f"array({sum_exprs}) AS x"))


def _dot_products(table: DataFrame) -> np.ndarray:
    """Return the Gram matrix of the search vectors and images, from per-partition partial sums."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            block = batch["entries"].flatten().to_numpy().reshape(batch.num_rows, -1)
            total = block.T @ block + (0 if total is None else total)
        if total is not None:
            yield pa.record_batch(
                {"place": np.arange(total.size), "dot": total.ravel()}
            )

    partials = table.select("entries").mapInArrow(
        compute_partial_sums, "place bigint, dot double"
    )
    gram = (
        partials.groupBy("place")
        .agg(F.sum("dot").alias("dot"))
        .toArrow()
        .sort_by("place")["dot"]
    )
    return gram.to_numpy().reshape(int(np.sqrt(len(gram))), -1)


def _rayleigh_ritz(gram: np.ndarray, width: int) -> _RitzEstimate:
    """Compute the best eigenpair approximations within the span of the search vectors."""
    size = len(gram) // 2
    vector_gram = gram[:size, :size]
    cross_gram = gram[:size, size:]
    image_gram = gram[size:, size:]
    norms = np.sqrt(np.diag(vector_gram))
    scale = np.divide(1, norms, out=np.zeros(size), where=norms > 0)
    gram_eigvals, gram_eigvecs = np.linalg.eigh(vector_gram * np.outer(scale, scale))
    is_independent = gram_eigvals > DEPENDENT * gram_eigvals[-1]
    basis = (
        scale[:, None]
        * gram_eigvecs[:, is_independent]
        / np.sqrt(gram_eigvals[is_independent])
    )

    values, vectors = np.linalg.eigh(basis.T @ (cross_gram + cross_gram.T) @ basis / 2)
    num_values = min(width, len(values))
    padding = (0, width - num_values)
    values = np.pad(values[::-1][:num_values], padding)
    coeffs = np.pad(basis @ vectors[:, ::-1][:, :num_values], ((0, 0), padding))
    squared_residuals = np.einsum("ij,ik,kj->j", coeffs, image_gram, coeffs) - values**2
    return _RitzEstimate(values, coeffs, np.sqrt(np.abs(squared_residuals)))


def _build_next_subspace(
    table: DataFrame, estimate: _RitzEstimate, width: int
) -> DataFrame:
    """Retain the Ritz vectors and use the first ``width`` residuals as new search directions."""
    coeffs = estimate.combinations
    nonzero_coeffs = coeffs[:, coeffs.any(axis=0)]
    zeros = np.zeros_like(nonzero_coeffs)
    return _apply_linear_combinations(
        table,
        kept=np.vstack([nonzero_coeffs, zeros]),
        kept_images=np.vstack([zeros, nonzero_coeffs]),
        x=np.vstack([-coeffs * estimate.values, coeffs])[:, :width],
    )


def _apply_linear_combinations(
    table: DataFrame, **coeff_matrices: np.ndarray
) -> DataFrame:
    """Multiply each row's ``entries`` by each coefficient matrix, giving one column per matrix."""

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block = batch["entries"].flatten().to_numpy().reshape(batch.num_rows, -1)
            columns = {"col_idx": batch["col_idx"]}
            for name, coeffs in coeff_matrices.items():
                offsets = (
                    np.arange(batch.num_rows + 1, dtype=np.int32) * coeffs.shape[1]
                )
                columns[name] = pa.ListArray.from_arrays(
                    offsets, (block @ coeffs).ravel()
                )
            yield pa.record_batch(columns)

    array_fields = ", ".join(f"{name} array<double>" for name in coeff_matrices)
    return table.mapInArrow(combine, f"col_idx bigint, {array_fields}")
