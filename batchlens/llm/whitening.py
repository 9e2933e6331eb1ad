"""PCA whitening of embeddings using an incremental eigendecomposition.

1. Each partition maintains the mean and spectrum of its rows through rank-one updates. Each block
   of centred rows is first QR-reduced to at most one row per dimension. This preserves the scatter
   matrix and the result, and makes the updates cost no more than reading the block.
2. Spectra are merged by tree aggregation. The scaled eigenvectors of all but one, and the offsets
   between the means, are also QR-reduced and applied to the remaining one as rank-one updates.
3. A Rayleigh-Ritz step projects all rows onto the leading eigenvectors and diagonalises their
   covariance in that subspace, which removes the rounding error accumulated by the updates.

Rows are never shuffled, and are always centred before multiplication. Only ``width`` by ``width``
matrices are sent between tasks and to the driver. The updates for a block or a merge cost
O(width^4), so partitions of high-dimensional vectors are coalesced until each fills a block.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchlens.llm.arrays import as_matrix, limit_arrow_batch_size, list_array
from batchlens.llm.secular import add_outer_product
from batchlens.llm.vectors import is_finite
from batchlens.session import cores, choose_task_count
from batchlens.sources.scratch import materialize, materialize_if_expensive

# Number of spectra merged per task.
MERGE_FAN_IN = 8

# Extra eigenvectors included in the refinement step, in case eigenvalues are closely spaced.
GUARD_VECTORS = 8

# Components with a lower explained variance ratio are dropped as rounding noise.
LEAST_EXPLAINED = 1e-14

_SPECTRUM = "part int, count long, mean array<double>, values array<double>, vectors array<double>"


@dataclass(frozen=True)
class WhiteningModel:
    """The mean of ``count`` vectors and their unit-length principal ``components``, as columns.

    ``variances`` are population variances, in descending order. Each component is signed so that
    its largest entry is positive; components of equal variance are any basis of their eigenspace.
    """

    count: int
    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def apply(self, vectors: DataFrame, column: str = "embedding") -> DataFrame:
        """Add a ``whitened`` vector column, replacing any existing one.

        The result is null for vectors that are null, non-finite or not of the fitted dimension.
        """
        mean = self.mean
        projection = self.components / np.sqrt(self.variances)

        def project(batch: pa.Array) -> pa.Array:
            whitened = (as_matrix(batch.drop_null(), len(mean)) - mean) @ projection
            is_not_null = batch.is_valid().to_numpy(zero_copy_only=False)
            return list_array(whitened.ravel(), is_not_null * projection.shape[1])

        limit_arrow_batch_size(vectors.sparkSession)
        is_valid = _is_valid_vector(column, len(mean))
        valid_vector = F.when(is_valid, F.col(column).cast("array<double>"))
        whitened = F.arrow_udf(project, "array<double>")(valid_vector)
        return vectors.withColumn("whitened", F.when(is_valid, whitened))


def fit_whitening(
    vectors: DataFrame, components: int | None = None, column: str = "embedding"
) -> WhiteningModel:
    """Fit a whitening model on all vectors, keeping the leading ``components`` (all by default).

    Vectors are skipped if they are null, empty, contain a null or non-finite entry, or are not of
    the most common length (the shorter on a tie). Duplicate rows each count; other columns are
    ignored. Zero-variance directions are dropped, so empty input or identical vectors yield no
    components.
    """
    if components is not None and components < 1:
        raise ValueError(f"components must be at least 1, not {components}")
    limit_arrow_batch_size(vectors.sparkSession)
    embeddings = materialize_if_expensive(
        vectors.select(F.col(column).cast("array<double>").alias("vector"))
    )
    width_counts = (
        embeddings.where(is_finite("vector"))
        .groupBy(F.size("vector").alias("width"))
        .count()
    )
    most_common = (
        width_counts.where("width > 0").orderBy(F.desc("count"), "width").first()
    )
    if most_common is None:
        return WhiteningModel(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0)
    width = most_common["width"]
    valid_rows = embeddings.where(_is_valid_vector("vector", width))
    num_components = components or width

    num_partitions = min(
        most_common["count"] // width**2, embeddings.rdd.getNumPartitions()
    )
    spectrum = _compute_spectrum(
        valid_rows.coalesce(max(num_partitions, cores(valid_rows.sparkSession))), width
    )
    basis = spectrum.vectors[:, ::-1][:, : num_components + GUARD_VECTORS]
    mean_offset, covariance = _compute_moments(valid_rows, spectrum.mean, basis)
    variances, rotation = np.linalg.eigh(covariance)
    total_variance = spectrum.values.sum() / spectrum.count
    top_indices = np.flatnonzero(variances > LEAST_EXPLAINED * total_variance)[::-1][
        : num_components if total_variance else 0
    ]
    refined = basis @ rotation[:, top_indices]
    refined *= np.sign(
        refined[np.abs(refined).argmax(axis=0), np.arange(len(top_indices))]
    )
    mean = spectrum.mean + basis @ mean_offset
    return WhiteningModel(
        spectrum.count, mean, refined, variances[top_indices], float(total_variance)
    )


def identity_error(whitened: DataFrame, width: int) -> float:
    """Return the maximum absolute deviation of the ``whitened`` covariance from the identity."""
    if not width:
        return 0.0
    rows = whitened.selectExpr("whitened AS vector").dropna()
    return float(
        np.abs(
            _compute_moments(rows, np.zeros(width), np.eye(width))[1] - np.eye(width)
        ).max()
    )


class _ScatterBlock(NamedTuple):
    """A summary of ``count`` vectors: their mean, and ``rows`` with the same centred scatter."""

    count: int
    mean: np.ndarray
    rows: np.ndarray

    @classmethod
    def of(cls, matrix: np.ndarray) -> _ScatterBlock:
        shifted = matrix - matrix[0]
        shifted_mean = shifted.mean(axis=0)
        return cls(len(matrix), matrix[0] + shifted_mean, shifted - shifted_mean)

    def after(self, count: int, mean: np.ndarray) -> _ScatterBlock:
        """Combine with a running count and mean; the returned rows are the scatter increment."""
        total_count = count + self.count
        delta = self.mean - mean
        rows = np.vstack([self.rows, delta * np.sqrt(count * self.count / total_count)])
        return _ScatterBlock(
            total_count, mean + delta * (self.count / total_count), rows
        )

    def plus(self, other: _ScatterBlock) -> _ScatterBlock:
        """Merge two blocks and QR-reduce the result to at most one row per dimension."""
        combined = other.after(self.count, self.mean)
        return combined._replace(
            rows=np.linalg.qr(np.vstack([self.rows, combined.rows]), "r")
        )


class _Spectrum(NamedTuple):
    """The mean of ``count`` vectors and the eigendecomposition of their centred scatter matrix."""

    count: int
    mean: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    def plus(self, block: _ScatterBlock) -> _Spectrum:
        count, mean, rows = block.after(self.count, self.mean)
        eigenvalues = self.values
        eigenvectors = self.vectors
        for row in rows:
            eigenvalues, eigenvectors = add_outer_product(
                eigenvalues, eigenvectors, row
            )
        return _Spectrum(count, mean, eigenvalues, eigenvectors)

    def as_block(self) -> _ScatterBlock:
        return _ScatterBlock(
            self.count, self.mean, (self.vectors * np.sqrt(self.values)).T
        )

    def as_row(self, part: int) -> pa.RecordBatch:
        arrays = {
            name: [getattr(self, name).ravel()]
            for name in ("mean", "values", "vectors")
        }
        return pa.record_batch(
            {"part": pa.array([part], "int32"), "count": [self.count], **arrays}
        )

    @classmethod
    def read(cls, table: pa.Table) -> Iterator[_Spectrum]:
        for count, *arrays in zip(*table.sort_by("part").select(cls._fields).columns):
            mean, eigenvalues, eigenvectors = (
                array.values.to_numpy() for array in arrays
            )
            yield cls(
                count.as_py(), mean, eigenvalues, eigenvectors.reshape(len(mean), -1)
            )


def _is_valid_vector(vector: str, width: int) -> Column:
    return is_finite(vector) & (F.size(vector) == width)


def _compute_spectrum(rows: DataFrame, width: int) -> _Spectrum:
    spectra = materialize(
        rows.mapInArrow(partial(_compute_partition_spectrum, width), _SPECTRUM)
    )
    while spectra.rows > 1:
        num_tasks = choose_task_count(rows.sparkSession, spectra.rows)
        with_parent = spectra.frame.withColumn(
            "parent", F.expr(f"part DIV {MERGE_FAN_IN}")
        )
        merge_groups = with_parent.repartition(num_tasks, "parent").groupBy("parent")
        previous = spectra
        spectra = materialize(merge_groups.applyInArrow(_merge, _SPECTRUM))
        previous.discard()
    (spectrum,) = _Spectrum.read(spectra.frame.toArrow())
    spectra.discard()
    return spectrum


def _compute_partition_spectrum(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    empty = _Spectrum(0, np.zeros(width), np.zeros(width), np.eye(width))
    spectrum = reduce(
        _Spectrum.plus, _blocks(_iter_matrices(batches, width), width), empty
    )
    if spectrum.count:
        yield spectrum.as_row(TaskContext.get().partitionId())


def _iter_matrices(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[np.ndarray]:
    return (as_matrix(batch["vector"], width) for batch in batches if len(batch))


def _blocks(matrices: Iterable[np.ndarray], width: int) -> Iterator[_ScatterBlock]:
    block = empty = _ScatterBlock(0, np.zeros(width), np.zeros((0, width)))
    for matrix in matrices:
        block = block.plus(_ScatterBlock.of(matrix))
        if block.count >= width**2:
            yield block
            block = empty
    if block.count:
        yield block


def _merge(family: pa.Table) -> pa.Table:
    merged, *others = _Spectrum.read(family)
    if others:
        merged = merged.plus(
            reduce(_ScatterBlock.plus, map(_Spectrum.as_block, others))
        )
    return pa.Table.from_batches([merged.as_row(family["parent"][0].as_py())])


def _compute_moments(
    rows: DataFrame, centre: np.ndarray, basis: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean and covariance of ``(vector - centre) @ basis``, summed per matrix cell."""
    size = basis.shape[1] + 1

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((size, size))
        for matrix in _iter_matrices(batches, len(centre)):
            projected = np.column_stack(
                [np.ones(len(matrix)), (matrix - centre) @ basis]
            )
            sums += projected.T @ projected
        yield pa.record_batch({"cell": np.arange(sums.size), "value": sums.ravel()})

    cell_sums = (
        rows.mapInArrow(compute_partial_sums, "cell bigint, value double")
        .groupBy("cell")
        .sum("value")
    )
    sums = cell_sums.toArrow().sort_by("cell").column(1).to_numpy().reshape(size, size)
    mean = sums[0, 1:] / sums[0, 0]
    return mean, sums[1:, 1:] / sums[0, 0] - np.outer(mean, mean)
