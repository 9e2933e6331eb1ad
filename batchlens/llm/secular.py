"""Rank-one update of a symmetric eigendecomposition (Bunch, Nielsen, Sorensen, 1978).

In the basis of the old eigenvectors the new matrix is ``diag(d) + z z'``. Its eigenvalues are the
roots of the secular equation ``1 + sum(z**2 / (d - x)) = 0``, one above each old eigenvalue.
"""

from __future__ import annotations

import math

import numpy as np

_PRECISION = 8 * np.finfo(np.float64).eps
_MAX_ITERATIONS = 200

# Solve for roots in chunks so that the pole-to-root gap matrix fits in the CPU cache.
_GAPS_PER_CHUNK = 2**14


def add_outer_product(
    eigvals: np.ndarray, eigvecs: np.ndarray, row: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ascending eigenvalues and column eigenvectors after adding ``row row'``.

    Deflation skips eigenpairs that the update leaves unchanged: those nearly orthogonal to
    ``row``, and all but one for each repeated eigenvalue.
    """
    eigvals, eigvecs, z = eigvals.copy(), eigvecs.copy("F"), row @ eigvecs
    scale = eigvals[-1] + z @ z
    if not scale:
        return eigvals, eigvecs
    poles, z = eigvals / scale, z / np.sqrt(scale)
    _deflate_repeated_eigenvalues(poles, eigvecs, z)
    active = np.flatnonzero(np.abs(z) * np.linalg.norm(z) > _PRECISION)
    if len(active):
        poles = poles[active]
        chunks = np.array_split(
            np.arange(len(active)), math.ceil(len(active) ** 2 / _GAPS_PER_CHUNK)
        )
        gaps = np.vstack(
            [_gaps_to_roots(poles, z[active] ** 2, chunk) for chunk in chunks]
        )
        # Recompute z so the roots are exact, which keeps the vectors orthogonal (Gu and Eisenstat).
        z_squared = np.prod(
            gaps / (poles - poles[:, None] - np.eye(len(active))), axis=0
        )
        rotation = np.copysign(np.sqrt(z_squared), z[active]) / gaps
        eigvecs[:, active] = eigvecs[:, active] @ (
            rotation.T / np.linalg.norm(rotation, axis=1)
        )
        eigvals[active] -= scale * np.diagonal(gaps)
    order = np.argsort(eigvals, kind="stable")
    return eigvals[order], eigvecs[:, order]


def _deflate_repeated_eigenvalues(
    poles: np.ndarray, eigvecs: np.ndarray, z: np.ndarray
) -> None:
    """Zero all but one ``z`` entry per repeated eigenvalue by in-place Householder reflection."""
    is_tied = np.diff(poles) <= _PRECISION
    for first, last in np.flatnonzero(
        np.diff(is_tied, prepend=False, append=False)
    ).reshape(-1, 2):
        tied = slice(first, last + 1)
        signed_norm = np.copysign(np.linalg.norm(z[tied]), z[last])
        if abs(signed_norm) > _PRECISION:
            normal = z[tied].copy()
            normal[-1] += signed_norm
            eigvecs[:, tied] -= np.outer(
                eigvecs[:, tied] @ normal, 2 * normal / (normal @ normal)
            )
            z[tied] = 0
            z[last] = -signed_norm


def _gaps_to_roots(
    poles: np.ndarray, weights: np.ndarray, root_indices: np.ndarray
) -> np.ndarray:
    """Solve the secular equation and return a row of ``poles - root`` for each requested root.

    Each root is stored as an offset from its nearest pole to avoid cancellation in small gaps. Each
    iteration solves an approximation using only the two adjacent poles, falling back to bisection
    if the result lies outside the bracket.
    """
    widths = np.append(np.diff(poles), 2 * weights.sum())[root_indices]
    midpoint_value = (
        1 + 1 / (poles - poles[root_indices, None] - widths[:, None] / 2) @ weights
    )
    use_right_pole = (midpoint_value < 0) & (root_indices < len(poles) - 1)
    shifted_poles = poles - poles[root_indices + use_right_pole, None]
    left = -widths * use_right_pole
    right = widths * ~use_right_pole
    low = left / 2
    high = right / 2
    root = (left + right) / 2

    for _ in range(_MAX_ITERATIONS):
        gaps = shifted_poles - root[:, None]
        inv_right = 1 / gaps
        inv_left = np.minimum(inv_right, 0)
        inv_right -= inv_left
        left_sum = inv_left @ weights
        right_sum = inv_right @ weights
        residual = 1 + left_sum + right_sum
        converged = np.abs(residual) <= _PRECISION * (1 - left_sum + right_sum)
        if converged.all():
            break
        low = np.where(residual < 0, root, low)
        high = np.where(residual < 0, high, root)
        left_term = np.square(inv_left, out=inv_left) @ weights * (left - root)
        right_term = np.square(inv_right, out=inv_right) @ weights * (right - root)
        quadratic = residual - left_term - right_term
        left_weight = left_term * (left - root)
        right_weight = right_term * (right - root)
        linear = quadratic * (left + right) + left_weight + right_weight
        constant = left_weight * right + right_weight * left
        sqrt_disc = np.sqrt(np.maximum(linear**2 - 4 * quadratic * constant, 0))
        with np.errstate(divide="ignore", invalid="ignore"):
            candidate = np.where(
                linear > 0,
                2 * constant / (linear + sqrt_disc),
                (linear - sqrt_disc) / (2 * quadratic),
            )
        candidate = np.where(
            (low < candidate) & (candidate < high), candidate, (low + high) / 2
        )
        root = np.where(converged, root, candidate)
    return gaps
