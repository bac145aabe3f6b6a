"""Incremental eigendecomposition of a scatter matrix using rank-one updates.

The matrix itself is never formed. After adding ``outer(v, v)``, the eigenvalues are the roots of a
secular equation (Bunch, Nielsen and Sorensen, 1978). The eigenvectors are computed from those roots
in a way that preserves orthogonality (Gu and Eisenstat, 1994).
"""

import math
from dataclasses import dataclass

import numpy as np

EPSILON = np.finfo(float).eps

# Interpolation converges in under ten iterations; the limit allows for the bisection fallback.
_MAX_STEPS = 120


@dataclass(frozen=True)
class Spectrum:
    """The count and mean of a set of rows, and the eigenpairs of their centred scatter matrix.

    ``values`` holds the eigenvalues in ascending order, and the columns of ``axes`` are the
    corresponding unit eigenvectors.
    """

    count: int
    mean: np.ndarray
    values: np.ndarray
    axes: np.ndarray

    @classmethod
    def empty(cls, dimensions: int) -> "Spectrum":
        return cls(0, np.zeros(dimensions), np.zeros(dimensions), np.eye(dimensions))

    def with_rows(self, rows: np.ndarray) -> "Spectrum":
        """Return the spectrum updated with ``rows``, which are centred on their own mean.

        If there are more rows than dimensions, they are first reduced to the R factor of their QR
        decomposition, which has the same scatter matrix.
        """
        mean = rows.mean(axis=0)
        centred = rows - mean
        updates = np.linalg.qr(centred, mode="r") if len(rows) > len(mean) else centred
        return self._absorb(len(rows), mean, updates)

    def __add__(self, other: "Spectrum") -> "Spectrum":
        """Merge two spectra, applying each positive eigenpair of ``other`` as a rank-one update."""
        is_positive = other.values > 0
        updates = other.axes[:, is_positive] * np.sqrt(other.values[is_positive])
        return self._absorb(other.count, other.mean, updates.T)

    def _absorb(self, count: int, mean: np.ndarray, updates: np.ndarray) -> "Spectrum":
        """Apply a rank-one update per row of ``updates``, plus one for the difference in means."""
        total_count = self.count + count
        mean_delta = mean - self.mean
        eigenvalues, eigenvectors = self.values, self.axes
        for update in [
            *updates,
            mean_delta * math.sqrt(self.count * count / total_count),
        ]:
            eigenvalues, eigenvectors = rank_one_update(
                eigenvalues, eigenvectors, update
            )
        return Spectrum(
            total_count,
            self.mean + mean_delta * (count / total_count),
            eigenvalues,
            eigenvectors,
        )


def rank_one_update(
    eigenvalues: np.ndarray, eigenvectors: np.ndarray, update: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the eigenpairs of ``A + outer(update, update)``, given those of A.

    A must be positive semi-definite.
    """
    z = update @ eigenvectors
    # Scale by a power of four so that rescaling introduces no rounding error.
    scale = 4.0 ** (math.frexp(max(eigenvalues[-1], z @ z))[1] // 2)
    poles = eigenvalues / scale
    z = z / math.sqrt(scale)
    eigenvectors = eigenvectors.copy()
    if len(active := _deflate(poles, z, eigenvectors)):
        gaps = _solve_secular_equation(poles[active], z[active] ** 2)
        eigenvectors[:, active] = eigenvectors[:, active] @ _eigenvector_rotation(
            poles[active], z[active], gaps
        )
        poles[active] -= np.diag(gaps)
    order = np.argsort(poles, kind="stable")
    return poles[order] * scale, eigenvectors[:, order]


def _deflate(poles: np.ndarray, z: np.ndarray, eigenvectors: np.ndarray) -> np.ndarray:
    """Return the indices of the non-deflated eigenpairs. Mutates ``z`` and ``eigenvectors``.

    ``z`` is the update vector in the eigenbasis. Eigenpairs with a negligible ``z`` component are
    deflated. For a repeated eigenvalue, a Householder reflection concentrates ``z`` on a single
    eigenvector, so the others are deflated too.
    """
    tolerance = 8 * EPSILON
    significant = np.flatnonzero(np.abs(z) * np.linalg.norm(z) > tolerance)
    group_ends = np.flatnonzero(np.diff(poles[significant], append=np.inf) > tolerance)
    group_sizes = np.diff(group_ends, prepend=-1)
    for end, size in zip(group_ends[group_sizes > 1], group_sizes[group_sizes > 1]):
        group = significant[end + 1 - size : end + 1]
        normal = z[group]
        z[group[-1]] = -math.copysign(np.linalg.norm(normal), normal[-1])
        normal[-1] -= z[group[-1]]
        eigenvectors[:, group] -= np.outer(
            eigenvectors[:, group] @ normal, 2 * normal / (normal @ normal)
        )
    return significant[group_ends]


def _solve_secular_equation(poles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Solve ``1 + sum(weights / (poles - root)) = 0``. Result [i, j] is poles[j] minus root i.

    Root i lies between poles i and i + 1. It is computed as an offset from the nearer pole, which
    keeps even tiny gaps accurate. All roots are iterated together: each step fits a rational
    function with just those two poles, and falls back to bisection if it leaves the root's bracket.
    """
    indices = np.arange(len(poles))
    widths = np.append(np.diff(poles), 4 * weights.sum())
    midpoint_residual = 1 + (
        weights / (poles - poles[:, None] - widths[:, None] / 2)
    ).sum(axis=1)
    use_upper_pole = midpoint_residual < 0
    offsets = poles - poles[indices + use_upper_pole, None]
    lower_pole = np.where(use_upper_pole, -widths, 0.0)
    upper_pole = np.where(use_upper_pole, 0.0, widths)
    low = lower_pole / 2
    high = upper_pole / 2
    is_lower = np.tri(len(poles), dtype=bool)
    roots = low + high
    for _ in range(_MAX_STEPS):
        gaps = offsets - roots[:, None]
        terms = weights / gaps
        residual = 1 + terms.sum(axis=1)
        unconverged = np.abs(residual) > 8 * EPSILON * (1 + np.abs(terms).sum(axis=1))
        if not unconverged.any():
            break
        low = np.where(residual < 0, roots, low)
        high = np.where(residual < 0, high, roots)

        derivatives = terms / gaps
        lower_term = (lower_pole - roots) * derivatives.sum(axis=1, where=is_lower)
        upper_term = (upper_pole - roots) * derivatives.sum(axis=1, where=~is_lower)
        lower_weight = (lower_pole - roots) * lower_term
        upper_weight = (upper_pole - roots) * upper_term
        a = residual - lower_term - upper_term
        b = a * (lower_pole + upper_pole) + lower_weight + upper_weight
        interpolated = _quadratic_root(
            a, b, lower_weight * upper_pole + upper_weight * lower_pole
        )
        next_roots = np.where(
            (low < interpolated) & (interpolated < high), interpolated, (low + high) / 2
        )
        roots = np.where(unconverged, next_roots, roots)
    return gaps


def _quadratic_root(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Return the root at which ``a*x**2 - b*x + c`` is decreasing, avoiding cancellation."""
    sqrt_discriminant = np.sqrt(np.abs(b**2 - 4 * a * c))
    with np.errstate(divide="ignore", invalid="ignore"):
        return np.where(
            b > 0, 2 * c / (b + sqrt_discriminant), (b - sqrt_discriminant) / a / 2
        )


def _eigenvector_rotation(
    poles: np.ndarray, z: np.ndarray, gaps: np.ndarray
) -> np.ndarray:
    """Return the new eigenvectors in the old eigenbasis.

    ``z`` is recomputed so that the computed roots are exact for it.
    """
    pole_diffs = poles - poles[:, None] + np.eye(len(poles))
    z_hat = np.copysign(np.sqrt(np.abs((gaps / pole_diffs).prod(axis=0))), z)
    rotation = (z_hat / gaps).T
    return rotation / np.linalg.norm(rotation, axis=0)
