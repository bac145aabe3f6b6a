"""Solvers that minimise ``b @ G @ b / 2 - t @ b`` plus a penalty, for a feature covariance G.

Price features are strongly collinear (age and year, a flag and its one-hot equivalent) and differ
in scale by many orders of magnitude, so G is rescaled to a unit diagonal and solved directly.
"""

import numpy as np

# Eigenvalues of the rescaled G at or below this threshold are treated as zero.
_SINGULARITY_TOLERANCE = 1e-11


def _scale_to_unit_diagonal(gram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    scale = np.sqrt(np.diag(gram))
    scale[scale == 0] = 1.0
    return gram / np.outer(scale, scale), scale


def solve_ridge(gram: np.ndarray, rhs: np.ndarray, l2: float) -> np.ndarray:
    """Solve with the ridge penalty ``l2 / 2 * ||b||^2``. Requires ``l2 > 0``."""
    scaled_gram, scale = _scale_to_unit_diagonal(gram + l2 * np.eye(len(rhs)))
    scaled_gram += np.finfo(float).eps * np.eye(len(rhs))
    return np.linalg.solve(scaled_gram, rhs / scale) / scale


def solve_minimum_norm(gram: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Return the minimum-norm solution of the unpenalised problem."""
    scaled_gram, scale = _scale_to_unit_diagonal(gram)
    eigvals, eigvecs = np.linalg.eigh(scaled_gram)
    eigvecs = eigvecs / scale[:, None]
    range_basis = eigvecs[:, eigvals > _SINGULARITY_TOLERANCE]
    null_basis = eigvecs[:, eigvals <= _SINGULARITY_TOLERANCE]
    solution = range_basis @ (
        range_basis.T @ rhs / eigvals[eigvals > _SINGULARITY_TOLERANCE]
    )
    min_norm_solution = (
        solution - null_basis @ np.linalg.lstsq(null_basis, solution, rcond=None)[0]
    )
    return np.where(np.diag(gram) > 0, min_norm_solution, 0.0)


def solve_elastic_net(
    gram: np.ndarray,
    rhs: np.ndarray,
    l1: float,
    l2: float,
    start: np.ndarray | None = None,
) -> np.ndarray:
    """Solve with the penalty ``l1 * ||b||_1 + l2 / 2 * ||b||^2`` using an active-set method.

    With the signs fixed, the problem is a linear system. Each iteration either moves toward that
    system's solution until a coefficient reaches zero and leaves the active set, or adds the
    feature that most violates the optimality conditions. Unlike coordinate descent, this method is
    not slowed by collinearity.
    """
    num_features = len(rhs)
    scaled_gram, scale = _scale_to_unit_diagonal(gram + l2 * np.eye(num_features))
    scaled_gram += _SINGULARITY_TOLERANCE * np.eye(num_features)
    scaled_rhs, threshold = rhs / scale, l1 / scale
    tolerance = 1e-10 * np.abs(scaled_rhs).max(initial=0.0)
    solution = np.zeros(num_features) if start is None else start * scale
    signs = np.sign(solution)

    for _ in range(100 * (num_features + 1)):
        active = np.flatnonzero(signs)
        candidate = np.zeros(num_features)
        candidate[active] = np.linalg.solve(
            scaled_gram[np.ix_(active, active)],
            (scaled_rhs - threshold * signs)[active],
        )
        sign_flips = np.flatnonzero(candidate * signs < 0)
        if sign_flips.size:
            step_sizes = solution[sign_flips] / (
                solution[sign_flips] - candidate[sign_flips]
            )
            solution += step_sizes.min() * (candidate - solution)
            leaving = sign_flips[step_sizes.argmin()]
            solution[leaving] = signs[leaving] = 0.0
            continue
        solution = candidate
        neg_gradient = scaled_rhs - scaled_gram @ solution
        violation = np.where(signs == 0, np.abs(neg_gradient) - threshold, 0.0)
        entering = violation.argmax()
        if violation[entering] <= tolerance:
            return solution / scale
        signs[entering] = np.sign(neg_gradient[entering])
    raise ArithmeticError("the elastic net did not converge")


def solve_penalised(
    gram: np.ndarray,
    rhs: np.ndarray,
    scales: np.ndarray,
    l1: float,
    l2: float,
    start: np.ndarray | None = None,
) -> np.ndarray:
    """Dispatch to the solver for the given penalties, applied to coefficients times ``scales``."""
    gram = gram / np.outer(scales, scales)
    rhs = rhs / scales
    if l1:
        return (
            solve_elastic_net(
                gram, rhs, l1, l2, None if start is None else start * scales
            )
            / scales
        )
    return (
        solve_ridge(gram, rhs, l2) if l2 else solve_minimum_norm(gram, rhs)
    ) / scales
