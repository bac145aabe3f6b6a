"""Penalised least squares with any number of sparse one-hot features, batched over many fits.

Uses block coordinate descent over the categorical fields. Each block update solves one field's
tokens jointly with the dense coefficients: a pass computes the optimal coefficient of every token
and aggregates the resulting gradient and Hessian, from which the dense coefficients take a proximal
Newton step. Dense features that are nearly collinear with the tokens therefore do not slow
convergence, and ridge with a single field is exact after one step. Only fields that nearly
determine each other need many block updates.

Tokens and their coefficients stay in DataFrames. Each pass collects one small matrix per fit.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame

from forecourt.models import solvers
from forecourt.models.moments import Moments, RowSums
from forecourt.models.word_passes import Objective, FieldTotals, TokenPassExecutor

MAX_BLOCK_UPDATES = 2000
MAX_PASSES_PER_UPDATE = 200

# With several fields, a block update stops early once its squared step falls to this fraction of
# its accumulated change, since the other fields have yet to be updated.
BLOCK_PROGRESS_RATIO = 0.01

# Both are relative to the variances. Damping keeps the Hessian positive definite, and the noise
# tolerance allows for rounding error in the objective.
_DAMPING = 1e-11
_NOISE_TOLERANCE = 1e-11


@dataclass
class _DescentState:
    """Optimiser state of one fit. ``slopes`` holds each field's contribution to the gradient."""

    objective: Objective
    moments: Moments
    scales: np.ndarray
    point: np.ndarray
    slopes: np.ndarray
    step: np.ndarray
    value: float = np.inf
    step_square: float = 0.0
    moved: float = 0.0
    quiet_turns: int = 0

    def begin_turn(self) -> None:
        self.step, self.value = np.zeros_like(self.point), np.inf
        self.step_square = self.moved = 0.0

    def consider(self, field_index: int, totals: FieldTotals) -> None:
        """Accept the step and plan the next if the objective improves; else backtrack to a third."""
        gram = np.pad(self.moments.covariance, (1, 0))
        gram[0, 0] = 1.0
        trial = self.point + self.step
        other_gradient = self.slopes.sum(axis=0) - self.slopes[field_index]
        scaled_coefs = trial[1:-1] * self.scales
        loss = trial @ (gram @ trial / 2 + other_gradient) - totals.saving
        loss += (
            self.objective.l1 * np.abs(scaled_coefs).sum()
            + self.objective.l2 * scaled_coefs @ scaled_coefs / 2
        )
        if loss > self.value + _NOISE_TOLERANCE * self.moments.price_variance:
            self.step, self.step_square = self.step / 3, self.step_square / 9
            return
        self.moved += self.step_square if np.isfinite(self.value) else totals.shift
        self.point, self.value, self.slopes[field_index] = trial, loss, totals.slope
        hessian = gram - totals.relief + _DAMPING * np.diag(np.diag(gram))
        self._plan_step(
            hessian[:-1, :-1], (gram @ trial + other_gradient + totals.slope)[:-1]
        )

    def _plan_step(self, hessian: np.ndarray, gradient: np.ndarray) -> None:
        """Compute the proximal Newton step, eliminating the unpenalised intercept first."""
        l1, l2 = self.objective.l1, self.objective.l2
        rhs = hessian @ self.point[:-1] - gradient
        multipliers = hessian[0, 1:] / hessian[0, 0]
        reduced_hessian = hessian[1:, 1:] - np.outer(multipliers, hessian[0, 1:])
        reduced_rhs = rhs[1:] - multipliers * rhs[0]
        dense_coefs = solvers.solve_penalised(
            reduced_hessian, reduced_rhs, self.scales, l1, l2, self.point[1:-1]
        )
        self.step = (
            np.r_[rhs[0] / hessian[0, 0] - multipliers @ dense_coefs, dense_coefs, -1.0]
            - self.point
        )
        scaled_step = self.step[1:-1] * self.scales
        self.step_square = (
            self.step[:-1] @ hessian @ self.step[:-1] + l2 * scaled_step @ scaled_step
        )


def solve_with_sparse_features(
    sums: RowSums,
    objectives: Sequence[Objective],
    scales: np.ndarray,
    initial_params: np.ndarray,
    tolerance: float,
) -> tuple[np.ndarray, DataFrame]:
    """Return each fit's optimal parameter vector and a DataFrame of all token coefficients.

    A fit converges when its updates, measured in predictions and penalty, fall below ``tolerance``
    times the price standard deviation. It is then excluded from later passes. The penalty applies
    to the dense coefficients multiplied by ``scales``.
    """
    executor = TokenPassExecutor(sums, objectives)
    fields = sums.layout.fields
    states = {
        fit_id: _DescentState(
            objective,
            sums.moments(objective.parts),
            scales,
            start,
            slopes=np.zeros((len(fields), len(start))),
            step=np.zeros_like(start),
        )
        for fit_id, (objective, start) in enumerate(
            zip(objectives, initial_params, strict=True)
        )
    }
    thresholds = {
        fit_id: tolerance**2 * state.moments.price_variance
        for fit_id, state in states.items()
    }
    coefs_by_field: dict[int, DataFrame] = {}
    active_states = states
    for iteration in range(MAX_BLOCK_UPDATES):
        field_index = iteration % len(fields)
        field_df = (
            coefs_by_field.pop(field_index)
            if field_index in coefs_by_field
            else executor.unsolved(fields[field_index])
        )
        other_fields_df = (
            reduce(DataFrame.union, coefs_by_field.values()) if coefs_by_field else None
        )
        tokens_df = executor.with_offsets(
            field_df, fields[field_index], other_fields_df
        )
        _update_field_block(
            executor,
            tokens_df,
            field_index,
            active_states,
            thresholds,
            BLOCK_PROGRESS_RATIO * (len(fields) > 1),
        )
        params_by_fit = {fit_id: state.point for fit_id, state in active_states.items()}
        coefs_by_field[field_index] = executor.with_best_coefficients(
            tokens_df, params_by_fit
        )

        # A fit has converged when, after one field's update, all other fields stay within tolerance.
        for fit_id, state in active_states.items():
            within_tolerance = iteration > 0 and state.moved <= thresholds[fit_id]
            state.quiet_turns = state.quiet_turns + 1 if within_tolerance else 0
        active_states = {
            fit_id: s
            for fit_id, s in active_states.items()
            if s.quiet_turns < len(fields) - 1
        }
        if not active_states:
            best_params = np.array([state.point for state in states.values()])
            return best_params, reduce(DataFrame.union, coefs_by_field.values())
    raise ArithmeticError(
        "the fields did not agree; raise the penalty or drop a nested field"
    )


def _update_field_block(
    executor: TokenPassExecutor,
    tokens_df: DataFrame,
    field_index: int,
    states: dict[int, _DescentState],
    thresholds: dict[int, float],
    progress_ratio: float,
) -> None:
    for state in states.values():
        state.begin_turn()
    for _ in range(MAX_PASSES_PER_UPDATE):
        trial_params = {
            fit_id: state.point + state.step for fit_id, state in states.items()
        }
        for fit_id, totals in executor.responses(tokens_df, trial_params).items():
            states[fit_id].consider(field_index, totals)
        states = {
            fit_id: state
            for fit_id, state in states.items()
            if state.step_square > max(thresholds[fit_id], progress_ratio * state.moved)
        }
        if not states:
            return
    raise ArithmeticError("the Newton steps did not converge")
