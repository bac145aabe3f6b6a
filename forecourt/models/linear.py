"""Linear regression models for price, fitted from sufficient statistics aggregated in Spark."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np
from pyspark.sql import DataFrame

from forecourt.functions.vectors import Layout, linear_combination
from forecourt.models import solvers
from forecourt.models.moments import Moments, FoldIds, RowSums
from forecourt.models.sparse_solver import solve_with_sparse_features
from forecourt.models.training_set import TrainingSet
from forecourt.models.word_passes import (
    Objective,
    TokenPassExecutor,
    build_coefficient_arrays,
)
from forecourt.operators.joins import VALUE_BYTES, LookupTable
from forecourt.operators.sparse_rows import add_sparse_sum
from forecourt.sources.scratch import checkpoint

# Sparse coefficients converge once a block update changes predictions by at most this fraction of
# the price standard deviation. The looser tolerance is for fits that only compare penalties.
TOLERANCE = 1e-7
TUNING_TOLERANCE = 1e-4

Settings = Mapping[str, Any]


def log_spaced(low: float, high: float, count: int) -> tuple[float, ...]:
    return tuple(np.geomspace(low, high, count).tolist())


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear model.

    ``coefficients`` apply to the unscaled dense features, which were divided by ``scales`` for
    fitting. ``rare`` holds the ``position`` and ``coefficient`` of each sparse feature in use.
    """

    intercept: float
    coefficients: Sequence[float]
    scales: Sequence[float]
    residual_std: float
    settings: dict[str, Any]
    layout: Layout
    rare: LookupTable | None

    def predict(self, df: DataFrame) -> DataFrame:
        dense_prediction = linear_combination(
            "features", self.coefficients, self.intercept
        )
        df = df.withColumn("predicted_price", dense_prediction)
        return (
            add_sparse_sum(df, self.layout, self.rare, "predicted_price")
            if self.rare
            else df
        )

    def scaled_coefficients(self) -> list[float]:
        return [coef * scale for coef, scale in zip(self.coefficients, self.scales)]

    def feature_weights(self) -> list[float]:
        return [abs(coef) for coef in self.scaled_coefficients()]

    def rare_weights(self) -> DataFrame | None:
        return self.rare and self.rare.rows.selectExpr(
            "position", "abs(coefficient) AS weight"
        )

    def count_nonzero(self) -> int:
        return int(np.count_nonzero(self.coefficients)) + (
            self.rare.rows.count() if self.rare else 0
        )


@dataclass(frozen=True)
class Fits:
    """The solutions to a batch of objectives.

    ``lines`` holds one parameter vector (intercept, dense coefficients..., -1) per objective, and
    ``words`` holds the token coefficients.
    """

    sums: RowSums
    scales: np.ndarray
    lines: np.ndarray
    words: DataFrame | None

    @classmethod
    def solve(
        cls,
        sums: RowSums,
        objectives: Sequence[Objective],
        standardize: bool = False,
        tolerance: float = TOLERANCE,
    ) -> "Fits":
        """Solve the dense features exactly, then fit any sparse ones by block coordinate descent.

        ``standardize`` penalises dense features as if they had unit variance. Sparse features stay
        binary, so the penalty shrinks infrequent tokens more strongly.
        """
        feature_stds = np.sqrt(np.diag(sums.moments(sums.all_parts).covariance)[:-1])
        scales = np.where(standardize & (feature_stds > 0), feature_stds, 1.0)
        warm_starts = {}
        initial_params = []
        tokens_df = None
        for objective in objectives:
            covariance = sums.moments(objective.parts).covariance
            warm_starts[objective.parts] = dense_coefs = solvers.solve_penalised(
                covariance[:-1, :-1],
                covariance[:-1, -1],
                scales,
                objective.l1,
                objective.l2,
                start=warm_starts.get(objective.parts),
            )
            initial_params.append(np.r_[0.0, dense_coefs, -1.0])
        param_matrix = np.array(initial_params)
        if sums.layout.rare:
            param_matrix, tokens_df = solve_with_sparse_features(
                sums, objectives, scales, param_matrix, tolerance
            )
        for params, objective in zip(param_matrix, objectives):
            params[0] -= params[1:] @ sums.moments(objective.parts).means
        return cls(sums, scales, param_matrix, tokens_df)

    def errors(self, eval_folds: Sequence[FoldIds]) -> np.ndarray:
        """Return the mean squared error of each fit on its corresponding evaluation folds."""
        eval_pairs = list(
            zip(self.lines, map(self.sums.moments, eval_folds), strict=True)
        )
        mse = np.array([moments.mean_square(params) for params, moments in eval_pairs])
        if self.words is not None:
            centered_params = (
                np.r_[params[0] + params[1:] @ moments.means, params[1:]]
                for params, moments in eval_pairs
            )
            executor = TokenPassExecutor(self.sums, list(map(Objective, eval_folds)))
            mse += executor.added_errors(self.words, dict(enumerate(centered_params)))
        return mse.clip(0)

    def rare_coefficients(self) -> LookupTable | None:
        """Return the ``coefficients`` of all fits by ``position`` of each sparse feature in use."""
        if self.words is None:
            return None
        max_bytes = self.sums.layout.rare * (8 * len(self.lines) + 2 * VALUE_BYTES)
        return LookupTable(
            checkpoint(build_coefficient_arrays(self.words, len(self.lines))), max_bytes
        )


@dataclass(frozen=True)
class LeastSquares:
    """Ordinary least squares. Uses the minimum-norm solution if the minimiser is not unique."""

    standardize: bool = False

    def objective(
        self, fold_ids: FoldIds, row_count: float, settings: Settings
    ) -> Objective:
        return Objective(fold_ids)

    def fit(self, data: TrainingSet) -> LinearModel:
        if data.layout.rare:
            raise ValueError("rare categories need a model with a penalty")
        return _fit_all_rows(self, data, {})


@dataclass(frozen=True)
class Ridge:
    """Minimises the sum of squared errors plus alpha times the sum of squared coefficients.

    Selects the alpha with the highest mean cross-validated R-squared.
    """

    alphas: Sequence[float] = (1.0,)
    standardize: bool = False

    def objective(
        self, fold_ids: FoldIds, row_count: float, settings: Settings
    ) -> Objective:
        return Objective(fold_ids, l2=settings["alpha"] / row_count)

    def fit(self, data: TrainingSet) -> LinearModel:
        candidates = [{"alpha": alpha} for alpha in self.alphas]
        mse = compute_validation_mse(self, data, candidates, TUNING_TOLERANCE)
        scores = [
            list(map(fold.held_out.r2, fold_mse))
            for fold, fold_mse in zip(build_cv_folds(data), mse)
        ]
        mean_scores = np.mean(scores, axis=0).tolist() if scores else [None]
        best_index = int(np.argmax(mean_scores))
        return _fit_all_rows(
            self, data, candidates[best_index] | {"cv_r2": mean_scores[best_index]}
        )


@dataclass(frozen=True)
class ElasticNet:
    """Minimises half the mean squared error plus alpha times a mix of L1 and half L2 penalty.

    An ``l1_ratio`` of 1 is the lasso. Selects the candidate with the lowest cross-validated mean
    squared error.
    """

    alphas: Sequence[float]
    l1_ratios: Sequence[float] = (1.0,)
    standardize: bool = False

    def objective(
        self, fold_ids: FoldIds, row_count: float, settings: Settings
    ) -> Objective:
        alpha = settings["alpha"]
        l1_ratio = settings["l1_ratio"]
        return Objective(fold_ids, alpha * l1_ratio, alpha * (1 - l1_ratio))

    def fit(self, data: TrainingSet) -> LinearModel:
        # Order penalties from strongest to weakest so that each solution warm-starts the next.
        candidates = [
            {"alpha": alpha, "l1_ratio": l1_ratio}
            for l1_ratio in self.l1_ratios
            for alpha in sorted(self.alphas, reverse=True)
        ]
        best_index = 0
        if len(candidates) > 1:
            best_index = (
                compute_validation_mse(self, data, candidates, TUNING_TOLERANCE)
                .sum(axis=0)
                .argmin()
            )
        model = _fit_all_rows(self, data, candidates[best_index])
        model.settings["nonzero_features"] = model.count_nonzero()
        return model


LinearLearner = LeastSquares | Ridge | ElasticNet


@dataclass(frozen=True)
class Fold:
    number: int
    rest: FoldIds
    fit_rows: float
    held_out: Moments


def build_cv_folds(data: TrainingSet) -> list[Fold]:
    """Return the cross-validation folds that have both training and validation rows."""
    sums, folds = data.fold_sums(), []
    for fold_id in sums.all_parts:
        train_ids = tuple(
            other_id for other_id in sums.all_parts if other_id != fold_id
        )
        folds.append(
            Fold(
                fold_id,
                train_ids,
                sums.moments(train_ids).count,
                sums.moments((fold_id,)),
            )
        )
    return [fold for fold in folds if fold.fit_rows and fold.held_out.count]


def compute_validation_mse(
    learner: LinearLearner,
    data: TrainingSet,
    candidates: Sequence[Settings],
    tolerance: float = TOLERANCE,
) -> np.ndarray:
    """Return the out-of-fold mean squared errors as an array of shape (folds, candidates)."""
    trials = [
        (fold, settings) for fold in build_cv_folds(data) for settings in candidates
    ]
    if not trials:
        return np.zeros((0, len(candidates)))
    objectives = [
        learner.objective(fold.rest, fold.fit_rows, settings)
        for fold, settings in trials
    ]
    fits = Fits.solve(data.fold_sums(), objectives, learner.standardize, tolerance)
    return fits.errors([(fold.number,) for fold, _ in trials]).reshape(
        -1, len(candidates)
    )


def _fit_all_rows(
    learner: LinearLearner, data: TrainingSet, settings: Settings
) -> LinearModel:
    sums = data.fold_sums()
    if not (row_count := sums.moments(sums.all_parts).count):
        raise ValueError("there are no training rows")
    fits = Fits.solve(
        sums,
        [learner.objective(sums.all_parts, row_count, settings)],
        learner.standardize,
    )
    intercept, *coefficients, _ = fits.lines[0].tolist()
    residual_std = math.sqrt(fits.errors([sums.all_parts])[0])
    if sparse_coefs := fits.rare_coefficients():
        sparse_coefs = sparse_coefs.subset(
            lambda df: df.selectExpr("position", "coefficients[0] AS coefficient")
        )
    return LinearModel(
        intercept,
        coefficients,
        fits.scales.tolist(),
        residual_std,
        dict(settings),
        data.layout,
        sparse_coefs,
    )
