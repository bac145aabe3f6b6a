"""Cross-validation with five folds for linear models and three for the more expensive tree models."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from statistics import fmean, pstdev
from typing import Any

from pyspark.sql import DataFrame

from forecourt.models.ensembles import fit_ensembles
from forecourt.models.linear import (
    LinearLearner,
    build_cv_folds,
    compute_validation_mse,
)
from forecourt.models.training_set import TrainingSet
from forecourt.models.trees import Boosting, Forest, TreeModel

TreeLearner = Forest | Boosting


@dataclass(frozen=True)
class FoldScore:
    """The R2 on a held-out fold of a model trained only on the other folds."""

    fold: int
    fit_rows: int
    held_out_rows: int
    r2: float


def summarise_fold_scores(
    scores: Sequence[FoldScore],
) -> tuple[float | None, float | None]:
    """Return the mean and population standard deviation of R2 across folds."""
    r2_values = [score.r2 for score in scores]
    return (fmean(r2_values), pstdev(r2_values)) if r2_values else (None, None)


def cross_validate_linear(
    learner: LinearLearner, settings: Mapping[str, Any], data: TrainingSet
) -> list[FoldScore]:
    """Score fixed ``settings`` per fold, skipping folds with no price variance or no training rows."""
    fold_mses = compute_validation_mse(learner, data, [settings])[:, 0]
    return [
        FoldScore(
            fold.number,
            int(fold.fit_rows),
            int(fold.held_out.count),
            fold.held_out.r2(mse),
        )
        for fold, mse in zip(build_cv_folds(data), fold_mses, strict=True)
        if fold.held_out.price_variance
    ]


def cross_validate_trees(
    learners: Sequence[TreeLearner], data: TrainingSet
) -> list[list[FoldScore]]:
    """Return each learner's fold scores, skipping folds with no price variance or no training rows.

    All fits share the same passes over the data.
    """
    return _fit_folds(learners, data)[0]


def fit_and_cross_validate_trees(
    learner: TreeLearner, data: TrainingSet
) -> tuple[TreeModel, list[FoldScore]]:
    """Fit a model on all training rows and cross-validate it in the same passes over the data."""
    (scores,), results_df = _fit_folds([learner], data, on_all_rows=[learner])
    return (
        TreeModel.of(results_df.where(f"fit = {len(scores)}"), data.layout, learner),
        scores,
    )


def _fit_folds(
    learners: Sequence[TreeLearner],
    data: TrainingSet,
    on_all_rows: Sequence[TreeLearner] = (),
) -> tuple[list[list[FoldScore]], DataFrame | None]:
    binned = data.binned()
    folds = [
        fold for fold in binned.folds if fold.variance and fold.rows < binned.count
    ]
    fit_specs = [
        (learner.recipe(), fold.fold) for learner in learners for fold in folds
    ]
    fit_specs += [(learner.recipe(), None) for learner in on_all_rows]
    if not fit_specs:
        return [[] for _ in learners], None
    results_df = fit_ensembles(binned, fit_specs)
    mse_by_fit = dict(
        results_df.select("fit", "outcome.held_out_mse").dropna().collect()
    )
    scores = [
        [
            FoldScore(
                fold.fold,
                binned.count - fold.rows,
                fold.rows,
                1 - mse_by_fit[fit_id] / fold.variance,
            )
            for fit_id, fold in enumerate(folds, start=learner_index * len(folds))
        ]
        for learner_index in range(len(learners))
    ]
    return scores, results_df
