"""Training and evaluation of a single model."""

import json
import time
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from forecourt.features.pipelines import FeatureMatrix
from forecourt.models import package, validation
from forecourt.models.catalog import model_type
from forecourt.models.package import PriceModel
from forecourt.models.training_set import Learner, Regressor, TrainingSet
from forecourt.models.validation import FoldScore, TreeLearner
from forecourt.operators.metrics import compute_split_scores
from forecourt.sources.scratch import checkpoint
from forecourt.sources.warehouse import Transaction, Warehouse


def model_output_name(name: str) -> str:
    """Return the warehouse output name for a model's latest package."""
    return f"models/{name}"


@dataclass(frozen=True)
class TrainingResult:
    """A fitted model and its checkpointed predictions (id, split, price and predicted price)."""

    model: PriceModel
    learner: Learner
    predictions: DataFrame
    seconds: float
    folds: Sequence[FoldScore]

    def save(self, txn: Transaction, name: str | None = None) -> str:
        """Write the model package within a transaction and return its directory."""
        spark = self.predictions.sparkSession
        output_name = model_output_name(name or self.model.name)
        return txn.save(output_name, lambda path: package.save(spark, self.model, path))

    def standing(self) -> tuple[float, str]:
        """Return a sort key that ranks by test R2 descending, breaking ties by model name."""
        return -(self.model.metrics["test_r2"] or 0.0), self.model.name

    def description(self) -> dict[str, str | float]:
        """Return the model's registry metadata, excluding metrics."""
        return {
            "model_name": self.model.name,
            "model_type": model_type(self.learner),
            "algorithm": type(self.learner).__name__,
            "training_time_seconds": self.seconds,
            "hyperparameters": json.dumps(self.model.regressor.settings),
            "feature_importances": json.dumps(self.model.importances()),
        }


def train(
    name: str,
    learner: Learner,
    matrix: FeatureMatrix,
    data: TrainingSet | None = None,
    both_splits: bool = False,
    cross_validate: bool = False,
) -> TrainingResult:
    """Fit on the training split and evaluate on the test split, or on both if ``both_splits``.

    Pass ``data`` to reuse a prepared training set across models. With ``cross_validate``, the
    model's metrics include ``cv_r2_mean`` and ``cv_r2_std``.
    """
    start_time = time.monotonic()
    data = data or TrainingSet.of(matrix)
    regressor, fold_scores = (
        _fit_with_cv_scores(learner, data)
        if cross_validate
        else (learner.fit(data), [])
    )
    elapsed_seconds = time.monotonic() - start_time
    scored_df = regressor.predict(matrix.rows if both_splits else matrix.test)
    predictions_df = checkpoint(
        scored_df.select("id", "split", "price", "predicted_price")
    )
    metrics = compute_split_scores(
        predictions_df, ("train", "test") if both_splits else ("test",)
    )
    if cross_validate:
        metrics["cv_r2_mean"], metrics["cv_r2_std"] = validation.summarise_fold_scores(
            fold_scores
        )
    model = PriceModel(name, matrix.pipeline, regressor, metrics)
    return TrainingResult(model, learner, predictions_df, elapsed_seconds, fold_scores)


def _fit_with_cv_scores(
    learner: Learner, data: TrainingSet
) -> tuple[Regressor, list[FoldScore]]:
    """Return a model fitted on all training rows and the per-fold scores of its hyperparameters."""
    if isinstance(learner, TreeLearner):
        return validation.fit_and_cross_validate_trees(learner, data)
    regressor = learner.fit(data)
    return regressor, validation.cross_validate_linear(
        learner, regressor.settings, data
    )


def train_and_save(
    warehouse: Warehouse, name: str, learner: Learner, matrix: FeatureMatrix
) -> TrainingResult:
    """Train one model and commit its package to the warehouse."""
    result = train(name, learner, matrix)
    with warehouse.transaction(f"train_{name}") as txn:
        txn.record(model_dir=result.save(txn), **result.model.metrics)
    return result
