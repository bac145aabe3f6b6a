"""Training data with lazily computed, cached representations for linear and tree learners."""

from threading import Lock
from typing import Any, Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.features.pipelines import FeatureMatrix
from forecourt.features.selection import NUM_FOLDS
from forecourt.functions.numbers import is_finite
from forecourt.functions.vectors import Layout
from forecourt.models.moments import RowSums
from forecourt.models.passes import BinnedRows


class TrainingSet:
    """Feature matrix rows and their layout. Thread-safe, so concurrent learners can share one."""

    def __init__(self, rows: DataFrame, layout: Layout) -> None:
        self.rows = rows.where(is_finite("price"))
        self.layout = layout
        self._sums: RowSums | None = None
        self._binned: BinnedRows | None = None
        self._sums_lock = Lock()
        self._binned_lock = Lock()

    @classmethod
    def of(cls, matrix: FeatureMatrix) -> "TrainingSet":
        return cls(matrix.train, matrix.layout)

    def fold_sums(self) -> RowSums:
        """Return the sufficient statistics of each cross-validation fold, for linear models."""
        with self._sums_lock:
            if self._sums is None:
                fold_conditions = [F.col("fold") == fold for fold in range(NUM_FOLDS)]
                self._sums = RowSums.of(self.rows, self.layout, fold_conditions)
            return self._sums

    def binned(self) -> BinnedRows:
        """Return the rows with binned features, for tree models."""
        with self._binned_lock:
            if self._binned is None:
                self._binned = BinnedRows(self.rows, self.layout)
            return self._binned


class Regressor(Protocol):
    """A fitted regression model."""

    @property
    def settings(self) -> dict[str, Any]: ...

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add ``predicted_price`` to a DataFrame that has a ``features`` column."""

    def feature_weights(self) -> list[float]:
        """Return the importance of each dense feature, on an arbitrary non-negative scale."""

    def rare_weights(self) -> DataFrame | None:
        """Return the ``position`` and ``weight`` of any rare features used, on the same scale."""


class Learner(Protocol):
    """A training algorithm and its hyperparameters."""

    def fit(self, data: TrainingSet) -> Regressor: ...
