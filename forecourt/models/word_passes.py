"""Spark passes over the rare-token table, each shared by many linear fits.

Each token's row holds its ``sums`` and two vectors with one entry per fit: ``coefficients``, and
``offsets``, the total contribution of other fields' tokens to the training rows that contain it.
Tokens of the same field never occur in the same training row. Given the offsets and the dense
coefficients, each token's optimal coefficient therefore depends only on its own row of the table,
and a pass only needs to return aggregates over all tokens.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.models.moments import Moments, FoldIds, RowSums
from forecourt.operators.joins import VALUE_BYTES, LookupTable
from forecourt.operators.vector_sums import (
    Batches,
    sum_vectors_by_key,
    pack,
    slice_batches,
    partial_sums_by_key,
    unpack_vectors,
)
from forecourt.sources.scratch import checkpoint

# Past its L1 threshold, a token's coefficient absorbs any change in the dense coefficients at no
# cost, so an undamped Newton step overshoots. Retain this fraction of the conservative curvature.
CURVATURE_DAMPING = 0.02

# Maps a fit ID to (intercept, dense coefficients..., -1), to be multiplied by a centered z vector.
CoefficientsByFit = Mapping[int, np.ndarray]


@dataclass(frozen=True)
class Objective:
    """Elastic net objective on the folds in ``parts``: MSE / 2 + l1 * ||b||_1 + l2 / 2 * ||b||^2."""

    parts: FoldIds
    l1: float = 0.0
    l2: float = 0.0


@dataclass(frozen=True)
class FieldTotals:
    """Aggregates over a field's tokens, each at its optimum for the given dense coefficients.

    ``saving`` is the decrease in the objective, ``slope`` is added to its gradient, and ``relief``
    is subtracted from its Hessian. ``shift`` is the curvature-weighted squared distance between
    the optimal and the stored coefficients.
    """

    saving: float
    shift: float
    slope: np.ndarray
    relief: np.ndarray


@dataclass(frozen=True)
class _Centering:
    """Centers sums of z and divides them by the total row count. Constant features become 0."""

    center: np.ndarray
    factor: np.ndarray

    @classmethod
    def of(cls, moments: Moments) -> "_Centering":
        nonconstant_mask = np.append(True, np.diag(moments.covariance) > 0)
        return cls(np.append(0.0, moments.means), nonconstant_mask / moments.count)

    def __call__(self, sums: np.ndarray) -> np.ndarray:
        return (sums - sums[:, :1] * self.center) * self.factor


@dataclass(frozen=True)
class _TokenBatch:
    """Statistics for a batch of tokens under a single fit.

    ``errors`` is the dense model's prediction error summed over each token's rows. Like ``sums``
    and ``offsets``, it is divided by the total row count.
    """

    objective: Objective
    sums: np.ndarray
    errors: np.ndarray
    offsets: np.ndarray
    coefficients: np.ndarray

    @property
    def shares(self) -> np.ndarray:
        return self.sums[:, 0]

    def best(self) -> np.ndarray:
        neg_gradient = -self.errors - self.offsets
        l1 = self.objective.l1
        return (neg_gradient - neg_gradient.clip(-l1, l1)) * self._give()

    def response(self) -> np.ndarray:
        optimal = self.best()
        curvature = self.shares + self.objective.l2
        active = np.flatnonzero(optimal)
        damping = (
            CURVATURE_DAMPING
            * self.objective.l1
            / np.abs(self.errors + self.offsets)[active]
        )
        scaled_sums = (
            self.sums[active] * np.sqrt((1 - damping) / curvature[active])[:, None]
        )
        loss_reduction = curvature @ optimal**2 / 2
        shift = curvature @ (optimal - self.coefficients) ** 2
        return np.concatenate(
            [
                [loss_reduction, shift],
                optimal @ self.sums,
                (scaled_sums.T @ scaled_sums).ravel(),
            ]
        )

    def added_error(self) -> np.ndarray:
        """Return the change in MSE from adding the stored token coefficients to the dense model."""
        error_terms = 2 * self.errors + self.offsets + self.shares * self.coefficients
        return np.array([self.coefficients @ error_terms])

    def _give(self) -> np.ndarray:
        return 1 / np.where(self.shares > 0, self.shares + self.objective.l2, np.inf)


@dataclass(frozen=True)
class _TokenPassWorker:
    """The per-partition logic of the token passes, run inside Spark tasks."""

    objectives: Sequence[Objective]
    centerings: Mapping[FoldIds, _Centering]
    weightings: int
    size: int

    def totals(
        self,
        stat_fn: Callable[[_TokenBatch], np.ndarray],
        dense_coefs: CoefficientsByFit,
        batches: Batches,
    ) -> Batches:
        totals = {}
        for batch in slice_batches(batches):
            for fit_id, token_batch in self._views(batch, dense_coefs):
                totals[fit_id] = totals.get(fit_id, 0.0) + stat_fn(token_batch)
        for fit_id, total in totals.items():
            yield pa.record_batch({"key": [fit_id], "total": pack(total[None])})

    def store_best(self, dense_coefs: CoefficientsByFit, batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            coefficients = unpack_vectors(
                batch["coefficients"], len(self.objectives)
            ).copy()
            for fit_id, token_batch in self._views(batch, dense_coefs):
                coefficients[:, fit_id] = token_batch.best()
            yield batch.select(["key", "sums"]).append_column(
                "coefficients", pack(coefficients)
            )

    def offsets(self, batches: Batches) -> Batches:
        fold_weights = np.zeros((self.weightings, len(self.objectives)))
        for fit_id, objective in enumerate(self.objectives):
            fold_weights[list(objective.parts), fit_id] = self.centerings[
                objective.parts
            ].factor[0]
        for batch in slice_batches(batches):
            row_fractions = (
                batch["rows"].flatten().to_numpy().reshape(len(batch), -1)
                @ fold_weights
            )
            contributions = row_fractions * unpack_vectors(
                batch["coefficients"], len(self.objectives)
            )
            yield partial_sums_by_key(batch["key"].to_numpy(), contributions, "offsets")

    def _views(
        self, batch: pa.RecordBatch, dense_coefs: CoefficientsByFit
    ) -> Iterator[tuple[int, _TokenBatch]]:
        sums = unpack_vectors(batch["sums"], self.weightings * self.size).reshape(
            len(batch), -1, self.size
        )
        get_centered_sums = cache(
            lambda folds: self.centerings[folds](sums[:, list(folds)].sum(axis=1))
        )
        offsets, coefficients = (
            unpack_vectors(batch[name], len(self.objectives)).T
            for name in ("offsets", "coefficients")
        )
        for fit_id, coefs in dense_coefs.items():
            objective = self.objectives[fit_id]
            fit_sums = get_centered_sums(objective.parts)
            yield fit_id, _TokenBatch(
                objective,
                fit_sums,
                fit_sums @ coefs,
                offsets[fit_id],
                coefficients[fit_id],
            )


class TokenPassExecutor:
    """Runs the token passes for a list of fits, one per objective."""

    def __init__(self, sums: RowSums, objectives: Sequence[Objective]) -> None:
        fold_sets = {objective.parts for objective in objectives}
        centerings = {folds: _Centering.of(sums.moments(folds)) for folds in fold_sets}
        self._sums, self._fits = sums, len(objectives)
        self._reader = _TokenPassWorker(
            objectives, centerings, *sums.products.shape[:2]
        )

    def unsolved(self, field_range: range) -> DataFrame:
        """Return a field's tokens with all coefficients initialized to zero."""
        tokens_df = self._sums.words.where(
            F.col("key").between(field_range[0], field_range[-1])
        )
        return tokens_df.withColumn("coefficients", F.lit(None).cast("binary"))

    def with_offsets(
        self, tokens_df: DataFrame, key_range: range, others_df: DataFrame | None
    ) -> DataFrame:
        """Add ``offsets`` to the tokens in ``key_range``, from co-occurring tokens in ``others_df``."""
        if others_df is None or self._sums.pairs is None:
            return tokens_df.withColumn("offsets", F.lit(None).cast("binary"))
        max_bytes = self._sums.layout.rare * (8 * self._fits + 2 * VALUE_BYTES)
        coef_lookup = LookupTable(
            others_df.selectExpr("int(key) AS other", "coefficients"), max_bytes
        )
        pairs_df = self._sums.pairs.where(
            F.col("key").between(key_range[0], key_range[-1])
        )
        offsets_df = coef_lookup.join_to(pairs_df, ["other"], "inner").mapInArrow(
            self._reader.offsets, "key long, offsets binary"
        )
        combined_df = tokens_df.unionByName(offsets_df, allowMissingColumns=True)
        width = self._reader.weightings * self._reader.size
        return checkpoint(
            sum_vectors_by_key(
                combined_df, sums=width, coefficients=self._fits, offsets=self._fits
            )
        )

    def responses(
        self, tokens_df: DataFrame, dense_coefs: CoefficientsByFit
    ) -> dict[int, FieldTotals]:
        size = self._reader.size
        totals = self._totals(
            tokens_df, _TokenBatch.response, dense_coefs, 2 + size + size * size
        )
        return {
            fit_id: FieldTotals(
                total[0],
                total[1],
                total[2 : 2 + size],
                total[2 + size :].reshape(size, -1),
            )
            for fit_id, total in totals.items()
        }

    def with_best_coefficients(
        self, tokens_df: DataFrame, dense_coefs: CoefficientsByFit
    ) -> DataFrame:
        """Set token coefficients to their optimum. Fits not in ``dense_coefs`` are left unchanged."""
        schema = "key long, sums binary, coefficients binary"
        return tokens_df.mapInArrow(
            partial(self._reader.store_best, dense_coefs), schema
        )

    def added_errors(
        self, tokens_df: DataFrame, dense_coefs: CoefficientsByFit
    ) -> np.ndarray:
        """Return the change in each fit's MSE contributed by the tokens of all fields."""
        tokens_df = self.with_offsets(
            tokens_df, range(self._sums.layout.rare), tokens_df
        )
        return np.concatenate(
            [*self._totals(tokens_df, _TokenBatch.added_error, dense_coefs, 1).values()]
        )

    def _totals(
        self,
        tokens_df: DataFrame,
        stat_fn: Callable[[_TokenBatch], np.ndarray],
        dense_coefs: CoefficientsByFit,
        width: int,
    ) -> dict[int, np.ndarray]:
        partition_fn = partial(self._reader.totals, stat_fn, dense_coefs)
        totals_df = sum_vectors_by_key(
            tokens_df.mapInArrow(partition_fn, "key long, total binary"), total=width
        )
        totals = dict.fromkeys(dense_coefs, np.zeros(width))
        for batch in slice_batches(totals_df.toArrow().to_batches()):
            totals.update(
                zip(batch["key"].to_pylist(), unpack_vectors(batch["total"], width))
            )
        return totals


def build_coefficient_arrays(tokens_df: DataFrame, num_fits: int) -> DataFrame:
    """Return the ``position`` and ``coefficients`` array of each token that is nonzero in any fit."""

    def unpack_coefficients(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            values = unpack_vectors(batch["coefficients"], num_fits)
            offsets = num_fits * np.arange(len(batch) + 1, dtype=np.int32)
            columns = [
                batch["key"].cast(pa.int32()),
                pa.ListArray.from_arrays(offsets, values.ravel()),
            ]
            yield pa.record_batch(columns, ["position", "coefficients"]).filter(
                values.any(axis=1)
            )

    return tokens_df.drop("sums").mapInArrow(
        unpack_coefficients, "position int, coefficients array<double>"
    )
