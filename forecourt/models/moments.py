"""Sufficient statistics (sums of cross-products) for fitting linear models.

The statistics are additive across row sets, so every fold, penalty and validation score of a
cross-validation can be computed without rescanning the data. Throughout, z is the augmented vector
(1, dense features..., price). Dense statistics form a small Gram matrix. Sparse features are
unbounded in number, so their statistics stay in DataFrames.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.vectors import Layout
from forecourt.operators.vector_sums import (
    Batches,
    sum_vectors_by_key,
    slice_batches,
    partial_sums_by_key,
)
from forecourt.shipping import distribute_package
from forecourt.sources.scratch import checkpoint, stage

# A variance below this fraction of the mean square is treated as rounding error.
_CONSTANT_VARIANCE = 1e-13

# Identifies a set of rows by the indices of the weight columns (e.g. folds) that make it up.
FoldIds = tuple[int, ...]


@dataclass(frozen=True)
class Moments:
    """The weighted Gram matrix of a set of rows, i.e. the weighted sum of ``outer(z, z)``."""

    products: np.ndarray

    @property
    def count(self) -> float:
        return float(self.products[0, 0])

    @cached_property
    def means(self) -> np.ndarray:
        """The dense feature means, followed by the mean price."""
        return self.products[0, 1:] / self.count

    @cached_property
    def covariance(self) -> np.ndarray:
        """The population covariance of dense features and price; exactly 0 for constant columns."""
        second_moments = self.products[1:, 1:] / self.count
        covariance = second_moments - np.outer(self.means, self.means)
        has_variance = np.diag(covariance) > _CONSTANT_VARIANCE * np.diag(
            second_moments
        )
        return covariance * np.outer(has_variance, has_variance)

    @property
    def price_variance(self) -> float:
        return float(self.covariance[-1, -1])

    def mean_square(self, params: np.ndarray) -> float:
        """Return the mean of ``(params @ z) ** 2``, the MSE of (intercept, coefficients..., -1)."""
        return float(
            params[1:] @ self.covariance @ params[1:]
            + (params[0] + params[1:] @ self.means) ** 2
        )

    def r2(self, mean_squared_error: float) -> float:
        if not self.price_variance:
            return float(mean_squared_error == 0)
        return float(1 - mean_squared_error / self.price_variance)


@dataclass(frozen=True)
class RowSums:
    """Sufficient statistics of the feature matrix per weight column, such as a fold or resample.

    If there are sparse features, ``words`` has one row per token: ``key`` is its position and
    ``sums`` packs the sums of z over its rows, concatenated across weight columns. If there are
    several sparse fields, ``pairs`` holds the co-occurrence counts (``rows``) of tokens ``key`` and
    ``other`` per weight column.
    """

    layout: Layout
    products: np.ndarray
    words: DataFrame | None
    pairs: DataFrame | None
    _known: dict[FoldIds, Moments] = field(default_factory=dict)

    @classmethod
    def of(
        cls, df: DataFrame, layout: Layout, weight_cols: Sequence[Column]
    ) -> "RowSums":
        distribute_package(df.sparkSession)
        weights_array = F.array(
            *(weight.cast("double") for weight in weight_cols)
        ).alias("weights")
        df = df.select("features", "price", weights_array, layout.hot().alias("hot"))
        shape = len(weight_cols), layout.dense + 2
        return cls(
            layout,
            _compute_dense_gram_matrices(df.drop("hot"), *shape),
            _aggregate_token_sums(df, *shape) if layout.rare else None,
            (
                _count_token_pairs(df, len(weight_cols))
                if len(layout.fields) > 1
                else None
            ),
        )

    @property
    def all_parts(self) -> FoldIds:
        return tuple(range(len(self.products)))

    def moments(self, fold_ids: FoldIds) -> Moments:
        if fold_ids not in self._known:
            self._known[fold_ids] = Moments(self.products[list(fold_ids)].sum(axis=0))
        return self._known[fold_ids]


def _augmented_matrix_and_weights(
    batch: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray]:
    features, weights = (
        batch[name].flatten().to_numpy().reshape(len(batch), -1)
        for name in ("features", "weights")
    )
    return (
        np.column_stack([np.ones(len(batch)), features, batch["price"].to_numpy()]),
        weights,
    )


def _compute_dense_gram_matrices(
    df: DataFrame, num_weights: int, dim: int
) -> np.ndarray:
    shape = num_weights, dim, dim
    partials_df = df.mapInArrow(
        partial(_partial_gram_entries, shape), "cell long, total double"
    )
    flat_indices, totals = partials_df.groupBy("cell").sum("total").toArrow().columns
    lower_triangle = np.zeros(shape)
    lower_triangle.flat[flat_indices.to_numpy()] = totals.to_numpy()
    return lower_triangle + np.tril(lower_triangle, -1).swapaxes(1, 2)


def _partial_gram_entries(shape: tuple[int, ...], batches: Batches) -> Batches:
    """Yield the nonzero lower-triangular entries of a partition's Gram matrices."""
    grams = np.zeros(shape)
    for z, weights in map(_augmented_matrix_and_weights, filter(len, batches)):
        for gram, weight in zip(grams, weights.T):
            weighted = z[weight > 0] * np.sqrt(weight[weight > 0, None])
            gram += weighted.T @ weighted
    flat_indices = np.flatnonzero(np.tril(grams))
    yield pa.record_batch({"cell": flat_indices, "total": grams.flat[flat_indices]})


def _aggregate_token_sums(df: DataFrame, num_weights: int, dim: int) -> DataFrame:
    partials_df = df.where("size(hot) > 0").mapInArrow(
        _partial_token_sums, "key long, sums binary"
    )
    return checkpoint(sum_vectors_by_key(partials_df, sums=num_weights * dim))


def _partial_token_sums(batches: Batches) -> Batches:
    for batch in slice_batches(batches):
        z, weights = _augmented_matrix_and_weights(batch)
        weighted = (weights[:, :, None] * z[:, None, :]).reshape(len(batch), -1)
        per_token = np.repeat(weighted, batch["hot"].value_lengths().to_numpy(), axis=0)
        yield partial_sums_by_key(batch["hot"].flatten().to_numpy(), per_token, "sums")


def _count_token_pairs(df: DataFrame, num_weights: int) -> DataFrame:
    pairs_df = df.select("hot", "weights", F.explode("hot").alias("key")).select(
        "key", F.explode(F.array_remove("hot", F.col("key"))).alias("other"), "weights"
    )
    weighted_counts = F.array(*(F.sum(F.col("weights")[i]) for i in range(num_weights)))
    return stage(pairs_df.groupBy("key", "other").agg(weighted_counts.alias("rows")))
