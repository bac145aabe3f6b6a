"""Prediction intervals for linear models, from the residual standard deviation or bootstrapping."""

import math
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.models.linear import Fits, LinearModel, Ridge
from forecourt.models.moments import RowSums
from forecourt.models.training_set import TrainingSet
from forecourt.operators.confidence import with_leverage
from forecourt.operators.sparse_rows import with_sparse_values

# P(X <= k) for X ~ Poisson(1), truncated because more than 12 draws of a row is vanishingly rare.
_POISSON_CDF = list(accumulate(math.exp(-1) / math.factorial(k) for k in range(12)))


def student_t_quantile(
    spark: SparkSession, probability: float, degrees_of_freedom: int
) -> float | None:
    """Return a Student's t quantile using Apache Commons Math, which ships with Spark."""
    if degrees_of_freedom < 1:
        return None
    distributions = spark._jvm.org.apache.commons.math3.distribution
    student_t = distributions.TDistribution(float(degrees_of_freedom))
    return student_t.inverseCumulativeProbability(probability)


def with_intervals(model: LinearModel, df: DataFrame, level: float = 0.95) -> DataFrame:
    """Add the predicted price, ``leverage``, ``confidence`` and prediction interval bounds.

    The interval widens with a row's distance from the centroid of the rows being scored.
    """
    leverage_df, stats = with_leverage(model.predict(df), model.layout, model.scales)
    leverage = F.col("leverage") / (stats.largest or 1.0)
    inflation_factor = F.sqrt(1 + leverage)
    t = student_t_quantile(df.sparkSession, (1 + level) / 2, stats.rows - 1)
    margin = F.lit(t) * model.residual_std * inflation_factor
    return leverage_df.withColumns(
        {
            "leverage": leverage,
            "confidence": 100 * (1 - inflation_factor / 3),
            "lower_bound": F.col("predicted_price") - margin,
            "upper_bound": F.col("predicted_price") + margin,
        }
    )


def resample_count(sample: int) -> Column:
    """Return the number of times each row is drawn in the given bootstrap sample.

    Poisson counts derived from a hash of the ID approximate sampling with replacement, need no
    coordination between tasks, and are deterministic across retries.
    """
    uniform = f"(xxhash64(id, {sample}) / pow(2, 64) + 0.5)"
    return F.expr(
        " + ".join(f"int({uniform} > {threshold!r}D)" for threshold in _POISSON_CDF)
    )


def bootstrap_predictions(
    training_set: TrainingSet, df: DataFrame, n_samples: int, alpha: float
) -> DataFrame:
    """Return each row's ``id`` and ``price``, with ``sample_prices`` from bootstrapped ridge models.

    All fits share the same passes over the training data.
    """
    sums = RowSums.of(
        training_set.rows, training_set.layout, [*map(resample_count, range(n_samples))]
    )
    objectives = [
        Ridge().objective((sample,), row_count, {"alpha": alpha})
        for sample in sums.all_parts
        if (row_count := sums.moments((sample,)).count)
    ]
    if not objectives:
        raise ValueError("there are no training rows")
    fits = Fits.solve(sums, objectives)
    intercepts = fits.lines[:, 0]
    dense_coefs = fits.lines[:, 1:-1].T

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = (
                batch["features"].flatten().to_numpy().reshape(-1, len(dense_coefs))
            )
            prices = features @ dense_coefs + intercepts
            effects = batch["effects"]
            rare_effects = (
                effects.flatten().flatten().to_numpy().reshape(-1, len(intercepts))
            )
            np.add.at(prices, effects.value_parent_indices().to_numpy(), rare_effects)
            offsets = np.arange(0, prices.size + 1, len(intercepts), dtype=np.int32)
            sample_prices = pa.ListArray.from_arrays(offsets, prices.ravel())
            yield batch.select(["id", "price"]).append_column(
                "sample_prices", sample_prices
            )

    if rare_coefs := fits.rare_coefficients():
        df = with_sparse_values(df, training_set.layout, rare_coefs, "effects")
    else:
        df = df.withColumn("effects", F.array().cast("array<array<double>>"))
    schema = "id string, price double, sample_prices array<double>"
    return df.select("id", "price", "features", "effects").mapInArrow(predict, schema)
