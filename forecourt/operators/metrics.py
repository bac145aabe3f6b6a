"""Regression error metrics computed from ``actual_price`` and ``predicted_price``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.numbers import is_finite
from forecourt.functions.text import named
from forecourt.operators.quantiles import exact_quantiles

PREDICTION_KEY = ["run_id", "model_name", "external_id"]
PRICE_COLUMNS = ["actual_price", "predicted_price"]

# Inclusive lower bound of each price segment.
PRICE_SEGMENTS = {
    "under_100k": 0,
    "100k_to_300k": 100_000,
    "300k_to_500k": 300_000,
    "over_500k": 500_000,
}

ERROR_PERCENTILES = {"median_ae": 0.5, "percentile_90_error": 0.9}


def is_scorable() -> Column:
    return is_finite("actual_price") & is_finite("predicted_price")


def get_scorable_predictions(predictions: DataFrame) -> DataFrame:
    """Return deduplicated predictions whose actual and predicted prices are both finite."""
    return predictions.where(is_scorable()).drop("sample_prices").distinct()


def absolute_error() -> Column:
    return F.abs(F.col("actual_price") - F.col("predicted_price"))


def price_segment() -> Column:
    """Return the segment of the actual price, or null if the price is negative."""
    price = F.col("actual_price")
    return F.coalesce(
        *[
            F.when(price >= lower_bound, name)
            for name, lower_bound in reversed(PRICE_SEGMENTS.items())
        ]
    )


def mean_error_aggregates() -> dict[str, Column]:
    """Return aggregate expressions for ``row_count``, ``mae``, ``rmse``, ``r2`` and ``mape``.

    When all actual prices are equal, R² is 1 for a perfect fit and 0 otherwise. MAPE
    excludes rows with an actual price of 0.
    """
    actual = F.col("actual_price")
    error = absolute_error()
    mse = F.avg(error * error)
    r2 = 1 - F.try_divide(mse, F.var_pop(actual))
    fallback_r2 = (F.max(error) == 0).cast("double")
    return {
        "row_count": F.count("*"),
        "mae": F.avg(error),
        "rmse": F.sqrt(mse),
        "r2": F.when(F.min(actual) < F.max(actual), r2).otherwise(fallback_r2),
        "mape": 100 * F.avg(F.try_divide(error, F.abs(actual))),
    }


def compute_split_scores(
    predictions: DataFrame, splits: Sequence[str]
) -> dict[str, float | None]:
    """Compute ``mean_error_aggregates`` per ``split`` against ``price``, with keys like 'test_r2'."""
    metrics = mean_error_aggregates()
    metrics["size"] = metrics.pop("row_count")
    scorable_df = predictions.withColumnRenamed("price", "actual_price").where(
        is_scorable()
    )
    by_split = {
        row["split"]: row
        for row in scorable_df.groupBy("split").agg(*named(metrics)).collect()
    }
    defaults = {**dict.fromkeys(metrics), "size": 0}
    return {
        f"{split}_{name}": by_split.get(split, defaults)[name]
        for split in splits
        for name in metrics
    }


def segment_error_aggregates() -> dict[str, Column]:
    """Return MAE aggregates per price segment; an empty segment falls back to the overall MAE."""
    error, segment = absolute_error(), price_segment()
    return {
        f"mae_{name}": F.coalesce(F.avg(F.when(segment == name, error)), F.avg(error))
        for name in PRICE_SEGMENTS
    }


def compute_error_metrics(
    predictions: DataFrame, keys: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Compute ``mean_error_aggregates``, exact error percentiles and ``extra_aggs`` per key.

    The predictions are scanned three times, so they should be materialized first.
    """
    metrics_df = predictions.groupBy(*keys).agg(
        *named({**mean_error_aggregates(), **extra_aggs})
    )
    errors_df = predictions.select(*keys, absolute_error().alias("error"))
    return metrics_df.join(
        exact_quantiles(errors_df, keys, "error", ERROR_PERCENTILES), list(keys)
    )
