"""Imputation and scaling with exact statistics. Only a few values per feature reach the driver."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.text import named
from forecourt.functions.vectors import impute_and_scale
from forecourt.operators.profiling import unpivot_numeric_columns
from forecourt.operators.quantiles import exact_quantiles, get_values_at_positions


def fit_medians(df: DataFrame, inputs: Mapping[str, Column]) -> dict[str, float | None]:
    """Compute the exact median of each named input, or None if it has no values."""
    unpivoted_df = unpivot_numeric_columns(
        df.select(*named(inputs)), list(inputs)
    ).dropna()
    medians = dict(
        exact_quantiles(unpivoted_df, ["position"], "value", {"median": 0.5}).collect()
    )
    return {name: medians.get(position) for position, name in enumerate(inputs)}


@dataclass(frozen=True)
class Scaler:
    """Imputes nulls in a ``features`` array, then scales values to (value - center) / spread."""

    fills: Sequence[float]
    centers: Sequence[float]
    spreads: Sequence[float]

    def transform(self, df: DataFrame) -> DataFrame:
        scaled = impute_and_scale("features", self.fills, self.centers, self.spreads)
        return df.withColumn("features", scaled)

    @classmethod
    def robust(cls, df: DataFrame, num_features: int) -> "Scaler":
        """Impute and center with the median; scale by the imputed values' interquartile range."""
        order_stats_df = get_values_at_positions(
            _cells(df), ["position"], "value", _imputed_quartile_positions
        )
        medians = [0.0] * num_features
        spreads = [1.0] * num_features
        for row in order_stats_df.collect():
            median, *quartile_bounds = row["values"]
            q1 = _interpolate(*quartile_bounds[:2], 0.25 * (row.total - 1))
            q3 = _interpolate(*quartile_bounds[2:], 0.75 * (row.total - 1))
            medians[row.position], spreads[row.position] = median, q3 - q1 or 1.0
        return cls(medians, medians, spreads)

    @classmethod
    def median_filling(cls, df: DataFrame, num_features: int) -> "Scaler":
        """Impute with the median, or 0 for an all-null feature, without scaling."""
        medians_df = exact_quantiles(_cells(df), ["position"], "value", {"median": 0.5})
        medians = dict(medians_df.collect())
        return cls(
            [medians.get(i, 0.0) for i in range(num_features)],
            [0.0] * num_features,
            [1.0] * num_features,
        )

    @classmethod
    def standard(cls, df: DataFrame, num_features: int) -> "Scaler":
        """Impute with the median, then standardize by mean and population standard deviation."""
        imputer = cls.median_filling(df, num_features)
        centers = list(imputer.fills)
        spreads = [1.0] * num_features
        stats_df = (
            _cells(imputer.transform(df))
            .groupBy("position")
            .agg(F.avg("value"), F.stddev_pop("value"), F.min("value") < F.max("value"))
        )
        for position, mean, stddev, has_variance in stats_df.collect():
            if has_variance:
                centers[position], spreads[position] = mean, stddev
        return cls(imputer.fills, centers, spreads)


def _cells(df: DataFrame) -> DataFrame:
    return df.select(F.posexplode_outer("features").alias("position", "value"))


def _imputed_quartile_positions(present: Column, total: Column) -> list[Column]:
    """Return positions among non-null values of the median and the two neighbours of Q1 and Q3.

    Imputation inserts copies of the median in the middle of the sorted values. Ranks below them
    are unchanged and ranks above them shift, so no separate pass over the imputed data is needed.
    """
    median_rank = (present - 1) / 2
    null_count = total - present
    ranks = [
        round_fn(quantile * (total - 1))
        for quantile in (0.25, 0.75)
        for round_fn in (F.floor, F.ceil)
    ]
    return [
        median_rank,
        *[F.greatest(F.least(rank, median_rank), rank - null_count) for rank in ranks],
    ]


def _interpolate(lower: float, upper: float, position: float) -> float:
    return lower + (upper - lower) * (position % 1)
