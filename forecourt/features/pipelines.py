"""Feature pipelines for the stored cars.

A pipeline is fitted once. Its ``transform`` then adds a ``features`` array, ordered by ``names``,
that depends only on the row and the fitted state. Rare one-hot columns are stored sparsely (see
``Layout``), and their names are kept in a lookup table.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import ClassVar, Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.concurrency import run_concurrently
from forecourt.features import derived
from forecourt.features.encoding import (
    ONE_HOT_DEFAULTS,
    LabelEncoder,
    OneHotEncoder,
    TargetEncoder,
)
from forecourt.features.scaling import Scaler, fit_medians
from forecourt.features.selection import IS_TEST, IS_TRAIN
from forecourt.functions.numbers import flag, is_finite
from forecourt.functions.text import is_one_of
from forecourt.functions.vectors import Layout, as_vector
from forecourt.operators.partitioning import repartition_small_scan
from forecourt.reporting import count_rows
from forecourt.sources.scratch import checkpoint, create_local_df

MATRIX_COLUMNS = ("id", "split", "fold", "held_back", "price", "features")


class Pipeline(Protocol):
    @property
    def names(self) -> Sequence[str]: ...

    def transform(self, df: DataFrame) -> DataFrame: ...


@dataclass(frozen=True)
class FeatureMatrix:
    """Model-ready rows with the ``MATRIX_COLUMNS``, and the pipeline that produced them."""

    pipeline: Pipeline
    rows: DataFrame
    one_hot: OneHotEncoder | None = None

    @property
    def layout(self) -> Layout:
        num_dense = len(self.pipeline.names)
        return self.one_hot.layout(num_dense) if self.one_hot else Layout(num_dense)

    @property
    def train(self) -> DataFrame:
        return self.rows.where(IS_TRAIN)

    @property
    def test(self) -> DataFrame:
        return self.rows.where(IS_TEST)

    def feature_names(self) -> DataFrame:
        """Return the ``position`` of every ``feature``, with rare features after dense ones."""
        indexed_names = enumerate(self.pipeline.names)
        dense_df = create_local_df(
            self.rows.sparkSession, indexed_names, "position int, feature string"
        )
        if not self.layout.rare:
            return dense_df
        rare_df = self.one_hot.rare_columns()
        return dense_df.union(
            rare_df.select(F.col("position") + self.layout.dense, "feature")
        )

    def columns(self) -> dict[str, Column]:
        """Return a column expression for each dense feature, keyed by name."""
        return {
            self.pipeline.names[i]: F.col("features")[i]
            for i in range(self.layout.dense)
        }

    def require_finite(self) -> None:
        """Raise ``ValueError`` with per-feature counts if any value is null, NaN or infinite."""
        is_invalid = {
            name: ~is_finite(value).eqNullSafe(True)
            for name, value in self.columns().items()
        }
        if invalid_counts := {
            name: n for name, n in count_rows(self.rows, **is_invalid).items() if n
        }:
            raise ValueError(f"null or infinite feature values: {invalid_counts}")


@dataclass(frozen=True)
class CorePipeline:
    """Eight core numeric features, imputed and scaled with training medians and quartiles."""

    names: ClassVar = (
        "year",
        "mileage",
        "horsepower",
        "torque_nm",
        "acceleration",
        "top_speed",
        "weight",
        "seats",
    )
    scaler: Scaler

    @classmethod
    def fit(cls, cars: DataFrame) -> FeatureMatrix:
        train_df = cars.where(IS_TRAIN).select(as_vector(cls.names).alias("features"))
        pipeline = cls(Scaler.robust(train_df, len(cls.names)))
        return FeatureMatrix(pipeline, pipeline.transform(cars).select(*MATRIX_COLUMNS))

    def transform(self, df: DataFrame) -> DataFrame:
        return self.scaler.transform(df.withColumn("features", as_vector(self.names)))


@dataclass(frozen=True)
class FullPipeline:
    """All derived features, brand and model encodings and one-hot columns, robustly scaled.

    The medians that impute raw inputs are computed over all cars, since they do not use the
    target price. Everything else is fitted on the training split only.
    """

    current_year: int
    medians: derived.Medians
    target_encoder: TargetEncoder
    one_hot: OneHotEncoder
    names: Sequence[str] = ()
    scaler: Scaler | None = None

    @classmethod
    def fit(
        cls, cars: DataFrame, current_year: int, sparse_fields: Sequence[str] = ()
    ) -> FeatureMatrix:
        """Fit the pipeline. ``sparse_fields`` lists extra columns to one-hot encode in full."""
        train_df = cars.where(IS_TRAIN)
        inputs = {"horsepower": F.col("horsepower"), **derived.gappy_inputs()}
        steps = [
            lambda: fit_medians(cars, inputs),
            lambda: TargetEncoder.fit(train_df),
            lambda: OneHotEncoder.fit(train_df, sparse_fields),
        ]
        unscaled_pipeline = cls(
            current_year, *run_concurrently(cars.sparkSession, steps)
        )
        names, features_df = unscaled_pipeline._assemble(repartition_small_scan(cars))
        features_df = checkpoint(features_df.select(*MATRIX_COLUMNS, "hot"))
        scaler = Scaler.robust(features_df.where(IS_TRAIN), len(names))
        pipeline = replace(unscaled_pipeline, names=names, scaler=scaler)
        return FeatureMatrix(pipeline, scaler.transform(features_df), pipeline.one_hot)

    def transform(self, df: DataFrame) -> DataFrame:
        return self.scaler.transform(self._assemble(df)[1])

    def _assemble(self, df: DataFrame) -> tuple[list[str], DataFrame]:
        derived_cols = {
            **derived.age_mileage_brand(self.current_year),
            **derived.category_flags(),
            **derived.power(self.medians, self.current_year),
            **derived.imputed_features(self.medians),
            **derived.new_price_and_battery(),
        }
        numeric_names = [*derived_cols, *self.target_encoder.names]
        encoded_df = self.one_hot.with_rare_positions(self.target_encoder.transform(df))
        features = F.concat(as_vector(numeric_names), self.one_hot.frequent_vector())
        df = encoded_df.withColumns(derived_cols).withColumn("features", features)
        return numeric_names + self.one_hot.frequent_names, df


@dataclass(frozen=True)
class BasicPipeline:
    """Seven label encodings, doors, a premium flag and eight scaled features, fitted on all cars."""

    DEFAULTS: ClassVar = {
        "brand": "",
        "model": "",
        **ONE_HOT_DEFAULTS,
        "drive_type": "FWD",
        "color": "Unknown",
    }
    PREMIUM_BRANDS: ClassVar = (
        "BMW",
        "Mercedes-Benz",
        "Audi",
        "Tesla",
        "Porsche",
        "Volvo",
        "Polestar",
        "Lexus",
        "Land Rover",
        "Jaguar",
    )
    INTEGERS: ClassVar = (
        *(f"{field}_code" for field in DEFAULTS),
        "doors",
        "is_premium",
    )
    NUMBERS: ClassVar = (
        "year",
        "mileage",
        "horsepower",
        "age",
        "age_squared",
        "mileage_per_year",
        "mileage_log",
        "horsepower_mileage_ratio",
    )
    names: ClassVar = INTEGERS + NUMBERS

    current_year: int
    labels: LabelEncoder
    scaler: Scaler

    @classmethod
    def fit(cls, cars: DataFrame, current_year: int) -> FeatureMatrix:
        steps = [
            lambda: LabelEncoder.fit(cars, cls.DEFAULTS),
            lambda: Scaler.standard(cls._numbers(cars, current_year), len(cls.NUMBERS)),
        ]
        pipeline = cls(current_year, *run_concurrently(cars.sparkSession, steps))
        matrix = FeatureMatrix(
            pipeline, checkpoint(pipeline.transform(cars).select(*MATRIX_COLUMNS))
        )
        matrix.require_finite()
        return matrix

    def transform(self, df: DataFrame) -> DataFrame:
        encoded_df = self.labels.transform(df).fillna({"doors": 4})
        flagged_df = encoded_df.withColumn(
            "is_premium", flag(is_one_of("brand", *self.PREMIUM_BRANDS))
        )
        scaled_df = self.scaler.transform(self._numbers(flagged_df, self.current_year))
        return scaled_df.withColumn(
            "features", F.concat(as_vector(self.INTEGERS), "features")
        )

    @classmethod
    def _numbers(cls, df: DataFrame, current_year: int) -> DataFrame:
        age = current_year - F.col("year").cast("double")
        mileage = F.col("mileage").cast("double")
        derived_cols = {
            "age": age,
            "age_squared": age * age,
            "mileage_per_year": F.try_divide(mileage, age + 1),
            "mileage_log": F.log1p(mileage),
            "horsepower_mileage_ratio": F.try_divide("horsepower", mileage + 1),
        }
        return df.withColumns(derived_cols).withColumn(
            "features", as_vector(cls.NUMBERS)
        )
