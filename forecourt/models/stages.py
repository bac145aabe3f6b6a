"""Spark ML pipeline stages that wrap listing cleaning and the price models.

All stages support batch and streaming DataFrames, as well as standard Spark ML persistence.
"""

import json
from dataclasses import replace
from typing import Any

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasPredictionCol
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLReadable,
    MLWritable,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.features.pipelines import FullPipeline
from forecourt.features.selection import filter_eligible_cars, with_split
from forecourt.functions.text import named
from forecourt.models import catalog, package
from forecourt.models.package import PriceModel
from forecourt.models.training import train
from forecourt.operators import cleaning
from forecourt.operators.merge import conform_to_schema
from forecourt.settings import CURRENT_YEAR
from forecourt.sources.schemas import CARS


class ListingCleaner(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Drops invalid listings and cleans the rest into ``cars`` columns, preserving ``row_no``."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        valid_df = dataset.where(cleaning.rejection_reason().isNull())
        return valid_df.select("row_no", *named(cleaning.car_columns()))


class PriceRegressor(
    Estimator, HasPredictionCol, DefaultParamsReadable, DefaultParamsWritable
):
    """Fits the full feature pipeline and a catalog model on the training split of eligible cars.

    ``settings`` overrides the learner's hyperparameters, so they can be tuned with a parameter grid.
    """

    modelName = Param(
        Params._dummy(), "modelName", "a model of the catalog", TypeConverters.toString
    )
    settings = Param(
        Params._dummy(), "settings", "a JSON object", TypeConverters.toString
    )
    currentYear = Param(
        Params._dummy(), "currentYear", "what ages count to", TypeConverters.toInt
    )

    def __init__(self, **params: Any) -> None:
        super().__init__()
        self._setDefault(
            modelName="Ridge",
            settings="{}",
            currentYear=CURRENT_YEAR,
            predictionCol="predicted_price",
        )
        self._set(**params)

    def _fit(self, dataset: DataFrame) -> "PriceRegressionModel":
        name, settings, year = map(
            self.getOrDefault, ("modelName", "settings", "currentYear")
        )
        learner = replace(
            (catalog.MAIN_MODELS | catalog.OPTIONAL_MODELS)[name],
            **json.loads(settings),
        )
        matrix = FullPipeline.fit(
            with_split(filter_eligible_cars(conform_to_schema(dataset, CARS), year)),
            year,
        )
        model = PriceRegressionModel(train(name, learner, matrix).model)
        return model._set(predictionCol=self.getPredictionCol())


class PriceRegressionModel(Model, HasPredictionCol, MLReadable, MLWritable):
    """Adds a predicted price column and leaves all other columns unchanged.

    The input may contain any subset of the ``cars`` columns.
    """

    def __init__(self, price_model: PriceModel | None = None) -> None:
        super().__init__()
        self._setDefault(predictionCol="predicted_price")
        self.price_model = price_model

    def write(self) -> DefaultParamsWriter:
        return _PackageWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _PackageReader(cls)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        input_df = dataset.drop(self.getPredictionCol()).withColumn(
            "_given", F.struct("*")
        )
        cars_df = conform_to_schema(input_df, CARS, ["_given"]).withColumn(
            "year", F.coalesce("model_year", "year")
        )
        prediction_col = F.col("predicted_price").alias(self.getPredictionCol())
        return self.price_model.predict(cars_df).select("_given.*", prediction_col)


class _PackageWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        package.save(self.sparkSession, self.instance.price_model, f"{path}/package")


class _PackageReader(DefaultParamsReader):
    def load(self, path: str) -> PriceRegressionModel:
        stage = super().load(path)
        stage.price_model = package.load(self.sparkSession, f"{path}/package")
        return stage
