"""Drift monitoring: check new listings against registered models and baseline statistics.

The export is read from ``csv_path`` if given, or from the ``raw_listings`` table. New cars are
those that an import would insert. None of these jobs modify ``cars``.
"""

import logging
from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.features.selection import filter_eligible_cars
from forecourt.models import package
from forecourt.models.stages import ListingCleaner, PriceRegressor
from forecourt.operators import loading, metrics, profiling
from forecourt.operators.joins import LookupTable
from forecourt.plans import features, training
from forecourt.plans.loads import read_export
from forecourt.reporting import report
from forecourt.settings import JOB_TIME
from forecourt.sources.scratch import checkpoint, create_local_df, stage
from forecourt.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

_PREDICTION_SCHEMA = (
    "model_name string, external_id string, actual_price double, predicted_price double"
)
_BASELINE_STATS_SCHEMA = (
    "feature string, mean double, std double, min_value double, max_value double"
)


def monitor_registered_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_path: str | None = None,
    models: Sequence[str] = ("Ridge", "RandomForest"),
    now: datetime = JOB_TIME,
) -> DataFrame:
    """Train and register ``models``, then evaluate all active models on the export's new cars."""
    output_dir = Warehouse(spark, data_dir, output_dir).output_dir
    training.train_price_models(spark, data_dir, output_dir, models, now=now)
    return score_with_registered_models(spark, output_dir, csv_path, now)


def score_with_registered_models(
    spark: SparkSession,
    data_dir: str,
    csv_path: str | None = None,
    now: datetime = JOB_TIME,
) -> DataFrame:
    """Score the export's eligible new cars with every active model, without refitting.

    Each row includes the model's MAE on these cars and its registered MAE; a ``mae_ratio``
    well above 1 calls for retraining. Models that fail to load are reported and skipped.
    """
    warehouse = Warehouse(spark, data_dir)
    cars = stage(
        filter_eligible_cars(_read_new_cars(warehouse, csv_path, now), now.year).drop(
            "description"
        )
    )
    registry = warehouse.read("ml_models").where("is_active")
    prediction_dfs = [create_local_df(spark, [], _PREDICTION_SCHEMA)]
    failed_models = []
    for name, path in sorted(registry.select("name", "model_file_path").collect()):
        try:
            model = package.load(spark, path)
        except Exception as error:
            logger.warning(
                "could not load %s from %s (%s)", name, path, type(error).__name__
            )
            failed_models.append(name)
        else:
            scored = model.predict(cars, keep=("external_id", "price"))
            prediction_dfs.append(
                scored.select(F.lit(name), "external_id", "price", "predicted_price")
            )
    report(
        "score_with_registered_models",
        ok=len(prediction_dfs) > 1,
        unloadable=failed_models,
    )

    predictions = checkpoint(reduce(DataFrame.union, prediction_dfs))
    error_aggs = metrics.mean_error_aggregates()
    model_metrics = (
        predictions.groupBy("model_name")
        .agg(error_aggs["mae"].alias("new_mae"), error_aggs["r2"].alias("new_r2"))
        .join(
            registry.selectExpr("name AS model_name", "mae AS registered_mae"),
            "model_name",
        )
        .withColumn("mae_ratio", F.try_divide("new_mae", "registered_mae"))
    )
    predictions = predictions.withColumnRenamed("actual_price", "price")
    return LookupTable.of(model_metrics).join_to(predictions, ["model_name"])


def price_listings_with_pipeline(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_path: str | None = None,
    model: str = "Ridge",
    now: datetime = JOB_TIME,
) -> DataFrame:
    """Score every valid export row with a saved Spark ML pipeline that takes raw text as input.

    The pipeline is loaded from ``pipelines/<model>``; if missing, it is first fitted on ``cars``.
    Any Spark application can load that folder with ``PipelineModel.load``.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    pipeline_name = f"pipelines/{model}"
    if not warehouse.location(pipeline_name):
        fitted_model = PriceRegressor(modelName=model, currentYear=now.year).fit(
            warehouse.read("cars")
        )
        with warehouse.transaction("save_price_pipeline") as txn:
            pipeline_dir = txn.save(
                pipeline_name, PipelineModel([ListingCleaner(), fitted_model]).save
            )
            txn.record(pipeline_dir=pipeline_dir, **fitted_model.price_model.metrics)
    pipeline = PipelineModel.load(warehouse.location(pipeline_name))
    predictions = pipeline.transform(read_export(warehouse, csv_path))
    return predictions.select("row_no", "external_id", "price", "predicted_price")


def validate_new_listings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    csv_path: str | None = None,
    statistics_json: str | None = None,
    now: datetime = JOB_TIME,
) -> DataFrame:
    """Compute per-feature drift between the export's new cars and the baseline statistics.

    The baseline is ``statistics_json`` if given, or the latest ``feature_statistics`` output,
    which is generated first if missing. New cars with a value outside the baseline range are
    written to ``out_of_range_listings``, along with the affected feature names.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    if not (statistics_json or warehouse.location(features.STATISTICS_JSON)):
        features.feature_statistics(spark, data_dir, warehouse.output_dir, now.year)
        warehouse.refresh()
    path = statistics_json or warehouse.location(features.STATISTICS_JSON)
    baseline = sorted(
        spark.read.json(path, _BASELINE_STATS_SCHEMA, mode="FAILFAST").collect()
    )
    cars = stage(_read_new_cars(warehouse, csv_path, now))
    flagged = cars.withColumn(
        "features", profiling.out_of_range_features(baseline)
    ).where("size(features) > 0")
    with warehouse.transaction("validate_new_listings") as txn:
        txn.replace("out_of_range_listings", flagged, out_of_range=True)
    return profiling.compute_feature_drift(cars, baseline)


def _read_new_cars(
    warehouse: Warehouse, csv_path: str | None, now: datetime
) -> DataFrame:
    batch = loading.locate_first_valid_listings(
        read_export(warehouse, csv_path), ["row_no"]
    )
    return loading.build_new_cars(batch, warehouse.read("cars"), now)
