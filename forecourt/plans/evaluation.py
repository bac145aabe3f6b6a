"""Jobs that evaluate stored predictions and update the model registry and training log."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecourt.features.selection import IS_TEST, IS_TRAIN
from forecourt.functions.numbers import is_finite
from forecourt.functions.text import named
from forecourt.operators import confidence, metrics, registry
from forecourt.operators.joins import LookupTable
from forecourt.operators.metrics import PREDICTION_KEY
from forecourt.operators.profiling import PERCENTILE_ACCURACY
from forecourt.reporting import count_rows
from forecourt.settings import JOB_TIME
from forecourt.sources.csv_files import write_csv
from forecourt.sources.scratch import checkpoint
from forecourt.sources.warehouse import Warehouse

MODEL_KEY = ["run_id", "model_name"]


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean errors, R-squared and exact error percentiles per model and split."""
    keys = [*MODEL_KEY, "split"]
    predictions = metrics.get_scorable_predictions(_read_predictions(spark, data_dir))
    return metrics.compute_error_metrics(
        checkpoint(predictions.select(*keys, *metrics.PRICE_COLUMNS)), keys
    )


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute test MAE and approximate error percentiles per model and price segment in one pass."""
    test_predictions = metrics.get_scorable_predictions(
        _read_predictions(spark, data_dir).where(IS_TEST)
    )
    abs_error = metrics.absolute_error()
    approx_percentiles = F.percentile_approx(
        abs_error, list(metrics.ERROR_PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    return (
        test_predictions.where("actual_price >= 0")
        .groupBy(*MODEL_KEY, metrics.price_segment().alias("segment"))
        .agg(
            F.count("*").alias("row_count"),
            F.avg(abs_error).alias("mae"),
            *[
                approx_percentiles[i].alias(name)
                for i, name in enumerate(metrics.ERROR_PERCENTILES)
            ],
        )
    )


def model_leaderboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank each run's models by test R-squared, flag each new best, and save the result as CSV."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    split_metrics = (
        metrics.get_scorable_predictions(warehouse.read("model_predictions"))
        .groupBy(*MODEL_KEY, "split")
        .agg(
            *named(metrics.mean_error_aggregates()),
            F.min("scored_at").alias("scored_at"),
        )
    )
    metric_names_by_split = {
        "test": ("r2", "mae", "rmse", "mape"),
        "train": ("r2", "mae"),
    }
    pivot_columns = {
        f"{split}_{name}": F.max(F.when(F.col("split") == split, F.col(name)))
        for split, names in metric_names_by_split.items()
        for name in names
    }
    models = split_metrics.groupBy(*MODEL_KEY).agg(
        *named(pivot_columns), F.min("scored_at").alias("scored_at")
    )

    run_window = Window.partitionBy("run_id")
    training_order_window = run_window.orderBy("scored_at", "model_name")
    rank = F.row_number().over(
        run_window.orderBy(F.desc("test_r2"), "scored_at", "model_name")
    )
    previous_best_r2 = F.max("test_r2").over(
        training_order_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    ranking_columns = {
        "r2_rank": rank,
        "is_best": rank == 1,
        "training_order": F.row_number().over(training_order_window),
        "best_r2_so_far": F.max("test_r2").over(training_order_window),
        "was_new_best": F.coalesce(F.col("test_r2") > previous_best_r2, F.lit(True)),
    }
    leaderboard = checkpoint(
        models.dropna(subset=["test_mae"])
        .withColumns(ranking_columns)
        .drop("scored_at")
    )
    with warehouse.transaction("model_leaderboard") as txn:
        write_csv(
            leaderboard.orderBy("run_id", "r2_rank"), txn.new_folder("leaderboard_csv")
        )
    return leaderboard


def spread_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each test prediction's confidence by its distance from the model's mean prediction."""
    test_predictions = _read_predictions(spark, data_dir).where(
        (F.col("split") == "test") & is_finite("predicted_price")
    )
    deduplicated = checkpoint(
        test_predictions.select(*PREDICTION_KEY, "predicted_price").distinct()
    )
    confidence_scores = confidence.with_spread_confidence(deduplicated, MODEL_KEY).drop(
        "predicted_price"
    )
    model_averages = confidence_scores.groupBy(*MODEL_KEY).agg(
        F.avg("confidence").alias("avg_confidence")
    )
    return LookupTable.of(model_averages).join_to(confidence_scores, MODEL_KEY)


def sampled_prediction_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean price, confidence and 95% interval from each prediction's samples."""
    samples = _read_predictions(spark, data_dir).select(
        *PREDICTION_KEY, "sample_prices"
    )
    summaries = confidence.summarise_samples(samples, "sample_prices")
    return summaries.select(*PREDICTION_KEY, *confidence.SAMPLE_SUMMARY).distinct()


def register_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    now: datetime = JOB_TIME,
) -> DataFrame:
    """Upsert the latest run's models and test metrics into the registry. Returns the registry."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    test_metrics = metrics.compute_error_metrics(
        _read_latest_test_predictions(warehouse), ["model_name"]
    )
    with warehouse.transaction("register_models") as txn:
        models = txn.replace(
            "ml_models",
            registry.register(warehouse.read("ml_models"), test_metrics, now),
        )
    return models.select(
        "name",
        "action",
        F.when(F.col("action") != "inserted", F.col("id")).alias("stored_id"),
        "version",
        "is_active",
        "mae",
        "rmse",
        "r2_score",
        "mape",
        *metrics.ERROR_PERCENTILES,
        "created_at",
        "updated_at",
    )


def store_comparison_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the registered models' latest test errors, overall and by price segment."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    test_predictions = _read_latest_test_predictions(warehouse)
    test_metrics = metrics.compute_error_metrics(
        test_predictions, ["model_name"], **metrics.segment_error_aggregates()
    )
    comparison_df = registry.build_comparison_rows(
        test_metrics, *map(warehouse.read, ("ml_models", "model_training_runs"))
    )
    with warehouse.transaction("store_comparison_metrics") as txn:
        appended_df = txn.append("model_comparison_metrics", comparison_df)
    return appended_df.select(
        "model_name", *appended_df.drop("id", "model_name").columns
    )


def advance_training_runs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    now: datetime = JOB_TIME,
) -> DataFrame:
    """Start the latest pending training run, then finish the latest open one.

    Dataset sizes, model names and the best model come from the latest stored predictions. Returns
    every run with the action applied to it.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    with warehouse.transaction("start_training_run") as txn:
        runs = txn.replace(
            "model_training_runs",
            registry.start_run(warehouse.read("model_training_runs")),
        )
    updated_runs = registry.finish_run(runs, _build_latest_run_outcome(warehouse), now)
    with warehouse.transaction("finish_training_run") as txn:
        runs = txn.replace("model_training_runs", updated_runs)
    return runs.select(
        "id",
        "action",
        "status",
        "run_date",
        "dataset_size",
        "train_size",
        "test_size",
        "models_trained",
        "best_model_id",
    )


def _read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return Warehouse(spark, data_dir).read("model_predictions")


def _read_latest_run(warehouse: Warehouse) -> DataFrame:
    """Read all rows of the latest run with a scorable prediction, using predicate pushdown."""
    predictions = warehouse.read("model_predictions")
    run_id = predictions.where(metrics.is_scorable()).agg(F.max("run_id")).first()[0]
    return predictions.where(F.col("run_id") == F.lit(run_id))


def _read_latest_test_predictions(warehouse: Warehouse) -> DataFrame:
    test_predictions = metrics.get_scorable_predictions(
        _read_latest_run(warehouse).where(IS_TEST)
    )
    return checkpoint(test_predictions.select("model_name", *metrics.PRICE_COLUMNS))


def _build_latest_run_outcome(warehouse: Warehouse) -> registry.RunOutcome:
    run_predictions = _read_latest_run(warehouse)
    cars = run_predictions.select("split", "external_id").distinct()
    split_sizes = count_rows(
        cars, train_size=F.expr(IS_TRAIN), test_size=F.expr(IS_TEST)
    )
    test_predictions = metrics.get_scorable_predictions(run_predictions.where(IS_TEST))
    r2_scores = test_predictions.groupBy("model_name").agg(
        metrics.mean_error_aggregates()["r2"].alias("r2")
    )
    registered_models = warehouse.read("ml_models").select(
        F.col("name").alias("model_name"), "id"
    )
    models = (
        run_predictions.groupBy("model_name")
        .agg(F.min("scored_at").alias("scored_at"))
        .join(r2_scores, "model_name", "left")
        .join(registered_models, "model_name", "left")
    )
    model_names, best_model_id = models.selectExpr(
        "sort_array(collect_list(struct(scored_at, model_name))).model_name",
        "min_by(id, struct(-r2, model_name)) FILTER (WHERE r2 IS NOT NULL)",
    ).first()
    return registry.RunOutcome(
        "completed",
        **split_sizes,
        models_trained=model_names,
        best_model_id=best_model_id,
    )
