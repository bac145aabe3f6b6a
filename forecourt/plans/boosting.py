"""Gradient-boosted price models, with their trees returned as rows for inspection and auditing.

Each job saves its model under ``models/<name>``, writes the saved model's test set predictions to
``predictions/<name>``, and records their error metrics. ``settings`` override fields of
``BoostingParams``. Test prices never influence training.
"""

from collections.abc import Mapping
from dataclasses import replace
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.features.pipelines import FeatureMatrix
from forecourt.models import package
from forecourt.models.catalog import OPTIONAL_MODELS
from forecourt.models.training import train
from forecourt.models.trees import TreeModel
from forecourt.operators import confidence, metrics
from forecourt.plans.features import full_matrix
from forecourt.settings import CURRENT_YEAR
from forecourt.sources.warehouse import Warehouse


def fit_leafwise_boosting(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Mapping[str, Any] | None = None,
    current_year: int = CURRENT_YEAR,
) -> DataFrame:
    """Fit boosted trees with leaf-wise growth and early stopping on the validation set.

    Returns one row per node of each retained tree, with the ensemble's metrics up to that tree.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    matrix = full_matrix(warehouse, current_year)
    model = _fit_and_publish(warehouse, matrix, "BoostedLeafwise", settings)
    validation_errors = model.errors_by_tree(matrix.train.where("held_back"))
    nodes = _with_tree_metrics(
        _nodes_with_feature_names(model, matrix),
        validation_errors,
        model.errors_by_tree(matrix.test),
    )
    return nodes.select(
        "tree_no",
        F.col("node_no").cast("int"),
        "feature",
        "threshold",
        "row_count",
        "leaf_value",
        F.lit(model.base_price).alias("base_price"),
        F.col("rmse").alias("validation_rmse"),
        "test_r2",
    )


def fit_symmetric_boosting(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Mapping[str, Any] | None = None,
    current_year: int = CURRENT_YEAR,
) -> DataFrame:
    """Fit boosted symmetric (oblivious) trees, in which all nodes of a level share one split.

    Returns one row per tree with its splits from the root down. A car's leaf index has one bit per
    level, with the root as the most significant. A bit is set if the feature exceeds the threshold.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    matrix = full_matrix(warehouse, current_year)
    model = _fit_and_publish(warehouse, matrix, "BoostedSymmetric", settings)

    def collect_in_node_order(column_name: str, condition: Column) -> Column:
        return F.sort_array(
            F.collect_list(F.when(condition, F.struct("node_no", column_name)))
        )[column_name]

    is_leaf = F.col("leaf_value").isNotNull()
    is_first_split_in_level = ~is_leaf & (F.bit_count("node_no") == 1)
    trees = (
        _nodes_with_feature_names(model, matrix)
        .groupBy("tree_no")
        .agg(
            collect_in_node_order("feature", is_first_split_in_level).alias("features"),
            collect_in_node_order("threshold", is_first_split_in_level).alias(
                "thresholds"
            ),
            collect_in_node_order("row_count", is_leaf).alias("leaf_rows"),
            collect_in_node_order("leaf_value", is_leaf).alias("leaf_values"),
            F.lit(model.base_price).alias("base_price"),
        )
    )
    trees_with_metrics = _with_tree_metrics(
        trees, *map(model.errors_by_tree, (matrix.train, matrix.test))
    )
    return trees_with_metrics.withColumnRenamed("rmse", "train_rmse")


def _fit_and_publish(
    warehouse: Warehouse,
    matrix: FeatureMatrix,
    name: str,
    settings: Mapping[str, Any] | None,
) -> TreeModel:
    trained_model = train(
        name, replace(OPTIONAL_MODELS[name], **(settings or {})), matrix
    )
    with warehouse.transaction(f"train_{name}") as txn:
        model_dir = trained_model.save(txn)
        saved_model = package.load(warehouse.spark, model_dir).regressor
        predictions = saved_model.predict(matrix.test).select(
            "id", "price", "predicted_price"
        )
        with_confidence = confidence.with_spread_confidence(predictions).drop(
            "confidence_basic"
        )
        written_df = txn.replace(f"predictions/{name}", with_confidence)
        test_predictions = written_df.selectExpr(
            "'test' AS split", "price AS actual_price", "predicted_price"
        )
        test_metrics = metrics.compute_error_metrics(
            test_predictions, ["split"]
        ).first()
        txn.record(
            model_dir=model_dir, **(test_metrics.asDict() if test_metrics else {})
        )
    return saved_model


def _nodes_with_feature_names(model: TreeModel, matrix: FeatureMatrix) -> DataFrame:
    return model.nodes().join(matrix.feature_names(), "position", "left")


def _with_tree_metrics(
    trees: DataFrame, fit_errors: DataFrame, test_errors: DataFrame
) -> DataFrame:
    return trees.join(fit_errors.select("tree_no", "rmse"), "tree_no", "left").join(
        test_errors.selectExpr("tree_no", "r2 AS test_r2"), "tree_no", "left"
    )
