"""Tests for tree models and multi-model training jobs, evaluated on held-out cars.

The tests configure small ensembles through the job settings, since the behaviour under test
does not depend on the number of trees.
"""

import json
from dataclasses import astuple, replace

import numpy as np
import pandas as pd
import pytest

from forecourt.models import catalog
from forecourt.models.training_set import TrainingSet
from forecourt.models.trees import Forest
from forecourt.plans import boosting, features
from forecourt.sources.csv_files import write_csv
from forecourt.sources.warehouse import Warehouse
from tests.brute_force import matrices
from tests.support.tables import to_dicts

SMALL_FOREST_PARAMS = {"trees": 12, "max_depth": 7}
SMALL_BOOSTING_PARAMS = {"rounds": 12, "learning_rate": 0.2, "max_depth": 4}


@pytest.fixture(scope="module")
def matrix(spark, larger_tables):
    return features.full_matrix(Warehouse(spark, larger_tables.dir), 2025)


def compute_r2(df):
    actual, predicted = np.array(
        [(row["price"], row["predicted_price"]) for row in to_dicts(df)]
    ).T
    return 1 - np.mean((actual - predicted) ** 2) / actual.var()


def walk(nodes, x):
    """Return the leaf number for each row of ``x``, given a tree's nodes keyed by node number."""
    row_nodes = pd.Series(1, x.index)
    for node_no, node in sorted(nodes.items()):
        if node["feature"]:
            row_nodes[row_nodes == node_no] = 2 * node_no + (
                x[node["feature"]] > node["threshold"]
            )
    return row_nodes


def test_leafwise_leaf_stats_and_metrics_match_reference(
    spark, larger_tables, output_dir, reports
):
    settings = {"rounds": 8, "learning_rate": 0.3, "max_leaves": 12}
    rows = to_dicts(
        boosting.fit_leafwise_boosting(spark, larger_tables.dir, output_dir, settings)
    )
    reference = matrices.full(larger_tables)
    fit_mask = reference.bucket >= 28
    predicted = pd.Series(rows[0]["base_price"], reference.y.index)
    assert rows[0]["base_price"] == pytest.approx(reference.y[fit_mask].mean())
    for tree_no in range(1, max(row["tree_no"] for row in rows) + 1):
        nodes = {row["node_no"]: row for row in rows if row["tree_no"] == tree_no}
        leaves = walk(nodes, reference.x)
        assert (len(nodes), leaves.nunique()) == (23, 12)
        for node_no, residuals in (reference.y - predicted)[fit_mask].groupby(leaves):
            leaf_value = (
                0.3
                * (residuals.sum() - 0.1 * np.sign(residuals.sum()))
                / (len(residuals) + 1)
            )
            assert nodes[node_no]["leaf_value"] == pytest.approx(leaf_value, rel=1e-9)
            assert nodes[node_no]["row_count"] == len(residuals) >= 20
        predicted += leaves.map(lambda node_no: nodes[node_no]["leaf_value"])
        rmse = (
            (reference.y - predicted)[reference.train & ~fit_mask] ** 2
        ).mean() ** 0.5
        assert nodes[1]["validation_rmse"] == pytest.approx(rmse)
        assert nodes[1]["test_r2"] == pytest.approx(
            reference.r2(predicted, reference.test)
        )

    predictions_df = spark.read.parquet(
        Warehouse(spark, output_dir).location("predictions/BoostedLeafwise")
    )
    assert predictions_df.columns == ["id", "price", "predicted_price", "confidence"]
    assert (
        compute_r2(predictions_df)
        == pytest.approx(nodes[1]["test_r2"])
        == reports[-1].counters["r2"]
    )


def test_symmetric_leaf_stats_and_metrics_match_reference(spark, larger_tables):
    settings = {"rounds": 6, "learning_rate": 0.3, "max_depth": 5}
    result = boosting.fit_symmetric_boosting(
        spark, larger_tables.dir, settings=settings
    )
    reference = matrices.full(larger_tables)
    trees = result.orderBy("tree_no").collect()
    predicted = pd.Series(reference.y[reference.train].mean(), reference.y.index)
    assert [len(tree.features) for tree in trees] == [5] * 6
    for tree in trees:
        leaves = (reference.x[tree.features].to_numpy() > tree.thresholds) @ [
            16,
            8,
            4,
            2,
            1,
        ]
        counts = np.bincount(leaves[reference.train], minlength=32)
        residual_sums = np.bincount(
            leaves[reference.train], (reference.y - predicted)[reference.train], 32
        )
        assert tree.leaf_rows == counts.tolist()
        assert tree.leaf_values == pytest.approx(
            0.3 * residual_sums / (counts + 3), abs=1e-6
        )
        predicted += np.array(tree.leaf_values)[leaves]
        assert tree.train_rmse**2 == pytest.approx(
            ((reference.y - predicted)[reference.train] ** 2).mean()
        )
        assert tree.test_r2 == pytest.approx(reference.r2(predicted, reference.test))


def test_catalog_defines_full_size_tree_hyperparameters():
    def get_params(learner):
        return astuple(learner)[:-1][:7]

    # Rounds, learning rate, max depth, min leaf size, row and feature sampling rates, patience.
    assert get_params(catalog.MAIN_MODELS["BoostedDepthwise"]) == (
        500,
        0.03,
        8,
        3,
        0.8,
        0.8,
        None,
    )
    assert get_params(catalog.MAIN_MODELS["BoostedHistogram"]) == (
        500,
        0.03,
        10,
        20,
        1,
        1,
        20,
    )
    assert get_params(catalog.BASIC_MODELS["BoostedDepthwise"]) == (
        200,
        0.05,
        6,
        1,
        1,
        1,
        None,
    )
    assert get_params(catalog.STUDY_MODELS["BoostedTrees"]) == (
        300,
        0.1,
        10,
        1,
        1,
        1,
        None,
    )
    # The same fields, followed by max leaves, the symmetric flag and the L1 and L2 penalties.
    leafwise, symmetric = map(
        catalog.OPTIONAL_MODELS.get, ("BoostedLeafwise", "BoostedSymmetric")
    )
    assert astuple(leafwise)[:-1] == (500, 0.03, 10, 20, 1, 0.8, 50, 64, False, 0.1, 1)
    assert astuple(symmetric)[:-1] == (500, 0.03, 8, 1, 1, 1, None, None, True, 0, 3)
    assert get_params(catalog.MAIN_MODELS["RandomForest"]) == (300, 15, 2)
    assert get_params(catalog.STUDY_MODELS["RandomForest"])[:2] == (250, 20)


def test_grouped_forest_prediction_is_mean_of_distinct_trees(matrix, monkeypatch):
    monkeypatch.setattr("forecourt.models.trees.NODES_PER_GROUP", 31)
    forest = Forest(trees=5, max_depth=3).fit(TrainingSet.of(matrix))
    tree_predictions = []
    car = forest.predict(matrix.test).first()
    feature_values = [
        *car.features,
        *(position in car.hot for position in range(matrix.layout.rare)),
    ]
    nodes = {(node.tree_no, node.node_no): node for node in forest.nodes().collect()}
    for tree_no in range(1, 6):
        node = nodes[tree_no, 1]
        while node.leaf_value is None:
            node = nodes[
                tree_no,
                2 * node.node_no + (feature_values[node.position] > node.threshold),
            ]
        tree_predictions.append(forest.base_price + 5 * node.leaf_value)
    assert (len(set(tree_predictions)), len(forest.group_ends) > 1) == (5, True)
    assert car.predicted_price == pytest.approx(np.mean(tree_predictions))
