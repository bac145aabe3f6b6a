"""Test monitoring of new listings against saved feature statistics and registered models."""

from unittest import mock

import numpy as np
import pandas as pd
import pytest

from forecourt.models import catalog, package, trees
from forecourt.models.training_set import TrainingSet
from forecourt.models.trees import Forest
from forecourt.plans import features, features_sql, monitoring
from forecourt.sources.warehouse import Warehouse
from tests.brute_force.loads import insert_cars
from tests.support.tables import Tables, assert_same_rows


def test_new_listings_are_validated_against_saved_statistics(spark, tables, output_dir):
    new_cars = insert_cars(tables.raw_listings, tables.cars)
    expected = []
    flagged = {}
    for stats in tables.query(features_sql.FEATURE_STATISTICS):
        feature, min_value, max_value = (
            stats["feature"],
            stats["min_value"],
            stats["max_value"],
        )
        values = pd.Series(
            {car["external_id"]: car[feature] for car in new_cars}, dtype=float
        ).dropna()
        for external_id in values.index[~values.between(min_value, max_value)]:
            flagged.setdefault(external_id, set()).add(feature)
        expected.append(
            {
                "feature": feature,
                "value_count": len(values),
                "null_count": len(new_cars) - len(values),
                "below_min": int((values < min_value).sum()),
                "above_max": int((values > max_value).sum()),
                "new_mean": values.mean(),
                "mean_shift": (values.mean() - stats["mean"]) / stats["std"],
            }
        )
    assert_same_rows(
        monitoring.validate_new_listings(spark, tables.dir, output_dir), expected
    )

    warehouse = Warehouse(spark, output_dir)
    written_rows = spark.read.parquet(
        warehouse.location("out_of_range_listings")
    ).collect()
    assert (
        flagged
        and {car.external_id: set(car.features) for car in written_rows} == flagged
    )
    assert warehouse.read("cars").count() == len(tables.cars)


def test_validation_handles_empty_tables(spark, tmp_path):
    rows = monitoring.validate_new_listings(spark, Tables.write(tmp_path).dir).collect()
    assert [row[1:] for row in rows] == 12 * [(0, 0, 0, 0, None, None)]


def test_forest_checkpoints_only_required_columns_between_tree_groups(
    spark, tables, monkeypatch
):
    monkeypatch.setattr(trees, "NODES_PER_GROUP", 1)
    warehouse = Warehouse(spark, tables.dir)
    matrix = features.build_core_matrix(warehouse, 2025)
    cars_df = features.read_training_cars(warehouse, 2025)
    forest = Forest(trees=2, max_depth=2).fit(TrainingSet.of(matrix))
    model = package.PriceModel("RandomForest", matrix.pipeline, forest)
    with mock.patch.object(
        trees, "checkpoint", wraps=trees.checkpoint
    ) as checkpoint_spy:
        predictions_df = model.predict(cars_df, keep=["id"])
    assert set(checkpoint_spy.call_args.args[0].columns) <= {
        "id",
        "features",
        "hot",
        "predicted_price",
    }
    assert_same_rows(
        predictions_df,
        model.predict(cars_df).select("id", "predicted_price"),
        tolerance=0,
    )
