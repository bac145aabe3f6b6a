"""Test feature matrices and linear models against in-memory reference implementations."""

from collections import Counter
from itertools import product
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest

from forecourt.features.pipelines import FeatureMatrix
from forecourt.models import package, solvers
from forecourt.models.catalog import MAIN_MODELS
from forecourt.models.training_set import TrainingSet
from forecourt.plans import features
from forecourt.sources.warehouse import Warehouse
from tests.brute_force import matrices
from tests.brute_force.matrices import assert_close, assert_elastic_net_optimal
from tests.support.tables import assert_same_rows


@pytest.fixture(scope="module")
def prepared(spark, tables):
    warehouse = Warehouse(spark, tables.dir)
    return {
        name: getattr(features, name)(warehouse, 2025)
        for name in ("full_matrix", "basic_matrix")
    }


@pytest.fixture(scope="module")
def full(tables):
    return matrices.full(tables)


def test_full_matrix_matches_reference_and_saved_pipeline_reproduces_it(
    spark, tables, full, output_dir
):
    summary_df = features.prepare_feature_matrix(spark, tables.dir, output_dir)
    assert_close(summary_df, "feature", full.description())

    warehouse = Warehouse(spark, output_dir)
    pipeline = package.load(spark, warehouse.location("feature_pipeline"))
    unlabeled_df = (
        features.read_training_cars(warehouse, 2025)
        .where("split = 'test'")
        .drop("price")
    )
    written_df = spark.read.parquet(warehouse.location("feature_matrix")).where(
        "split = 'test'"
    )
    assert_same_rows(
        pipeline.transform(unlabeled_df).select("id", "features"), written_df
    )


def test_basic_matrix_matches_reference(spark, tables):
    expected = matrices.build_basic_matrix(tables)
    assert_close(
        features.basic_feature_matrix(spark, tables.dir),
        "id",
        expected.x.assign(price=expected.y),
    )


def test_require_finite_rejects_null_and_infinite_values(spark):
    df = spark.sql("SELECT array(1D, NULL, double('inf')) AS features")
    with pytest.raises(ValueError, match="{'b': 1, 'c': 1}"):
        FeatureMatrix(SimpleNamespace(names="abc"), df).require_finite()


@pytest.mark.parametrize("name", ["Lasso", "ElasticNet"])
def test_sparse_models_select_penalty_with_lowest_cv_error(full, prepared, name):
    estimator = MAIN_MODELS[name]
    cv_errors = Counter()
    for fold in full.folds:
        train_mask, solution = full.train & ~fold, None
        x, y = (np.asarray(data - data[train_mask].mean()) for data in (full.x, full.y))
        gram = x[train_mask].T @ x[train_mask] / train_mask.sum()
        xty = x[train_mask].T @ y[train_mask] / train_mask.sum()
        for l1_ratio, alpha in product(estimator.l1_ratios, estimator.alphas):
            solution = solvers.solve_elastic_net(
                gram, xty, alpha * l1_ratio, alpha * (1 - l1_ratio), solution
            )
            cv_errors[alpha, l1_ratio] += np.mean((y[fold] - x[fold] @ solution) ** 2)
    best_params = estimator.fit(TrainingSet.of(prepared["full_matrix"])).settings
    assert cv_errors[best_params["alpha"], best_params["l1_ratio"]] == pytest.approx(
        min(cv_errors.values())
    )


@pytest.mark.parametrize("seed", range(25))
def test_solvers_handle_collinear_constant_and_poorly_scaled_features(seed):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(rng.choice([6, 60]), 8))
    y = x @ rng.normal(size=8) + rng.normal(size=len(x))
    x = np.column_stack([x, x[:, 0], -2 * x[:, 1], x[:, 2] + x[:, 3], np.zeros(len(x))])
    x, y = x - x.mean(axis=0), y - y.mean()
    assert solvers.solve_minimum_norm(x.T @ x, x.T @ y) == pytest.approx(
        np.linalg.pinv(x, 1e-10) @ y, abs=1e-7
    )

    x = x * 10.0 ** rng.integers(-3, 6, x.shape[1])
    solution = None
    for l1, l2 in [(1.0, 0.0), (0.001, 0.0), (0.01, 0.5), (10.0, 0.0)]:
        solution = solvers.solve_elastic_net(
            x.T @ x / len(x), x.T @ y / len(x), l1, l2, start=solution
        )
        assert_elastic_net_optimal(x, y, solution, l1, l2)
