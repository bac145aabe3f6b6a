"""Compare histogram trees with a brute-force reference, and distributed passes with a single task."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext

from forecourt.functions.vectors import Layout
from forecourt.models import ensembles, growth, passes
from forecourt.models.binning import MAX_BINS, Bins, FixedPoint, Inputs
from forecourt.models.ensembles import FitSpec, fit_ensembles, fit_in_lockstep
from forecourt.models.growth import FitTarget, Tree, TreePlan
from forecourt.models.passes import (
    TASK_CELLS_SETTING,
    BinnedRows,
    LocalPassExecutor,
    estimate_tree_partitions,
)
from forecourt.models.trees import Boosting, Forest
from tests.brute_force import trees as plain

ROWS, LAYOUT = 400, Layout(dense=4, rare=3)
BIN_EDGES = [np.arange(9) + 0.5, np.arange(5) + 0.5, np.array([0.5]), np.array([])]
BINS = Bins.of(LAYOUT, BIN_EDGES, commonest=[4, 0, 1, 0])


@pytest.fixture(scope="module")
def cars():
    """Synthetic cars with three informative numeric features, a constant and a sparse categorical."""
    rng = np.random.default_rng(0)
    dense = rng.integers((10, 6, 2, 1), size=(ROWS, 4))
    categories = rng.integers(-3, 3, ROWS)
    prices = (
        100 + 9 * dense[:, 0] * dense[:, 2] - dense[:, 1] ** 2 + 40 * (categories == 1)
    )
    return pa.table(
        {
            "features": dense.astype(float).tolist(),
            "hot": pa.array(
                [[c] if c >= 0 else [] for c in categories], pa.list_(pa.int32())
            ),
            "price": prices + rng.normal(0, 15, ROWS),
            "id_hash": rng.integers(-(2**63), 2**63 - 1, ROWS),
            "fold": np.arange(ROWS) % 3,
            "held_back": np.arange(ROWS) % 10 == 0,
        }
    )


def get_candidate_splits(cars):
    dense = np.array(cars["features"].to_pylist())
    hot = cars["hot"].to_pylist()
    splits = [
        dense[:, feature] > edge
        for feature, edges in enumerate(BIN_EDGES)
        for edge in edges
    ]
    return splits + [
        np.array([category in indices for indices in hot])
        for category in range(LAYOUT.rare)
    ]


class PassCounter(LocalPassExecutor):
    count = widest = 0

    def answer(self, queries):
        self.count, self.widest = self.count + 1, max(self.widest, len(queries))
        return super().answer(queries)


def fit(cars, *fit_requests):
    """Fit each (learner, fold) pair and return the trees, outcomes and pass-counting executor."""
    executor = PassCounter(
        BINS.block(cars.slice(start, 150)) for start in range(0, ROWS, 150)
    )
    specs = [
        FitSpec(fit_no, learner.recipe(), fold, range(1, learner.recipe().trees + 1))
        for fit_no, (learner, fold) in enumerate(fit_requests)
    ]
    rows = list(fit_in_lockstep(BINS, FixedPoint.of(ROWS, 500), executor, specs))
    return (
        *([row[kind] for row in rows if kind in row] for kind in ("tree", "outcome")),
        executor,
    )


def predictions(cars, stored_tree):
    inputs = Inputs.of(cars["features"].chunk(0), cars["hot"].chunk(0), LAYOUT)
    return Tree(
        *map(stored_tree.get, ("features", "thresholds", "lefts", "values"))
    ).predict(inputs)


@pytest.mark.parametrize(
    "shape",
    [
        {"max_depth": 3, "min_leaf_rows": 12},
        {"max_depth": 6, "min_leaf_rows": 12, "max_leaves": 7, "l1": 20.0, "l2": 1.0},
        {"max_depth": 3, "min_leaf_rows": 12, "max_leaves": 6},
        {"max_depth": 5, "symmetric": True, "l2": 3.0},
        {"max_depth": 4, "symmetric": True, "l2": 3000.0},
    ],
    ids=str,
)
def test_each_boosting_round_matches_brute_force(cars, monkeypatch, shape):
    monkeypatch.setattr(growth, "NODES_PER_PART", 3)
    learner = Boosting(rounds=4, learning_rate=0.4, **shape)
    prices = cars["price"].to_numpy()
    trees, (outcome,), _ = fit(cars, (learner, None))
    predicted = outcome["base_price"]
    expected = plain.run_boosting(
        learner, get_candidate_splits(cars), prices, np.ones(ROWS, bool)
    )
    for tree, (leaves, prices) in zip(trees, expected, strict=True):
        is_leaf = tree["features"] < 0
        assert dict(zip(tree["numbers"][is_leaf], tree["counts"][is_leaf])) == leaves
        assert (predicted := predicted + predictions(cars, tree)) == pytest.approx(
            prices
        )


def test_early_stopping_excludes_held_out_fold(cars):
    learner = Boosting(
        rounds=30, learning_rate=0.8, max_depth=2, min_leaf_rows=25, patience=3
    )
    prices = cars["price"].to_numpy()
    is_validation = np.arange(ROWS) % 10 == 0
    in_train_folds = np.arange(ROWS) % 3 != 1
    validation_mse, held_out_mse = [], []
    for _, predicted in plain.run_boosting(
        learner, get_candidate_splits(cars), prices, in_train_folds & ~is_validation
    ):
        validation_mse.append(
            np.mean((prices - predicted)[in_train_folds & is_validation] ** 2)
        )
        held_out_mse.append(np.mean((prices - predicted)[~in_train_folds] ** 2))
        if len(validation_mse) - 1 - (best_round := np.argmin(validation_mse)) == 3:
            break

    trees, (outcome,), executor = fit(cars, (learner, 1))
    assert (trees, outcome["trees"]) == ([], best_round + 1)
    assert outcome["validation_mse"] == pytest.approx(validation_mse[best_round])
    assert outcome["held_out_mse"] == pytest.approx(held_out_mse[best_round])
    assert executor.count == 1 + 3 * len(validation_mse) < 3 * 30


@pytest.mark.parametrize("patience, kept", [(2, 2), (3, 5), (4, 9)])
def test_patience_counts_rounds_since_best_score(patience, kept):
    recipe = Boosting(rounds=9, patience=patience).recipe()
    target = FitTarget(0, None, True, FixedPoint.of(1, 1))
    state = ensembles._FitState(
        FitSpec(0, recipe, None, range(1, 10)), target, np.ones((3, 3))
    )
    for error in [5, 4, 4, 4.5, 3, 3, 3.5, 3.2, 1]:
        if state.next_plans(BINS, nodes=1):
            state.record(np.array([[1, 0, 0], [1, 0, error], [0, 0, 0]]))
    assert state.outcome["trees"] == kept


def test_folds_and_trials_share_passes_without_changing_results(cars):
    boosting = Boosting(rounds=5, max_depth=3, row_share=0.7, feature_share=0.6)
    trials = [
        boosting,
        replace(boosting, rounds=2, max_depth=2),
        Forest(trees=4, max_depth=3),
    ]
    fit_requests = [(trial, fold) for trial in trials for fold in range(3)]
    _, outcomes, executor = fit(cars, *fit_requests)
    assert outcomes == [fit(cars, fit_request)[1][0] for fit_request in fit_requests]
    assert executor.count == 1 + 5 * 3 + len(trials)


def test_forest_leaf_values_are_bootstrap_sample_means(cars, monkeypatch):
    monkeypatch.setattr(ensembles, "NODES_AT_ONCE", 64)
    forest = Forest(trees=5, max_depth=4)
    prices = cars["price"].to_numpy()
    trees, (outcome,), executor = fit(cars, (forest, None))
    assert executor.widest == 2
    assert len({tuple(tree["counts"]) for tree in trees}) == 5
    for tree in trees:
        plan = TreePlan(
            forest.recipe(), FitTarget(0, None, False, None), BINS, tree["tree_no"]
        )
        weights = plan.weights(BINS.block(cars))
        predicted = predictions(cars, tree)
        assert weights.mean() == pytest.approx(1, abs=0.15)
        assert np.mean(weights == 0) == pytest.approx(1 / np.e, abs=0.08)
        for leaf_value in set(predicted):
            mean = np.average(prices, weights=weights * (predicted == leaf_value))
            assert outcome["base_price"] + 5 * leaf_value == pytest.approx(mean)


def test_rows_and_features_are_subsampled_per_tree(cars):
    learner = Boosting(rounds=12, max_depth=5, row_share=0.5, feature_share=0.4)
    trees, _, _ = fit(cars, (learner, None))
    used_features = [
        frozenset(np.minimum(tree["features"], LAYOUT.dense)) - {-1} for tree in trees
    ]
    assert max(map(len, used_features)) == 2 < len(set(used_features))
    assert all(160 < tree["counts"][0] < 240 for tree in trees)


@pytest.mark.parametrize(
    "settings",
    [
        {"max_depth": 0},
        {"rounds": 0},
        {"row_share": 0},
        {"l2": -1},
        {"symmetric": True, "max_leaves": 4},
    ],
)
def test_rejects_invalid_hyperparameters(settings):
    with pytest.raises(ValueError):
        Boosting(**settings).recipe()


@pytest.mark.parametrize("cells", [10**3, 10**8, 10**13])
def test_training_partition_size_is_bounded(cells):
    max_cells = passes.BLOCK_CELLS * passes.MAX_BLOCKS_PER_PARTITION
    assert cells / estimate_tree_partitions(cells, cores=8) <= max_cells


def test_bin_edges_lie_between_values_and_give_equal_frequency_bins(spark):
    features_expr = (
        "array(pow(id - 900, 3) / 1e9, id % 3, 7, if(id < 2500, 0, id)) AS features"
    )
    cubic, modulo, constant, mostly_zero = Bins.fit(
        spark.range(3000).selectExpr(features_expr), Layout(4)
    ).cuts
    assert (modulo.tolist(), constant.tolist(), mostly_zero[0]) == (
        [0.5, 1.5],
        [],
        1250,
    )
    assert len(mostly_zero) > MAX_BINS * 0.9
    bin_sizes = np.bincount(np.searchsorted(cubic, (np.arange(3000) - 900) ** 3 / 1e9))
    assert len(bin_sizes) <= MAX_BINS and np.median(bin_sizes) == pytest.approx(
        3000 / MAX_BINS, abs=2
    )


def test_distributed_passes_match_local_passes(spark, cars, monkeypatch):
    rows = BinnedRows(
        spark.createDataFrame(cars).withColumnRenamed("id_hash", "id"), LAYOUT
    )
    subsampled = Boosting(
        rounds=3, learning_rate=0.5, max_depth=3, row_share=0.8, patience=1
    )
    learners = [
        subsampled,
        replace(subsampled, max_leaves=4),
        replace(subsampled, symmetric=True),
    ]
    learners.append(Forest(trees=3, max_depth=3))
    fit_requests = [
        (learner.recipe(), fold) for learner in learners for fold in (None, 2)
    ]
    expected = set(map(repr, fit_ensembles(rows, fit_requests).collect()))

    limits = {
        "BLOCK_CELLS": 400,
        "PARTITIONS_PER_MERGE": 2,
        "UPDATES_PER_CHECKPOINT": 2,
    }
    for name, value in (limits | {"BUFFER_BYTES": 5000}).items():
        monkeypatch.setattr(passes, name, value)
    spark.conf.set(TASK_CELLS_SETTING, "1")
    try:
        assert set(map(repr, fit_ensembles(rows, fit_requests).collect())) == expected
    finally:
        spark.conf.unset(TASK_CELLS_SETTING)


def binned(spark, cars):
    return BinnedRows(
        spark.createDataFrame(cars).withColumnRenamed("id_hash", "id"), LAYOUT
    )


def test_each_shard_of_fits_runs_in_separate_task(spark, cars):
    def emit_task_ids(_, fits):
        yield pa.record_batch(
            {"fit": fits, "task": [TaskContext.get().taskAttemptId()] * len(fits)}
        )

    task_by_fit = dict(
        binned(spark, cars)
        .run(emit_task_ids, list(range(8)), "fit long, task long")
        .collect()
    )
    assert sorted(task_by_fit) == list(range(8))
    assert len(set(task_by_fit.values())) == spark.sparkContext.defaultParallelism
