"""Tests for the cost of tree training: rows scanned, shuffles and task counts."""

import pickle
from dataclasses import replace
from unittest import mock

import numpy as np
import pytest

from forecourt.functions.vectors import Layout
from forecourt.models import ensembles, growth, histograms, passes
from forecourt.models.binning import Bins, FixedPoint
from forecourt.models.catalog import BASIC_MODELS, MAIN_MODELS, OPTIONAL_MODELS
from forecourt.models.ensembles import fit_ensembles, grow_trees
from forecourt.models.trees import Boosting, Forest
from tests import test_tree_growth
from tests.support.tables import session_settings, shuffled_rows
from tests.test_tree_growth import BINS, binned, fit

cars = test_tree_growth.cars

# Number of blocks that ``fit`` splits the cars into.
BLOCKS = 3


def assert_scans_at_most_half_below_root(cars, monkeypatch, learner):
    rows_scanned = []
    original_answer = passes.LocalPassExecutor.answer

    def spy_answer(executor, queries):
        if isinstance(level := queries[0], growth.Level):
            partials = [part for _, part in level.partials(BINS.block(cars))]
            node_counts = (
                part.counts[part.keys % BINS.candidate_count == 0] for part in partials
            )
            rows_scanned.append(sum(map(sum, node_counts)))
        return original_answer(executor, queries)

    monkeypatch.setattr(passes.LocalPassExecutor, "answer", spy_answer)
    fit(cars, (replace(learner, rounds=1), None))
    assert len(rows_scanned) > 2 and 0 < 2 * max(rows_scanned[1:]) <= rows_scanned[0]


def test_depthwise_boosting_scans_only_smaller_siblings(cars, monkeypatch):
    assert_scans_at_most_half_below_root(
        cars, monkeypatch, MAIN_MODELS["BoostedDepthwise"]
    )


@pytest.mark.parametrize(
    "learner",
    [
        Forest(trees=3, max_depth=7),
        Boosting(rounds=3, max_depth=6, row_share=0.8, feature_share=0.8),
        Boosting(rounds=3, max_depth=6, max_leaves=9),
        Boosting(rounds=3, max_depth=6, symmetric=True),
    ],
    ids=["forest", "depthwise", "leafwise", "symmetric"],
)
def test_trees_are_independent_of_level_aggregation_strategy(
    cars, monkeypatch, learner
):
    # Sort rows with rare categories first so that the last block has none.
    cars = cars.take((-cars["hot"].chunk(0).value_lengths().to_numpy()).argsort())

    def fit_trees():
        trees = fit(cars, (learner, None))[0]
        return [
            [tree[name].tolist() for name in ("features", "counts", "values")]
            for tree in trees
        ]

    expected = fit_trees()
    limits = {
        "KEPT_ENTRIES": 2 * BINS.candidate_count,
        "NODES_PER_PART": 3,
        "ROWS_PER_PART": 0,
    }
    for name, value in limits.items():
        monkeypatch.setattr(growth, name, value)
        assert fit_trees() == expected


def measure_distributed_fit_shuffle(spark, cars, monkeypatch, learner):
    monkeypatch.setattr(passes, "BLOCK_CELLS", 400)
    rows = binned(spark, cars)
    fit_requests = [(replace(learner, rounds=1, max_depth=2).recipe(), None)]
    with session_settings(spark, {passes.TASK_CELLS_SETTING: "1"}):
        fit_ensembles(rows, fit_requests)
        with shuffled_rows(spark) as rows_per_stage:
            fit_ensembles(rows, fit_requests)
    return max(rows_per_stage)


def test_distributed_boosting_does_not_shuffle(spark, cars, monkeypatch):
    assert (
        measure_distributed_fit_shuffle(
            spark, cars, monkeypatch, MAIN_MODELS["BoostedDepthwise"]
        )
        == 0
    )


def test_large_forest_is_written_as_small_files_of_consecutive_trees(
    spark, cars, monkeypatch
):
    monkeypatch.setattr("forecourt.models.ensembles.NODES_AT_ONCE", 32)
    results = fit_ensembles(
        binned(spark, cars), [(Forest(trees=18, max_depth=3).recipe(), None)]
    )
    trees = (
        results.selectExpr("input_file_name() AS file", "tree.tree_no")
        .dropna()
        .toPandas()
    )
    tree_nos_by_file = trees.groupby("file").tree_no
    assert sorted(trees.tree_no) == list(range(1, 19))
    assert max(tree_nos_by_file.max() - tree_nos_by_file.min()) == 1


def count_write_tasks(spark, cars, fit_requests):
    recipes = [(learner.recipe(), fold) for learner, fold in fit_requests]
    files = fit_ensembles(binned(spark, cars), recipes).inputFiles()
    return len({file.rpartition("/part-")[2].partition("-")[0] for file in files})


def test_forest_folds_are_fitted_in_parallel(spark, cars):
    assert (
        count_write_tasks(spark, cars, [(Forest(trees=2), fold) for fold in range(3)])
        == 3
    )


def test_final_model_is_fitted_in_parallel_with_folds(spark, cars):
    assert (
        count_write_tasks(
            spark, cars, [(Boosting(rounds=2), fold) for fold in (0, 1, 2, None)]
        )
        == 4
    )


def test_boosting_with_early_stopping_scans_only_smaller_siblings(cars, monkeypatch):
    assert_scans_at_most_half_below_root(
        cars, monkeypatch, MAIN_MODELS["BoostedHistogram"]
    )


def test_leafwise_boosting_scans_only_smaller_siblings(cars, monkeypatch):
    assert_scans_at_most_half_below_root(
        cars, monkeypatch, OPTIONAL_MODELS["BoostedLeafwise"]
    )


def test_symmetric_boosting_scans_only_smaller_siblings(cars, monkeypatch):
    assert_scans_at_most_half_below_root(
        cars, monkeypatch, OPTIONAL_MODELS["BoostedSymmetric"]
    )


def test_final_forest_fit_uses_all_cores(spark, cars):
    forest = replace(MAIN_MODELS["RandomForest"], trees=9)
    assert (
        count_write_tasks(spark, cars, [(forest, None)])
        == spark.sparkContext.defaultParallelism
    )


def test_sharded_forest_gains_match_single_task(spark, cars):
    rows = binned(spark, cars)
    fit_requests = [(Forest(trees=6, max_depth=2).recipe(), None)]
    sharded_df = fit_ensembles(rows, fit_requests)
    with mock.patch.object(passes.BinnedRows, "independent_tasks", 1):
        single_task_df = fit_ensembles(rows, fit_requests)
    assert len(sharded_df.inputFiles()) > len(single_task_df.inputFiles()) == 1
    gains = [
        dict(df.select("tree.tree_no", "tree.gains").collect())
        for df in (sharded_df, single_task_df)
    ]
    assert gains[0] == gains[1]


def test_one_hot_columns_are_bit_packed_and_split_individually(cars):
    flags = np.random.default_rng(1).integers(2, size=(len(cars), 10))
    prices = 100.0 + 64 * flags[:, 8] + 16 * flags[:, 0] + 4 * flags[:, 5]
    rows = cars.set_column(0, "features", [flags.astype(float).tolist()])
    bins = Bins.of(Layout(10, rare=3), [np.array([0.5])] * 10, commonest=[0, 1] * 5)
    block = bins.block(rows.set_column(2, "price", [prices]))
    assert block.bins.codes.nbytes == 2 * len(cars)

    target = growth.FitTarget(0, None, False, FixedPoint.of(len(cars), 200))
    plan = growth.TreePlan(
        Boosting(learning_rate=1, max_depth=3).recipe(), target, bins, 1
    )
    (builder,) = grow_trees(passes.LocalPassExecutor([block]), [plan])
    assert builder.tree().features[:7].tolist() == [8, 0, 0, 5, 5, 5, 5]
    assert builder.tree(on_bins=True).predict(block.bins) == pytest.approx(prices)


def test_boosting_and_forest_trials_are_fitted_in_parallel(spark, cars):
    assert (
        count_write_tasks(spark, cars, [(Boosting(rounds=2), 0), (Forest(trees=2), 0)])
        == 2
    )


def test_distributed_basic_boosting_does_not_shuffle(spark, cars, monkeypatch):
    assert (
        measure_distributed_fit_shuffle(
            spark, cars, monkeypatch, BASIC_MODELS["BoostedDepthwise"]
        )
        == 0
    )


def test_forest_samples_and_routes_rows_once_per_tree(cars):
    with mock.patch.object(
        growth.TreePlan, "weights", autospec=True, side_effect=growth.TreePlan.weights
    ) as weights_spy:
        fit(cars, (Forest(trees=2, max_depth=6), None))
    assert weights_spy.call_count == 2 * BLOCKS


@pytest.mark.parametrize(
    "learner",
    [
        Forest(trees=3, max_depth=7),
        Boosting(rounds=3, max_depth=6, row_share=0.8, feature_share=0.8),
        Boosting(rounds=3, max_depth=6, max_leaves=9),
        Boosting(rounds=3, max_depth=6, symmetric=True),
    ],
    ids=["forest", "depthwise", "leafwise", "symmetric"],
)
def test_trees_are_independent_of_row_cache_and_chunk_size(cars, monkeypatch, learner):
    expected = fit(cars, (learner, None))[:2]
    monkeypatch.setattr(growth, "REMEMBERED_ROWS", 0)
    monkeypatch.setattr(histograms, "ROWS_PER_TALLY", 37)
    np.testing.assert_equal(fit(cars, (learner, None))[:2], expected)


@pytest.mark.parametrize("sign", [1, -1])
def test_tallies_sum_exactly_at_max_row_weight(sign):
    row_count = histograms.ROWS_PER_TALLY
    weight = len(growth.POISSON_CDF)
    residuals = sign * (
        (1 << 41) - np.random.default_rng(2).integers(1 << 20, size=row_count)
    )
    ((_, tallies),) = histograms.iter_tally_chunks(
        np.full(row_count, weight, np.uint8), residuals
    )
    histogram = histograms.Histogram.of_tallies(tallies.cumsum()[-1:])
    assert histogram.counts.tolist() == [weight * row_count]
    assert histogram.totals.tolist() == [weight * sum(residuals.tolist())]


def test_sharded_forest_fold_scores_match_single_task(spark, cars):
    rows = binned(spark, cars)
    forest = Forest(trees=33, max_depth=3).recipe()
    fit_requests = [(forest, 0), (forest, 2)]
    with mock.patch.object(rows, "run", wraps=rows.run) as run_spy:
        sharded_rows = fit_ensembles(rows, fit_requests).collect()
    assert len(run_spy.call_args.args[1]) == 2 * spark.sparkContext.defaultParallelism
    with mock.patch.object(passes.BinnedRows, "independent_tasks", 1):
        single_task_rows = fit_ensembles(rows, fit_requests).collect()
    assert sorted(sharded_rows) == sorted(single_task_rows)
    assert len(sharded_rows) == 2 and all(
        row.outcome.held_out_mse > 0 for row in sharded_rows
    )


def test_boosting_accumulates_count_and_residual_in_one_operation(cars):
    learner = replace(MAIN_MODELS["BoostedDepthwise"], rounds=1, max_depth=1)
    with mock.patch.object(np, "add", wraps=np.add) as add_spy:
        fit(cars, (replace(learner, feature_share=1.0), None))
    row_counts = [
        len(call.args[1])
        for call in add_spy.at.call_args_list
        if len(call.args[1]) > 60
    ]
    # Per block: one call per lane, one for the rare categories and one for the node totals.
    assert len(row_counts) == BLOCKS * (len(BINS.lanes) + 2)


def test_each_trial_gets_own_task_when_trials_exceed_cores(spark, cars):
    trials = [(Boosting(rounds=rounds), fold) for rounds in (1, 2) for fold in range(3)]
    assert (
        count_write_tasks(spark, cars, trials)
        == 6
        > spark.sparkContext.defaultParallelism
    )


def test_forest_trial_predicts_only_held_out_rows(cars):
    blocks = []
    fit(cars, (Forest(trees=3, max_depth=3), 1))[2].update(blocks.append)
    for block in blocks:
        (contributions,) = block.additions.values()
        assert ((contributions != 0) == (block.folds == 1)).all()
    assert len(blocks) == BLOCKS


def test_final_forest_and_folds_are_sharded_across_tasks(spark, cars):
    rows = binned(spark, cars)
    forest = Forest(trees=17, max_depth=2).recipe()
    fit_requests = [(forest, fold) for fold in (0, 1, 2, None)]
    with mock.patch.object(rows, "run", wraps=rows.run) as run_spy:
        sharded_rows = set(map(repr, fit_ensembles(rows, fit_requests).collect()))
    assert [spec.number for spec in run_spy.call_args.args[1]] == [
        0,
        0,
        1,
        1,
        2,
        2,
        3,
        3,
    ]
    with session_settings(spark, {passes.TASK_CELLS_SETTING: "1"}):
        assert (
            set(map(repr, fit_ensembles(rows, fit_requests).collect())) == sharded_rows
        )


def test_boosting_round_does_not_compute_training_error(cars):
    with mock.patch.object(ensembles._FitState, "record") as record_mock:
        fit(cars, (Boosting(rounds=1, max_depth=1, patience=1), 1))
    assert record_mock.call_args.args[0][:, 0].tolist() == [0, 27, 133]


def test_early_stopping_adds_no_extra_job_per_round(cars, monkeypatch):
    learner = Boosting(
        rounds=30, learning_rate=0.8, max_depth=2, min_leaf_rows=25, patience=3
    )
    *expected, _ = fit(cars, (learner, None))
    monkeypatch.setattr(
        passes.LocalPassExecutor, "are_jobs", passes.DistributedPassExecutor.are_jobs
    )
    trees, outcomes, executor = fit(cars, (learner, None))
    np.testing.assert_equal([trees, outcomes], expected)
    assert executor.count == 2 + 2 * len(trees) < 2 * 30


def assert_routing_is_vectorised(cars, monkeypatch, learner):
    monkeypatch.setattr(growth, "REMEMBERED_ROWS", 0)
    with mock.patch.object(growth.Tree, "descend", side_effect=AssertionError):
        trees, _, executor = fit(cars, (replace(learner, rounds=2), None))
    contributions = []
    executor.update(lambda block: contributions.extend(block.additions.values()))
    row_by_row = sum(test_tree_growth.predictions(cars, tree) for tree in trees)
    assert np.concatenate(contributions).tolist() == row_by_row.tolist()


def test_leafwise_tree_routing_is_vectorised(cars, monkeypatch):
    assert_routing_is_vectorised(cars, monkeypatch, OPTIONAL_MODELS["BoostedLeafwise"])


def test_symmetric_tree_routes_rows_by_one_column_per_level(cars, monkeypatch):
    monkeypatch.setattr(growth, "SPLITS_BY_COLUMN", 0)
    assert_routing_is_vectorised(cars, monkeypatch, OPTIONAL_MODELS["BoostedSymmetric"])


def test_bins_are_deserialised_once_per_worker():
    first, second = (pickle.loads(pickle.dumps(BINS)) for _ in range(2))
    assert first is second
    assert first.candidate_count == BINS.candidate_count
    np.testing.assert_equal(first.cuts, BINS.cuts)


def test_basic_boosted_tree_routing_is_vectorised_in_every_pass(cars, monkeypatch):
    monkeypatch.setattr(growth, "REMEMBERED_ROWS", 0)
    target = growth.FitTarget(0, None, False, FixedPoint.of(len(cars), 500))
    plan = growth.TreePlan(BASIC_MODELS["BoostedDepthwise"].recipe(), target, BINS, 1)
    with mock.patch.object(growth.Tree, "descend", side_effect=AssertionError):
        (builder,) = grow_trees(passes.LocalPassExecutor([BINS.block(cars)]), [plan])
    assert builder.tree().depth == 6


def test_basic_boosted_tree_needs_fewer_jobs_than_levels(cars, monkeypatch):
    learner = replace(BASIC_MODELS["BoostedDepthwise"], rounds=20)
    *expected, baseline_executor = fit(cars, (learner, None))
    monkeypatch.setattr(
        passes.LocalPassExecutor, "are_jobs", passes.DistributedPassExecutor.are_jobs
    )
    *actual, executor = fit(cars, (learner, None))
    np.testing.assert_equal(actual, expected)
    assert baseline_executor.count == 1 + 6 * 20
    assert executor.count < 5 * 20


@pytest.mark.parametrize("kept_nodes", [0, 1, 2, 64])
@pytest.mark.parametrize(
    "shape",
    [
        {},
        {"min_leaf_rows": 70},
        {"patience": 4},
        {"max_leaves": 9, "l1": 5.0, "l2": 1.0},
        {"symmetric": True, "l2": 3.0},
    ],
    ids=str,
)
def test_wrong_speculative_splits_do_not_change_trees(
    cars, monkeypatch, shape, kept_nodes
):
    # A learning rate of 1 makes each tree hard to predict from the previous one.
    learners = [
        Boosting(rounds=12, learning_rate=1, max_depth=depth, **shape)
        for depth in (3, 5)
    ]
    fit_requests = [(learner, fold) for learner in learners for fold in (None, 1)]
    expected = fit(cars, *fit_requests)[:2]
    monkeypatch.setattr(
        passes.LocalPassExecutor, "are_jobs", passes.DistributedPassExecutor.are_jobs
    )
    monkeypatch.setattr(growth, "KEPT_ENTRIES", kept_nodes * BINS.candidate_count)
    np.testing.assert_equal(fit(cars, *fit_requests)[:2], expected)


@pytest.mark.parametrize(
    "collected", [passes.COLLECTED_ENTRIES, 0], ids=["collected", "shuffled"]
)
def test_speculative_growth_over_many_blocks_matches_single_task(
    spark, cars, monkeypatch, collected
):
    learner = replace(BASIC_MODELS["BoostedDepthwise"], rounds=3)
    rows = binned(spark, cars)
    fit_requests = [(learner.recipe(), None)]
    expected = set(map(repr, fit_ensembles(rows, fit_requests).collect()))
    limits = {"BLOCK_CELLS": 20, "STREAMED_ROWS": 10, "COLLECTED_ENTRIES": collected}
    for name, value in limits.items():
        monkeypatch.setattr(passes, name, value)
    settings = {
        passes.TASK_CELLS_SETTING: "1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "5",
    }
    with session_settings(spark, settings):
        assert set(map(repr, fit_ensembles(rows, fit_requests).collect())) == expected


def test_large_blocks_aggregate_lanes_jointly(cars):
    repeated_cars = cars.take(np.arange(12 * len(cars)) % len(cars))
    target = growth.FitTarget(0, None, False, FixedPoint.of(len(repeated_cars), 500))
    plan = growth.TreePlan(Boosting(max_depth=1).recipe(), target, BINS, 1)
    with mock.patch.object(np, "add", wraps=np.add) as add_spy:
        grow_trees(passes.LocalPassExecutor([BINS.block(repeated_cars)]), [plan])
    # One call for all lanes, one for the rare categories and one for the node totals.
    assert [len(call.args[1]) for call in add_spy.at.call_args_list] == [
        len(repeated_cars)
    ] * 3


def test_joint_lane_aggregation_does_not_change_trees(cars, monkeypatch):
    learner = Boosting(rounds=5, max_depth=6, feature_share=0.8)
    expected = fit(cars, (learner, None))[:2]
    monkeypatch.setattr(growth, "ROWS_FOR_JOINT_LANES", 0)
    monkeypatch.setattr(growth, "ROWS_PER_JOINT_CELL", 1)
    np.testing.assert_equal(fit(cars, (learner, None))[:2], expected)


def test_histogram_serialisation_is_compact_and_lossless():
    keys = np.arange(0, 6000, 3)
    typical = histograms.Histogram(keys, keys % 200 + 1, (keys - 3000) * 10**7)
    totals = np.array([-(2**63), -(2**31), -1, 0, 2**31, 2**63 - 1])
    extreme = histograms.Histogram(np.arange(6) << 40, np.arange(1, 7) << 33, totals)
    for histogram in (
        typical,
        extreme,
        histograms.Histogram(*np.empty((3, 0), np.int64)),
    ):
        np.testing.assert_equal(
            vars(pickle.loads(pickle.dumps(histogram))), vars(histogram)
        )
    assert len(pickle.dumps(typical)) < 8 * len(keys)
