"""Train multiple ensembles in lockstep, so all folds and trials share each pass over the data.

Each round grows the next trees of every fit together, level by level, and then updates the row
predictions. Held-out rows are updated along with the training rows, so a fold's model is evaluated
without being persisted, and early stopping takes effect in the round in which it is triggered.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial
from itertools import chain, islice, pairwise
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forecourt.models.binning import Bins, Block, FixedPoint
from forecourt.models.drafts import SpeculativeTreeGrower, TreeGrower
from forecourt.models.growth import (
    HeldOutQuery,
    EnsembleParams,
    PartialTree,
    FitTarget,
    Tree,
    TreePlan,
)
from forecourt.models.passes import Batches, BinnedRows, PassExecutor
from forecourt.sources.scratch import stage

# Each active fit uses eight bytes of memory per row.
MAX_CONCURRENT_FITS = 24

# Node budget (about 80 MB) that limits how many bagged trees are grown in one round.
NODES_AT_ONCE = 1 << 20

# Maximum tasks per core. Fits vary in duration, so extra tasks keep idle cores busy.
TASK_WAVES = 2

# Minimum trees per shard of a fold's forest, to amortize emitting a sum for every held-out row.
TREES_PER_SCORED_SHARD = 8

_RESULT_SCHEMA = """
    fit int,
    tree struct<
        tree_no: int, features: array<int>, thresholds: array<double>, lefts: array<int>,
        values: array<double>, numbers: array<long>, counts: array<long>, gains: array<double>
    >,
    outcome struct<base_price: double, trees: int, validation_mse: double, held_out_mse: double>,
    held_out struct<wanted: array<double>, added: array<double>>
"""


@dataclass(frozen=True)
class FitSpec:
    """A range of an ensemble's ``trees`` to fit, holding out ``fold`` unless it is None."""

    number: int
    recipe: EnsembleParams
    fold: int | None
    trees: range

    @property
    def key(self) -> tuple[int, int]:
        """An identifier that is unique even across shards of the same forest."""
        return self.number, self.trees.start

    @property
    def is_scored_with_others(self) -> bool:
        return self.fold is not None and len(self.trees) < self.recipe.trees


def fit_ensembles(
    data: BinnedRows, wanted: Sequence[tuple[EnsembleParams, int | None]]
) -> DataFrame:
    """Fit an ensemble for each ``(params, fold)`` pair in ``wanted``, holding out that fold.

    Returns a materialized DataFrame whose ``fit`` column is the index into ``wanted``. Every fit has
    an ``outcome`` row. Fits without a fold also have one row per ``tree``, which may include trees
    beyond the best iteration recorded in the outcome.
    """
    fits = []
    for fit_id, (params, fold) in enumerate(wanted):
        num_shards = _num_shards(params, fold, data.independent_tasks, len(wanted))
        starts = [
            1 + shard * params.trees // num_shards for shard in range(1, num_shards)
        ]
        shard_bounds = pairwise([1, *starts, params.trees + 1])
        fits += [
            FitSpec(fit_id, params, fold, range(*bounds)) for bounds in shard_bounds
        ]
    schema = to_arrow_schema(StructType.fromDDL(_RESULT_SCHEMA))
    # Write a few consecutive trees per file so that readers can skip the files they don't need.
    max_tree_sizes = (
        fit.recipe.most_nodes(data.count) for fit in fits if fit.fold is None
    )
    trees_per_file = max(1, NODES_AT_ONCE // max(max_tree_sizes, default=1))
    fit_fn = partial(_fit_all, data.bins, data.precision, schema)
    results_df = data.run(fit_fn, fits, _RESULT_SCHEMA, trees_per_file, TASK_WAVES)
    complete_df = results_df.where("held_out IS NULL").drop("held_out")
    if not any(fit.is_scored_with_others for fit in fits):
        return complete_df
    aggregated_df = _aggregate_forest_outcomes(
        results_df.where("held_out IS NOT NULL"), data.precision
    )
    return complete_df.unionByName(stage(aggregated_df), allowMissingColumns=True)


def _num_shards(params: EnsembleParams, fold: int | None, cores: int, fits: int) -> int:
    """Return how many tasks to split a fit across. Only bagged trees can be grown independently."""
    if not params.bagged:
        return 1
    max_shards = (
        params.trees if fold is None else params.trees // TREES_PER_SCORED_SHARD
    )
    return max(1, min(max_shards, cores, TASK_WAVES * cores // fits))


def _aggregate_forest_outcomes(
    shards_df: DataFrame, precision: FixedPoint
) -> DataFrame:
    """Compute each forest's held-out MSE by summing its shards' predictions for each row."""
    pairs = F.posexplode(F.arrays_zip("wanted", "added")).alias("place", "row")
    exploded_df = shards_df.select("fit", "outcome", "held_out.*").select(
        "fit", "outcome", pairs
    )
    residuals_df = exploded_df.groupBy("fit", "outcome", "place").agg(
        (F.first("row.wanted") - F.sum("row.added")).alias("residual")
    )
    limit, unit = precision.limit, precision.unit
    scaled_squares = F.least(
        F.col("residual") * F.col("residual") / limit, F.lit(limit)
    )
    mse = (
        F.sum(F.rint(scaled_squares / unit).cast("long"))
        * (unit * limit)
        / F.count("*")
    )
    mse_df = residuals_df.groupBy("fit", "outcome").agg(mse.alias("error"))
    outcome = F.col("outcome").withField("held_out_mse", F.col("error"))
    return mse_df.select("fit", outcome.alias("outcome"))


def grow_trees(passes: PassExecutor, plans: Sequence[TreePlan]) -> list[PartialTree]:
    """Grow trees together, using one pass per level of the deepest tree."""
    return _run_growers(passes, [TreeGrower(plan) for plan in plans])


def _run_growers(
    passes: PassExecutor, growers: Sequence[TreeGrower]
) -> list[PartialTree]:
    while active_growers := [grower for grower in growers if grower.sapling.open_nodes]:
        _run_pass(passes, active_growers)
    return [grower.sapling for grower in growers]


def _run_pass(
    passes: PassExecutor,
    growers: Sequence[TreeGrower],
    targets: Sequence[FitTarget] = (),
) -> list[list[np.ndarray]]:
    """Run one pass shared by all growers and return the results for any ``targets``."""
    queries_by_grower = [grower.questions() for grower in growers]
    queries = [
        replace(query, resumes_walk=not passes.are_jobs)
        for query in chain(*queries_by_grower)
    ]
    results = iter(passes.answer([*queries, *targets]))
    for grower, levels in zip(growers, queries_by_grower):
        grower.extend(list(islice(results, len(levels))))
    return list(results)


class _FitState:
    """The state of a running fit: its remaining trees and its best outcome so far."""

    def __init__(
        self, fit: FitSpec, target: FitTarget, price_stats: np.ndarray
    ) -> None:
        """If the training or validation split is empty, train on both without early stopping."""
        train_stats, validation_stats, _ = price_stats
        use_validation = bool(train_stats[0] and validation_stats[0])
        num_rows, price_sum, _ = (
            train_stats if use_validation else train_stats + validation_stats
        )
        self.fit, self.remaining = fit, fit.trees
        self.target = replace(
            target,
            holds_back=use_validation,
            base_price=price_sum / num_rows,
            measures_fitted=False,
        )
        self.outcome = {"base_price": self.target.base_price, "trees": fit.recipe.trees}
        self.held_out: dict[str, np.ndarray] | None = None
        self._most_nodes = fit.recipe.most_nodes(int(num_rows))
        self._lowest_error = math.inf
        self._latest: SpeculativeTreeGrower | None = None

    @property
    def needs_predictions(self) -> bool:
        return self.fit.fold is not None or not self.fit.recipe.bagged

    @property
    def needs_errors(self) -> bool:
        if self.fit.is_scored_with_others:
            return False
        return self.target.holds_back or (
            self.fit.fold is not None and not self.remaining
        )

    def addition(self, partial_tree: PartialTree) -> Tree:
        """Return the tree to add to the predictions.

        Bagged tree values are rounded so that a forest's sum does not depend on its sharding.
        """
        tree = partial_tree.tree(on_bins=True)
        if self.fit.recipe.bagged:
            return replace(tree, values=self.target.precision.summable(tree.values))
        return tree

    def next_plans(self, bins: Bins, nodes: int) -> list[TreePlan]:
        batch_size = max(1, nodes // self._most_nodes) if self.fit.recipe.bagged else 1
        batch, self.remaining = self.remaining[:batch_size], self.remaining[batch_size:]
        return [
            TreePlan(self.fit.recipe, self.target, bins, tree_no) for tree_no in batch
        ]

    def due_plan(self, bins: Bins) -> TreePlan:
        """Peek at the plan for the next tree, which early stopping may still cancel."""
        return TreePlan(self.fit.recipe, self.target, bins, self.remaining[0])

    def grower(self, plan: TreePlan, passes: PassExecutor) -> TreeGrower:
        """Create a grower for ``plan``.

        Speculation trades extra aggregation for fewer passes, which pays off when each pass is a
        Spark job.
        """
        if not (passes.are_jobs and plan.recipe.draws_nothing):
            return TreeGrower(plan)
        draft = self._latest and self._latest.next_draft
        self._latest = SpeculativeTreeGrower(
            plan, draft, is_last=plan.number == self.fit.trees[-1]
        )
        return self._latest

    def record(self, residual_stats: np.ndarray) -> None:
        """Record the best errors so far, and stop after ``patience`` rounds without improvement."""
        num_trees = len(self.fit.trees) - len(self.remaining)
        _, validation_mse, held_out_mse = (
            sse / n if n else None for n, _, sse in residual_stats
        )
        if validation_mse is None or validation_mse < self._lowest_error:
            self._lowest_error = validation_mse
            self.outcome |= {
                "trees": num_trees,
                "validation_mse": validation_mse,
                "held_out_mse": held_out_mse,
            }
        elif num_trees - self.outcome["trees"] >= self.fit.recipe.patience:
            self.remaining = range(0)


def fit_in_lockstep(
    bins: Bins, precision: FixedPoint, passes: PassExecutor, fits: Sequence[FitSpec]
) -> Iterator[dict[str, Any]]:
    """Yield the result rows for ``fit_ensembles``, emitting each tree as soon as it is grown."""
    targets = [
        FitTarget(fit.key, fit.fold, bool(fit.recipe.patience), precision)
        for fit in fits
    ]
    price_stats = [result[0] for result in passes.answer(targets)]
    runs, started_growers = list(map(_FitState, fits, targets, price_stats)), {}
    while active := [run for run in runs if run.remaining]:
        node_budget = NODES_AT_ONCE // len(active)
        plan_runs, plans = zip(
            *(
                (run, plan)
                for run in active
                for plan in run.next_plans(bins, node_budget)
            )
        )
        growers = [
            started_growers.pop(run, None) or run.grower(plan, passes)
            for run, plan in zip(plan_runs, plans)
        ]
        new_trees = []
        for run, grown_tree in zip(plan_runs, _run_growers(passes, growers)):
            if run.fit.fold is None:
                yield {"fit": run.fit.number, "tree": _serialize_tree(grown_tree)}
            if run.needs_predictions:
                new_trees.append((run.fit, run.addition(grown_tree)))
        if new_trees:
            passes.update(partial(_update_predictions, new_trees))
        if any(run.needs_errors for run in active):
            started_growers = _evaluate_fits(bins, passes, active)
        for run in active:
            if run.fit.is_scored_with_others and not run.remaining:
                labels, predictions = passes.answer([HeldOutQuery(run.target)])[0][0]
                run.held_out = {"wanted": labels, "added": predictions}
    for run in runs:
        yield {"fit": run.fit.number, "outcome": run.outcome, "held_out": run.held_out}


def _evaluate_fits(
    bins: Bins, passes: PassExecutor, runs: Sequence[_FitState]
) -> dict[_FitState, TreeGrower]:
    """Record errors for the fits that need evaluation.

    If the pass is a Spark job, it also starts the next trees, whose growers are returned.
    """
    eval_runs = [run for run in runs if run.needs_errors]
    continuing_runs = [run for run in runs if passes.are_jobs and run.remaining]
    started_growers = {
        run: run.grower(run.due_plan(bins), passes) for run in continuing_runs
    }
    results = _run_pass(
        passes, list(started_growers.values()), [run.target for run in eval_runs]
    )
    for run, result in zip(eval_runs, results, strict=True):
        run.record(result[0])
    return started_growers


def _fit_all(
    bins: Bins,
    precision: FixedPoint,
    schema: pa.Schema,
    passes: PassExecutor,
    fits: Sequence[FitSpec],
) -> Batches:
    if passes.are_jobs and all(fit.recipe.draws_nothing for fit in fits):
        passes.update(_drop_ids)
    for start in range(0, len(fits), MAX_CONCURRENT_FITS):
        for row in fit_in_lockstep(
            bins, precision, passes, fits[start : start + MAX_CONCURRENT_FITS]
        ):
            yield pa.RecordBatch.from_pylist([row], schema)


def _drop_ids(block: Block) -> Block:
    """Drop the ID hashes, which only sampling needs, to avoid reading them on every pass."""
    return replace(block, id_hashes=block.id_hashes[:0])


def _update_predictions(trees: Sequence[tuple[FitSpec, Tree]], block: Block) -> Block:
    """Add each tree to its fit's predictions. Fits with no new tree have finished and are dropped.

    Bagged trees do not depend on earlier predictions, so only their held-out rows are updated.
    """
    zeros = np.zeros(len(block.bins))
    fits = {fit for fit, _ in trees}
    predictions = {fit.key: block.additions.get(fit.key, zeros).copy() for fit in fits}
    for fit, tree in trees:
        if fit.recipe.bagged:
            rows = np.flatnonzero(block.folds == fit.fold)
            predictions[fit.key][rows] += tree.values.take(
                tree.leaves_of(block.bins, rows)
            )
        else:
            predictions[fit.key] += tree.predict(block.bins)
    return replace(block, additions=predictions)


def _serialize_tree(partial_tree: PartialTree) -> dict[str, Any]:
    node_stats = {
        f"{name}s": partial_tree.nodes[name].copy()
        for name in ("number", "count", "gain")
    }
    tree = asdict(partial_tree.tree())
    int32_fields = {name: tree[name].astype(np.int32) for name in ("features", "lefts")}
    return {"tree_no": partial_tree.plan.number, **tree, **int32_fields, **node_stats}
