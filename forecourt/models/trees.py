"""Random forest and gradient boosting regressors with squared error loss.

A model's trees are stored in a table with one row per tree. They are applied in groups of bounded
size, so neither training nor prediction has to hold an entire large ensemble in memory.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, fields
from functools import partial, reduce
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.vectors import Layout
from forecourt.models.binning import NO_FEATURE, Inputs
from forecourt.models.ensembles import fit_ensembles
from forecourt.models.growth import EnsembleParams, Tree
from forecourt.models.passes import Batches
from forecourt.models.training_set import TrainingSet
from forecourt.operators.joins import LookupTable
from forecourt.shipping import distribute_package
from forecourt.sources.scratch import checkpoint

SEED = 42

# Trees are broadcast in groups of about 24 MB, at 24 bytes per node. A stored node takes 48 bytes.
NODES_PER_GROUP = 1 << 20
STORED_NODE_BYTES = 48


@dataclass(frozen=True)
class TreeModel:
    """A fitted tree ensemble that predicts the base price plus the sum of the tree outputs.

    ``group_ends`` holds the last ``tree_no`` of each broadcast group.
    """

    base_price: float
    trees: LookupTable
    group_ends: Sequence[int]
    layout: Layout
    settings: dict[str, Any]

    @classmethod
    def of(
        cls, results_df: DataFrame, layout: Layout, learner: "Forest | Boosting"
    ) -> "TreeModel":
        """Build a model from the ``fit_ensembles`` output for a single fit."""
        summaries = results_df.select(
            "tree.tree_no", F.array_size("tree.lefts"), "outcome"
        ).collect()
        outcome = next(row.outcome for row in summaries if row.outcome)
        node_counts = [
            size for _, size, _ in sorted(row for row in summaries if row.tree_no)
        ]
        cumulative_nodes = np.cumsum(node_counts[: outcome.trees])
        group_ends = (
            np.flatnonzero(np.diff(cumulative_nodes // NODES_PER_GROUP, append=-1)) + 1
        )
        trees_df = results_df.select("tree.*").where(F.col("tree_no") <= outcome.trees)
        settings = asdict(learner)
        if isinstance(learner, Boosting):
            rmse = outcome.validation_mse and math.sqrt(outcome.validation_mse)
            settings |= {"rounds_used": outcome.trees, "validation_rmse": rmse}
        tree_table = LookupTable(
            trees_df, int(cumulative_nodes[-1]) * STORED_NODE_BYTES
        )
        return cls(
            outcome.base_price, tree_table, group_ends.tolist(), layout, settings
        )

    @property
    def tree_count(self) -> int:
        return self.group_ends[-1]

    def predict(self, rows: DataFrame) -> DataFrame:
        for stage_df, group in self._stages(rows):
            predictions_df = self._with_group(stage_df, group)
        return predictions_df

    def errors_by_tree(self, rows: DataFrame) -> DataFrame:
        """Return the ``rmse`` and ``r2`` on ``rows`` of the ensemble truncated at each ``tree_no``."""
        schema = "tree_no long, rows long, squares double"
        error_dfs = [
            stage_df.select(*self._inputs(), "price").mapInArrow(
                partial(_squared_errors, group, self.layout), schema
            )
            for stage_df, group in self._stages(rows)
        ]
        has_variance = F.min("price") < F.max("price")
        variance = rows.agg(F.when(has_variance, F.var_pop("price"))).first()[0]
        mse = F.sum("squares") / F.sum("rows")
        r2 = 1 - mse / variance if variance else (mse == 0).cast("double")
        by_tree = reduce(DataFrame.union, error_dfs).groupBy(
            F.expr("int(tree_no) AS tree_no")
        )
        return by_tree.agg(F.sqrt(mse).alias("rmse"), r2.alias("r2"))

    def nodes(self) -> DataFrame:
        """Return one row per tree node.

        Leaves have a ``leaf_value``; internal nodes have a feature ``position`` and a threshold.
        Node k routes values at or below its threshold to node 2k, and all others to node 2k+1.
        """
        node_cols = F.inline(
            F.arrays_zip(
                "numbers", "features", "thresholds", "counts", "values", "gains"
            )
        )
        return self.trees.rows.select("tree_no", node_cols).selectExpr(
            "tree_no",
            "numbers AS node_no",
            f"nullif(features, {NO_FEATURE}) AS position",
            f"if(features = {NO_FEATURE}, NULL, thresholds) AS threshold",
            "counts AS row_count",
            f"if(features = {NO_FEATURE}, `values`, NULL) AS leaf_value",
            "gains AS gain",
        )

    def feature_weights(self) -> list[float]:
        """Return the total split gain (reduction in squared error) of each dense feature."""
        gains = dict(
            self._gains().where(F.col("position") < self.layout.dense).collect()
        )
        return [gains.get(position, 0.0) for position in range(self.layout.dense)]

    def rare_weights(self) -> DataFrame | None:
        if not self.layout.rare:
            return None
        rare_position = F.col("position") - self.layout.dense
        return (
            self._gains().withColumn("position", rare_position).where("position >= 0")
        )

    def _gains(self) -> DataFrame:
        return self.nodes().groupBy("position").agg(F.sum("gain").alias("weight"))

    def _inputs(self) -> list[Column]:
        return [
            F.col("features"),
            self.layout.hot().alias("hot"),
            F.col("predicted_price"),
        ]

    def _stages(self, rows: DataFrame) -> Iterator[tuple[DataFrame, Broadcast]]:
        """For each group, yield the rows scored by earlier groups and its trees by ``tree_no``."""
        distribute_package(spark := rows.sparkSession)
        rows = rows.withColumn("predicted_price", F.lit(self.base_price))
        group = None
        field_names = [field.name for field in fields(Tree)]
        for prev_end, end in pairwise([0, *self.group_ends]):
            if group:
                rows = self._with_group(rows, group)
                rows = rows if rows.isStreaming else checkpoint(rows)
            group_df = self.trees.rows.where(
                F.col("tree_no").between(prev_end + 1, end)
            )
            columns = (
                group_df.select("tree_no", *field_names)
                .toArrow()
                .sort_by("tree_no")
                .columns
            )
            trees = {
                tree_no.as_py(): Tree(*(array.values.to_numpy() for array in arrays))
                for tree_no, *arrays in zip(*columns)
            }
            yield rows, (group := spark.sparkContext.broadcast(trees))

    def _with_group(self, rows: DataFrame, group: Broadcast) -> DataFrame:
        layout = self.layout

        def add_tree_outputs(
            features: pa.Array, hot: pa.Array, predictions: pa.Array
        ) -> pa.Array:
            inputs = Inputs.of(features, hot, layout)
            tree_outputs = (tree.predict(inputs) for tree in group.value.values())
            return pa.array(sum(tree_outputs, predictions.to_numpy()))

        prediction_col = F.arrow_udf(add_tree_outputs, "double")(
            "features", layout.hot(), "predicted_price"
        )
        return rows.withColumn("predicted_price", prediction_col)


def _squared_errors(group: Broadcast, layout: Layout, batches: Batches) -> Batches:
    for batch in filter(len, batches):
        features, hot, predictions, prices = batch.columns
        inputs = Inputs.of(features, hot, layout)
        sse_by_tree = []
        residuals = prices.to_numpy() - predictions.to_numpy()
        for tree in group.value.values():
            residuals -= tree.predict(inputs)
            sse_by_tree.append(residuals @ residuals)
        row_counts = [len(batch)] * len(sse_by_tree)
        yield pa.record_batch(
            {"tree_no": list(group.value), "rows": row_counts, "squares": sse_by_tree}
        )


@dataclass(frozen=True)
class Forest:
    """Random forest: averages trees fitted on bootstrap samples, with sqrt(features) per split."""

    trees: int = 300
    max_depth: int = 15
    min_leaf_rows: int = 2
    seed: int = SEED

    def recipe(self) -> EnsembleParams:
        return EnsembleParams(**asdict(self), step=1 / max(self.trees, 1), bagged=True)

    def fit(self, data: TrainingSet) -> TreeModel:
        return _fit_single_model(self, data)


@dataclass(frozen=True)
class Boosting:
    """Gradient boosting: starts from the mean price and fits one tree to the residuals per round.

    For a node with n rows, let G be the residual sum soft-thresholded by ``l1``. The node's score
    is G^2 / (n + ``l2``) and its leaf value is the learning rate times G / (n + ``l2``). Rows and
    features are subsampled per tree. By default, every node with positive gain is split. With
    ``max_leaves``, trees grow leaf-wise, highest gain first. With ``symmetric``, all nodes at the
    same depth use the same split (oblivious trees).

    ``patience`` enables early stopping and excludes the validation rows from training. After that
    many consecutive rounds without a lower validation error, the model is truncated at its best round.
    """

    rounds: int = 500
    learning_rate: float = 0.03
    max_depth: int = 8
    min_leaf_rows: int = 1
    row_share: float = 1.0
    feature_share: float = 1.0
    patience: int | None = None
    max_leaves: int | None = None
    symmetric: bool = False
    l1: float = 0.0
    l2: float = 0.0
    seed: int = SEED

    def recipe(self) -> EnsembleParams:
        settings = asdict(self)
        return EnsembleParams(
            settings.pop("rounds"), settings.pop("learning_rate"), **settings
        )

    def fit(self, data: TrainingSet) -> TreeModel:
        return _fit_single_model(self, data)


def _fit_single_model(learner: Forest | Boosting, data: TrainingSet) -> TreeModel:
    fit_specs = [(learner.recipe(), None)]
    return TreeModel.of(fit_ensembles(data.binned(), fit_specs), data.layout, learner)
