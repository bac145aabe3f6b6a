"""Gradient-boosted binary classifier with monotonic constraints, stored as flat node arrays.

Spark ML does not support these constraints, so the trees are trained on a bounded in-memory sample.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# Each feature gets this many quantile thresholds, plus the same number of evenly spaced ones.
NUM_SPLIT_CANDIDATES = 64


@dataclass(frozen=True)
class BoostingParams:
    trees: int = 60
    depth: int = 3
    learning_rate: float = 0.25
    leaf_penalty: float = 1.0
    min_leaf_rows: int = 2


@dataclass(frozen=True)
class FlatTrees:
    """A tree ensemble with all nodes stored in parallel arrays.

    A row moves to ``left[node]``, or to ``left[node] + 1`` if its ``feature[node]`` exceeds
    ``threshold[node]``. Leaves point to themselves, so all rows take ``depth`` vectorized steps.
    """

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray
    depth: int

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        constraints: Sequence[int],
        settings: BoostingParams = BoostingParams(),
    ) -> "FlatTrees":
        """Train on the logistic loss. The ensemble is empty unless both classes are present.

        The score is non-decreasing in features with constraint 1 and non-increasing for -1.
        """
        nodes, roots = [], []
        if labels.any() and not labels.all():
            builder = _TreeBuilder(features, labels, np.array(constraints), settings)
            nodes = builder.nodes
            roots = [builder.add_tree() for _ in range(settings.trees)]
        feature, threshold, left, value = np.array(nodes, float).reshape(-1, 4).T
        roots = np.array(roots, int)
        return cls(
            roots,
            feature.astype(int),
            threshold,
            left.astype(int),
            value,
            settings.depth,
        )

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Return each row's positive-class probability, or 0.5 if the ensemble is empty."""
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            values = np.take_along_axis(features, self.feature[nodes], axis=1)
            nodes = self.left[nodes] + (values > self.threshold[nodes])
        return _sigmoid(self.value[nodes].sum(axis=1))


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


class _TreeBuilder:
    """Builds trees sequentially from gradient and Hessian histograms."""

    def __init__(
        self,
        features: np.ndarray,
        labels: np.ndarray,
        constraints: np.ndarray,
        settings: BoostingParams,
    ) -> None:
        self._labels = labels
        self._directions = constraints[:, None]
        self._settings = settings
        quantile_edges = np.quantile(
            features, np.linspace(0, 1, NUM_SPLIT_CANDIDATES), axis=0
        )
        uniform_edges = np.linspace(
            features.min(axis=0), features.max(axis=0), NUM_SPLIT_CANDIDATES
        )
        self._thresholds = np.sort(np.concatenate([quantile_edges, uniform_edges]).T)
        self._bins = np.array(list(map(np.searchsorted, self._thresholds, features.T)))
        self._margins = np.zeros(len(labels))
        self.nodes: list[tuple[int, float, int, float] | None] = []

    def add_tree(self) -> int:
        predicted = _sigmoid(self._margins)
        self._moments = (self._labels - predicted, predicted * (1 - predicted))
        root = len(self.nodes)
        self.nodes.append(None)
        self._grow(
            root, np.arange(len(predicted)), self._settings.depth, (-np.inf, np.inf)
        )
        return root

    def _grow(
        self, node: int, rows: np.ndarray, depth: int, bounds: tuple[float, float]
    ) -> None:
        """Grow a subtree. ``bounds`` limits its leaf values to keep ancestor splits monotonic."""
        totals = np.array(
            [*(moment[rows].sum() for moment in self._moments), len(rows)]
        )
        split = self._best_split(rows, totals, bounds) if depth else None
        if split is None:
            leaf_value = self._settings.learning_rate * self._leaf(totals, bounds)[0]
            self.nodes[node] = (0, np.inf, node, leaf_value)
            self._margins[rows] += leaf_value
            return
        feature, split_bin, midpoint = split
        left = len(self.nodes)
        self.nodes[node] = (feature, self._thresholds[feature, split_bin], left, 0)
        self.nodes += [None, None]
        lower = (bounds[0], midpoint)
        upper = (midpoint, bounds[1])
        child_bounds = {1: (lower, upper), -1: (upper, lower), 0: (bounds, bounds)}
        left_bounds, right_bounds = child_bounds[self._directions[feature, 0]]
        left_mask = self._bins[feature, rows] <= split_bin
        self._grow(left, rows[left_mask], depth - 1, left_bounds)
        self._grow(left + 1, rows[~left_mask], depth - 1, right_bounds)

    def _best_split(
        self, rows: np.ndarray, totals: np.ndarray, bounds: tuple[float, float]
    ) -> tuple[int, int, float] | None:
        """Return the best split's feature, bin and child-value midpoint, or None without a gain."""
        num_bins = self._thresholds.shape[1]
        bins = self._bins[:, rows]
        weights = [*(moment[rows] for moment in self._moments), None]
        left_sums = np.cumsum(
            [[np.bincount(b, w, num_bins) for b in bins] for w in weights], axis=2
        )
        right_sums = totals[:, None, None] - left_sums
        (left, left_gain), (right, right_gain) = (
            self._leaf(s, bounds) for s in (left_sums, right_sums)
        )
        gain = left_gain + right_gain - self._leaf(totals, bounds)[1]
        gain[np.minimum(left_sums[2], right_sums[2]) < self._settings.min_leaf_rows] = 0
        gain[self._directions * (right - left) < 0] = 0
        if gain.max() < 1e-6:
            return None
        feature = gain.max(axis=1).argmax()
        # Thresholds in a gap between the classes tie on gain; the middle one is the most robust.
        tied_bins = np.flatnonzero(gain[feature] == gain.max())
        best_bin = tied_bins[len(tied_bins) // 2]
        return (
            feature,
            best_bin,
            (left[feature, best_bin] + right[feature, best_bin]) / 2,
        )

    def _leaf(
        self, sums: np.ndarray, bounds: tuple[float, float]
    ) -> tuple[np.ndarray, ...]:
        """Return the optimal leaf value within ``bounds`` and the resulting loss reduction."""
        neg_gradient = sums[0]
        hessian = sums[1] + self._settings.leaf_penalty
        value = np.clip(neg_gradient / hessian, *bounds)
        return value, neg_gradient * value - hessian * value**2 / 2
