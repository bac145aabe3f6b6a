"""Level-by-level tree growth with depth-wise, best-first (leaf-wise) or symmetric policies.

A ``PartialTree`` holds no training rows. It issues one ``Level`` query at a time, which yields the
best split for each of its open nodes. Many trees can therefore share each pass over the data.

All nodes of a boosted tree use the same feature subset, which allows histogram subtraction: only
the smaller sibling is aggregated, and the larger one's histogram is derived from the parent's.
"""

import heapq
import math
from collections.abc import Hashable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np

from forecourt.models.binning import (
    NO_FEATURE,
    NO_SPLIT,
    BinnedInputs,
    Bins,
    Block,
    FixedPoint,
    Inputs,
)
from forecourt.models.histograms import (
    SPLIT_DTYPE,
    Histogram,
    NodeRows,
    SplitSearch,
    iter_tally_chunks,
)

# Node IDs must fit in an int64, and a whole level of a symmetric tree must fit in one task.
MAX_DEPTH, MAX_SYMMETRIC_DEPTH = 60, 12

# Number of nodes per partition. Their histograms are merged and searched together.
NODES_PER_PART = 256

# A boosted tree caches a level's histograms for the next level if their worst-case size fits this.
KEPT_ENTRIES = 1 << 21

# A wide level shuffles rows instead of histograms if no partition exceeds this row count.
ROWS_PER_PART = 1 << 20

# Rows per tree traversal batch, sized to stay in the CPU cache.
TRAVERSAL_BATCH_ROWS = 1 << 14

# Nodes per split search batch over a cached histogram, also sized for the CPU cache.
NODES_PER_SEARCH = 32

# Up to this many splits per level, comparing whole columns is faster than a per-row split lookup.
SPLITS_BY_COLUMN = 24

# Minimum row count for aggregating several lanes in a joint table, one cell per code combination.
ROWS_FOR_JOINT_LANES = 1 << 12

# Minimum rows per cell for a joint table to be worth the cost of marginalizing it.
ROWS_PER_JOINT_CELL = 6

# Maximum row-to-node assignments a block caches across all growing trees, at 25 bytes per row.
REMEMBERED_ROWS = 3 << 20

# P(X <= k) for X ~ Poisson(1), truncated because more than 12 draws of a row is vanishingly rare.
POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])

_NODE_DTYPE = np.dtype(
    [(name, np.int64) for name in ("number", "count", "total", "candidate")]
    + [("gain", float)]
)


@dataclass(frozen=True)
class EnsembleParams:
    """Tree ensemble hyperparameters. A leaf's value is ``step`` times its regularized mean.

    ``bagged`` trees each fit the prices on a bootstrap sample, with features sampled per split.
    Boosted trees fit the residuals of the preceding trees, with features sampled per tree.
    """

    trees: int
    step: float
    max_depth: int
    min_leaf_rows: int
    seed: int
    bagged: bool = False
    row_share: float = 1.0
    feature_share: float = 1.0
    patience: int | None = None
    max_leaves: int | None = None
    symmetric: bool = False
    l1: float = 0.0
    l2: float = 0.0

    def __post_init__(self) -> None:
        depth_limit = MAX_SYMMETRIC_DEPTH if self.symmetric else MAX_DEPTH
        counts = (self.trees, self.min_leaf_rows, self.patience, self.max_leaves)
        if not 1 <= self.max_depth <= depth_limit:
            raise ValueError(f"the depth must be 1 to {depth_limit}")
        if any(count is not None and count < 1 for count in counts):
            raise ValueError("trees, leaf size, leaves and patience must be at least 1")
        if not all(
            0 < rate <= 1 for rate in (self.step, self.row_share, self.feature_share)
        ):
            raise ValueError(
                "the learning rate and the shares must be above 0 and at most 1"
            )
        if min(self.l1, self.l2) < 0:
            raise ValueError("a penalty cannot be negative")
        if self.symmetric and (self.max_leaves or self.min_leaf_rows > 1):
            raise ValueError("a symmetric tree has all its leaves, even empty ones")

    @property
    def draws_nothing(self) -> bool:
        """Whether row and feature sampling are both disabled."""
        return not self.bagged and self.row_share == self.feature_share == 1

    def most_nodes(self, rows: int) -> int:
        return 2 * min(2**self.max_depth, rows)

    def shrunk(self, totals: np.ndarray) -> np.ndarray:
        return totals - totals.clip(-self.l1, self.l1) if self.l1 else totals

    def damped(self, counts: np.ndarray) -> np.ndarray:
        """Return L2-regularized leaf denominators. Empty leaves sum to 0, so clamping is safe."""
        return np.maximum(counts, 1) + self.l2


@dataclass(frozen=True)
class Tree:
    """A decision tree stored as node arrays in level order.

    A row moves to ``lefts[node]``, or to the next node if its feature exceeds the threshold. A leaf
    has no feature, has an infinite threshold, and points to itself.
    """

    features: np.ndarray
    thresholds: np.ndarray
    lefts: np.ndarray
    values: np.ndarray

    @cached_property
    def depth(self) -> int:
        depth, level_end = 0, 1
        while level_end < len(self.lefts):
            depth = depth + 1
            level_end = int(self.lefts[:level_end].max()) + 2
        return depth

    def last_steps(self) -> np.ndarray:
        """Return the value of each node in the last level minus its parent's value."""
        start, stop = 0, 1
        while stop < len(self.lefts):
            start = stop
            stop = int(self.lefts[:stop].max()) + 2
        return self.values[start:] - self.values[:start][
            self.lefts[:start] >= start
        ].repeat(2)

    def leaves_of(self, inputs: Inputs | BinnedInputs, rows: np.ndarray) -> np.ndarray:
        if isinstance(inputs, Inputs):
            return self.descend(inputs, rows, np.zeros(len(rows), np.int64), self.depth)
        nodes, levels = self._below_narrow_levels(inputs)
        start_nodes = nodes.take(rows).astype(np.int64)
        return (
            self.descend(inputs, rows, start_nodes, levels) if levels else start_nodes
        )

    def all_leaves(self, inputs: BinnedInputs) -> np.ndarray:
        """Return every row's leaf index, in a compact dtype if all levels have few splits."""
        nodes, levels = self._below_narrow_levels(inputs)
        if not levels:
            return nodes
        return self.descend(
            inputs, np.arange(len(inputs)), nodes.astype(np.int64), levels
        )

    def descend(
        self,
        inputs: Inputs | BinnedInputs,
        rows: np.ndarray,
        start_nodes: np.ndarray,
        levels: int,
    ) -> np.ndarray:
        """Return the node each row reaches after descending ``levels`` from its start node."""
        read = inputs.reader(self.features)
        lefts = self.lefts.astype(np.int64)
        end_nodes = np.empty_like(start_nodes)
        has_rare = self.features.max() >= inputs.width
        for offset in range(0, len(rows), TRAVERSAL_BATCH_ROWS):
            batch = slice(offset, offset + TRAVERSAL_BATCH_ROWS)
            nodes = start_nodes[batch]
            for _ in range(levels):
                values = read(rows[batch], nodes)
                if has_rare:
                    rare = np.flatnonzero(
                        (features := self.features.take(nodes)) >= inputs.width
                    )
                    values[rare] = (
                        inputs.hot[rows[batch][rare]] == features[rare, None]
                    ).any(axis=1)
                nodes = lefts.take(nodes) + (values > self.thresholds.take(nodes))
            end_nodes[batch] = nodes
        return end_nodes

    def predict(self, inputs: Inputs | BinnedInputs) -> np.ndarray:
        if isinstance(inputs, BinnedInputs):
            return self.values.take(self.all_leaves(inputs))
        return self.values.take(self.leaves_of(inputs, np.arange(len(inputs))))

    def _below_narrow_levels(self, inputs: BinnedInputs) -> tuple[np.ndarray, int]:
        """Route all rows through the top levels with few splits, using whole-column comparisons.

        Returns each row's node and the number of remaining levels. A full level whose nodes all
        share the same split condition counts as one split.
        """
        node_type = np.min_scalar_type(len(self.lefts)).type
        start = 0
        stop = 1
        nodes = np.zeros(len(inputs), node_type)
        for remaining_levels in range(self.depth, 0, -1):
            splits = (
                start + np.flatnonzero(self.features[start:stop] != NO_FEATURE)
            ).tolist()
            conditions = list(
                zip(self.features[splits].tolist(), self.thresholds[splits].tolist())
            )
            if len(splits) == start + 1 and len(set(conditions)) == 1:
                nodes += nodes + 1 + inputs.exceeds(*conditions[0]).view(np.uint8)
            elif len(splits) <= SPLITS_BY_COLUMN:
                for node, cond in zip(splits, conditions):
                    offsets = inputs.exceeds(*cond).view(np.uint8) + node_type(
                        self.lefts[node] - node
                    )
                    nodes += (nodes == node).view(np.uint8) * offsets
            else:
                return nodes, remaining_levels
            start, stop = stop, stop + 2 * len(splits)
        return nodes, 0


@dataclass(frozen=True)
class FitTarget:
    """The training target of one fit: prices outside its fold, excluding any validation rows.

    As a query, it returns the residual count, sum and sum of squares for the training, validation
    and held-out rows. The training statistics are only needed for the base price, and are 0 unless
    ``measures_fitted`` is set.
    """

    fit: Hashable
    fold: int | None
    holds_back: bool
    precision: FixedPoint
    base_price: float = 0.0
    measures_fitted: bool = True
    part_count = 1
    entries = 9

    def roles(self, block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return masks for the training, early-stopping validation and held-out rows."""
        is_held_out = block.folds == (-1 if self.fold is None else self.fold)
        is_validation = block.held_back & ~is_held_out & self.holds_back
        return ~(is_held_out | is_validation), is_validation, is_held_out

    def residuals(self, block: Block) -> np.ndarray:
        return block.prices - self.base_price - block.additions.get(self.fit, 0.0)

    def partials(self, block: Block) -> Iterator[tuple[int, np.ndarray]]:
        residuals = self.residuals(block)
        quantize = self.precision.units
        sums = np.zeros((3, 3), np.int64)
        for role, mask in enumerate(self.roles(block)):
            if role or self.measures_fitted:
                res = residuals[mask]
                sums[role] = (
                    len(res),
                    quantize(res).sum(),
                    quantize(res**2 / self.precision.limit).sum(),
                )
        yield 0, sums

    def merge(self, sums: Sequence[np.ndarray]) -> np.ndarray:
        return sum(sums)

    def finish(self, sums: np.ndarray) -> np.ndarray:
        return sums * [
            1,
            self.precision.unit,
            self.precision.unit * self.precision.limit,
        ]


@dataclass(frozen=True)
class HeldOutQuery:
    """Query for each held-out row's price minus the base price, and its summed tree outputs."""

    target: FitTarget
    part_count = 1
    entries = math.inf

    def partials(self, block: Block) -> Iterator[tuple[int, np.ndarray]]:
        columns = (
            block.prices - self.target.base_price,
            block.additions[self.target.fit],
        )
        yield 0, np.array(columns)[:, self.target.roles(block)[2]]

    def merge(self, parts: Sequence[np.ndarray]) -> np.ndarray:
        return np.hstack(parts)

    def finish(self, rows: np.ndarray) -> np.ndarray:
        return np.ascontiguousarray(rows)


@dataclass(frozen=True, eq=False)
class TreePlan:
    """Training plan for one tree. Sampling depends only on the seed, tree number and row IDs.

    A speculative plan follows an ``unfinished`` tree whose output is not yet applied to the rows.
    """

    recipe: EnsembleParams
    target: FitTarget
    bins: Bins
    number: int
    unfinished: Tree | None = None

    def weights(self, block: Block) -> np.ndarray:
        """Return how many times each row is sampled for this tree."""
        weights = self.target.roles(block)[0].view(np.uint8)
        if self.recipe.bagged:
            uniforms = self._chances(block)
            draws = np.zeros(len(weights), np.uint8)
            for threshold in POISSON_CDF:
                draws += uniforms > threshold
            return weights * draws
        if self.recipe.row_share < 1:
            return weights * (self._chances(block) < self.recipe.row_share)
        return weights

    def residuals(self, block: Block, rows: np.ndarray) -> np.ndarray:
        target = self.target
        residuals = block.prices.take(rows) - target.base_price
        if not self.recipe.bagged and target.fit in block.additions:
            residuals = residuals - block.additions[target.fit].take(rows)
        if tree := self.unfinished:
            residuals = residuals - tree.values.take(tree.leaves_of(block.bins, rows))
        return target.precision.units(residuals)

    def score(self, totals: np.ndarray, counts: np.ndarray) -> np.ndarray:
        params = self.recipe
        return params.shrunk(totals * self.target.precision.unit) ** 2 / params.damped(
            counts
        )

    def best_splits(self, histogram: Histogram) -> np.ndarray:
        search = SplitSearch(histogram, self.bins, self.score)
        if self.recipe.symmetric:
            return search.best_in_common()
        return search.best_of_each(self.recipe.min_leaf_rows)

    def drawn_features(self, n_subsets: int, stream_id: int) -> np.ndarray:
        """Sample feature subsets, one per row. Rare features share one index after the dense ones."""
        layout, params = self.bins.layout, self.recipe
        n_features = layout.dense + bool(layout.rare)
        size = round(
            math.sqrt(n_features)
            if params.bagged
            else n_features * params.feature_share
        )
        mask = np.tile(np.arange(n_features) < max(size, 1), (n_subsets, 1))
        mask = np.random.default_rng([params.seed, self.number, stream_id]).permuted(
            mask, axis=1
        )
        return (
            np.flatnonzero(mask).reshape(n_subsets, -1)
            - n_features * np.arange(n_subsets)[:, None]
        )

    def _chances(self, block: Block) -> np.ndarray:
        """Return a deterministic uniform value in [0, 1) per row, using the SplitMix64 constants."""
        salt = ((self.recipe.seed << 32) + self.number) * 0x9E3779B97F4A7C15 % 2**64
        mixed = block.id_hashes.view(np.uint64) + np.uint64(salt)
        mixed = (mixed ^ mixed >> 30) * np.uint64(0xBF58476D1CE4E5B9)
        mixed = (mixed ^ mixed >> 27) * np.uint64(0x94D049BB133111EB)
        return (mixed >> 11).view(np.int64) * 2.0**-53


@dataclass(frozen=True)
class Walk:
    """Traversal state of a tree's sampled rows. ``slots`` index the node IDs in ``numbers``."""

    numbers: np.ndarray
    rows: np.ndarray
    slots: np.ndarray
    weights: np.ndarray
    residuals: np.ndarray

    def where(self, mask: np.ndarray) -> "Walk":
        if mask.all():
            return self
        indices = np.flatnonzero(mask)
        columns = (self.rows, self.slots, self.weights, self.residuals)
        return Walk(self.numbers, *(column.take(indices) for column in columns))


@dataclass(frozen=True)
class Level:
    """Query for the best splits of a tree's open nodes, using the rows in the ``counted`` nodes.

    With ``hands_on_rows``, rows are shuffled and only aggregated where their node is searched.
    Without ``resumes_walk``, each pass rereads the blocks, so they cache no traversal state.
    """

    plan: TreePlan
    tree: Tree
    numbers: np.ndarray
    counted: np.ndarray
    hands_on_rows: bool = False
    resumes_walk: bool = True
    entries = math.inf

    @property
    def width(self) -> int:
        return len(self.counted)

    @property
    def part_count(self) -> int:
        return (
            1 if self.plan.recipe.symmetric else math.ceil(self.width / NODES_PER_PART)
        )

    def has_nodes_of(self, other: "Level") -> bool:
        """Return whether both levels reach the same open nodes through the same splits."""
        return (
            np.array_equal(self.numbers, other.numbers)
            and np.array_equal(self.tree.features, other.tree.features)
            and np.array_equal(self.tree.thresholds, other.tree.thresholds)
        )

    def partials(self, block: Block) -> Iterator[tuple[int, Histogram | NodeRows]]:
        nodes_per_part = min(math.ceil(self.width / self.part_count), NODES_PER_PART)
        for index, part in self._node_rows(block).parts(nodes_per_part):
            yield index % self.part_count, (
                part if self.hands_on_rows else self._added_up(part)
            )

    def merge(
        self, parts: Sequence[Histogram] | Sequence[NodeRows]
    ) -> Histogram | NodeRows:
        return parts[0] if len(parts) == 1 else parts[0].merged(parts)

    def finish(self, total: Histogram | NodeRows) -> np.ndarray:
        return self.plan.best_splits(
            self._added_up(total) if self.hands_on_rows else total
        )

    @property
    def _first_open(self) -> int:
        return len(self.tree.lefts) - self.width

    @cached_property
    def _drawn(self) -> np.ndarray:
        """The sampled feature subset of each open node."""
        if self.plan.recipe.bagged:
            return self.plan.drawn_features(self.width, self._first_open)
        features = self.plan.drawn_features(1, 0)
        return np.broadcast_to(features, (self.width, features.size))

    def _added_up(self, rows: NodeRows) -> Histogram:
        return rows.histogram(self.plan.bins, self._drawn)

    def _walk(self, block: Block) -> Walk:
        """Assign rows to the open nodes, resuming from the parent level if the block cached it."""
        cached_walk = block.derived.pop(self.plan, None)
        can_resume = cached_walk and self.numbers[0] >> 1 in cached_walk.numbers
        walk = self._step(block, cached_walk) if can_resume else self._descent(block)
        if (len(block.derived) + 1) * len(block.bins) <= REMEMBERED_ROWS:
            block.derived[self.plan] = walk
        return walk

    def _descent(self, block: Block) -> Walk:
        weights = self.plan.weights(block)
        rows = np.flatnonzero(weights > 0)
        slots = self.tree.leaves_of(block.bins, rows) - self._first_open
        walk = Walk(
            self.numbers,
            rows,
            slots,
            weights.take(rows),
            self.plan.residuals(block, rows),
        )
        return walk.where(slots >= 0)

    def _step(self, block: Block, previous: Walk) -> Walk:
        parents = np.flatnonzero(
            self.tree.lefts[: self._first_open] >= self._first_open
        )
        slot_to_node = np.full(len(previous.numbers), -1)
        slot_to_node[np.searchsorted(previous.numbers, self.numbers[::2] >> 1)] = (
            parents
        )
        if len(parents) < len(slot_to_node):
            previous = previous.where((slot_to_node >= 0).take(previous.slots))
        nodes = self.tree.descend(
            block.bins, previous.rows, slot_to_node.take(previous.slots), levels=1
        )
        return replace(previous, numbers=self.numbers, slots=nodes - self._first_open)

    def _node_rows(self, block: Block) -> NodeRows:
        bins, walk = self.plan.bins, self._walk(block)
        all_ranks = bins.ranks(block).ravel()
        offsets = self._drawn.T * len(block.bins)
        ranks = np.array(
            [all_ranks.take(offset.take(walk.slots) + walk.rows) for offset in offsets]
        )
        rare = np.empty((0, len(walk.rows)), np.int32)
        if bins.layout.rare:
            uses_rare = (self._drawn[:, -1] == bins.layout.dense).take(walk.slots)
            rare = bins.rare_candidates(block.bins.hot[walk.rows].T) * uses_rare
        return NodeRows(walk.slots, walk.weights, walk.residuals, ranks, rare)


class SmallerSiblingQuery(Level):
    """Query for the histogram of the ``counted`` nodes in one level of a boosted tree."""

    part_count = 1

    @property
    def entries(self) -> int:
        return int(self.counted.sum()) * self.plan.bins.candidate_count

    def partials(self, block: Block) -> Iterator[tuple[int, Histogram]]:
        stride = self.plan.bins.candidate_count
        walk = self._counted_rows(block)
        has_rows = np.bincount(walk.slots, minlength=self.width) > 0
        nodes = (np.cumsum(has_rows) - 1).take(walk.slots)
        key_offsets = np.cumsum(~has_rows)[has_rows] * stride
        for chunk, tallies in iter_tally_chunks(walk.weights, walk.residuals):
            hist = Histogram.of_tallies(
                self._table(block.bins, walk.rows[chunk], nodes[chunk], tallies)
            )
            yield 0, replace(
                hist, keys=hist.keys + key_offsets.take(hist.keys // stride)
            )

    def _counted_rows(self, block: Block) -> Walk:
        if self.resumes_walk:
            walk = self._walk(block)
            return walk.where(self.counted.take(walk.slots))
        nodes = self.tree.all_leaves(block.bins)
        weights = self.plan.weights(block)
        is_counted = np.append(np.zeros(self._first_open, bool), self.counted)
        rows = np.flatnonzero(is_counted.take(nodes) & (weights > 0))
        slots = nodes.take(rows).astype(np.int64) - self._first_open
        return Walk(
            self.numbers,
            rows,
            slots,
            weights.take(rows),
            self.plan.residuals(block, rows),
        )

    def _table(
        self,
        inputs: BinnedInputs,
        rows: np.ndarray,
        nodes: np.ndarray,
        tallies: np.ndarray,
    ) -> np.ndarray:
        """Aggregate the rows' tallies by node and split candidate into a flat dense table."""
        bins = self.plan.bins
        n_nodes = nodes.max(initial=0) + 1
        features = set(self._drawn[0].tolist())
        table = np.zeros((n_nodes, bins.candidate_count), complex)
        max_cells = (
            len(rows) // (n_nodes * ROWS_PER_JOINT_CELL)
            if len(rows) >= ROWS_FOR_JOINT_LANES
            else 0
        )
        for group in bins.lane_groups(features, max_cells):
            joint = np.zeros((n_nodes, *group.values()), complex)
            keys = nodes.astype(np.min_scalar_type(joint.size))
            for lane, size in group.items():
                codes = inputs.codes[lane]
                keys *= size
                keys += codes if len(rows) == len(codes) else codes.take(rows)
            np.add.at(joint.ravel(), keys, tallies)
            for lane, size in group.items():
                by_code = joint.reshape(n_nodes, size, -1).sum(axis=2)
                joint = joint.sum(axis=1)
                candidates, sums = bins.sums_by_candidate(
                    bins.lanes[lane], features, by_code
                )
                table[:, candidates] = sums
        if bins.layout.dense in features:
            for candidates in bins.rare_candidates(inputs.hot[rows].T):
                np.add.at(
                    table.ravel(), nodes * bins.candidate_count + candidates, tallies
                )
        # Rows in a feature's most frequent bin were added to the node totals column, so recompute it.
        table[:, NO_SPLIT] = 0
        np.add.at(table.ravel(), nodes * bins.candidate_count + NO_SPLIT, tallies)
        return table.ravel()

    def finish(self, total: Histogram) -> Histogram:
        return total


class PartialTree:
    """A tree under construction. The root has ID 1, and node k has children 2k and 2k + 1."""

    def __init__(self, plan: TreePlan) -> None:
        self.plan = plan
        self.open_nodes = 1
        self.depth = 0
        self.nodes = np.zeros(1, _NODE_DTYPE)
        self.nodes["number"] = 1
        self._above: tuple[np.ndarray, Histogram] | None = None

    def question(self) -> Level:
        tree = self.tree(on_bins=True)
        counts = self.nodes["count"][-self.open_nodes :]
        routing_tree = Tree(
            tree.features.astype(np.int32),
            tree.thresholds.astype(np.float32),
            tree.lefts.astype(np.int32),
            np.empty(0),
        )
        node_ids = self.nodes["number"][-self.open_nodes :].copy()
        counted = np.ones(len(counts), bool)
        if self._keeps_histograms:
            if self._above:
                counted[self._larger_siblings()] = False
            return SmallerSiblingQuery(self.plan, routing_tree, node_ids, counted)
        level = Level(self.plan, routing_tree, node_ids, counted)
        starts = np.arange(0, level.width, math.ceil(level.width / level.part_count))
        shuffle_rows = (
            len(starts) > 1 and np.add.reduceat(counts, starts).max() <= ROWS_PER_PART
        )
        return replace(level, hands_on_rows=shuffle_rows)

    def extend(self, results: list[np.ndarray] | list[Histogram]) -> None:
        """Split the open nodes using the query results, which omit nodes that have no rows."""
        params = self.plan.recipe
        splits = np.zeros(self.open_nodes, SPLIT_DTYPE)
        if self._keeps_histograms:
            histogram = self._completed(*results)
            results = [
                self.plan.best_splits(part) for part in self._searched_parts(histogram)
            ]
            self._above = self.nodes["number"][-self.open_nodes :], histogram
        else:
            self._above = None
        for part in results:
            splits[part["slot"]] = part
        if params.symmetric:
            splits["candidate"] = splits["candidate"].max()
        parents = self.nodes[-self.open_nodes :]
        for name in ("count", "total", "candidate", "gain"):
            parents[name] = splits[name]

        children = np.zeros((len(parents), 2), _NODE_DTYPE)
        children["number"] = 2 * parents["number"][:, None] + (0, 1)
        for name in ("count", "total"):
            children[name][:, 0] = splits[f"left_{name}"]
            children[name][:, 1] = splits[name] - splits[f"left_{name}"]
        self.nodes = np.concatenate(
            [self.nodes, children[splits["candidate"] != NO_SPLIT].ravel()]
        )
        self.depth += 1
        if params.max_leaves and len(self.nodes) >= 2 * params.max_leaves:
            self._keep_best_first(params.max_leaves)

        counts = self.nodes["count"][self.nodes["number"] >= 1 << self.depth]
        can_split = counts.max(initial=0) >= 2 * params.min_leaf_rows
        self.open_nodes = (
            len(counts) if can_split and self.depth < params.max_depth else 0
        )

    def tree(self, on_bins: bool = False) -> Tree:
        """Return the current tree, with thresholds as bin indices if ``on_bins``, else raw values."""
        plan = self.plan
        bins = self.plan.bins
        nodes = self.nodes
        thresholds = bins.last_bins if on_bins else bins.thresholds
        totals = plan.recipe.shrunk(nodes["total"] * plan.target.precision.unit)
        return Tree(
            bins.feature_of(nodes["candidate"]),
            thresholds[bins.entry_of(nodes["candidate"])],
            self._lefts(),
            plan.recipe.step * totals / plan.recipe.damped(nodes["count"]),
        )

    @property
    def last_histogram(self) -> Histogram | None:
        """The histogram of the most recently searched level, if it was cached."""
        return self._above and self._above[1]

    @property
    def _keeps_histograms(self) -> bool:
        entries = self.open_nodes * self.plan.bins.candidate_count
        return not self.plan.recipe.bagged and entries <= KEPT_ENTRIES

    def _larger_siblings(self) -> np.ndarray:
        sibling_counts = self.nodes["count"][-self.open_nodes :].reshape(-1, 2)
        return 2 * np.arange(len(sibling_counts)) + sibling_counts.argmax(axis=1)

    def _completed(self, partial_hist: Histogram) -> Histogram:
        """Return the histogram of all open nodes, deriving the larger siblings by subtraction."""
        if not self._above:
            return partial_hist
        (previous_ids, parent_hist), larger_slots = self._above, self._larger_siblings()
        parent_ids = self.nodes["number"][-self.open_nodes :][larger_slots] >> 1
        sibling_slots = np.full(len(previous_ids), -1)
        sibling_slots[np.searchsorted(previous_ids, parent_ids)] = larger_slots
        return partial_hist.with_siblings(
            parent_hist, sibling_slots, self.plan.bins.candidate_count
        )

    def _searched_parts(self, histogram: Histogram) -> list[Histogram]:
        batch_size = self.open_nodes if self.plan.recipe.symmetric else NODES_PER_SEARCH
        return [
            part
            for _, part in histogram.parts(batch_size * self.plan.bins.candidate_count)
        ]

    def _lefts(self) -> np.ndarray:
        is_split = self.nodes["candidate"] != NO_SPLIT
        return np.where(is_split, 2 * np.cumsum(is_split) - 1, np.arange(len(is_split)))

    def _keep_best_first(self, max_leaves: int) -> None:
        """Prune the splits that best-first growth would not reach within ``max_leaves``.

        Deeper levels only add competing splits, so a pruned split can never qualify later. The
        final tree therefore matches best-first growth, using one pass per level instead of per leaf.
        """
        gains = self.nodes["gain"].tolist()
        lefts = self._lefts().tolist()
        heap, retained_nodes = [(-gains[0], 0)], [0]
        for _ in range(max_leaves - 1):
            left = lefts[heapq.heappop(heap)[1]]
            for child in (left, left + 1):
                heapq.heappush(heap, (-gains[child], child))
                retained_nodes.append(child)
        leaves = [node for _, node in heap]
        self.nodes["candidate"][leaves], self.nodes["gain"][leaves] = NO_SPLIT, 0.0
        self.nodes = self.nodes[sorted(retained_nodes)]
