"""Speculative tree growth, which builds boosted trees in fewer passes than they have levels.

A tree's last levels barely change the residuals, so its histograms so far predict the next tree's
root split. Its last pass also computes a draft of the level below that root. The next tree requests
exact histograms for all drafted levels in its first pass and uses them for as long as its splits
match the draft. Speculation only affects when a histogram is computed, never the resulting tree.
"""

from collections.abc import Sequence
from dataclasses import replace
from typing import Any

import numpy as np

from forecourt.models.growth import Level, PartialTree, Tree, TreePlan
from forecourt.models.histograms import Histogram

# Minimum depth a tree must reach before the next tree can be predicted from it.
LEVELS_BEFORE_DRAFT = 3

# Number of a tree's final passes that also extend the draft. Earlier ones mispredict too often.
DRAFTING_PASSES = 1


class TreeDraft:
    """The predicted top of a tree, and the queries (``levels``) needed to grow it."""

    def __init__(self, plan: TreePlan, root_histogram: Histogram) -> None:
        self.sapling = PartialTree(plan)
        self.levels = [self.sapling.question()]
        self.extend([root_histogram])

    @property
    def root_split(self) -> int:
        return self.sapling.nodes["candidate"][0]

    def extend(self, results: list[Any]) -> None:
        self.sapling.extend(results)
        if self.sapling.open_nodes:
            self.levels.append(self.sapling.question())


class TreeGrower:
    """Grows a tree one level per pass by issuing its queries and applying the results."""

    def __init__(self, plan: TreePlan) -> None:
        self.sapling = PartialTree(plan)

    def questions(self) -> list[Level]:
        return [self.sapling.question()] if self.sapling.open_nodes else []

    def extend(self, results: Sequence[list[Any]]) -> None:
        self.sapling.extend(*results)


class SpeculativeTreeGrower(TreeGrower):
    """Grows a boosted tree from its ``draft``, and drafts the next tree unless ``is_last`` is set.

    Both trees must be trained on the same rows and features.
    """

    def __init__(self, plan: TreePlan, draft: TreeDraft | None, is_last: bool) -> None:
        super().__init__(plan)
        self.next_draft: TreeDraft | None = None
        self._is_last = is_last
        self._next: tuple[TreePlan, Histogram] | None = None
        levels = draft.levels if draft else super().questions()
        self._levels = [replace(level, plan=plan) for level in levels]

    def questions(self) -> list[Level]:
        draft = self.next_draft
        return self._levels + (
            draft.levels[-1:] if draft and draft.sapling.open_nodes else []
        )

    def extend(self, results: Sequence[list[Any]]) -> None:
        if len(results) > len(self._levels):
            self.next_draft.extend(results[-1])
        pending = self._levels[:1]
        for level, result in zip(self._levels, results):
            if not (pending and pending[0].has_nodes_of(level)):
                break
            partial_tree = self.sapling.tree(on_bins=True)
            self.sapling.extend(result)
            self._foresee_root(partial_tree)
            pending = super().questions()
        self._levels = pending
        self._revise_draft()

    def _foresee_root(self, tree: Tree) -> None:
        """Update the estimate of the next tree's root histogram.

        Subtracts what the most recently aggregated nodes predict on top of their parents.
        """
        plan = self.sapling.plan
        histogram = self.sapling.last_histogram
        next_plan = replace(plan, number=plan.number + 1, unfinished=tree)
        if histogram and self.sapling.depth == 1:
            self._next = next_plan, histogram
        elif histogram and self._next:
            slots, candidates = np.divmod(histogram.keys, plan.bins.candidate_count)
            deltas = plan.target.precision.units(tree.last_steps()).take(slots)
            correction = Histogram(
                candidates, np.zeros_like(slots), -histogram.counts * deltas
            )
            self._next = next_plan, Histogram.merged([self._next[1], correction])

    def _revise_draft(self) -> None:
        """Start the draft once the tree is deep enough, and restart it if its root split changes."""
        start_depth = max(
            LEVELS_BEFORE_DRAFT, self.sapling.plan.recipe.max_depth - DRAFTING_PASSES
        )
        if self._next and self.sapling.depth >= start_depth and not self._is_last:
            draft = TreeDraft(*self._next)
            if not self.next_draft or self.next_draft.root_split != draft.root_split:
                self.next_draft = draft
