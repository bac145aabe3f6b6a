"""Reference gradient-boosted trees that evaluate every split threshold at every node."""

import numpy as np


def shrunk(learner, residuals):
    total = residuals.sum()
    return np.sign(total) * max(abs(total) - learner.l1, 0)


def score(learner, residuals):
    return (
        shrunk(learner, residuals) ** 2 / (len(residuals) + learner.l2)
        if len(residuals)
        else 0
    )


def gain(learner, residuals, node_mask, goes_right):
    children = [residuals[node_mask & ~goes_right], residuals[node_mask & goes_right]]
    if not learner.symmetric and min(map(len, children)) < learner.min_leaf_rows:
        return 0
    return sum(score(learner, child) for child in children) - score(
        learner, residuals[node_mask]
    )


def leaves_of(learner, splits, residuals, train_mask):
    """Grow a tree and return row masks by leaf id. Each split masks the rows above its threshold."""
    leaves = {1: np.ones(len(residuals), bool)}
    while len(leaves) < (learner.max_leaves or np.inf):
        splittable = [leaf_id for leaf_id in leaves if leaf_id < 2**learner.max_depth]
        groups = (
            [splittable] if learner.symmetric else [[leaf_id] for leaf_id in splittable]
        )
        candidates = [
            (
                sum(
                    gain(learner, residuals, leaves[n] & train_mask, split)
                    for n in group
                ),
                group,
                split,
            )
            for group in groups
            for split in splits
        ]
        best_gain, group, split = max(
            candidates, key=lambda candidate: candidate[0], default=(0, None, None)
        )
        if best_gain < 1e-6:
            break
        for leaf_id in group:
            mask = leaves.pop(leaf_id)
            leaves |= {2 * leaf_id: mask & ~split, 2 * leaf_id + 1: mask & split}
    return leaves


def run_boosting(learner, splits, prices, train_mask):
    """Yield the training row count per leaf and the predictions for all rows after each round."""
    predictions = np.full(len(prices), prices[train_mask].mean())
    for _ in range(learner.rounds):
        residuals = prices - predictions
        leaves = leaves_of(learner, splits, residuals, train_mask)
        for mask in leaves.values():
            if len(leaf_residuals := residuals[mask & train_mask]):
                leaf_value = shrunk(learner, leaf_residuals) / (
                    len(leaf_residuals) + learner.l2
                )
                predictions = predictions + mask * learner.learning_rate * leaf_value
        yield {
            leaf_id: (mask & train_mask).sum() for leaf_id, mask in leaves.items()
        }, predictions
