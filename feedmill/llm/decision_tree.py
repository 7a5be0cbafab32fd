"""A small binary decision tree (CART with Gini impurity)."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Split:
    feature: int
    threshold: float
    at_most: "Tree"
    above: "Tree"


Tree = Split | bool


def fit_tree(
    features: np.ndarray, labels: np.ndarray, max_depth: int, min_leaf: int
) -> Tree:
    """Fit a tree by greedily minimizing impurity.

    Ties are broken by the first feature, then the lowest threshold.
    """
    majority_class = bool(2 * labels.sum() > len(labels))
    splits = [
        (*_find_best_split(values, labels, min_leaf), i)
        for i, values in enumerate(features.T)
    ]
    impurity, threshold, feature = min(splits, key=lambda split: split[0])
    if (
        max_depth == 0
        or impurity >= _impurity(labels.sum(), max(len(labels), 1)) - 1e-9
    ):
        return majority_class
    is_left = features[:, feature] <= threshold
    children = [
        fit_tree(features[mask], labels[mask], max_depth - 1, min_leaf)
        for mask in (is_left, ~is_left)
    ]
    return (
        children[0]
        if children[0] == children[1]
        else Split(feature, threshold, *children)
    )


def predict(tree: Tree, features: np.ndarray) -> np.ndarray:
    if isinstance(tree, bool):
        return np.full(len(features), tree)
    is_left = features[:, tree.feature] <= tree.threshold
    predictions = np.empty(len(features), bool)
    predictions[is_left] = predict(tree.at_most, features[is_left])
    predictions[~is_left] = predict(tree.above, features[~is_left])
    return predictions


def _find_best_split(
    values: np.ndarray, labels: np.ndarray, min_leaf: int
) -> tuple[float, float]:
    order = np.argsort(values, kind="stable")
    values = values[order]
    cum_pos = np.cumsum(labels[order])
    n_left = np.flatnonzero(np.diff(values)) + 1
    n_left = n_left[(n_left >= min_leaf) & (n_left <= len(values) - min_leaf)]
    if not len(n_left):
        return np.inf, 0.0
    left_pos = cum_pos[n_left - 1]
    impurities = _impurity(left_pos, n_left) + _impurity(
        cum_pos[-1] - left_pos, len(values) - n_left
    )
    split_idx = n_left[impurities.argmin()]
    return float(impurities.min()), float(values[split_idx - 1] + values[split_idx]) / 2


def _impurity(positives: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Return half the Gini impurity, weighted by the row count."""
    return positives * (count - positives) / count
