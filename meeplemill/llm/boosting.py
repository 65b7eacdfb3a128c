"""Gradient-boosted trees for binary classification, fitted on a small sample and scored in SQL."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

_LEAF_L2_PENALTY = 1.0
_MIN_SPLIT_GAIN = 0.05


class Split(NamedTuple):
    """An internal tree node. Leaves are represented as plain floats."""

    feature: int
    at_most: int
    below: "Split | float"
    above: "Split | float"


Tree = Split | float


def fit_trees(
    features: np.ndarray,
    labels: np.ndarray,
    trees: int = 30,
    depth: int = 5,
    learning_rate: float = 0.4,
) -> list[Tree]:
    """Fit trees that sum to the log-odds of label 1, using Newton steps on the logistic loss.

    Features must be small non-negative integers, with one row per example.
    """
    ensemble, logits = [], np.zeros(len(labels))
    for _ in range(trees):
        probs = sigmoid(logits)
        ensemble.append(
            _grow_tree(
                features, labels - probs, probs * (1 - probs), depth, learning_rate
            )
        )
        logits += log_odds(ensemble[-1:], features)
    return ensemble


def log_odds(trees: Sequence[Tree], features: np.ndarray) -> np.ndarray:
    """Return the sum of the tree predictions for each feature row."""

    def predict(tree: Tree) -> np.ndarray | float:
        if not isinstance(tree, Split):
            return tree
        is_below = features[:, tree.feature] <= tree.at_most
        return np.where(is_below, predict(tree.below), predict(tree.above))

    return sum(map(predict, trees), np.zeros(len(features)))


def log_odds_sql(trees: Sequence[Tree], features: str) -> str:
    """Build a SQL expression that computes ``log_odds`` over a feature array."""

    def to_sql(tree: Tree) -> str:
        if not isinstance(tree, Split):
            return f"{tree!r}D"
        is_below = f"{features}[{tree.feature}] <= {tree.at_most}"
        return f"if({is_below}, {to_sql(tree.below)}, {to_sql(tree.above)})"

    return " + ".join(map(to_sql, trees))


def fit_calibration(logits: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling to held-out log-odds and return the slope and intercept."""
    positives = labels.sum()
    negatives = len(labels) - labels.sum()
    targets = np.where(labels, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    inputs = np.column_stack([logits, np.ones(len(logits))])
    coefficients = np.zeros(2)
    for _ in range(25):
        probs = sigmoid(inputs @ coefficients)
        hessian = inputs.T * (probs * (1 - probs)) @ inputs + 1e-3 * np.eye(2)
        coefficients += np.linalg.solve(hessian, inputs.T @ (targets - probs))
    return float(coefficients[0]), float(coefficients[1])


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return (1 + np.tanh(logits / 2)) / 2


def _grow_tree(
    features: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    depth: int,
    learning_rate: float,
) -> Tree:
    def score_leaf(residual_sum: np.ndarray, hessian_sum: np.ndarray) -> np.ndarray:
        return residual_sum**2 / (hessian_sum + _LEAF_L2_PENALTY)

    residual_sum = residuals.sum()
    hessian_sum = hessians.sum()
    best_gain, best_split = _MIN_SPLIT_GAIN, None
    for feature, values in enumerate(features.T if depth and len(residuals) else ()):
        below = (
            np.bincount(values, residuals).cumsum(),
            np.bincount(values, hessians).cumsum(),
        )
        above = residual_sum - below[0], hessian_sum - below[1]
        gains = (
            score_leaf(*below)
            + score_leaf(*above)
            - score_leaf(residual_sum, hessian_sum)
        )
        if gains.max() > best_gain:
            best_gain = gains.max()
            best_split = (feature, int(gains.argmax()))
    if best_split is None:
        return float(learning_rate * residual_sum / (hessian_sum + _LEAF_L2_PENALTY))
    is_below = features[:, best_split[0]] <= best_split[1]
    branches = (
        _grow_tree(
            features[mask], residuals[mask], hessians[mask], depth - 1, learning_rate
        )
        for mask in (is_below, ~is_below)
    )
    return Split(*best_split, *branches)
