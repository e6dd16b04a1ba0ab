"""Gradient-boosted trees with calibrated probabilities, for small tables of byte features."""

from dataclasses import dataclass

import numpy as np

from fareledger.llm.arrays import sigmoid

_NUM_BINS = 256
_L2_PENALTY = 1.0


@dataclass(frozen=True)
class Tree:
    """A full binary tree with per-level split features and thresholds; larger values go right."""

    splits: tuple[tuple[np.ndarray, np.ndarray], ...]
    leaves: np.ndarray

    def predict(self, features: np.ndarray) -> np.ndarray:
        node = np.zeros(len(features), int)
        rows = np.arange(len(features))
        for feature, threshold in self.splits:
            node = 2 * node + (features[rows, feature[node]] > threshold[node])
        return self.leaves[node]


def _fit_tree(
    features: np.ndarray, gradient: np.ndarray, hessian: np.ndarray, depth: int
) -> Tree:
    """Fit one tree, choosing the histogram split with the best second-order gain at each node."""
    node, rows, splits = np.zeros(len(features), int), np.arange(len(features)), []
    n_features = features.shape[1]
    bin_indices = features + np.arange(n_features) * _NUM_BINS
    for level in range(depth):
        index = (bin_indices + node[:, None] * n_features * _NUM_BINS).ravel()
        left_g, left_h = (
            np.bincount(
                index, np.repeat(values, n_features), 2**level * n_features * _NUM_BINS
            )
            .reshape(2**level, n_features, _NUM_BINS)
            .cumsum(axis=2)
            for values in (gradient, hessian)
        )
        right_g = left_g[..., -1:] - left_g
        right_h = left_h[..., -1:] - left_h
        gain = left_g**2 / (left_h + _L2_PENALTY) + right_g**2 / (right_h + _L2_PENALTY)
        feature, threshold = np.divmod(
            gain.reshape(2**level, -1).argmax(axis=1), _NUM_BINS
        )
        splits.append((feature, threshold))
        node = 2 * node + (features[rows, feature[node]] > threshold[node])
    sum_g, sum_h = (
        np.bincount(node, values, 2**depth) for values in (gradient, hessian)
    )
    return Tree(tuple(splits), -sum_g / (sum_h + _L2_PENALTY))


def fit_boosted_trees(
    features: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 50,
    depth: int = 5,
    learning_rate: float = 0.4,
) -> list[Tree]:
    """Fit an ensemble of trees whose predictions sum to the log-odds of a positive label."""
    margin, trees = np.zeros(len(labels)), []
    for _ in range(n_trees):
        probability = sigmoid(margin)
        gradient = learning_rate * (probability - labels)
        hessian = probability * (1 - probability)
        trees.append(_fit_tree(features, gradient, hessian, depth))
        margin += trees[-1].predict(features)
    return trees


def predict_margins(trees: list[Tree], features: np.ndarray) -> np.ndarray:
    """Return the sum of the trees' predictions for each row."""
    return sum((tree.predict(features) for tree in trees), np.zeros(len(features)))


def fit_platt_scaling(margin: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept that map held-out margins to probabilities."""
    positives = labels.sum()
    negatives = (~labels).sum()
    targets = np.where(labels, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    inputs = np.column_stack([margin, np.ones(len(margin))])
    coef = np.zeros(2)
    for _ in range(25):
        probability = sigmoid(inputs @ coef)
        hessian = inputs.T * (probability * (1 - probability)) @ inputs + 1e-3 * np.eye(
            2
        )
        coef -= np.linalg.solve(hessian, inputs.T @ (probability - targets))
    return coef[0], coef[1]
