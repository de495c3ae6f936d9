"""Gradient-boosted trees for binary classification, with probability calibration."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_SPLITS_PER_FEATURE = 15
_SHRINKAGE = 1.0


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


@dataclass(frozen=True, eq=False)
class BoostedTrees:
    """An ensemble of complete binary trees, stored one per array row.

    Node n routes a sample to 2n + 1 if its feature exceeds the split threshold, otherwise to 2n.
    """

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    def margins(self, samples: np.ndarray) -> np.ndarray:
        num_trees, num_leaves = self.leaves.shape
        tree_idx = np.arange(num_trees)
        sample_idx = np.arange(len(samples))[:, None]
        node_idx = np.ones((len(samples), num_trees), np.int64)
        for _ in range(num_leaves.bit_length() - 1):
            node_idx = 2 * node_idx + (
                samples[sample_idx, self.features[tree_idx, node_idx]]
                > self.cuts[tree_idx, node_idx]
            )
        return self.leaves[tree_idx, node_idx - num_leaves].sum(axis=1)


def fit_boosted_trees(
    samples: np.ndarray,
    targets: np.ndarray,
    num_trees: int = 50,
    depth: int = 4,
    learning_rate: float = 0.4,
) -> BoostedTrees:
    """Fit trees by Newton boosting on logistic loss (Friedman, 2001; Chen and Guestrin, 2016)."""
    quantiles = np.linspace(0, 1, _SPLITS_PER_FEATURE, endpoint=False)
    candidate_splits = [
        (feature, threshold)
        for feature, column in enumerate(samples.T)
        for threshold in np.unique(np.quantile(column, quantiles, method="lower"))
    ]
    split_features, split_thresholds = map(np.array, zip(*candidate_splits))
    above_threshold = (samples[:, split_features] > split_thresholds).astype(np.float32)
    num_leaves = 1 << depth
    sample_idx = np.arange(len(samples))
    node_splits = np.zeros((num_trees, num_leaves), np.int64)
    leaf_values = np.zeros((num_trees, num_leaves))

    margins = np.zeros(len(samples))
    for tree_idx in range(num_trees):
        probs = sigmoid(margins)
        grad_hess = np.stack([targets - probs, probs * (1 - probs)])
        node_idx = np.zeros(len(samples), np.int64)
        for num_nodes in 1 << np.arange(depth):
            node_stats = np.zeros((2, num_nodes, len(samples)), np.float32)
            node_stats[:, node_idx, sample_idx] = grad_hess
            right = (node_stats.reshape(2 * num_nodes, -1) @ above_threshold).reshape(
                2, num_nodes, -1
            )
            left = node_stats.sum(axis=2, keepdims=True) - right
            gain = sum(side[0] ** 2 / (side[1] + _SHRINKAGE) for side in (left, right))
            node_splits[tree_idx, num_nodes : 2 * num_nodes] = best_splits = (
                gain.argmax(axis=1)
            )
            node_idx = 2 * node_idx + (
                above_threshold[sample_idx, best_splits[node_idx]] > 0
            )
        gradient, hessian = (
            np.bincount(node_idx, values, num_leaves) for values in grad_hess
        )
        leaf_values[tree_idx] = learning_rate * gradient / (hessian + _SHRINKAGE)
        margins += leaf_values[tree_idx, node_idx]
    return BoostedTrees(
        split_features[node_splits], split_thresholds[node_splits], leaf_values
    )


def fit_platt_scaling(margins: np.ndarray, targets: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map held-out margins to log odds (Platt, 1999)."""
    positives = targets.sum()
    negatives = (~targets).sum()
    smoothed_targets = np.where(
        targets, (positives + 1) / (positives + 2), 1 / (negatives + 2)
    )
    design = np.column_stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    for _ in range(30):
        probs = sigmoid(design @ coefficients)
        hessian = design.T @ (design * (probs * (1 - probs))[:, None]) + 1e-3 * np.eye(
            2
        )
        coefficients += np.linalg.solve(hessian, design.T @ (smoothed_targets - probs))
    return float(coefficients[0]), float(coefficients[1])
