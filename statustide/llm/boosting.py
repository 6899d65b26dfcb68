"""Gradient-boosted trees for binary classification, with probability calibration.

The trees are oblivious: all nodes at a level share the same split, so evaluating a tree takes a few comparisons and a
table lookup (Prokhorenkova et al., "CatBoost", 2018). They are fitted by Newton steps on the logistic loss.
"""

from typing import NamedTuple

import numpy as np

_NUM_BINS = 32
_L2_PENALTY = 1.0


def logistic(margins: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


class BoostedTrees(NamedTuple):
    """A tree ensemble, stored as each tree's per-level split features and thresholds, and its leaf values."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Predict the log odds for each row of the feature matrix."""
        leaf_indices = (samples[:, self.features] > self.thresholds) @ (
            1 << np.arange(self.features.shape[1])
        )
        return self.leaves[np.arange(len(self.leaves)), leaf_indices].sum(axis=1)


def fit_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    trees: int = 60,
    depth: int = 5,
    learning_rate: float = 0.3,
) -> BoostedTrees:
    """Fit each tree level by level, choosing splits from gradient histograms over quantile bins."""
    n_features = samples.shape[1]
    bin_edges = np.array(
        [
            np.quantile(np.unique(values), np.linspace(0, 1, _NUM_BINS), method="lower")
            for values in samples.T
        ]
    )
    bins = np.column_stack(
        [np.searchsorted(*pair) for pair in zip(bin_edges, samples.T)]
    ) + _NUM_BINS * np.arange(n_features)
    model = BoostedTrees(
        np.zeros((trees, depth), int),
        np.zeros((trees, depth)),
        np.zeros((trees, 2**depth)),
    )
    margins = np.zeros(len(samples))
    for features, thresholds, leaves in zip(*model):
        probabilities = logistic(margins)
        grad_stats = labels - probabilities, probabilities * (1 - probabilities)
        hist_weights = [np.repeat(stat, n_features) for stat in grad_stats]
        nodes = np.zeros(len(samples), int)
        for level in range(depth):
            hist_indices, shape = (
                nodes[:, None] * n_features * _NUM_BINS + bins
            ).ravel(), (2**level, n_features, _NUM_BINS)
            grad, hess = (
                np.bincount(hist_indices, weights, np.prod(shape))
                .reshape(shape)
                .cumsum(axis=2)
                for weights in hist_weights
            )
            gain = grad**2 / (hess + _L2_PENALTY) + (grad[..., -1:] - grad) ** 2 / (
                hess[..., -1:] - hess + _L2_PENALTY
            )
            feature, split_bin = divmod(gain.sum(axis=0).argmax(), _NUM_BINS)
            features[level], thresholds[level] = feature, bin_edges[feature, split_bin]
            nodes |= (samples[:, feature] > bin_edges[feature, split_bin]) << level
        grad, hess = (np.bincount(nodes, stat, 2**depth) for stat in grad_stats)
        leaves[:] = learning_rate * grad / (hess + _L2_PENALTY)
        margins += leaves[nodes]
    return model


def fit_calibration(margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit the slope and intercept that map held-out margins to calibrated log odds (L2-regularized Platt scaling)."""
    design = np.column_stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    for _ in range(25):
        probabilities = logistic(design @ coefficients)
        hessian = design.T @ (
            design * (probabilities * (1 - probabilities))[:, None]
        ) + _L2_PENALTY * np.eye(2)
        coefficients += np.linalg.solve(
            hessian, design.T @ (labels - probabilities) - _L2_PENALTY * coefficients
        )
    return coefficients


def threshold_for_precision(
    precision: float, probabilities: np.ndarray, labels: np.ndarray
) -> float:
    """Return the lowest probability threshold, at least 0.5, that achieves ``precision`` on held-out samples."""
    for threshold in [0.5, *np.unique(probabilities[probabilities > 0.5])]:
        selected_labels = labels[probabilities > threshold]
        if selected_labels.sum() >= precision * len(selected_labels):
            break
    return float(threshold)
