"""Histogram gradient-boosted trees for binary classification (Friedman, 2001; Ke et al., 2017), stored as arrays."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters. ``penalty`` is the L2 regularization term; ``leaf_hessian`` is a leaf's minimum Hessian sum."""

    trees: int = 60
    depth: int = 4
    learning_rate: float = 0.2
    bins: int = 64
    penalty: float = 1.0
    leaf_hessian: float = 0.25


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


@dataclass(frozen=True)
class BoostedTrees:
    """Ensemble of complete binary trees, one per array row, where node ``n`` has children ``2n + 1`` and ``2n + 2``.

    Values above the threshold go to the right child. A node that does not split has an infinite threshold.
    """

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def predict(self, samples: np.ndarray) -> np.ndarray:
        """Return each sample's probability of label 1. Traverses level by level, vectorized over samples and trees."""
        tree = np.arange(len(self.leaves))
        num_internal = self.features.shape[1]
        node = np.zeros((len(samples), len(tree)), int)
        for _ in range(num_internal.bit_length()):
            feature_values = np.take_along_axis(
                samples, self.features[tree, node], axis=1
            )
            node = 2 * node + 1 + (feature_values > self.thresholds[tree, node])
        return _sigmoid(self.bias + self.leaves[tree, node - num_internal].sum(axis=1))


def _bin_edges(column: np.ndarray, num_bins: int) -> np.ndarray:
    """Return ``num_bins - 1`` ascending edges near the quantiles, midway between observed values, padded with inf."""
    unique_values = np.unique(column)
    edges = (unique_values[:-1] + unique_values[1:]) / 2
    if len(edges) >= num_bins:
        quantiles = np.quantile(
            column, np.arange(1, num_bins) / num_bins, method="lower"
        )
        edges = edges[
            np.unique(
                np.minimum(np.searchsorted(unique_values, quantiles), len(edges) - 1)
            )
        ]
    return np.append(edges, np.full(num_bins - 1 - len(edges), np.inf))


def _find_best_splits(
    binned: np.ndarray,
    node: np.ndarray,
    width: int,
    grad_hess: tuple[np.ndarray, np.ndarray],
    params: BoostingParams,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each of a level's ``width`` nodes, return the best feature, last left bin, and whether gain is positive."""
    histograms = np.empty((2, width, len(binned), params.bins))
    for feature, bins in enumerate(binned):
        flat_bins = node * params.bins + bins
        for stat, weights in enumerate(grad_hess):
            histograms[stat, :, feature] = np.bincount(
                flat_bins, weights, width * params.bins
            ).reshape(width, -1)
    cumulative = histograms.cumsum(axis=-1)
    left = cumulative[..., :-1]
    total = cumulative[..., -1:]
    right = total - left
    left_score, right_score, parent_score = (
        sums[0] ** 2 / (sums[1] + params.penalty) for sums in (left, right, total)
    )
    is_valid = np.minimum(left[1], right[1]) >= params.leaf_hessian
    gains = np.where(is_valid, left_score + right_score - parent_score, 0).reshape(
        width, -1
    )
    return *np.divmod(gains.argmax(axis=1), params.bins - 1), gains.max(axis=1) > 1e-9


def fit_trees(
    samples: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> BoostedTrees:
    """Fit an ensemble by Newton boosting on log loss. With no training samples, the model always predicts 0.5."""
    edges = np.array([_bin_edges(column, params.bins) for column in samples.T])
    binned = np.array(
        [
            np.searchsorted(col_edges, column)
            for col_edges, column in zip(edges, samples.T, strict=True)
        ]
    )
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    num_internal = 2**params.depth - 1
    features = np.zeros((params.trees, num_internal), int)
    thresholds = np.zeros((params.trees, num_internal))
    leaves = np.zeros((params.trees, num_internal + 1))
    margins = np.full(len(labels), bias)
    rows = np.arange(len(labels))
    for tree in range(params.trees):
        probs = _sigmoid(margins)
        grad_hess, node = (labels - probs, probs * (1 - probs)), np.zeros(
            len(labels), int
        )
        for width in 2 ** np.arange(params.depth):
            feature, split_bin, has_gain = _find_best_splits(
                binned, node, width, grad_hess, params
            )
            threshold = np.where(has_gain, edges[feature, split_bin], np.inf)
            (
                features[tree, width - 1 : 2 * width - 1],
                thresholds[tree, width - 1 : 2 * width - 1],
            ) = (feature, threshold)
            node = 2 * node + (samples[rows, feature[node]] > threshold[node])
        gradient, hessian = (
            np.bincount(node, weights, num_internal + 1) for weights in grad_hess
        )
        leaves[tree] = params.learning_rate * gradient / (hessian + params.penalty)
        margins += leaves[tree, node]
    return BoostedTrees(bias, features, thresholds, leaves)
