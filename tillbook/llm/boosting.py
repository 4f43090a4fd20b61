"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from typing import NamedTuple

import numpy as np


class BoostingParams(NamedTuple):
    """Hyperparameters for gradient boosting."""

    trees: int = 60
    depth: int = 4
    bins: int = 128
    learning_rate: float = 0.2
    l2: float = 1.0
    min_leaf_rows: int = 2


class Forest(NamedTuple):
    """An ensemble of complete binary trees, one per array row.

    Node ``n`` has left child ``2n + 1`` and right child ``2n + 2``. Values above its threshold go right.
    """

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict each sample's positive-class probability, traversing all trees one level at a time."""
        num_trees, num_internal_nodes = self.features.shape
        tree = np.arange(num_trees)
        row = np.arange(len(samples))[:, None]
        node = np.zeros((len(samples), num_trees), np.intp)
        for _ in range(num_internal_nodes.bit_length()):
            node = (
                2 * node
                + 1
                + (
                    samples[row, self.features[tree, node]]
                    > self.thresholds[tree, node]
                )
            )
        return _sigmoid(
            self.base + self.leaves[tree, node - num_internal_nodes].sum(axis=1)
        )


def fit_forest(
    samples: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> Forest:
    """Fit a forest by minimising logistic loss with Newton steps. With no samples, it always predicts 0.5."""
    num_internal_nodes = 2**params.depth - 1
    forest = Forest(
        base=float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))),
        features=np.zeros((params.trees, num_internal_nodes), np.intp),
        thresholds=np.full((params.trees, num_internal_nodes), np.inf),
        leaves=np.zeros((params.trees, num_internal_nodes + 1)),
    )
    if not len(samples):
        return forest
    bin_edges = np.array(
        [_compute_bin_edges(column, params.bins) for column in samples.T]
    )
    binned = np.column_stack(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, samples.T)]
    )
    margins = np.full(len(samples), forest.base)
    row_indices = np.arange(len(samples))
    for tree in range(params.trees):
        predictions = _sigmoid(margins)
        gradients, hessians = predictions - labels, predictions * (1 - predictions)
        node_indices = np.zeros(len(samples), np.intp)
        for num_nodes in 2 ** np.arange(params.depth):
            feature, split_bin = _find_best_splits(
                binned, node_indices, num_nodes, gradients, hessians, params
            )
            forest.features[tree, num_nodes - 1 : 2 * num_nodes - 1] = feature
            forest.thresholds[tree, num_nodes - 1 : 2 * num_nodes - 1] = bin_edges[
                feature, split_bin
            ]
            node_indices = 2 * node_indices + (
                binned[row_indices, feature[node_indices]] > split_bin[node_indices]
            )
        leaf_grad, leaf_hess = (
            np.bincount(node_indices, weights, num_internal_nodes + 1)
            for weights in (gradients, hessians)
        )
        forest.leaves[tree] = (
            -params.learning_rate * leaf_grad / (leaf_hess + params.l2)
        )
        margins += forest.leaves[tree, node_indices]
    return forest


def _compute_bin_edges(values: np.ndarray, bins: int) -> np.ndarray:
    """Return upper bin edges, midway between each quantile and the next distinct value. The last is infinite."""
    unique_values = np.append(np.unique(values), np.inf)
    indices = np.searchsorted(
        unique_values,
        np.quantile(values, np.arange(1, bins + 1) / bins, method="lower"),
    )
    return (unique_values[indices] + unique_values[indices + 1]) / 2


def _find_best_splits(
    binned: np.ndarray,
    node_indices: np.ndarray,
    num_nodes: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
    params: BoostingParams,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the last bin that goes left, for each node in a level.

    If no split has positive gain, all bins go left.
    """
    num_features = binned.shape[1]
    flat_indices = (
        (node_indices[:, None] * num_features + np.arange(num_features)) * params.bins
        + binned
    ).ravel()

    def cumulative_histogram(values: np.ndarray | None) -> np.ndarray:
        weights = None if values is None else np.repeat(values, num_features)
        return (
            np.bincount(flat_indices, weights, num_nodes * num_features * params.bins)
            .reshape(num_nodes, num_features, -1)
            .cumsum(axis=2)
        )

    def score_leaf(gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
        return np.square(gradient) / (hessian + params.l2)

    left_count, left_grad, left_hess = map(
        cumulative_histogram, (None, gradients, hessians)
    )
    total_count = left_count[..., -1:]
    total_grad = left_grad[..., -1:]
    total_hess = left_hess[..., -1:]
    split_score = score_leaf(left_grad, left_hess) + score_leaf(
        total_grad - left_grad, total_hess - left_hess
    )
    is_valid = np.minimum(left_count, total_count - left_count) >= params.min_leaf_rows
    gain = np.where(
        is_valid, split_score - score_leaf(total_grad, total_hess), 0
    ).reshape(num_nodes, -1)
    feature, split_bin = np.divmod(gain.argmax(axis=1), params.bins)
    return feature, np.where(gain.max(axis=1) > 0, split_bin, params.bins - 1)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
