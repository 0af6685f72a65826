"""Histogram-based gradient boosting for binary classification, with trees stored as flat arrays."""

from typing import NamedTuple

import numpy as np

from tollbook.llm.arrays import sigmoid

_BINS = 256
_RIDGE = 1.0
_MIN_LEAF_ROWS = 2


class Forest(NamedTuple):
    """Complete trees of equal depth, one per row. Node `i` has children `2i + 1` and `2i + 2`.

    A sample goes right if its feature exceeds the threshold. Nodes without a useful split have an
    infinite threshold.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    bias: float

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict each sample's probability of class 1, vectorized over all samples and trees."""
        num_trees, num_internal = self.features.shape
        trees = np.arange(num_trees)
        nodes = np.zeros((len(samples), num_trees), np.intp)
        for _ in range(num_internal.bit_length()):
            values = np.take_along_axis(samples, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return sigmoid(self.bias + self.leaves[trees, nodes - num_internal].sum(axis=1))


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Compute upper bin edges as the midpoint of each quantile and the next distinct value."""
    edges = np.full(_BINS, np.inf)
    distinct = np.unique(values)
    if len(distinct) > 1:
        quantiles = np.quantile(values, np.arange(1, _BINS) / _BINS, method="lower")
        lower_idx = np.unique(
            np.minimum(np.searchsorted(distinct, quantiles), len(distinct) - 2)
        )
        edges[: len(lower_idx)] = (distinct[lower_idx] + distinct[lower_idx + 1]) / 2
    return edges


def _find_best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    num_nodes: int,
    gradient: np.ndarray,
    hessian: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the highest-gain column of `bins` and split bin for each node in a tree level."""
    num_cols = bins.shape[1]
    flat_idx = (
        (nodes[:, None] * num_cols + np.arange(num_cols)) * _BINS + bins
    ).ravel()

    def compute_split_sums(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hist = np.bincount(
            flat_idx, np.repeat(weights, num_cols), num_nodes * num_cols * _BINS
        )
        left = hist.reshape(num_nodes, num_cols, _BINS).cumsum(axis=2)
        return left, left[..., -1:] - left

    (g_left, g_right), (h_left, h_right) = compute_split_sums(
        gradient
    ), compute_split_sums(hessian)
    gain = g_left**2 / (h_left + _RIDGE) + g_right**2 / (h_right + _RIDGE)
    gain -= (g_left + g_right) ** 2 / (h_left + h_right + _RIDGE)
    gain[np.minimum(*compute_split_sums(np.ones(len(nodes)))) < _MIN_LEAF_ROWS] = 0
    gain = gain.reshape(num_nodes, -1)
    column, split_bin = np.divmod(gain.argmax(axis=1), _BINS)
    return column, np.where(gain.max(axis=1) > 1e-9, split_bin, _BINS - 1)


def fit_forest(
    samples: np.ndarray,
    labels: np.ndarray,
    num_trees: int = 80,
    depth: int = 4,
    lr: float = 0.15,
) -> Forest:
    """Fit boosted trees by minimizing logistic loss with Newton steps at learning rate `lr`.

    Each tree uses a random half of the features, sampled with a fixed seed. With no training
    samples, the model always predicts 0.5.
    """
    num_rows, num_features = samples.shape
    edges = np.array([_compute_bin_edges(values) for values in samples.T])
    bins = np.column_stack([np.searchsorted(*pair) for pair in zip(edges, samples.T)])
    bias = float(np.log((labels.sum() + 1) / (num_rows - labels.sum() + 1)))
    shape = num_trees, 2**depth - 1
    forest = Forest(
        np.zeros(shape, np.intp), np.zeros(shape), np.zeros((num_trees, 2**depth)), bias
    )
    margins = np.full(num_rows, bias)
    rng = np.random.default_rng(0)
    for tree in range(num_trees):
        predicted = sigmoid(margins)
        gradient, hessian = predicted - labels, predicted * (1 - predicted)
        sampled_features = rng.permutation(num_features)[: (num_features + 1) // 2]
        tree_bins, nodes = bins[:, sampled_features], np.zeros(num_rows, np.intp)
        for level in range(depth):
            column, split_bin = _find_best_splits(
                tree_bins, nodes, 2**level, gradient, hessian
            )
            level_slice = slice(2**level - 1, 2 ** (level + 1) - 1)
            forest.features[tree, level_slice] = sampled_features[column]
            forest.thresholds[tree, level_slice] = edges[
                sampled_features[column], split_bin
            ]
            nodes = 2 * nodes + (
                tree_bins[np.arange(num_rows), column[nodes]] > split_bin[nodes]
            )
        g_sum, h_sum = (
            np.bincount(nodes, values, 2**depth) for values in (gradient, hessian)
        )
        forest.leaves[tree] = -lr * g_sum / (h_sum + _RIDGE)
        margins += forest.leaves[tree, nodes]
    return forest
