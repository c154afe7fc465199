"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    """Gradient boosting hyperparameters.

    ``penalty`` is the L2 regularisation on leaf values; ``least_gain`` is the minimum split gain.
    """

    trees: int = 60
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.2
    penalty: float = 1.0
    least_gain: float = 1.0


class Forest(NamedTuple):
    """Complete binary trees, one per row of the arrays; node ``n`` has children 2n + 1 and 2n + 2.

    Values above a node's threshold go right. Nodes that do not split have an infinite threshold.
    """

    prior: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict class 1 probabilities, vectorising each level over all samples and trees."""
        n_trees, n_internal = self.features.shape
        tree = np.arange(n_trees)
        node = np.zeros((len(samples), n_trees), np.intp)
        for _ in range(n_internal.bit_length()):
            values = np.take_along_axis(samples, self.features[tree, node], axis=1)
            node = 2 * node + 1 + (values > self.thresholds[tree, node])
        return _sigmoid(self.prior + self.leaves[tree, node - n_internal].sum(axis=1))


def fit_boosted_trees(
    samples: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> Forest:
    """Fit trees to 0/1 ``labels`` using Newton steps on the logistic loss.

    With no training samples, the model always predicts 0.5.
    """
    n_internal = 2**params.depth - 1
    forest = Forest(
        prior=float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))),
        features=np.zeros((params.trees, n_internal), np.intp),
        thresholds=np.full((params.trees, n_internal), np.inf),
        leaves=np.zeros((params.trees, n_internal + 1)),
    )
    if not len(samples):
        return forest
    edges = np.array([_compute_bin_edges(column, params.bins) for column in samples.T])
    binned = np.array(
        [np.searchsorted(*pair) for pair in zip(edges, samples.T, strict=True)]
    )
    margins = np.full(len(samples), forest.prior)
    sample_indices = np.arange(len(samples))
    for tree in range(params.trees):
        predicted = _sigmoid(margins)
        residuals, hessians = labels - predicted, predicted * (1 - predicted)
        node = np.zeros(len(samples), np.intp)
        for level in range(params.depth):
            feature, split_bin = _find_best_splits(
                binned, node, 2**level, residuals, hessians, params
            )
            level_nodes = slice(2**level - 1, 2 ** (level + 1) - 1)
            forest.features[tree, level_nodes] = feature
            forest.thresholds[tree, level_nodes] = edges[feature, split_bin]
            node = 2 * node + (binned[feature[node], sample_indices] > split_bin[node])
        residual_sums, hessian_sums = (
            np.bincount(node, values, n_internal + 1)
            for values in (residuals, hessians)
        )
        forest.leaves[tree] = (
            params.learning_rate * residual_sums / (hessian_sums + params.penalty)
        )
        margins += forest.leaves[tree, node]
    return forest


def _compute_bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return upper edges of quantile bins, midway between observed values; the last is infinite."""
    distinct = np.append(np.unique(values), np.inf)
    quantiles = np.quantile(values, np.arange(1, n_bins + 1) / n_bins, method="lower")
    return (quantiles + distinct[np.searchsorted(distinct, quantiles) + 1]) / 2


def _find_best_splits(
    binned: np.ndarray,
    node: np.ndarray,
    n_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
    params: BoostingParams,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the last bin that goes left, for each node in a level."""
    n_bins = params.bins
    flat_bins = binned + node * n_bins

    def build_cumulative_histograms(values: np.ndarray) -> np.ndarray:
        histograms = [
            np.bincount(bin_ids, values, n_nodes * n_bins).reshape(n_nodes, n_bins)
            for bin_ids in flat_bins
        ]
        return np.stack(histograms, axis=1).cumsum(axis=2)

    def score_leaf(residual_sums: np.ndarray, hessian_sums: np.ndarray) -> np.ndarray:
        return residual_sums**2 / (hessian_sums + params.penalty)

    left_residual = build_cumulative_histograms(residuals)
    left_hessian = build_cumulative_histograms(hessians)
    total_residual = left_residual[..., -1:]
    total_hessian = left_hessian[..., -1:]
    gains = score_leaf(left_residual, left_hessian) + score_leaf(
        total_residual - left_residual, total_hessian - left_hessian
    )
    gains = (gains - score_leaf(total_residual, total_hessian)).reshape(n_nodes, -1)
    feature, split_bin = np.divmod(gains.argmax(axis=1), n_bins)
    return feature, np.where(
        gains.max(axis=1) >= params.least_gain, split_bin, n_bins - 1
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
