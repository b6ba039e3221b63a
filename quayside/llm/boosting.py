"""Gradient-boosted trees and isotonic calibration for a dense feature matrix of bounded size."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_NUM_BINS = 64
_SHRINKAGE = 0.3
_L2 = 1.0
_FEATURE_FRACTION = 0.5


class Forest(NamedTuple):
    """An ensemble of complete binary trees, stored as one array row per tree.

    Node n routes values above its threshold to child 2n + 2 and all others to child 2n + 1.
    """

    bias: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def margins(self, rows: np.ndarray) -> np.ndarray:
        """Return the predicted log odds of label 1 for each row."""
        tree_ids = np.arange(len(self.features))
        num_internal_nodes = self.features.shape[1]
        nodes = np.zeros((len(rows), len(tree_ids)), np.int64)
        for _ in range(num_internal_nodes.bit_length()):
            values = np.take_along_axis(rows, self.features[tree_ids, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[tree_ids, nodes])
        return self.bias + self.leaves[tree_ids, nodes - num_internal_nodes].sum(axis=1)


class Calibration(NamedTuple):
    """A non-decreasing, piecewise linear mapping from margins to probabilities."""

    margins: np.ndarray
    probabilities: np.ndarray

    def apply(self, margins: np.ndarray) -> np.ndarray:
        return np.interp(margins, self.margins, self.probabilities)


def fit_forest(
    rows: np.ndarray, labels: np.ndarray, num_trees: int = 60, depth: int = 3
) -> Forest:
    """Fit trees by histogram-based Newton boosting of the logistic loss (Chen and Guestrin, 2016).

    Each tree samples a random half of the features so that no single feature dominates.
    """
    thresholds = np.array([_bin_thresholds(column) for column in rows.T])
    binned = np.array(
        [np.searchsorted(edges, column) for edges, column in zip(thresholds, rows.T)]
    )
    bias = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
    margins = np.full(len(rows), bias)
    rng = np.random.default_rng(0)
    trees = []
    for _ in range(num_trees):
        subset = rng.permutation(len(binned))[
            : max(1, round(_FEATURE_FRACTION * len(binned)))
        ]
        probabilities = 1 / (1 + np.exp(-margins))
        features, bins, leaves, leaf_indices = _grow_tree(
            binned[subset],
            labels - probabilities,
            probabilities * (1 - probabilities),
            depth,
        )
        margins += leaves[leaf_indices]
        trees.append((subset[features], thresholds[subset[features], bins], leaves))
    return Forest(bias, *map(np.array, zip(*trees)))


def fit_calibration(margins: np.ndarray, labels: np.ndarray) -> Calibration:
    """Fit an isotonic regression using the pool adjacent violators algorithm.

    Empty input produces a calibration that maps every margin to 0.
    """
    if not len(labels):
        return Calibration(np.zeros(1), np.zeros(1))
    unique_margins, inverse, counts = np.unique(
        margins, return_inverse=True, return_counts=True
    )
    pools: list[tuple[float, float, float, int]] = []
    for high, total, count in zip(unique_margins, np.bincount(inverse, labels), counts):
        low = high
        while pools and pools[-1][2] * count >= total * pools[-1][3]:
            low, _, prev_total, prev_count = pools.pop()
            total, count = total + prev_total, count + prev_count
        pools.append((low, high, total, count))
    knots = {
        bound: total / count for *bounds, total, count in pools for bound in bounds
    }
    return Calibration(np.array(list(knots)), np.array(list(knots.values())))


def _bin_thresholds(values: np.ndarray) -> np.ndarray:
    """Return quantile bin thresholds midway between adjacent values, padded with infinity."""
    unique_values, counts = np.unique(values, return_counts=True)
    edges = (unique_values[:-1] + unique_values[1:]) / 2
    if len(edges) >= _NUM_BINS:
        # Cap the counts so that one very common value, such as 0, cannot take most of the bins.
        totals = np.cumsum(np.minimum(counts, len(values) / _NUM_BINS)[:-1])
        edges = np.unique(
            edges[np.searchsorted(totals, np.linspace(0, totals[-1], _NUM_BINS - 1))]
        )
    return np.pad(edges, (0, _NUM_BINS - len(edges)), constant_values=np.inf)


def _grow_tree(
    binned: np.ndarray, residuals: np.ndarray, hessians: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Grow one tree level by level.

    Returns the split features, split bins, leaf values and each row's leaf index.
    """
    nodes, splits = np.zeros(len(residuals), np.int64), []
    for level in range(depth):
        slots, size = nodes * _NUM_BINS + binned, 2**level * _NUM_BINS
        left_sum, left_hess = (
            np.stack(
                [np.bincount(s, values, size).reshape(-1, _NUM_BINS) for s in slots], 1
            ).cumsum(2)
            for values in (residuals, hessians)
        )
        right_sum = left_sum[..., -1:] - left_sum
        right_hess = left_hess[..., -1:] - left_hess
        gains = left_sum**2 / (left_hess + _L2) + right_sum**2 / (right_hess + _L2)
        features, bins = np.divmod(
            gains.reshape(2**level, -1).argmax(axis=1), _NUM_BINS
        )
        splits.append((features, bins))
        nodes = 2 * nodes + (
            binned[features[nodes], np.arange(len(nodes))] > bins[nodes]
        )
    leaf_sum, leaf_hess = (
        np.bincount(nodes, values, 2**depth) for values in (residuals, hessians)
    )
    return (
        *map(np.concatenate, zip(*splits)),
        _SHRINKAGE * leaf_sum / (leaf_hess + _L2),
        nodes,
    )
