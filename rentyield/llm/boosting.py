"""A small calibrated classifier for a bounded matrix of dense features: boosted trees, then isotonic regression.

Every feature has a positive monotonic constraint: increasing it never lowers the score for label 1.
This stops the trees from overfitting a few mislabelled examples in a region where the signals are strong.
"""

from typing import NamedTuple

import numpy as np

NUM_BINS = 64
# Added to the hessian sum of every leaf, which shrinks the values of leaves with few rows.
L2_PENALTY = 4.0


class Forest(NamedTuple):
    """Complete binary trees, one per row. Node ``n`` has the children ``2n + 1`` and, for larger values, ``2n + 2``."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    bias: float

    def margins(self, rows: np.ndarray) -> np.ndarray:
        """Predict the log-odds of each row."""
        num_trees, num_splits = self.features.shape
        tree_ids = np.arange(num_trees)
        nodes = np.zeros((len(rows), num_trees), int)
        for _ in range(num_splits.bit_length()):
            values = np.take_along_axis(rows, self.features[tree_ids, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[tree_ids, nodes])
        return self.bias + self.leaves[tree_ids, nodes - num_splits].sum(axis=1)


class CalibratedClassifier(NamedTuple):
    """One forest per fold, and the isotonic calibration curve ``(knots, rates)`` from log-odds to probability."""

    forests: list[Forest]
    knots: np.ndarray
    rates: np.ndarray

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1, or 0 if the classifier had no training examples."""
        if not self.forests:
            return np.zeros(len(rows))
        return np.mean(
            [
                np.interp(forest.margins(rows), self.knots, self.rates)
                for forest in self.forests
            ],
            axis=0,
        )


def fit_classifier(
    rows: np.ndarray, labels: np.ndarray, folds: np.ndarray
) -> CalibratedClassifier:
    """Fit one forest per held-out fold, and calibrate on the out-of-fold predictions."""
    forests, oof_margins = [], np.zeros(len(rows))
    for fold in np.unique(folds):
        held_out = folds == fold
        forests.append(fit_forest(rows[~held_out], labels[~held_out]))
        oof_margins[held_out] = forests[-1].margins(rows[held_out])
    return CalibratedClassifier(forests, *fit_isotonic(oof_margins, labels))


def fit_forest(
    rows: np.ndarray,
    labels: np.ndarray,
    num_trees: int = 50,
    depth: int = 3,
    learning_rate: float = 0.2,
) -> Forest:
    """Fit gradient-boosted trees on the logistic loss, with Newton leaf updates and histogram-based splits."""
    bin_edges = np.array([_compute_bin_edges(column) for column in rows.T])
    binned = np.array(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, rows.T)]
    )
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    num_splits = 2**depth - 1
    forest = Forest(
        np.zeros((num_trees, num_splits), int),
        np.zeros((num_trees, num_splits)),
        np.zeros((num_trees, num_splits + 1)),
        bias,
    )
    margins = np.full(len(rows), bias)
    for tree in range(num_trees):
        predicted = 1 / (1 + np.exp(-margins))
        residuals = labels - predicted
        hessians = predicted * (1 - predicted)
        nodes = np.zeros(len(rows), int)
        bounds = np.array([[-np.inf], [np.inf]])
        for width in 2 ** np.arange(depth):
            features, bins = _find_best_splits(
                binned, nodes, width, residuals, hessians
            )
            forest.features[tree, width - 1 : 2 * width - 1] = features
            forest.thresholds[tree, width - 1 : 2 * width - 1] = thresholds = bin_edges[
                features, bins
            ]
            nodes = 2 * nodes + (
                binned[features[nodes], np.arange(len(rows))] > bins[nodes]
            )
            bounds = bounds.repeat(2, axis=1)
            steps = np.bincount(nodes, residuals, 2 * width) / (
                np.bincount(nodes, hessians, 2 * width) + L2_PENALTY
            )
            steps = steps.clip(*bounds)
            # Enforce monotonicity: no leaf in a left subtree may exceed a leaf in its right sibling's subtree.
            midpoints = np.where(
                np.isinf(thresholds), bounds[1, 0::2], (steps[0::2] + steps[1::2]) / 2
            )
            bounds[1, 0::2], bounds[0, 1::2] = midpoints, np.minimum(
                midpoints, steps[1::2]
            )
        forest.leaves[tree] = learning_rate * steps
        margins += forest.leaves[tree, nodes]
    return forest


def fit_isotonic(
    scores: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pool adjacent violators, and return each pool's score endpoints and their non-decreasing positive rates."""
    unique_scores, inverse = np.unique(scores, return_inverse=True)
    pools = []
    for high, positives, count in zip(
        unique_scores, np.bincount(inverse, labels), np.bincount(inverse)
    ):
        low = high
        while pools and pools[-1][2] * count >= positives * pools[-1][3]:
            low, _, prev_positives, prev_count = pools.pop()
            positives, count = positives + prev_positives, count + prev_count
        pools.append((low, high, positives, count))
    curve = {
        knot: positives / count
        for low, high, positives, count in pools
        for knot in (low, high)
    }
    return np.array(list(curve)), np.array(list(curve.values()))


def _compute_bin_edges(column: np.ndarray) -> np.ndarray:
    """Return thresholds between a feature's distinct values. The last is infinite, so splitting there is a no-op."""
    values = np.unique(column)
    midpoints = (values[1:] + values[:-1]) / 2
    edges = midpoints[
        np.linspace(0, len(midpoints) - 1, min(len(midpoints), NUM_BINS - 1))
        .round()
        .astype(int)
    ]
    return np.concatenate([edges, np.full(NUM_BINS - len(edges), np.inf)])


def _find_best_splits(
    binned: np.ndarray,
    nodes: np.ndarray,
    width: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the last bin of the left child for each of a level's ``width`` nodes."""
    histogram_indices = binned + nodes * NUM_BINS

    def build_cumulative_histogram(weights: np.ndarray) -> np.ndarray:
        sums = [
            np.bincount(idx, weights, width * NUM_BINS).reshape(width, NUM_BINS)
            for idx in histogram_indices
        ]
        return np.stack(sums, axis=1).cumsum(axis=2)

    left_residual = build_cumulative_histogram(residuals)
    left_hessian = build_cumulative_histogram(hessians)
    right_residual = left_residual[..., -1:] - left_residual
    right_hessian = left_hessian[..., -1:] - left_hessian
    left = left_residual / (left_hessian + L2_PENALTY)
    right = right_residual / (right_hessian + L2_PENALTY)
    allowed = (left < right) & (left_hessian > 0) & (right_hessian > 0) | (
        np.arange(NUM_BINS) == NUM_BINS - 1
    )
    gains = np.where(allowed, left_residual * left + right_residual * right, -1)
    return np.divmod(gains.reshape(width, -1).argmax(axis=1), NUM_BINS)
