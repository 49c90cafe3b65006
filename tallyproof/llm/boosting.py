"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters. ``ridge`` is the L2 penalty on leaf values; a split's loss reduction must exceed ``min_gain``."""

    trees: int = 80
    depth: int = 4
    learning_rate: float = 0.15
    bins: int = 128
    min_leaf_rows: int = 2
    ridge: float = 1.0
    min_gain: float = 0.05


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble with all nodes stored in parallel arrays.

    A row is routed to ``left``, or to ``left + 1`` if its ``feature`` exceeds ``threshold``. A leaf points to itself.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    bias: float

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Predict each row's probability of label 1. Traversal is vectorised over rows and trees, level by level."""
        rows = np.arange(len(features))[:, None]
        nodes = np.broadcast_to(self.roots, (len(features), len(self.roots)))
        for _ in range(self.depth):
            nodes = self.left[nodes] + (
                features[rows, self.feature[nodes]] > self.threshold[nodes]
            )
        return _sigmoid(self.bias + self.value[nodes].sum(axis=1))


def fit_boosted_trees(
    features: np.ndarray,
    labels: np.ndarray,
    settings: BoostingParams,
    directions: Sequence[int] | None = None,
) -> BoostedTrees:
    """Fit the ensemble by minimising logistic loss with Newton steps. With no training rows, it always predicts 0.5.

    ``directions`` sets a monotonic constraint per feature: 1 for non-decreasing probability, -1 for non-increasing
    and 0 for unconstrained. Ties between splits are broken by lowest feature index, then lowest threshold.
    """
    bias = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
    builder = _TreeBuilder(
        features,
        settings,
        np.zeros(features.shape[1]) if directions is None else np.array(directions),
    )
    margins, roots = np.full(len(labels), bias), []
    for _ in range(settings.trees):
        roots.append(len(builder.nodes))
        probabilities = _sigmoid(margins)
        margins += builder.grow(
            probabilities - labels, probabilities * (1 - probabilities)
        )
    return BoostedTrees(
        *map(np.array, zip(*builder.nodes)), np.array(roots), settings.depth, bias
    )


class _TreeBuilder:
    """Bins the features once and appends each fitted tree to ``nodes``."""

    def __init__(
        self, features: np.ndarray, settings: BoostingParams, directions: np.ndarray
    ):
        self.features = features
        self.settings = settings
        self.directions = directions
        binned = np.column_stack(
            [
                np.searchsorted(_bin_edges(column, settings.bins), column)
                for column in features.T
            ]
        )
        self.cells = binned + np.arange(features.shape[1]) * settings.bins
        self.nodes: list[tuple[int, float, int, float] | None] = []

    def grow(self, gradients: np.ndarray, hessians: np.ndarray) -> np.ndarray:
        """Add one tree and return its output for each training row."""
        settings = self.settings
        outputs = np.zeros(len(gradients))
        row_stats = np.stack([gradients, hessians, np.ones(len(gradients))])
        all_rows = np.arange(len(gradients))
        pending = [
            (
                len(self.nodes),
                all_rows,
                self._histogram(all_rows, row_stats),
                0,
                -np.inf,
                np.inf,
            )
        ]
        self.nodes.append(None)
        while pending:
            node, rows, histogram, depth, low, high = pending.pop()
            split = (
                self._best_split(histogram, low, high)
                if depth < settings.depth
                else None
            )
            if split is None:
                value = (
                    settings.learning_rate
                    * self._fit_leaf(histogram[:, 0].sum(axis=1), low, high)[0]
                )
                self.nodes[node], outputs[rows] = (0, np.inf, node, value), value
                continue
            bin_idx, midpoint = split
            feature = bin_idx // settings.bins
            left = len(self.nodes)
            goes_right = self.cells[rows, feature] > bin_idx
            child_rows = rows[~goes_right], rows[goes_right]
            threshold = _split_midpoint(
                self.features[child_rows[0], feature].max(),
                self.features[child_rows[1], feature].min(),
            )
            self.nodes[node] = (feature, threshold, left, 0.0)
            self.nodes += [None, None]

            smaller_child = int(len(child_rows[1]) < len(child_rows[0]))
            smaller_histogram = self._histogram(child_rows[smaller_child], row_stats)
            for child, sign in enumerate(
                (-self.directions[feature], self.directions[feature])
            ):
                # After a constrained split, bound each subtree's leaf values at the midpoint to preserve monotonicity.
                bounds = (midpoint if sign > 0 else low, midpoint if sign < 0 else high)
                child_histogram = (
                    smaller_histogram
                    if child == smaller_child
                    else histogram - smaller_histogram
                )
                pending.append(
                    (
                        left + child,
                        child_rows[child],
                        child_histogram,
                        depth + 1,
                        *bounds,
                    )
                )
        return outputs

    def _histogram(self, rows: np.ndarray, row_stats: np.ndarray) -> np.ndarray:
        """Sum the gradients, Hessians and row counts by feature and bin."""
        n_features = self.cells.shape[1]
        bin_indices = self.cells[rows].ravel()
        sums = [
            np.bincount(
                bin_indices,
                np.repeat(stat[rows], n_features),
                n_features * self.settings.bins,
            )
            for stat in row_stats
        ]
        return np.reshape(sums, (len(row_stats), n_features, self.settings.bins))

    def _best_split(
        self, histogram: np.ndarray, low: float, high: float
    ) -> tuple[int, float] | None:
        """Return the flat index of the left child's last bin and the midpoint of the child values; None if no split."""
        left_sums = histogram.cumsum(axis=2)
        right_sums = left_sums[:, :, -1:] - left_sums
        (left, left_loss), (right, right_loss) = self._fit_leaf(
            left_sums, low, high
        ), self._fit_leaf(right_sums, low, high)
        is_valid = (
            np.minimum(left_sums[2], right_sums[2]) >= self.settings.min_leaf_rows
        )
        is_valid &= self.directions[:, None] * (right - left) >= 0
        gains = np.where(
            is_valid,
            self._fit_leaf(left_sums[:, 0, -1], low, high)[1] - left_loss - right_loss,
            -np.inf,
        )
        bin_idx = int(gains.round(9).argmax())
        return (
            (bin_idx, (left.flat[bin_idx] + right.flat[bin_idx]) / 2)
            if gains.flat[bin_idx] > self.settings.min_gain
            else None
        )

    def _fit_leaf(
        self, sums: np.ndarray, low: float, high: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the optimal leaf value within the bounds and the resulting change in loss."""
        gradient = sums[0]
        hessian = sums[1] + self.settings.ridge
        value = np.clip(-gradient / hessian, low, high)
        return value, value * (gradient + hessian * value / 2)


def _bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Compute quantile bin edges: half over all values, and half over distinct values to cover rare extremes."""
    if not len(values):
        return values
    quantiles = np.arange(1, n_bins // 2) / (n_bins // 2)
    return np.union1d(
        *(
            np.quantile(sample, quantiles, method="lower")
            for sample in (values, np.unique(values))
        )
    )


def _split_midpoint(lower: float, upper: float) -> float:
    midpoint = (lower + upper) / 2
    return midpoint if midpoint < upper else lower


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
