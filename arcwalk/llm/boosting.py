"""Gradient-boosted decision trees for binary classification, with monotonic constraints (Chen and Guestrin, 2016)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_MAX_BINS = 64
_L2 = 1.0
_MIN_LEAF_ROWS = 3
_MIN_SPLIT_GAIN = 0.5


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


@dataclass(frozen=True)
class Forest:
    """A tree ensemble stored as flat node arrays.

    A row moves to node ``left`` if its ``feature`` is at most ``threshold``, and to ``left + 1`` otherwise. Leaves
    have an infinite threshold and point to themselves, so traversal is branchless and always takes ``depth`` steps.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    bias: float

    @classmethod
    def constant(cls, bias: float) -> Forest:
        """Return a forest with no trees that predicts the log-odds ``bias`` for every row."""
        empty = np.zeros(0, np.int64)
        return cls(empty, np.zeros(0), empty, np.zeros(0), empty, 0, bias)

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of ``features``."""
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            nodes = self.left[nodes] + (
                np.take_along_axis(features, self.feature[nodes], 1)
                > self.threshold[nodes]
            )
        return sigmoid(self.bias + self.value[nodes].sum(axis=1))


class _Split(NamedTuple):
    feature: int
    last_left_bin: int
    middle: float


def fit_forest(
    features: np.ndarray,
    labels: np.ndarray,
    monotone_constraints: Sequence[int],
    *,
    trees: int = 60,
    depth: int = 4,
    learning_rate: float = 0.3,
) -> Forest:
    """Fit histogram-based gradient-boosted trees with logistic loss.

    Predictions are non-decreasing in features where ``monotone_constraints`` is 1, and non-increasing where it is -1.
    """
    constraints = np.asarray(monotone_constraints)
    bin_edges = [_compute_bin_thresholds(column) for column in features.T]
    bins = np.column_stack(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, features.T)]
    )
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    margins = np.full(len(labels), bias)
    nodes: list[tuple[int, float, int, float] | None] = []
    roots = []
    for _ in range(trees):
        probabilities = sigmoid(margins)
        residuals = labels - probabilities
        hessians = probabilities * (1 - probabilities)
        roots.append(len(nodes))
        nodes.append(None)
        stack = [(roots[-1], np.arange(len(labels)), (-np.inf, np.inf), depth)]
        while stack:
            node, rows, bounds, remaining_depth = stack.pop()
            split = (
                _find_best_split(
                    bins[rows], residuals[rows], hessians[rows], constraints, bounds
                )
                if remaining_depth
                else None
            )
            if split is None:
                leaf_value = (
                    learning_rate
                    * _fit_leaf(residuals[rows].sum(), hessians[rows].sum(), bounds)[0]
                )
                nodes[node] = (0, np.inf, node, leaf_value)
                margins[rows] += leaf_value
                continue
            nodes[node] = (
                split.feature,
                bin_edges[split.feature][split.last_left_bin],
                len(nodes),
                0.0,
            )
            left_mask = bins[rows, split.feature] <= split.last_left_bin
            # To preserve monotonicity, all leaves on one side of a constrained split must stay on that side of the midpoint.
            low = (bounds[0], split.middle)
            high = (split.middle, bounds[1])
            bounds_per_child = {0: (bounds, bounds), 1: (low, high), -1: (high, low)}[
                constraints[split.feature]
            ]
            for child_mask, child_bounds in zip(
                (left_mask, ~left_mask), bounds_per_child
            ):
                stack.append(
                    (len(nodes), rows[child_mask], child_bounds, remaining_depth - 1)
                )
                nodes.append(None)
    return Forest(*map(np.array, zip(*nodes)), np.array(roots), depth, bias)


def _compute_bin_thresholds(column: np.ndarray) -> np.ndarray:
    """Return fewer than ``_MAX_BINS`` thresholds: midpoints of adjacent values at quantiles and in the widest gaps."""
    values = np.unique(column)
    quantile_idx = np.searchsorted(
        values,
        np.quantile(column, np.linspace(0, 1, 3 * _MAX_BINS // 4), method="lower"),
    )
    gap_idx = np.argsort(-np.diff(values), kind="stable")[: _MAX_BINS // 4]
    lower_idx = np.union1d(quantile_idx[quantile_idx < len(values) - 1], gap_idx)
    return (values[lower_idx] + values[lower_idx + 1]) / 2


def _fit_leaf(
    residual_sum: np.ndarray, hessian_sum: np.ndarray, bounds: tuple[float, float]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the optimal leaf value clipped to ``bounds``, and the resulting loss reduction."""
    value = np.clip(residual_sum / (hessian_sum + _L2), *bounds)
    return value, value * residual_sum - 0.5 * value**2 * (hessian_sum + _L2)


def _find_best_split(
    bins: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    constraints: np.ndarray,
    bounds: tuple[float, float],
) -> _Split | None:
    num_features = bins.shape[1]
    flat_bins = (bins + _MAX_BINS * np.arange(num_features)).ravel()
    weights = (
        None,
        np.repeat(residuals, num_features),
        np.repeat(hessians, num_features),
    )
    left = np.array(
        [
            np.bincount(flat_bins, w, num_features * _MAX_BINS)
            .reshape(num_features, _MAX_BINS)
            .cumsum(axis=1)
            for w in weights
        ]
    )
    right = left[:, :, -1:] - left
    (left_value, left_gain), (right_value, right_gain) = _fit_leaf(
        *left[1:], bounds
    ), _fit_leaf(*right[1:], bounds)
    is_valid = np.minimum(left[0], right[0]) >= _MIN_LEAF_ROWS
    is_valid &= constraints[:, None] * (right_value - left_value) >= 0
    gains = np.where(
        is_valid,
        left_gain + right_gain - _fit_leaf(residuals.sum(), hessians.sum(), bounds)[1],
        0,
    )
    best = np.unravel_index(gains.argmax(), gains.shape)
    return (
        _Split(*best, (left_value[best] + right_value[best]) / 2)
        if gains[best] >= _MIN_SPLIT_GAIN
        else None
    )
