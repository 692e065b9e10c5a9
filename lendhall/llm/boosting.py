"""Gradient-boosted trees for binary classification, with monotonic constraints."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from lendhall.llm.arrays import sigmoid


@dataclass(frozen=True)
class Forest:
    """A tree ensemble with all nodes stored in flat arrays.

    A row moves from a node to ``left`` if its ``feature`` is at most ``threshold``, and to
    ``left + 1`` otherwise. A leaf is its own left child and has an infinite threshold, so
    traversal can be vectorised across all rows and trees.
    """

    bias: float
    depth: int
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            feature_values = np.take_along_axis(features, self.feature[nodes], axis=1)
            nodes = self.left[nodes] + (feature_values > self.threshold[nodes])
        return sigmoid(self.bias + self.value[nodes].sum(axis=1))


class _Node(NamedTuple):
    feature: int
    threshold: float
    left: int
    value: float


class _Split(NamedTuple):
    feature: int
    last_bin: int
    middle: float


@dataclass(frozen=True)
class Booster:
    """Newton boosting with logistic loss and histogram-based split finding."""

    trees: int = 80
    depth: int = 3
    learning_rate: float = 0.15
    ridge: float = 1.0
    bins: int = 128

    def fit(
        self, features: np.ndarray, labels: np.ndarray, constraints: Sequence[int]
    ) -> Forest:
        """Fit a forest. With no training examples, it predicts 0.5 for every row.

        Args:
            constraints: Monotonic constraint per feature: 1 if the probability must be
                non-decreasing in the feature, -1 if non-increasing, and 0 if unconstrained.
        """
        bin_edges = [self._cuts(column) for column in features.T]
        binned = np.stack(
            [
                np.searchsorted(edges, column)
                for edges, column in zip(bin_edges, features.T)
            ]
        )
        bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        logits = np.full(len(labels), bias)
        nodes = []
        roots = []
        for _ in range(self.trees):
            roots.append(len(nodes))
            probs = sigmoid(logits)
            grad_hess = np.stack([probs - labels, probs * (1 - probs)])
            logits += self._grow(
                nodes, binned, bin_edges, grad_hess, np.array(constraints)
            )
        return Forest(bias, self.depth, np.array(roots), *map(np.array, zip(*nodes)))

    def _cuts(self, column: np.ndarray) -> np.ndarray:
        """Return bin edges near the quantiles, each midway between two observed values."""
        values = np.unique(column)
        midpoints = (values[:-1] + values[1:]) / 2
        if len(midpoints) < self.bins:
            return midpoints
        quantiles = np.quantile(
            column, np.arange(1, self.bins) / self.bins, method="lower"
        )
        return np.unique(
            midpoints.take(np.searchsorted(values, quantiles), mode="clip")
        )

    def _grow(
        self,
        nodes: list[_Node],
        binned: np.ndarray,
        bin_edges: list[np.ndarray],
        grad_hess: np.ndarray,
        constraints: np.ndarray,
    ) -> np.ndarray:
        """Grow one tree breadth-first, append it to ``nodes`` and return each example's leaf value.

        A split on a constrained feature divides the allowed range of leaf values between its
        children, so deeper splits cannot violate monotonicity.
        """
        root = len(nodes)
        values = np.zeros(binned.shape[1])
        queue = [(np.arange(len(values)), self.depth, (-np.inf, np.inf))]
        for rows, remaining_depth, bounds in queue:
            node_grad_hess = grad_hess[:, rows]
            split = (
                self._best_split(binned[:, rows], node_grad_hess, constraints, bounds)
                if remaining_depth
                else None
            )
            if split is None:
                value = self.learning_rate * float(
                    self._step(node_grad_hess.sum(axis=1), bounds)[0]
                )
                values[rows] = value
                nodes.append(_Node(0, np.inf, len(nodes), value))
                continue
            threshold = bin_edges[split.feature][split.last_bin]
            nodes.append(_Node(split.feature, threshold, root + len(queue), 0.0))
            lower = (bounds[0], split.middle)
            upper = (split.middle, bounds[1])
            bounds_by_constraint = {
                1: (lower, upper),
                -1: (upper, lower),
                0: (bounds, bounds),
            }
            goes_left = binned[split.feature, rows] <= split.last_bin
            for mask, child_bounds in zip(
                (goes_left, ~goes_left),
                bounds_by_constraint[constraints[split.feature]],
            ):
                queue.append((rows[mask], remaining_depth - 1, child_bounds))
        return values

    def _best_split(
        self,
        binned: np.ndarray,
        grad_hess: np.ndarray,
        constraints: np.ndarray,
        bounds: tuple[float, float],
    ) -> _Split | None:
        histograms = [
            [np.bincount(bin_ids, weights, self.bins) for bin_ids in binned]
            for weights in grad_hess
        ]
        left_sums = np.cumsum(histograms, axis=2)
        totals = left_sums[:, :, -1:]
        left, left_gain = self._step(left_sums, bounds)
        right, right_gain = self._step(totals - left_sums, bounds)
        gains = left_gain + right_gain - self._step(totals, bounds)[1]
        gains[constraints[:, None] * (right - left) < 0] = 0
        best = np.unravel_index(gains.argmax(), gains.shape)
        return (
            _Split(*best, (left[best] + right[best]) / 2)
            if gains[best] > 1e-9
            else None
        )

    def _step(
        self, sums: np.ndarray, bounds: tuple[float, float]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the clipped Newton step and its loss reduction, given gradient and Hessian sums."""
        gradient, hessian = sums[0], sums[1] + self.ridge
        value = np.clip(-gradient / hessian, *bounds)
        return value, -value * (gradient + hessian * value / 2)
