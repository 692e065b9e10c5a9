"""Sparse multinomial logistic regression with FTRL-Proximal training and temperature scaling.

The optimiser follows McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013).
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from lendhall.llm.arrays import segment_sums


class SparseRows(NamedTuple):
    """CSR matrix: row ``i`` spans ``offsets[i]:offsets[i + 1]`` of ``columns`` and ``values``."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply by a dense weight matrix of shape ``(num_features, num_classes)``."""
        products = weights.take(self.columns, axis=0)
        products *= self.values[:, None]
        return segment_sums(products, self.offsets, np.float32)


@dataclass(frozen=True)
class Ftrl:
    """Follow-the-regularised-leader with per-weight learning rates and an elastic-net penalty."""

    alpha: float = 2.0
    beta: float = 0.1
    l1: float = 0.02
    l2: float = 0.01
    epochs: int = 2

    def fit(
        self,
        features: SparseRows,
        labels: np.ndarray,
        shape: tuple[int, int],
        seed: int = 0,
    ) -> np.ndarray:
        """Fit weights of shape ``(num_features, num_classes)``. The L1 penalty keeps them sparse."""
        z = np.zeros(shape, np.float32)
        grad_sq_sums = np.zeros(shape, np.float32)
        rng = np.random.default_rng(seed)
        for _ in range(self.epochs):
            for row in rng.permutation(len(labels)):
                row_slice = slice(features.offsets[row], features.offsets[row + 1])
                columns = features.columns[row_slice]
                values = features.values[row_slice]
                prev_z = z.take(columns, 0)
                prev_sq_sums = grad_sq_sums.take(columns, 0)
                prev_norms = np.sqrt(prev_sq_sums)
                weights = self._weights(prev_z, prev_norms)
                errors = softmax(values @ weights)
                errors[labels[row]] -= 1
                gradient = values[:, None] * errors
                grad_sq_sums[columns] = new_sq_sums = prev_sq_sums + gradient**2
                sigma = (np.sqrt(new_sq_sums) - prev_norms) / self.alpha
                z[columns] = prev_z + gradient - sigma * weights
        return self._weights(z, np.sqrt(grad_sq_sums))

    def _weights(self, z: np.ndarray, grad_norms: np.ndarray) -> np.ndarray:
        soft_thresholded = np.clip(z, -self.l1, self.l1) - z
        return soft_thresholded / ((self.beta + grad_norms) / self.alpha + self.l2)


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Find the temperature that minimises cross-entropy on held-out logits.

    Label smoothing allows for one more error than was observed, which keeps the result finite when
    every prediction is correct. The loss is convex in the inverse temperature, so bisection finds
    the minimum.
    """
    num_examples, num_classes = logits.shape
    if not num_examples:
        return 1.0
    smoothing = 1 / (num_examples + 2)
    targets = np.full(logits.shape, smoothing / num_classes)
    targets[np.arange(num_examples), labels] += 1 - smoothing
    low, high = 0.01, 100.0
    while high > 1.001 * low:
        mid = (low * high) ** 0.5
        is_overconfident = np.sum((softmax(logits / mid) - targets) * logits) > 0
        low, high = (mid, high) if is_overconfident else (low, mid)
    return high
