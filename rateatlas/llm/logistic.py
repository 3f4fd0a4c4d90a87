"""Sparse multinomial logistic regression for a bounded number of examples."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

TEMPERATURES = np.geomspace(0.05, 20, 121)


class Example(NamedTuple):
    """A sparse example: distinct feature indices, their values, and the true class index."""

    features: np.ndarray
    values: np.ndarray
    label: int


def log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=-1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=-1, keepdims=True))


@dataclass(frozen=True)
class Ftrl:
    """Follow-the-regularised-leader (McMahan et al., 2013) trainer with an elastic-net penalty."""

    rate: float = 1.0
    smoothing: float = 0.1
    l1: float = 0.01
    l2: float = 0.01
    epochs: int = 2

    def _leader(self, z: np.ndarray, grad_sq_sum: np.ndarray) -> np.ndarray:
        """Return the weights minimising the regularised loss so far; zero where ``|z| <= l1``."""
        thresholded = np.clip(z, -self.l1, self.l1) - z
        return thresholded / (
            (self.smoothing + np.sqrt(grad_sq_sum)) / self.rate + self.l2
        )

    def fit(
        self, examples: Sequence[Example], n_features: int, n_classes: int
    ) -> np.ndarray:
        """Train on the examples in order and return an ``(n_features, n_classes)`` weight array."""
        z, grad_sq_sum = np.zeros((2, n_features, n_classes), np.float32)
        for features, values, label in list(examples) * self.epochs:
            old_z = z.take(features, 0)
            old_grad_sq_sum = grad_sq_sum.take(features, 0)
            weights = self._leader(old_z, old_grad_sq_sum)
            error = np.exp(log_softmax(values @ weights))
            error[label] -= 1
            gradient = np.outer(values, error)
            new_grad_sq_sum = old_grad_sq_sum + gradient**2
            sigma = (np.sqrt(new_grad_sq_sum) - np.sqrt(old_grad_sq_sum)) / self.rate
            z[features] = old_z + gradient - sigma * weights
            grad_sq_sum[features] = new_grad_sq_sum
        return self._leader(z, grad_sq_sum)


def fit_temperature(weights: np.ndarray, examples: Sequence[Example]) -> float:
    """Return the softmax temperature that maximises held-out likelihood, or 1 without examples.

    As in Platt scaling, labels are smoothed with a pseudocount of one, so that perfectly
    classified examples do not lead to unbounded confidence.
    """
    if not examples:
        return 1.0
    logits = np.array([values @ weights[features] for features, values, _ in examples])
    smoothing = 1 / (len(examples) + 2)
    n_classes = weights.shape[1]
    one_hot = np.eye(n_classes)[[example.label for example in examples]]
    targets = (1 - smoothing) * one_hot + smoothing / n_classes
    return float(
        max(TEMPERATURES, key=lambda t: (targets * log_softmax(logits / t)).sum())
    )
