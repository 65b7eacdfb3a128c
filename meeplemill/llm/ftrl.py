"""Sparse multinomial logistic regression, trained with follow-the-regularised-leader (FTRL).

The per-coordinate update follows McMahan et al., "Ad Click Prediction: a View from the
Trenches" (KDD 2013).
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_ROWS_PER_UPDATE = 8
_TEMPERATURES = np.geomspace(0.05, 20, 241)


class SparseRows(NamedTuple):
    """A sparse matrix of ``count`` rows in coordinate (COO) format, sorted by row."""

    count: int
    rows: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply by a (class, feature) weight matrix and return the logits for each row."""
        products = (
            class_weights[self.features] * self.values for class_weights in weights
        )
        return np.column_stack(
            [np.bincount(self.rows, terms, self.count) for terms in products]
        )


@dataclass(frozen=True)
class Ftrl:
    """An FTRL optimiser with a learning rate scale and offset, and elastic-net penalties.

    The state is an array of two (class, feature) matrices: the sums of adjusted gradients and
    the sums of squared gradients.
    """

    alpha: float = 1.0
    beta: float = 0.05
    l1: float = 0.002
    l2: float = 0.01

    def weights(self, state: np.ndarray) -> np.ndarray:
        """Compute weights from the state. They are exactly zero where the L1 penalty dominates."""
        grad_sums, sq_sums = state
        thresholded = np.sign(grad_sums) * np.maximum(np.abs(grad_sums) - self.l1, 0)
        return -thresholded / ((self.beta + np.sqrt(sq_sums)) / self.alpha + self.l2)

    def learn(
        self, state: np.ndarray, examples: SparseRows, labels: np.ndarray
    ) -> None:
        """Update the state in place, processing the examples in order in mini-batches."""
        for start in range(0, examples.count, _ROWS_PER_UPDATE):
            batch_labels = labels[start : start + _ROWS_PER_UPDATE]
            entries = slice(
                *np.searchsorted(examples.rows, [start, start + _ROWS_PER_UPDATE])
            )
            active, columns = np.unique(examples.features[entries], return_inverse=True)
            batch = np.zeros((len(batch_labels), len(active)), np.float32)
            batch[examples.rows[entries] - start, columns] = examples.values[entries]

            grad_sums, sq_sums = active_state = state[:, :, active]
            weights = self.weights(active_state)
            errors = np.exp(log_softmax(batch @ weights.T))
            errors[np.arange(len(batch_labels)), batch_labels] -= 1
            gradient = errors.T @ batch
            new_sq_sums = sq_sums + gradient**2
            rate_change = (np.sqrt(new_sq_sums) - np.sqrt(sq_sums)) / self.alpha
            state[:, :, active] = (
                grad_sums + gradient - rate_change * weights,
                new_sq_sums,
            )


def log_softmax(logits: np.ndarray) -> np.ndarray:
    """Return the class log-probabilities for each row."""
    shifted = logits - logits.max(axis=1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=1, keepdims=True))


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the softmax temperature that best fits held-out examples, or 1 if there are none.

    Applies label smoothing equivalent to one example, since perfect predictions would otherwise
    drive the temperature to zero.
    """
    if not len(labels):
        return 1.0
    smoothing = 1 / (len(labels) + 1)
    targets = np.full(logits.shape, smoothing / logits.shape[1])
    targets[np.arange(len(labels)), labels] += 1 - smoothing
    scores = [
        np.sum(targets * log_softmax(logits / temperature))
        for temperature in _TEMPERATURES
    ]
    return float(_TEMPERATURES[np.argmax(scores)])
