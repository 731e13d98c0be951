"""Numerical helpers and optimisers shared by the small models."""

from __future__ import annotations

import numpy as np


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015). Updates parameters in place."""

    def __init__(self, *parameters: np.ndarray) -> None:
        self._states = [
            (parameter, np.zeros_like(parameter), np.zeros_like(parameter))
            for parameter in parameters
        ]
        self._steps = 0

    def step(self, learning_rate: float, *gradients: np.ndarray) -> None:
        """Apply one gradient update to each parameter."""
        self._steps += 1
        bias_corrected_rate = (
            learning_rate * (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        )
        for (parameter, first_moment, second_moment), gradient in zip(
            self._states, gradients, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            parameter -= (
                bias_corrected_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
            )


class GroupLassoAdam:
    """Adam with one step size per row of a weight table, followed by group-lasso soft thresholding of each row."""

    def __init__(self, table: np.ndarray, penalties: np.ndarray) -> None:
        self._table = table
        self._penalties = penalties[:, None]
        self._mean = np.zeros_like(table)
        self._square = np.zeros((len(table), 1))
        self._steps = 0

    def step(self, learning_rate: float, gradient: np.ndarray) -> None:
        """Apply one proximal gradient update. A zero row stays zero while its gradient norm is within its penalty."""
        self._steps += 1
        self._mean += (gradient - self._mean) / min(self._steps, 5)
        self._square += (
            np.square(gradient).sum(axis=1, keepdims=True) - self._square
        ) / min(self._steps, 10)
        step_sizes = learning_rate / (np.sqrt(self._square) + 1e-12)
        self._table -= step_sizes * self._mean
        row_norms = np.linalg.norm(self._table, axis=1, keepdims=True)
        self._table *= (row_norms - step_sizes * self._penalties).clip(
            0
        ) / row_norms.clip(1e-300)
