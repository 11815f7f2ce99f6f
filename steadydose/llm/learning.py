"""Shared utilities for the two small neural networks."""

import numpy as np

Weights = dict[str, np.ndarray]


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def init_weights(rng: np.random.Generator, std: float, *shape: int) -> np.ndarray:
    """Sample initial weights from a zero-mean normal distribution."""
    return std * rng.standard_normal(shape, np.float32)


class Adam:
    """Adam optimiser with a learning rate that decays linearly to zero over ``total_steps``."""

    def __init__(self, weights: Weights, learning_rate: float, total_steps: int):
        self._weights = weights
        self._rate = learning_rate
        self._steps = total_steps
        self._taken = 0
        self._means = {name: np.zeros_like(values) for name, values in weights.items()}
        self._squares = {
            name: np.zeros_like(values) for name, values in weights.items()
        }

    def step(self, gradients: Weights) -> None:
        """Update the weights in place."""
        learning_rate = self._rate * (1 - self._taken / self._steps)
        self._taken += 1
        for name, gradient in gradients.items():
            self._means[name] += 0.1 * (gradient - self._means[name])
            self._squares[name] += 0.001 * (gradient**2 - self._squares[name])
            first_moment = self._means[name] / (1 - 0.9**self._taken)
            second_moment = self._squares[name] / (1 - 0.999**self._taken)
            self._weights[name] -= (
                learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
            )
