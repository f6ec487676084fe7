"""What the small numpy networks share: activations, sums by group and the Adam step."""

from __future__ import annotations

import numpy as np

Weights = dict[str, np.ndarray]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def softmax_by_group(x: np.ndarray, starts: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Softmax within each run of rows; starts has the runs' first rows, group each row's run."""
    e = np.exp(x - np.maximum.reduceat(x, starts)[group])
    return e / np.add.reduceat(e, starts)[group]


def dense(rng: np.random.Generator, *shape: int) -> np.ndarray:
    return (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)


class Adam:
    """Adam with decoupled weight decay on matrices."""

    def __init__(self, weights: Weights, rate: float, decay: float = 0.0):
        self.weights, self.rate, self.decay, self.step = weights, rate, decay, 0
        self.mean = {k: np.zeros_like(w) for k, w in weights.items()}
        self.square = {k: np.zeros_like(w) for k, w in weights.items()}

    def update(self, gradients: Weights) -> None:
        self.step += 1
        rate = self.rate * np.sqrt(1 - 0.999**self.step) / (1 - 0.9**self.step)
        for k, g in gradients.items():
            self.mean[k] += 0.1 * (g - self.mean[k])
            self.square[k] += 0.001 * (g * g - self.square[k])
            if self.weights[k].ndim > 1:
                self.weights[k] *= 1 - self.rate * self.decay
            self.weights[k] -= (rate * self.mean[k] / (np.sqrt(self.square[k]) + 1e-8)).astype(np.float32)
