"""Follow-the-regularised-leader training for sparse linear models."""

from __future__ import annotations

import numpy as np


class FtrlProximal:
    """Weights of ``outputs`` linear functions over ``size`` features.

    Every coordinate has its own learning rate, which falls with the gradients it has
    seen. ``l1`` keeps weights at exactly zero until the evidence outweighs it, ``l2``
    shrinks the others.
    """

    def __init__(self, size: int, outputs: int, rate: float, l1: float, l2: float, beta: float = 1.0):
        self.rate, self.l1, self.l2, self.beta = rate, l1, l2, beta
        self.z = np.zeros((size, outputs))
        self.n = np.zeros((size, outputs))

    def weights(self, features: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, n = self.z[features], self.n[features]
        shrunk = np.sign(z) * self.l1 - z
        return np.where(np.abs(z) <= self.l1, 0.0, shrunk / ((self.beta + np.sqrt(n)) / self.rate + self.l2))

    def update(self, features: np.ndarray, weights: np.ndarray, gradient: np.ndarray) -> None:
        """Learn from one example: its distinct features, their weights now and the loss gradient."""
        n = self.n[features]
        grown = n + gradient**2
        self.z[features] += gradient - (np.sqrt(grown) - np.sqrt(n)) / self.rate * weights
        self.n[features] = grown
