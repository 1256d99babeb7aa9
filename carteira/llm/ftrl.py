"""Follow-the-regularised-leader (proximal) regression on sparse rows.

Every coefficient has its own learning rate, which falls with the gradients it
has seen.  The L1 penalty keeps a coefficient at exactly 0 until its evidence
outweighs it, the L2 penalty shrinks the others.
"""

from collections.abc import Sequence

import numpy as np


class FtrlRegression:
    """Logistic regression (``classes`` = 1) or multinomial regression."""

    def __init__(self, features: int, classes: int, alpha: float = 0.1, beta: float = 1.0,
                 l1: float = 1.0, l2: float = 1.0):
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        self.leader = np.zeros((features, classes))
        self.squares = np.zeros((features, classes))

    def _weights(self, leader: np.ndarray, squares: np.ndarray) -> np.ndarray:
        rate = (self.beta + np.sqrt(squares)) / self.alpha + self.l2
        return np.where(np.abs(leader) > self.l1,
                        (np.sign(leader) * self.l1 - leader) / rate, 0.0)

    @property
    def weights(self) -> np.ndarray:
        return self._weights(self.leader, self.squares).astype(np.float32)

    def update(self, index: np.ndarray, values: np.ndarray, target: np.ndarray) -> None:
        """Learn from one row: its nonzero features, their values, its label
        (one-hot, or 0/1 for a single class)."""
        leader, squares = self.leader[index], self.squares[index]
        weights = self._weights(leader, squares)
        slope = np.outer(values, probabilities(values @ weights) - target)
        grown = squares + slope * slope
        change = (np.sqrt(grown) - np.sqrt(squares)) / self.alpha
        self.leader[index] = leader + slope - change * weights
        self.squares[index] = grown

    def fit(self, rows: Sequence[tuple[np.ndarray, np.ndarray, np.ndarray]], epochs: int,
            seed: int = 0) -> "FtrlRegression":
        order = np.random.default_rng(seed)
        for _ in range(epochs):
            for i in order.permutation(len(rows)):
                self.update(*rows[i])
        return self


def probabilities(margins: np.ndarray) -> np.ndarray:
    """Softmax over the last axis; the logistic function if it has length 1."""
    if margins.shape[-1] == 1:
        return 1.0 / (1.0 + np.exp(-np.clip(margins, -50, 50)))
    powers = np.exp(margins - margins.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)
