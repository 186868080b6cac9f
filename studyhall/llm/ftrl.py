"""Online logistic regression with FTRL-Proximal (McMahan et al., 2013)."""

from dataclasses import dataclass

import numpy as np


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


@dataclass(frozen=True)
class FtrlSettings:
    """FTRL hyperparameters.

    The per-coordinate learning rate is ``alpha / (beta + norm of past gradients)``. A weight stays 0 until the
    magnitude of its adjusted gradient sum ``z`` exceeds ``l1``.
    """

    alpha: float = 3.0
    beta: float = 0.05
    l1: float = 0.1
    l2: float = 0.001


class FtrlLearner:
    """Maintains two accumulators per coordinate and derives the weights from them in closed form."""

    def __init__(self, size: int, settings: FtrlSettings):
        self._settings = settings
        self._pull = np.zeros(size)
        self._squared_gradients = np.zeros(size)

    def weights(self) -> np.ndarray:
        return self._solve(self._pull, np.sqrt(self._squared_gradients))

    def learn(self, indices: np.ndarray, values: np.ndarray, label: int) -> None:
        """Update the model with one sparse example. Feature indices must be distinct."""
        z = self._pull.take(indices)
        squared_sums = self._squared_gradients.take(indices)
        norms = np.sqrt(squared_sums)
        weights = self._solve(z, norms)
        gradients = (sigmoid((weights * values).sum()) - label) * values
        squared_sums += gradients * gradients
        self._pull[indices] = (
            z
            + gradients
            - (np.sqrt(squared_sums) - norms) / self._settings.alpha * weights
        )
        self._squared_gradients[indices] = squared_sums

    def _solve(self, z: np.ndarray, norms: np.ndarray) -> np.ndarray:
        settings = self._settings
        return (z.clip(-settings.l1, settings.l1) - z) / (
            (settings.beta + norms) / settings.alpha + settings.l2
        )
