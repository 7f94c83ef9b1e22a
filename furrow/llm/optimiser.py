"""Gradient descent for small models trained on bounded samples."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

_MEAN_MEMORY, _SQUARE_MEMORY = 0.9, 0.99


class Adam:
    """Adam (Kingma and Ba, 2015) with linear learning rate decay to zero. Updates ``parameters`` in place."""

    def __init__(self, parameters: Sequence[np.ndarray], rate: float, n_steps: int):
        self._state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._rates = enumerate(
            np.linspace(rate, 0, n_steps, endpoint=False).tolist(), start=1
        )

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        step, rate = next(self._rates)
        rate *= (1 - _SQUARE_MEMORY**step) ** 0.5 / (1 - _MEAN_MEMORY**step)
        for (param, first_moment, second_moment), gradient in zip(
            self._state, gradients, strict=True
        ):
            first_moment += (1 - _MEAN_MEMORY) * (gradient - first_moment)
            second_moment += (1 - _SQUARE_MEMORY) * (gradient**2 - second_moment)
            param -= rate * first_moment / (np.sqrt(second_moment) + 1e-8)
