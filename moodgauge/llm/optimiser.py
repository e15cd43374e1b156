"""Adam for small models whose weights are numpy arrays by name."""

from __future__ import annotations

import numpy as np


class Adam:
    """Changes weights in place against their slopes, with a little decay."""

    def __init__(self, weights: dict[str, np.ndarray], decay: float = 1e-4):
        self.weights, self.decay, self.step = weights, decay, 0
        self.first = {name: np.zeros_like(w) for name, w in weights.items()}
        self.second = {name: np.zeros_like(w) for name, w in weights.items()}

    def apply(self, slopes: dict[str, np.ndarray], pace: float) -> None:
        self.step += 1
        for name, slope in slopes.items():
            slope = slope + self.decay * self.weights[name]
            self.first[name] += 0.1 * (slope - self.first[name])
            self.second[name] += 0.001 * (slope**2 - self.second[name])
            size = np.sqrt(self.second[name] / (1 - 0.999**self.step)) + 1e-8
            self.weights[name] -= pace / (1 - 0.9**self.step) * self.first[name] / size
