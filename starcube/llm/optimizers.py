"""NumPy optimizers for training small models on a bounded sample."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates the parameter arrays in place."""

    def __init__(self, parameters: Sequence[np.ndarray]):
        self._state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._steps = 0

    def step(self, gradients: Sequence[np.ndarray], rate: float) -> None:
        self._steps += 1
        rate *= (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for (param, first_moment, second_moment), gradient in zip(
            self._state, gradients, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient * gradient - second_moment)
            param -= rate * first_moment / (np.sqrt(second_moment) + 1e-8)


def dual_coordinate_descent(
    rows: Sequence[tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    costs: np.ndarray,
    n_features: int,
    *,
    tolerance: float = 0.05,
    max_epochs: int = 30,
) -> np.ndarray:
    """Return linear SVM weights that minimize half the squared L2 norm plus the hinge loss (Hsieh et al., 2008).

    Each row is a sparse vector of (unique feature indices, values). ``labels`` are -1 or 1, and ``costs`` are per-row
    loss weights. Stops early when no row's projected gradient exceeds ``tolerance``.
    """
    weights = np.zeros(n_features)
    duals = np.zeros(len(rows))
    squared_norms = [max(float(values @ values), 1e-12) for _, values in rows]
    rng = np.random.default_rng(0)
    for _ in range(max_epochs):
        max_gradient = 0.0
        for i in rng.permutation(len(rows)).tolist():
            features, values = rows[i]
            gradient = labels[i] * (weights.take(features) @ values) - 1
            delta = (
                min(max(duals[i] - gradient / squared_norms[i], 0), costs[i]) - duals[i]
            )
            if delta:
                max_gradient = max(max_gradient, abs(gradient))
                duals[i] += delta
                weights[features] += delta * labels[i] * values
        if max_gradient <= tolerance:
            break
    return weights
