"""Adam optimizer (Kingma and Ba, 2015) for named NumPy arrays."""

import numpy as np

Weights = dict[str, np.ndarray]

_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.99


class Adam:
    """Updates weights in place. `damping` is Adam's epsilon: gradients smaller than it produce only small updates."""

    def __init__(self, weights: Weights, damping: float) -> None:
        self._weights = weights
        self._damping = damping
        self._steps = 0
        self._means = {name: np.zeros_like(values) for name, values in weights.items()}
        self._squares = {
            name: np.zeros_like(values) for name, values in weights.items()
        }

    def step(
        self,
        gradients: Weights,
        learning_rate: float,
        row_indices: dict[str, np.ndarray] | None = None,
    ) -> None:
        """Apply one update. Gradients for arrays in `row_indices` cover only those rows, which must be unique."""
        self._steps += 1
        learning_rate *= (1 - _SQUARE_DECAY**self._steps) ** 0.5 / (
            1 - _MEAN_DECAY**self._steps
        )
        for name, gradient in gradients.items():
            rows = (row_indices or {}).get(name, slice(None))
            first_moment = (
                _MEAN_DECAY * self._means[name][rows] + (1 - _MEAN_DECAY) * gradient
            )
            second_moment = (
                _SQUARE_DECAY * self._squares[name][rows]
                + (1 - _SQUARE_DECAY) * gradient * gradient
            )
            self._means[name][rows], self._squares[name][rows] = (
                first_moment,
                second_moment,
            )
            self._weights[name][rows] -= (
                learning_rate * first_moment / (np.sqrt(second_moment) + self._damping)
            )
