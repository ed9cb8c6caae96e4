"""The update rule for full-batch gradient descent."""

import math
from dataclasses import dataclass

import numpy as np

# Feature weights start at 0 and the intercept at 1, as in MLlib's gradient descent.
INITIAL_INTERCEPT = 1.0


@dataclass(frozen=True)
class GradientDescent:
    """Optimizer for L2-regularized logistic regression: `steps` updates with learning rate `step_size / sqrt(t)`.

    Features are not scaled, and the intercept is regularized like any other weight.
    """

    steps: int = 50
    step_size: float = 1.0
    l2: float = 1e-6

    def update(
        self, weights: np.ndarray, gradient_sum: np.ndarray, num_examples: int, t: int
    ) -> np.ndarray:
        """Return the weights after step `t` (1-based). With no examples, only the L2 penalty is applied."""
        learning_rate = self.step_size / math.sqrt(t)
        return weights * (1 - learning_rate * self.l2) - learning_rate * (
            gradient_sum / max(num_examples, 1)
        )

    def shrinkage(self) -> float:
        """Return the cumulative weight decay factor over all steps for a feature that never occurs."""
        return math.prod(
            1 - self.step_size / math.sqrt(t) * self.l2
            for t in range(1, self.steps + 1)
        )


def initial_weights(width: int) -> np.ndarray:
    return np.concatenate([[INITIAL_INTERCEPT], np.zeros(width)])
