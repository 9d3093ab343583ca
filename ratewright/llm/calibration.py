"""Convert a classifier's raw margin to a probability using Platt scaling."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from ratewright.functions.vectors import sql_double

_MAX_ITERATIONS = 100


@dataclass(frozen=True)
class Calibration:
    """The logistic curve ``1 / (1 + exp(-(slope * margin + offset)))``."""

    slope: float
    offset: float

    def probability(self, margin: str) -> str:
        """Return SQL for the probability of label 1, given a SQL expression for the margin."""
        return f"(1D / (1D + exp(-({sql_double(self.slope)} * ({margin}) + {sql_double(self.offset)}))))"


def fit_calibration(
    margins: Sequence[float],
    labels: Sequence[int],
    weights: Sequence[float] | None = None,
) -> Calibration:
    """Fit the calibration curve to the margins of held-out examples.

    Labels are smoothed with one pseudo-count per class, which keeps the slope finite when the classes are
    separable. With no examples, every margin maps to probability 0.5.
    """
    if not len(margins):
        return Calibration(0.0, 0.0)
    is_positive = np.asarray(labels, bool)
    targets = np.where(
        is_positive, 1 - 1 / (is_positive.sum() + 2), 1 / ((~is_positive).sum() + 2)
    )
    weights = np.ones(len(targets)) if weights is None else np.asarray(weights, float)
    design = np.column_stack([margins, np.ones(len(targets))])

    def log_loss(parameters: np.ndarray) -> float:
        logits = design @ parameters
        return weights @ (np.logaddexp(0, logits) - targets * logits)

    coefficients = np.zeros(2)
    for _ in range(_MAX_ITERATIONS):
        probabilities = (1 + np.tanh(design @ coefficients / 2)) / 2
        hessian = design.T * (weights * probabilities * (1 - probabilities)) @ design
        step = np.linalg.lstsq(
            hessian, design.T @ (weights * (targets - probabilities))
        )[0]
        while log_loss(coefficients + step) > log_loss(coefficients):
            step /= 2
        coefficients += step
        if np.abs(step).max() < 1e-9:
            break
    return Calibration(*coefficients.tolist())
