"""Probability calibration for raw classifier margins."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import tanh

_NEWTON_STEPS = 100
_RIDGE_PENALTY = 1e-4


def logistic(values: np.ndarray) -> np.ndarray:
    """Map log odds to probabilities, without overflow."""
    return 0.5 * (1 + np.tanh(values / 2))


@dataclass(frozen=True)
class Sigmoid:
    """A logistic calibrator that maps a margin to the positive-class probability."""

    slope: float = 0.0
    intercept: float = 0.0

    @classmethod
    def fit(cls, margins: Sequence[float], labels: Sequence[bool]) -> "Sigmoid":
        """Fit on held-out margins using Platt scaling (Platt, 1999).

        The targets are smoothed, so the fit stays finite if the classes are separable or one is
        missing. With empty input, the model always predicts 0.5.
        """
        margins = np.asarray(margins, float)
        labels = np.asarray(labels, bool)
        if not len(labels):
            return cls()
        targets = np.where(
            labels, 1 - 1 / (labels.sum() + 2), 1 / ((~labels).sum() + 2)
        )
        mean = margins.mean()
        std = margins.std() if np.ptp(margins) else 1.0
        inputs = np.column_stack([(margins - mean) / std, np.ones(len(labels))])

        def loss(weights: np.ndarray) -> float:
            logits = inputs @ weights
            return (
                np.logaddexp(0, logits) - targets * logits
            ).sum() + _RIDGE_PENALTY * weights @ weights / 2

        weights = np.zeros(2)
        for _ in range(_NEWTON_STEPS):
            probs = logistic(inputs @ weights)
            gradient = inputs.T @ (probs - targets) + _RIDGE_PENALTY * weights
            hessian = (
                inputs.T * probs * (1 - probs)
            ) @ inputs + _RIDGE_PENALTY * np.eye(2)
            step = np.linalg.solve(hessian, gradient)
            while loss(weights - step) > loss(weights):
                step /= 2
            weights -= step
            if np.abs(step).max() < 1e-9:
                break
        slope = weights[0] / std
        return cls(float(slope), float(weights[1] - slope * mean))

    def of_values(self, margins: np.ndarray) -> np.ndarray:
        """Return calibrated probabilities for a NumPy array of margins."""
        return logistic(self.slope * margins + self.intercept)

    def of_column(self, margin: Column) -> Column:
        """Return the calibrated probability for a margin column."""
        return 0.5 * (1 + tanh((self.slope * margin + self.intercept) / 2))
