"""A small logistic regression: fitted on a bounded sample, applied as a column expression."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass
class Logistic:
    """log-odds = bias + weights . features"""

    bias: float
    weights: np.ndarray

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        return self.bias + x @ self.weights

    def log_odds_of(self, features: Sequence[Column]) -> Column:
        """The same for feature columns, evaluated by Spark without Python."""
        total = F.lit(float(self.bias))
        for weight, feature in zip(self.weights, features):
            total = total + feature * float(weight)
        return total


def probability(log_odds: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(log_odds, -500, 500)))


def fit(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, tol: float = 1e-8) -> Logistic:
    """Fit to labels between 0 and 1 by Newton steps until the weights change less than `tol`.

    Features are standardised first; `ridge` holds their weights back, not the bias. Rows
    must not be empty.
    """
    mean, scale = x.mean(axis=0), x.std(axis=0)
    scale[scale < 1e-12] = np.inf  # a constant feature gets no weight
    z = np.column_stack([np.ones(len(x)), (x - mean) / scale])
    penalty = np.diag([1e-6, *[ridge] * x.shape[1]])
    beta = np.zeros(z.shape[1])
    loss = np.inf
    while True:
        p = probability(z @ beta)
        gradient = z.T @ (y - p) - penalty @ beta
        step = np.linalg.solve((z * (p * (1 - p))[:, None]).T @ z + penalty, gradient)
        while True:  # halve steps that overshoot
            new = beta + step
            odds = z @ new
            new_loss = np.sum(np.logaddexp(0, odds) - y * odds) + new @ penalty @ new / 2
            if new_loss <= loss or np.abs(step).max() < tol:
                break
            step = step / 2
        beta, loss = new, new_loss
        if np.abs(step).max() < tol:
            weights = beta[1:] / scale
            return Logistic(float(beta[0] - weights @ mean), weights)
