"""Calibrate raw scores with Platt scaling (Platt, "Probabilistic outputs for SVMs", 1999)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_PRIOR_WEIGHT = 0.01


class Sigmoid(NamedTuple):
    """The logistic function of ``slope * score + intercept``."""

    slope: float = 1.0
    intercept: float = 0.0

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return (1 + np.tanh((self.slope * scores + self.intercept) / 2)) / 2


def fit_sigmoid(
    scores: np.ndarray,
    positives: np.ndarray,
    totals: np.ndarray,
    prior: Sigmoid = Sigmoid(),
) -> Sigmoid:
    """Fit a sigmoid to held-out scores, given the positive and total sample counts per score.

    Labels are smoothed with one pseudo-count per class, so the slope stays finite on perfectly
    separable data. The prior is weak and only matters where the data underdetermines the fit.
    """
    negatives = totals - positives
    targets = positives * (1 - 1 / (positives.sum() + 2)) + negatives / (
        negatives.sum() + 2
    )
    inputs = np.column_stack([scores, np.ones_like(scores)])
    params = np.zeros(2)
    for _ in range(50):
        probs = Sigmoid(*params)(scores)
        gradient = inputs.T @ (totals * probs - targets) + _PRIOR_WEIGHT * (
            params - prior
        )
        hessian = inputs.T * (
            totals * probs * (1 - probs)
        ) @ inputs + _PRIOR_WEIGHT * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        params -= step / max(1.0, np.abs(step).max() / 2)
    return Sigmoid(*params.tolist())
