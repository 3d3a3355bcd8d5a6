"""Brute-force reference implementations for validating the distributed statistics."""

import numpy as np


def correlation_p_value(r: float, n: int) -> float:
    """Return the two-sided p-value for Pearson's r using numerical integration.

    Under the null hypothesis, theta = arcsin(r) has density proportional to cos(theta)^(n - 3).
    """

    def integrate_tail(lower_bound: float) -> float:
        angles = np.linspace(lower_bound, np.pi / 2, 2_000_001)
        return np.trapezoid(np.cos(angles) ** (n - 3), angles)

    return integrate_tail(np.arcsin(abs(r))) / integrate_tail(0.0)


def fit_least_squares(features, target) -> list[float]:
    """Fit ordinary least squares and return the feature coefficients followed by R-squared."""
    design_matrix = np.column_stack(features).astype(float)
    target = np.asarray(target, float)
    coefficients = np.linalg.lstsq(design_matrix, target)[0]
    residuals = target - design_matrix @ coefficients
    return [*coefficients, 1 - residuals.var() / target.var()]


def roc_auc(scores, labels) -> float:
    """Return the fraction of positive-negative pairs ranked correctly, counting ties as half."""
    scores = np.asarray(scores, float)
    labels = np.asarray(labels)
    positive = scores[labels == 1][:, None]
    negative = scores[labels == 0][None, :]
    return (positive > negative).mean() + (positive == negative).mean() / 2
