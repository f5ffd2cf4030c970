"""Probability calibration for raw classifier scores."""

import numpy as np

NEWTON_STEPS = 50
RIDGE_PENALTY = 1e-3


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def platt_scaling(scores: np.ndarray, is_positive: np.ndarray) -> tuple[float, float]:
    """Fit ``sigmoid(slope * score + intercept)`` to classifier scores on held-out rows.

    Targets are smoothed as in Platt (1999), so separable or very small samples still give finite coefficients.
    """
    n_positive = is_positive.sum()
    n_negative = (~is_positive).sum()
    targets = np.where(
        is_positive, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    design_matrix = np.column_stack([scores, np.ones(len(scores))])

    def loss(coef: np.ndarray) -> float:
        log_odds = design_matrix @ coef
        return (
            np.sum(np.logaddexp(0, log_odds) - targets * log_odds)
            + RIDGE_PENALTY / 2 * coef @ coef
        )

    coef = np.zeros(2)
    for _ in range(NEWTON_STEPS):
        probs = sigmoid(design_matrix @ coef)
        hessian = design_matrix.T * (
            probs * (1 - probs)
        ) @ design_matrix + RIDGE_PENALTY * np.eye(2)
        step = np.linalg.solve(
            hessian, design_matrix.T @ (probs - targets) + RIDGE_PENALTY * coef
        )
        if np.abs(step).max() < 1e-6:
            break
        while loss(coef - step) > loss(coef):
            step /= 2
        coef -= step
    return float(coef[0]), float(coef[1])
