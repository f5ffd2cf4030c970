"""Linear support vector machines over sparse binary features. Each row is implicitly L2-normalized."""

import numpy as np

from clickloom.llm.calibration import platt_scaling
from clickloom.llm.ragged import Ragged

MAX_EPOCHS = 30
TOLERANCE = 0.05
CALIBRATION_FOLDS = 5


def margins(features: Ragged, weights: np.ndarray) -> np.ndarray:
    """Return the decision value of each row."""
    return features.holding(weights[features.values]).reduce() / np.sqrt(
        np.maximum(features.lengths, 1)
    )


def train(
    features: Ragged, is_positive: np.ndarray, dimensions: int, cost: float
) -> np.ndarray:
    """Minimize the squared hinge loss by dual coordinate descent (Hsieh et al., 2008).

    The weights are scaled so that margins are log odds. The scale is calibrated on a 20% holdout set, after which
    training continues on all rows. Rows must be non-empty.
    """
    rows = list(features)
    signs = np.where(is_positive, 1.0, -1.0)
    signed_values = signs / np.sqrt(features.lengths)
    weights = np.zeros(dimensions)
    duals = np.zeros(len(rows))
    diag_term = 1 / (2 * cost)
    rng = np.random.default_rng(0)

    def run_coordinate_descent(row_indices: np.ndarray) -> None:
        for _ in range(MAX_EPOCHS):
            max_step = 0.0
            for i in rng.permutation(row_indices).tolist():
                gradient = (
                    signed_values[i] * weights[rows[i]].sum() - 1 + diag_term * duals[i]
                )
                if step := max(-duals[i], -gradient / (1 + diag_term)):
                    duals[i] += step
                    weights[rows[i]] += step * signed_values[i]
                    max_step = max(max_step, abs(step))
            if max_step < TOLERANCE:
                return

    is_held_out = np.arange(len(rows)) % CALIBRATION_FOLDS == 0
    run_coordinate_descent(np.flatnonzero(~is_held_out))
    # Mirror the margins to keep the fitted sigmoid symmetric, so that scaling does not shift the decision boundary.
    signed_margins = (margins(features, weights) * signs)[is_held_out]
    slope, _ = platt_scaling(
        np.concatenate([signed_margins, -signed_margins]),
        np.repeat([True, False], len(signed_margins)),
    )
    run_coordinate_descent(np.arange(len(rows)))
    return (weights * max(slope, 1.0)).astype(np.float32)
