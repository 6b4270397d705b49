"""Train a linear SVM on sparse features and calibrate its margins into probabilities."""

import warnings

import numpy as np

from martwright.llm.arrays import RaggedArray

_TOLERANCE = 0.1
_MAX_EPOCHS = 1_000
_MAX_NEWTON_STEPS = 200


def log_count_ratios(
    features: RaggedArray, is_positive: np.ndarray, num_features: int
) -> np.ndarray:
    """Compute each feature's positive-to-negative log-count ratio (Wang and Manning, 2012).

    Counts are smoothed towards the overall class proportions, so an unseen feature has a ratio of
    0 even when the classes are heavily imbalanced.
    """
    positive_mask = np.repeat(is_positive, features.lengths)
    pos_counts = np.bincount(features.values[positive_mask], minlength=num_features)
    neg_counts = np.bincount(features.values[~positive_mask], minlength=num_features)
    pos_fraction = (pos_counts.sum() + 1) / (len(features.values) + 2)
    return np.log(
        (pos_counts / pos_fraction + 2) / (neg_counts / (1 - pos_fraction) + 2)
    )


def row_norms(features: RaggedArray, values: np.ndarray) -> np.ndarray:
    """Compute each row's L2 norm from its feature values, clamped so that it is never 0."""
    return np.sqrt(np.maximum(features.sums(values * values), 1e-12))


def dual_coordinate_descent(
    features: RaggedArray, ratios: np.ndarray, is_positive: np.ndarray, penalty: float
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimise L2-regularised hinge loss (Hsieh et al., 2008).

    Each row is the L2-normalised vector of its features' ratios. Each step solves exactly for one
    row's dual variable. Rows that need no update leave the active set until the rest converge.
    """
    rows = np.split(features.values, features.offsets[1:-1])
    signs = np.where(is_positive, 1, -1)
    norms = row_norms(features, ratios[features.values])
    duals = np.zeros(len(features))
    weights, bias = np.zeros(len(ratios)), 0.0
    rng = np.random.default_rng(0)
    active = list(range(len(features)))
    for _ in range(_MAX_EPOCHS):
        max_violation, updated = 0.0, []
        for row in rng.permutation(active).tolist():
            values = ratios[rows[row]] / norms[row]
            gradient = signs[row] * (weights[rows[row]] @ values + bias) - 1
            # Including the constant bias feature, a row's squared norm is at most 2.
            step = min(max(duals[row] - gradient / 2, 0.0), penalty) - duals[row]
            if step:
                duals[row] += step
                weights[rows[row]] += step * signs[row] * values
                bias += step * signs[row]
                max_violation = max(max_violation, abs(gradient))
                updated.append(row)
        if max_violation < _TOLERANCE and len(active) == len(features):
            break
        active = updated if max_violation >= _TOLERANCE else list(range(len(features)))
    else:
        warnings.warn(
            f"the classifier has not converged after {_MAX_EPOCHS} epochs", stacklevel=2
        )
    return weights, bias


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -values))


def fit_platt_scaling(
    margins: np.ndarray, is_positive: np.ndarray
) -> tuple[float, float]:
    """Fit the slope and intercept of a sigmoid mapping margins to probabilities (Platt, 1999)."""
    num_positive = is_positive.sum()
    num_negative = (~is_positive).sum()
    targets = np.where(
        is_positive, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
    )
    inputs = np.column_stack([margins, np.ones(len(margins))])
    params = np.zeros(2)

    def loss(candidate: np.ndarray) -> float:
        return np.sum(
            np.logaddexp(0, inputs @ candidate) - targets * (inputs @ candidate)
        )

    for _ in range(_MAX_NEWTON_STEPS):
        probs = sigmoid(inputs @ params)
        hessian = (inputs.T * probs * (1 - probs)) @ inputs + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, inputs.T @ (probs - targets))
        while loss(params - step) > loss(params):
            step /= 2
        if loss(params) - loss(params - step) < 1e-9:
            break
        params -= step
    return float(params[0]), float(params[1])
