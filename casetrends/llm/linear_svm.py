"""A linear support vector machine for sparse rows, with Platt scaling for probabilities."""

from collections.abc import Sequence

import numpy as np

SparseRow = tuple[np.ndarray, np.ndarray]

MAX_EPOCHS = 100
TOLERANCE = 0.05


def fit_svm(
    rows: Sequence[SparseRow], labels: np.ndarray, n_features: int, cost: float
) -> np.ndarray:
    """Minimise ``|w|^2 / 2 + cost * sum(hinge losses)`` by dual coordinate descent.

    Each row holds distinct feature indices and their values, not all zero; ``labels`` are 1 or -1.
    Training stops when no projected gradient exceeds ``TOLERANCE`` (Hsieh et al., 2008).
    """
    weights = np.zeros(n_features)
    duals = np.zeros(len(rows))
    squared_norms = [float(values @ values) for _, values in rows]
    rng = np.random.default_rng(0)
    for _ in range(MAX_EPOCHS):
        max_gradient = 0.0
        for row in rng.permutation(len(rows)).tolist():
            features, values = rows[row]
            gradient = labels[row] * (weights.take(features) @ values) - 1
            dual = min(max(duals[row] - gradient / squared_norms[row], 0.0), cost)
            if dual != duals[row]:
                weights[features] += (dual - duals[row]) * labels[row] * values
                duals[row], max_gradient = dual, max(max_gradient, abs(gradient))
        if max_gradient <= TOLERANCE:
            break
    return weights


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function in a form that cannot overflow."""
    return 0.5 + 0.5 * np.tanh(values / 2)


def fit_sigmoid(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map held-out margins to log odds (Platt, 1999)."""
    n_positive = np.sum(labels > 0)
    n_negative = np.sum(labels < 0)
    targets = np.where(
        labels > 0, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    design = np.column_stack([margins, np.ones(len(margins))])

    def loss(params: np.ndarray) -> float:
        logits = design @ params
        return np.sum(np.logaddexp(0, logits) - targets * logits)

    params = np.zeros(2)
    for _ in range(MAX_EPOCHS):
        predicted = sigmoid(design @ params)
        hessian = (design.T * (predicted * (1 - predicted))) @ design + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, design.T @ (targets - predicted))
        while loss(params + step) > loss(params):
            step /= 2
        params += step
        if np.abs(step).max() < 1e-8:
            break
    return float(params[0]), float(params[1])
