"""Logistic regression on hashed features, for training samples of a bounded size."""

from collections.abc import Sequence

import numpy as np

_MIN_STEPS = 5_000
_EPOCHS = 5
_LEARNING_RATE = 0.3
_REGULARIZATION = 1e-4

# A sparse feature vector: distinct feature indices and their values.
type Example = tuple[np.ndarray, np.ndarray]


def sigmoid(margins: np.ndarray | float) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def fit_weights(
    examples: Sequence[Example], targets: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit weights to ``targets``, which may be probabilities, by stochastic gradient descent.

    Weights start at ``prior`` and are L2-regularized towards it. The learning rate decays to zero,
    and examples are visited in a fixed order so that the result is deterministic.
    """
    weights = prior.astype(np.float64)
    steps = max(_MIN_STEPS, _EPOCHS * len(examples)) if examples else 0
    for step, index in enumerate(np.random.default_rng(0).permutation(steps)):
        (features, values), target = (
            examples[index % len(examples)],
            targets[index % len(examples)],
        )
        active_weights = weights[features]
        gradient = (
            sigmoid(active_weights @ values) - target
        ) * values + _REGULARIZATION * (active_weights - prior[features])
        weights[features] = (
            active_weights - _LEARNING_RATE * (1 - step / steps) * gradient
        )
    return weights


def fit_calibration(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map held-out margins to probabilities (Platt, 1999).

    Targets are smoothed by class size, which keeps the coefficients finite on separable data.
    """
    positives = np.count_nonzero(labels)
    negatives = np.count_nonzero(~labels)
    targets = np.where(labels, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    design, coefficients = np.column_stack((margins, np.ones(len(margins)))), np.zeros(
        2
    )

    def loss(parameters: np.ndarray) -> float:
        scores = design @ parameters
        return np.sum(np.logaddexp(0, scores) - targets * scores)

    for _ in range(50):
        predicted = sigmoid(design @ coefficients)
        hessian = design.T * (predicted * (1 - predicted)) @ design + 1e-9 * np.eye(2)
        newton_step = np.linalg.solve(hessian, design.T @ (predicted - targets))
        coefficients = min(
            (
                coefficients - step_size * newton_step
                for step_size in (0, 1 / 64, 1 / 8, 1)
            ),
            key=loss,
        )
    return float(coefficients[0]), float(coefficients[1])
