"""L2-regularised logistic regression on a bounded sample, also used to calibrate the scores of other models."""

from dataclasses import dataclass

import numpy as np

MAX_ITERATIONS = 50


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def prior_log_odds(labels: np.ndarray) -> float:
    """Return the smoothed log-odds of a positive label, or zero if there are no labels."""
    return float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))


@dataclass(frozen=True)
class LogisticModel:
    """Linear model that predicts log-odds from features."""

    weights: np.ndarray
    intercept: float

    def margins(self, features: np.ndarray) -> np.ndarray:
        return features @ self.weights + self.intercept


def fit(
    features: np.ndarray, labels: np.ndarray, l2_penalty: float = 1.0
) -> LogisticModel:
    """Minimise the log loss with damped Newton steps. Return a prior-only model if either class is missing."""
    n_features = features.shape[1]
    model = LogisticModel(np.zeros(n_features), prior_log_odds(labels))
    if labels.all() or not labels.any():
        return model

    def compute_loss(candidate: LogisticModel) -> float:
        margins = candidate.margins(features)
        return (
            np.logaddexp(0, np.where(labels, -margins, margins)).sum()
            + l2_penalty * (candidate.weights**2).sum() / 2
        )

    best_loss = compute_loss(model)
    for _ in range(MAX_ITERATIONS):
        step = _newton_step(model, features, labels, l2_penalty)
        prev_loss = best_loss
        for step_size in 0.5 ** np.arange(10):
            trial = LogisticModel(
                model.weights - step_size * step[:-1],
                float(model.intercept - step_size * step[-1]),
            )
            if (trial_loss := compute_loss(trial)) < best_loss:
                model, best_loss = trial, trial_loss
                break
        if prev_loss - best_loss <= 1e-4 * prev_loss:
            break
    return model


def _newton_step(
    model: LogisticModel, features: np.ndarray, labels: np.ndarray, l2_penalty: float
) -> np.ndarray:
    gradient = np.append(l2_penalty * model.weights, 0)
    hessian = np.diag(np.append(np.full(len(model.weights), l2_penalty), 1e-9))
    for start in range(0, len(labels), 2048):
        batch = features[start : start + 2048]
        probabilities = sigmoid(model.margins(batch))
        design_matrix = np.column_stack([batch, np.ones(len(batch))])
        gradient += design_matrix.T @ (probabilities - labels[start : start + 2048])
        design_matrix *= np.sqrt(probabilities * (1 - probabilities))[:, None]
        hessian += design_matrix.T @ design_matrix
    return np.linalg.solve(hessian, gradient)
