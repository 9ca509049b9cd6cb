"""Logistic regression on a small number of features, used for score calibration."""

import numpy as np


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_logistic(
    features: np.ndarray,
    positives: np.ndarray,
    totals: np.ndarray,
    prior: np.ndarray,
    ridge: float,
) -> np.ndarray:
    """Fit weights to ``positives`` out of ``totals`` trials per row, with L2 regularisation towards ``prior``."""

    def loss(weights: np.ndarray) -> float:
        log_odds = features @ weights
        return (
            totals @ np.logaddexp(0, log_odds)
            - positives @ log_odds
            + ridge * ((weights - prior) ** 2).sum() / 2
        )

    weights = prior.astype(float)
    for _ in range(100):
        probs = sigmoid(features @ weights)
        gradient = features.T @ (totals * probs - positives) + ridge * (weights - prior)
        hessian = (
            features.T * totals * probs * (1 - probs)
        ) @ features + ridge * np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
        if np.abs(step).max() < 1e-9:
            break
    return weights
