"""Naive reference implementations used to verify the library's linear models."""

import numpy as np


def walk_forward(num_rows: int, first_test_row: int, test_size: int, lead: int):
    """Yield the fold number, training slice and test slice for each walk-forward fold."""
    for fold, start in enumerate(
        range(first_test_row, num_rows - test_size + 1, test_size), 1
    ):
        yield fold, slice(start - lead), slice(start, start + test_size)


def standardized(train: np.ndarray, test: np.ndarray):
    std = np.where(train.std(axis=0) < 1e-9, 1, train.std(axis=0))
    return (train - train.mean(axis=0)) / std, (test - train.mean(axis=0)) / std


def ridge(x: np.ndarray, y: np.ndarray, penalty: float):
    """Fit ridge regression by least squares with one penalty row per weight, and return the prediction function."""
    x_augmented = np.vstack([x - x.mean(axis=0), np.sqrt(penalty) * np.eye(x.shape[1])])
    weights = np.linalg.lstsq(x_augmented, np.r_[y - y.mean(), np.zeros(x.shape[1])])[0]
    return lambda x_test: (x_test - x.mean(axis=0)) @ weights + y.mean()


def bayesian_ridge(x: np.ndarray, y: np.ndarray, x_test: np.ndarray):
    """Return predictive means and standard deviations using explicit matrix inverses. Features must be centred."""
    gram = x.T @ x
    identity = np.eye(x.shape[1])
    y_centred = y - y.mean()
    eigenvalues = np.linalg.svd(x, compute_uv=False) ** 2
    noise_precision = 1 / (y.var() + 2.2e-16)
    prior_precision = 1.0
    history = []
    while len(history) < 2 or (
        np.abs(history[-1] - history[-2]).sum() >= 1e-3 and len(history) < 300
    ):
        weights = (
            np.linalg.inv(gram + prior_precision / noise_precision * identity)
            @ x.T
            @ y_centred
        )
        effective_dof = np.sum(
            noise_precision
            * eigenvalues
            / (prior_precision + noise_precision * eigenvalues)
        )
        prior_precision = (effective_dof + 2e-6) / (weights @ weights + 2e-6)
        noise_precision = (len(y) - effective_dof + 2e-6) / (
            np.sum((y_centred - x @ weights) ** 2) + 2e-6
        )
        history.append(weights)
    weights = (
        np.linalg.inv(gram + prior_precision / noise_precision * identity)
        @ x.T
        @ y_centred
    )
    variance = 1 / noise_precision + np.diag(
        x_test
        @ np.linalg.inv(prior_precision * identity + noise_precision * gram)
        @ x_test.T
    )
    return x_test @ weights + y.mean(), np.sqrt(variance)
