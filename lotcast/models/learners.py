"""Linear models, each fitted on one market's rows within a Spark task.

A learner holds only hyperparameters. Its fitted parameters are a dictionary of flat arrays, which Spark
stores as table rows. Nothing is pickled, so saved models stay readable across library upgrades.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np

Parameters = dict[str, np.ndarray]

# Features with a standard deviation below this are treated as constant and are not scaled.
MIN_STDDEV = 1e-9


class Moments(NamedTuple):
    """Row ``count``, ``mean`` and centred cross ``products``, mergeable without catastrophic cancellation."""

    count: int
    mean: np.ndarray
    products: np.ndarray

    @staticmethod
    def of(rows: np.ndarray) -> Moments:
        centred = rows - (mean := rows.mean(axis=0))
        return Moments(len(rows), mean, centred.T @ centred)

    def merged(self, other: Moments) -> Moments:
        count = self.count + other.count
        delta = other.mean - self.mean
        correction = np.outer(delta, delta) * (self.count * other.count / count)
        return Moments(
            count,
            self.mean + delta * (other.count / count),
            self.products + other.products + correction,
        )


class Learner(ABC):
    """Base class for estimators that fit a feature matrix ``x`` (rows by features) to a target ``y``."""

    name: str
    accepts_gaps = False

    @abstractmethod
    def fit(self, x: np.ndarray, y: np.ndarray) -> Parameters:
        """Fit the model and return its parameters."""

    def fit_growing(
        self, x: np.ndarray, y: np.ndarray, sizes: Sequence[int]
    ) -> Iterator[Parameters]:
        """Fit on expanding windows: the first ``size`` rows, for each of the ascending ``sizes``."""
        return (self.fit(x[:size], y[:size]) for size in sizes)

    @abstractmethod
    def predict(self, params: Parameters, x: np.ndarray) -> np.ndarray:
        """Return the prediction for each row."""

    @abstractmethod
    def predict_swapped(
        self, params: Parameters, x: np.ndarray, x_permuted: np.ndarray
    ) -> np.ndarray:
        """Return a prediction per row and feature, with only that feature's value taken from ``x_permuted``."""

    def spread(self, params: Parameters, x: np.ndarray) -> np.ndarray:
        """Return the standard deviation of each prediction, or NaN if the model does not estimate one."""
        return np.full(len(x), np.nan)


class _Linear(Learner):
    @staticmethod
    def _scaling(x: np.ndarray, y: np.ndarray, standardize: bool) -> Parameters:
        stddev = x.std(axis=0)
        scale = np.where(standardize & (stddev >= MIN_STDDEV), stddev, 1.0)
        return {
            "mean": x.mean(axis=0),
            "deviation": scale,
            "intercept": y.mean(keepdims=True),
        }

    @staticmethod
    def _scaled(params: Parameters, x: np.ndarray) -> np.ndarray:
        return (x - params["mean"]) / params["deviation"]

    def predict(self, params, x):
        return self._scaled(params, x) @ params["weights"] + params["intercept"]

    def predict_swapped(self, params, x, x_permuted):
        return self.predict(params, x)[:, None] + (x_permuted - x) * (
            params["weights"] / params["deviation"]
        )


@dataclass(frozen=True)
class Ridge(_Linear):
    """Least squares with an L2 ``penalty`` on the weights and an unpenalized intercept."""

    penalty: float
    standardize: bool = True
    name = "ridge"

    def fit(self, x, y):
        params = self._scaling(x, y, self.standardize)
        x = self._scaled(params, x)
        y = y - params["intercept"]
        gram = x.T @ x + self.penalty * np.eye(x.shape[1])
        weights = np.linalg.solve(gram, x.T @ y)
        # The Gram matrix loses precision with collinear features; one step of iterative refinement recovers it.
        weights += np.linalg.solve(
            gram, x.T @ (y - x @ weights) - self.penalty * weights
        )
        return {**params, "weights": weights}

    def fit_growing(self, x, y, sizes):
        """Accumulate moments in one pass and solve once per window. Unscaled inputs need the refinement in `fit`."""
        if not self.standardize:
            return super().fit_growing(x, y, sizes)
        block_moments = (
            Moments.of(np.c_[x[start:end], y[start:end]])
            for start, end in pairwise([0, *sizes])
        )
        return map(self._from_moments, accumulate(block_moments, Moments.merged))

    def _from_moments(self, moments: Moments) -> Parameters:
        stddev = np.sqrt(moments.products.diagonal()[:-1] / moments.count)
        scale = np.where(stddev >= MIN_STDDEV, stddev, 1.0)
        gram = moments.products[:-1, :-1] / np.outer(
            scale, scale
        ) + self.penalty * np.eye(len(scale))
        weights = np.linalg.solve(gram, moments.products[:-1, -1] / scale)
        return {
            "mean": moments.mean[:-1],
            "deviation": scale,
            "intercept": moments.mean[-1:],
            "weights": weights,
        }


@dataclass(frozen=True)
class BayesianRidge(_Linear):
    """Ridge regression on standardized features, with the penalty chosen by evidence maximisation (MacKay 1992).

    ``prior`` is the shape and the rate of the gamma priors on the noise and weight precisions.
    """

    prior: float = 1e-6
    tolerance: float = 1e-3
    most_iterations: int = 300
    name = "bayesian"

    def fit(self, x, y):
        params = self._scaling(x, y, standardize=True)
        x = self._scaled(params, x)
        y = y - params["intercept"]
        n_samples, n_features = x.shape
        u, s, vt = np.linalg.svd(x, full_matrices=n_samples < n_features)
        eigenvalues, projected = np.zeros((2, n_features))
        eigenvalues[: len(s)], projected[: len(s)] = s**2, s * (y @ u)

        def solve_weights(penalty: float) -> np.ndarray:
            return (projected / (eigenvalues + penalty)) @ vt

        noise_precision = 1 / (y.var() + np.finfo(float).eps)
        weight_precision = 1.0
        prev_weights = None
        for _ in range(self.most_iterations):
            penalty = weight_precision / noise_precision
            weights = solve_weights(penalty)
            effective_dof = (eigenvalues / (eigenvalues + penalty)).sum()
            residuals = y - x @ weights
            weight_precision = (effective_dof + 2 * self.prior) / (
                weights @ weights + 2 * self.prior
            )
            noise_precision = (n_samples - effective_dof + 2 * self.prior) / (
                residuals @ residuals + 2 * self.prior
            )
            if (
                prev_weights is not None
                and np.abs(weights - prev_weights).sum() < self.tolerance
            ):
                break
            prev_weights = weights
        return {
            **params,
            "weights": solve_weights(weight_precision / noise_precision),
            "noise_variance": np.array([1 / noise_precision]),
            "covariance_root": (
                vt.T / np.sqrt(weight_precision + noise_precision * eigenvalues)
            ).ravel(),
        }

    def spread(self, params, x):
        uncertainty = self._scaled(params, x) @ params["covariance_root"].reshape(
            x.shape[1], -1
        )
        return np.sqrt(params["noise_variance"] + (uncertainty**2).sum(axis=1))


@dataclass(frozen=True)
class MedianImputedLearner(Learner):
    """Wraps a learner and imputes missing values with the training median, or 0 if the feature was never observed."""

    learner: Learner
    accepts_gaps = True

    @property
    def name(self) -> str:
        return self.learner.name

    @staticmethod
    def _filled(params: Parameters, x: np.ndarray) -> np.ndarray:
        return np.where(np.isnan(x), params["median"], x)

    def fit(self, x, y):
        n_valid = (~np.isnan(x)).sum(axis=0)
        middle_values = np.take_along_axis(
            np.sort(x, axis=0), np.stack([(n_valid - 1) // 2, n_valid // 2]), axis=0
        )
        medians = {"median": np.where(n_valid > 0, middle_values.mean(axis=0), 0.0)}
        return {**medians, **self.learner.fit(self._filled(medians, x), y)}

    def predict(self, params, x):
        return self.learner.predict(params, self._filled(params, x))

    def predict_swapped(self, params, x, x_permuted):
        return self.learner.predict_swapped(
            params, self._filled(params, x), self._filled(params, x_permuted)
        )

    def spread(self, params, x):
        return self.learner.spread(params, self._filled(params, x))
