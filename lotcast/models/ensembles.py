"""Learners pooled across all markets: tree ensembles trained by :mod:`lotcast.models.trees`, and custom estimators."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.ml import Estimator

SEED = 42

# Clip the initial probability by this margin so that the log-odds stay finite for single-class training data.
_MIN_PROBABILITY = 1e-6


class Ensemble:
    """A base score plus ``trees`` trees, each scaled by ``rate``. Uses squared error loss unless overridden.

    If ``accepts_gaps`` is set, missing feature values are imputed with the training medians.
    """

    name: str
    trees: int
    depth: int
    rate: float
    min_leaf: int
    seed: int
    accepts_gaps = False

    def constant(self, mean: np.ndarray) -> np.ndarray:
        """Return the optimal base score for the given target mean."""
        return mean

    def output(self, scores: np.ndarray) -> np.ndarray:
        """Convert summed raw scores to predictions."""
        return scores

    def derivatives(self, y: np.ndarray, scores: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the residuals, plus the Hessian of the loss unless it is always 1."""
        return (y - scores,)


@dataclass(frozen=True)
class BoostedTrees(Ensemble):
    """Stochastic gradient boosting. Each tree fits the residuals on a ``subsample``, with learning rate ``rate``.

    Training is pipelined: a tree starts once the previous one has ``head_start`` levels, and each start redraws the
    subsample. Each pass over the data adds a level to all in-progress trees, using the residuals of completed trees.
    ``head_start=depth`` is standard sequential boosting. ``head_start=1`` takes one pass per tree instead of one per
    level: a tree's upper splits use residuals that are a few trees stale; its last splits and leaves use all prior trees.
    """

    trees: int
    depth: int
    rate: float
    min_leaf: int = 1
    subsample: float = 0.8
    accepts_gaps: bool = False
    seed: int = SEED
    head_start: int = 1
    name = "boosted"

    @property
    def passes(self) -> int:
        return (self.trees - 1) * self.head_start + self.depth


@dataclass(frozen=True)
class BoostedClassifier(BoostedTrees):
    """Gradient boosting with log loss for a 0/1 target, using a Newton step in each leaf. Predicts probabilities."""

    def constant(self, mean):
        probability = np.clip(mean, _MIN_PROBABILITY, 1 - _MIN_PROBABILITY)
        return np.log(probability / (1 - probability))

    def output(self, scores):
        return (1 + np.tanh(scores / 2)) / 2

    def derivatives(self, y, scores):
        probability = self.output(scores)
        return y - probability, probability * (1 - probability)


@dataclass(frozen=True)
class Forest(Ensemble):
    """A random forest that averages trees trained on bootstrap samples. Every split considers all features."""

    trees: int
    depth: int
    min_leaf: int
    seed: int = SEED
    name = "forest"

    @property
    def rate(self) -> float:
        return 1 / self.trees


@dataclass(frozen=True)
class CustomEstimator:
    """A wrapper for an MLlib estimator or pipeline, or a factory that builds one from the training row count.

    The estimator is trained to predict ``label`` from the ``features`` vector, standardized using the training data.
    Models that output a ``probability`` are treated as classifiers; otherwise the ``prediction`` column is used.
    """

    estimator: Estimator | Callable[[int], Estimator]
    name: str = "supplied"
    accepts_gaps: bool = False

    def estimator_for(self, num_rows: int) -> Estimator:
        """Return a separate estimator instance for each fit, since fits run concurrently."""
        return (
            self.estimator.copy()
            if isinstance(self.estimator, Estimator)
            else self.estimator(num_rows)
        )
