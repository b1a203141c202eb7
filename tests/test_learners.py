"""Unit tests comparing the linear learners with reference implementations."""

import numpy as np
import pytest

from lotcast.models.learners import BayesianRidge, MedianImputedLearner, Ridge
from tests import textbook


def make_synthetic_data(n_rows: int, seed: int = 0):
    """Generate six features and a target. The first two features are informative and the last is constant."""
    rng = np.random.default_rng(seed)
    x = np.c_[rng.normal(size=(n_rows, 5)), np.full(n_rows, 3.0)]
    return x, np.sign(x[:, 0]) + x[:, 1] + rng.normal(0, 0.3, n_rows)


def test_constant_target_is_predicted_exactly():
    x, _ = make_synthetic_data(50)
    for learner in (Ridge(10), BayesianRidge()):
        np.testing.assert_array_equal(
            learner.predict(learner.fit(x, np.zeros(50)), x), 0
        )


@pytest.mark.parametrize("learner", [BayesianRidge(), MedianImputedLearner(Ridge(1))])
def test_predict_swapped_matches_predict_on_permuted_features(learner):
    x, y = make_synthetic_data(200)
    params = learner.fit(x, 1.0 * (y > 0))
    x_permuted = x[::-1]
    expected = [
        learner.predict(params, np.where(np.arange(6) == feature, x_permuted, x))
        for feature in range(6)
    ]
    np.testing.assert_allclose(
        learner.predict_swapped(params, x, x_permuted),
        np.transpose(expected),
        atol=1e-12,
    )


def test_ridge_stays_accurate_on_large_collinear_features():
    x, y = make_synthetic_data(300)
    x = np.c_[x * [1e3, 1e3, 1e6, 1, 1, 1], (x[:, 0] - x[:, 1]) * 1e3]
    learner = Ridge(1, standardize=False)
    x_perturbed = x + np.eye(7)[0] * 500
    expected = textbook.ridge(x, y * 1e3, 1)(x_perturbed)
    np.testing.assert_allclose(
        learner.predict(learner.fit(x, y * 1e3), x_perturbed), expected, atol=1e-4
    )


@pytest.mark.parametrize("rows", [5, 80])
def test_bayesian_ridge_matches_reference_implementation(rows):
    (x, y), (x_test, _), learner = (
        make_synthetic_data(rows),
        make_synthetic_data(9, seed=1),
        BayesianRidge(),
    )
    scaled_train, scaled_test = textbook.standardized(x, x_test)
    params = learner.fit(x, y)
    actual = learner.predict(params, x_test), learner.spread(params, x_test)
    np.testing.assert_allclose(
        actual, textbook.bayesian_ridge(scaled_train, y, scaled_test), rtol=1e-6
    )


def test_missing_values_are_imputed_with_training_median_or_zero():
    x = np.array([[1, np.nan, 4], [np.nan, np.nan, 2], [4, np.nan, 9]])
    np.testing.assert_array_equal(
        MedianImputedLearner(Ridge(1)).fit(x, np.arange(3.0))["median"], [2.5, 0, 4]
    )
