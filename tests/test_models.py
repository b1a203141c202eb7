"""Tests for backtesting, selection and model persistence on synthetic series with a known signal."""

from dataclasses import replace
from functools import partial
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from lotcast.models import fitting, supplied
from lotcast.models.ensembles import (
    BoostedClassifier,
    BoostedTrees,
    Forest,
    CustomEstimator,
)
from lotcast.models.learners import Ridge
from lotcast.models.registry import ModelRegistry
from lotcast.models.samples import training_samples
from lotcast.models.shared import TreeModels
from lotcast.models.specs import ModelSpec
from lotcast.operators.panels import DAY
from lotcast.operators.targets import Horizon, with_future_prices
from lotcast.sources.files import staged
from tests.builders import day, rows
from tests.compare import get_physical_plan

FEATURES = ("noise", "signal", "constant", "other_noise")
NEXT_DAY_HORIZON = Horizon(1, DAY, lead=1, first_test=100, fold_rows=50)
BOOSTED_SPEC = ModelSpec(
    NEXT_DAY_HORIZON, FEATURES, BoostedTrees(trees=30, depth=2, rate=0.2, min_leaf=5)
)
RIDGE_SPEC = ModelSpec(NEXT_DAY_HORIZON, FEATURES, Ridge(1))
CUSTOM_SPEC = ModelSpec(
    NEXT_DAY_HORIZON, FEATURES, CustomEstimator(supplied.least_squares)
)


def make_market_history(market_id: int, n_days: int) -> pd.DataFrame:
    """Generate a price series whose next-day log return is ``0.1 * signal`` plus a small noise term."""
    noise, signal, other_noise, error = np.random.default_rng(market_id).normal(
        size=(4, n_days)
    )
    price = 100 * np.exp(np.r_[0, (0.1 * signal + 0.02 * error)[:-1]].cumsum())
    columns = {
        "market_id": market_id,
        "bar_date": [day(n) for n in range(n_days)],
        "avg_price": price,
    }
    return pd.DataFrame(
        {**columns, **dict(zip(FEATURES, (noise, signal, 1.0, other_noise)))}
    )


@pytest.fixture(scope="module")
def tables_of(spark):
    def build_tables(*markets, horizon=NEXT_DAY_HORIZON):
        daily_df = spark.createDataFrame(
            pa.Table.from_pandas(pd.concat(markets), preserve_index=False)
        )
        return {DAY: staged(with_future_prices(daily_df, [horizon]), "features")}

    return build_tables


@pytest.fixture(scope="module")
def tables(tables_of):
    """Feature tables for markets with four folds, one fold, no folds, and too few rows to fit any model."""
    return tables_of(
        make_market_history(1, 320),
        make_market_history(2, 151),
        make_market_history(3, 150),
        make_market_history(4, 21),
    )


@pytest.fixture(scope="module")
def walked(tables):
    return fitting.WalkForward(
        partial(training_samples, tables), [BOOSTED_SPEC, RIDGE_SPEC, CUSTOM_SPEC]
    )


def test_backtest_recovers_signal_out_of_sample(walked):
    predictions = walked.predictions().toPandas()
    assert predictions.groupby("market_id").fold.max().to_dict() == {1: 4, 2: 1}
    assert len(predictions) == 3 * 5 * 50
    assert all(
        group.prediction.corr(group.y) > 0.9
        for _, group in predictions.groupby("model")
    )
    cutoffs = (
        predictions[predictions.model == "boosted"].groupby("fold").cutoff_date.agg(set)
    )
    assert list(cutoffs) == [{day(n)} for n in (100, 150, 200, 250)]


def perturb_future_prices(history: pd.DataFrame, first_day: int) -> pd.DataFrame:
    is_future = history.bar_date >= day(first_day)
    return history.assign(
        avg_price=history.avg_price * np.where(is_future, 2 + history.index % 7, 1)
    )


def test_linear_folds_are_independent_of_future_prices_and_other_markets(
    tables, tables_of
):
    perturbed = tables_of(
        perturb_future_prices(make_market_history(1, 320).head(260), 150)
    )
    before, after = (
        fitting.backtest(inputs, [RIDGE_SPEC]).where("market_id = 1 AND fold <= 2")
        for inputs in (tables, perturbed)
    )
    assert rows(before, "row_date", "prediction") == rows(
        after, "row_date", "prediction"
    )


def test_shared_tree_folds_do_not_leak_future_prices_from_any_market(tables_of):
    late_start_history = make_market_history(2, 210).assign(
        bar_date=[day(n + 30) for n in range(210)]
    )
    markets = [
        history.eval("level = avg_price")
        for history in (make_market_history(1, 260), late_start_history)
    ]
    # Also perturb the features, but only after the early folds' rows. Even their bin edges must be unaffected.
    perturbed = [
        history.assign(level=perturb_future_prices(history, 200).avg_price)
        for history in markets
    ]
    spec = ModelSpec(NEXT_DAY_HORIZON, ("level", "noise"), BoostedTrees(3, 2, 0.2))
    before, after = (
        staged(fitting.backtest(tables_of(*histories), [spec]), "predictions")
        for histories in (
            markets,
            [perturb_future_prices(history, 150) for history in perturbed],
        )
    )
    is_early_fold = F.expr("market_id + fold <= 3")
    columns = ("market_id", "row_date", "prediction")
    assert rows(before.where(is_early_fold), *columns) == rows(
        after.where(is_early_fold), *columns
    )
    is_refitted = F.col("cutoff_date") > day(150)
    assert not set(rows(before.where(is_refitted), *columns)) & set(
        changed := rows(after.where(is_refitted), *columns)
    )
    assert changed


def test_shared_trees_generalize_across_price_levels(tables_of):
    def make_scaled_history(market_id: int, scale: float) -> pd.DataFrame:
        """Scale prices and encode the signal as the relative difference between ``lag_1`` and the price."""
        history = make_market_history(market_id, 300).eval(
            f"avg_price = avg_price * {scale}"
        )
        return history.eval("lag_1 = avg_price * (1 + signal / 10)")

    spec = ModelSpec(
        NEXT_DAY_HORIZON,
        ("lag_1", "noise"),
        Forest(12, 5, min_leaf=3),
        target="price_change",
    )
    samples = fitting.with_single_stage(
        training_samples(
            tables_of(make_scaled_history(1, 1), make_scaled_history(2, 1000)), [spec]
        )
    )
    predictions = TreeModels.fit(samples.where("market_id = 1"), {spec: 1}).predict(
        samples.where("market_id = 2")
    )
    returns = predictions.selectExpr(
        "prediction / anchor AS predicted", "y / anchor AS actual"
    ).toPandas()
    assert (
        len(returns) == 299
        and ((returns.predicted - returns.actual) ** 2).mean()
        < 0.1 * returns.actual.var()
    )


def test_trees_impute_missing_values_with_training_median_or_zero(tables_of):
    history = make_market_history(1, 6).assign(
        noise=[1, np.nan, 2, 8, 10, 99], signal=np.nan
    )
    spec = ModelSpec(
        NEXT_DAY_HORIZON,
        ("noise", "signal"),
        BoostedTrees(1, 1, 0.1, accepts_gaps=True),
    )
    assert fitting.fit(tables_of(history), [spec]).shared[0].groves.first().medians == [
        5,
        0,
    ]


def test_rows_with_missing_features_or_non_positive_prices_are_excluded(tables_of):
    history = make_market_history(1, 154)
    history.loc[10, "noise"], history.loc[120, "avg_price"] = np.nan, 0.0
    predicted_dates = rows(
        fitting.backtest(tables_of(history), [RIDGE_SPEC]), "row_date"
    )
    assert predicted_dates == [
        (day(n),) for n in range(101, 153) if n not in (119, 120)
    ]


def test_classifier_skips_folds_with_single_class_training_data(tables_of):
    horizon = replace(NEXT_DAY_HORIZON, days=180)
    flat_start_history = make_market_history(1, 260)
    flat_start_history.loc[:120, "avg_price"] = 100.0
    spec = ModelSpec(horizon, FEATURES, BoostedClassifier(20, 2, 0.2), target="bear")
    assert set(
        fitting.backtest(tables_of(flat_start_history, horizon=horizon), [spec])
        .toPandas()
        .fold
    ) == {2, 3}


def test_per_stage_errors_match_predictions_on_exploded_rows(tables):
    spec = replace(BOOSTED_SPEC, learner=BoostedTrees(2, 2, 0.2))
    samples = training_samples(tables, [spec])
    models = TreeModels.fit(
        samples.selectExpr("*", "int(market_id > 1) AS stage"), {spec: 2}
    )
    predictions = models.predict(
        samples.selectExpr("*", "explode(array(0, 1)) AS stage")
    )
    agg_exprs = F.expr("count(*) AS n"), F.expr("sum(abs(prediction - y)) AS miss")
    expected = predictions.groupBy("market_id", "stage").agg(*agg_exprs)
    actual = models.misses(samples)
    np.testing.assert_allclose(
        rows(actual, *expected.columns), rows(expected, *expected.columns), rtol=1e-12
    )


def test_custom_estimators_read_training_rows_without_per_fit_shuffle(tables):
    fit_calls = []

    class LinearRegressionSpy(LinearRegression):
        def _fit(self, dataset):
            fit_calls.append(
                (dataset.count(), "Exchange" in get_physical_plan(dataset))
            )
            return super()._fit(dataset)

    spec = replace(
        CUSTOM_SPEC,
        learner=CustomEstimator(lambda _: LinearRegressionSpy(regParam=0.01)),
    )
    samples = training_samples(tables, [spec]).selectExpr(
        "*", "int(market_id > 1) AS stage"
    )
    supplied.CustomModels.fit(samples, {spec: 2})
    assert sorted(fit_calls) == [(319, False), (638, False)]


SAVED_SPECS = (BOOSTED_SPEC.using(["signal", "noise"]), RIDGE_SPEC, CUSTOM_SPEC)


@pytest.fixture(scope="module")
def fitted(tables):
    return fitting.fit(tables, SAVED_SPECS)


class TestRegistry:
    @pytest.fixture
    def registry(self, spark, fitted, tmp_path):
        registry = ModelRegistry(spark, str(tmp_path))
        registry.save(SAVED_SPECS, fitted, "v-test")
        return registry

    def test_load_returns_none_for_incompatible_corrupt_or_incomplete_models(
        self, registry
    ):
        version_dir = Path(registry.editions.latest())
        assert registry.load([replace(RIDGE_SPEC, target="future_price")]) is None
        for path in version_dir.glob("trees/*.parquet"):
            path.write_text("damaged for the test")
        assert (
            registry.load([BOOSTED_SPEC]) is None
            and registry.load([RIDGE_SPEC]) is not None
        )
        largest_file = max(
            version_dir.glob("parameters/*.parquet"),
            key=lambda path: path.stat().st_size,
        )
        largest_file.write_text("damaged for the test")
        assert registry.load([RIDGE_SPEC]) is None
        (version_dir / "_FINISHED").unlink()
        assert (
            registry.editions.latest() is None and registry.load([RIDGE_SPEC]) is None
        )
