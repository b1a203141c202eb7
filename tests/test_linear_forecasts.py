"""Tests comparing linear backtests and forecasts with reference models fitted on SQL-computed features."""

import numpy as np
import pandas as pd
import pytest

from lotcast.features.presets import QUARTER_FEATURES, WEEKLY_FEATURES
from lotcast.plans.forecasting import queries
from lotcast.plans.statements import inline_dependencies
from lotcast.sources.files import VersionedDirectory
from tests import textbook
from tests.compare import run_sql

BAND_COLUMNS = ["predicted_price", "lower_bound", "upper_bound"]


def load_labelled_features(
    data_dir: str, feature_table: str, horizon_days: int
) -> pd.DataFrame:
    sql = f"""-- needs: {feature_table}, forward_targets
        SELECT f.*, log_return FROM {feature_table} f
        JOIN forward_targets t ON t.market_id = f.market_id AND row_date = period_end AND horizon_days = {horizon_days}"""
    return (
        run_sql(inline_dependencies(sql), data_dir)
        .to_pandas()
        .sort_values(["market_id", "period_end"])
    )


def compute_band(base_price, mean, std) -> np.ndarray:
    return np.transpose([base_price * np.exp(mean + z * std) for z in (0, -1.28, 1.28)])


def assert_close(
    result_df, order: list[str], columns: list[str], expected: list[np.ndarray]
):
    actual = result_df.toPandas().sort_values(order)[columns].to_numpy(float)
    np.testing.assert_allclose(actual, np.vstack(expected), rtol=1e-7, equal_nan=False)


def test_ridge_backtest(spark, small_dir, tmp_path):
    expected = []
    for _, weekly_pdf in (
        load_labelled_features(small_dir, "weekly_features", 28)
        .dropna()
        .groupby("market_id")
    ):
        x = weekly_pdf[list(WEEKLY_FEATURES)].to_numpy(float)
        y = weekly_pdf.log_return.to_numpy()
        for fold, train, test in textbook.walk_forward(len(y), 104, 13, lead=4):
            scaled_train, scaled_test = textbook.standardized(x[train], x[test])
            prices = weekly_pdf.avg_price.iloc[test] * np.exp(
                textbook.ridge(scaled_train, y[train], 10)(scaled_test)
            )
            expected.append(np.c_[[fold] * 13, prices])
    result_df = queries.ridge_backtest(spark, small_dir, str(tmp_path))
    assert_close(
        result_df, ["market_id", "period_end"], ["fold", "predicted_price"], expected
    )

    scores = spark.read.parquet(
        f"{VersionedDirectory(spark, str(tmp_path)).latest()}/scores"
    ).toPandas()
    errors = result_df.toPandas().eval("abs(predicted_price - actual_price)")
    assert scores.folds.sum() == len(expected)
    assert np.average(scores.mae, weights=scores.n) == pytest.approx(errors.mean())


def test_bayesian_backtest(spark, rough_dir):
    expected = []
    for _, monthly_pdf in (
        load_labelled_features(rough_dir, "monthly_features", 90)
        .dropna(subset="log_return")
        .groupby("market_id")
    ):
        features = monthly_pdf[list(QUARTER_FEATURES)].astype(float)
        y = monthly_pdf.log_return.to_numpy()
        for _, train, test in textbook.walk_forward(len(y), 48, 6, lead=3):
            x = features.fillna(features.iloc[train].median()).fillna(0).to_numpy()
            scaled_train, scaled_test = textbook.standardized(x[train], x[test])
            expected.append(
                compute_band(
                    monthly_pdf.avg_price.iloc[test],
                    *textbook.bayesian_ridge(scaled_train, y[train], scaled_test),
                )
            )
    assert_close(
        queries.bayesian_backtest(spark, rough_dir),
        ["market_id", "period_end"],
        BAND_COLUMNS,
        expected,
    )
