"""Backtests, feature selection, model comparisons and forecasts.

Each backtest returns its out-of-sample predictions and saves them to ``out_dir`` with a ``scores`` report.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.ml import Estimator
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotcast.data import STUDY_FEEDS, MarketData, StudyData
from lotcast.functions.aggregates import fraction_where
from lotcast.functions.labels import regime_label
from lotcast.keys import MARKET_HORIZON_KEY
from lotcast.models import specs, supplied
from lotcast.models.ensembles import CustomEstimator
from lotcast.models.fitting import WalkForward, backtest
from lotcast.models.samples import (
    FeatureTables,
    as_price,
    blend,
    feature_tables,
    staged_feature_tables,
    training_samples,
    with_prices,
)
from lotcast.operators.folds import fold_table
from lotcast.operators.panels import DAY, MONTH, WEEK, mean_panel
from lotcast.operators.scaling import impute_median
from lotcast.operators.scoring import backtest_scores, classifier_scores, price_scores
from lotcast.operators.targets import horizons_at
from lotcast.operators.versions import union_all
from lotcast.sources.files import staged
from lotcast.sources.schemas import FORECAST_PRICES
from lotcast.sources.sinks import save_with_reports

GRAINS = (DAY, WEEK, MONTH)
BAR_FOLD_COLUMNS = (*MARKET_HORIZON_KEY, "row_date AS bar_date", "fold")
PERIOD_FOLD_COLUMNS = ("market_id", "row_date AS period_end", "fold")


def _run_backtest(
    spark: SparkSession, data_dir: str, *models: specs.ModelSpec
) -> DataFrame:
    build_tables = (
        partial(staged_feature_tables, usable_only=True)
        if specs.split_linear_and_shared(models)[1]
        else feature_tables
    )
    return backtest(build_tables(MarketData(spark, data_dir).by_day(), models), models)


def _build_feature_tables(
    spark: SparkSession, data_dir: str, *models: specs.ModelSpec
) -> FeatureTables:
    return staged_feature_tables(MarketData(spark, data_dir).by_day(), models)


def _build_imputed_monthly_features(
    spark: SparkSession, data_dir: str
) -> FeatureTables:
    """Build the 90-day model's features, imputing nulls with per-market medians over all months."""
    monthly_df = feature_tables(MarketData(spark, data_dir), [specs.QUARTER_MODEL])[
        MONTH
    ]
    return {
        MONTH: staged(
            impute_median(monthly_df, specs.QUARTER_MODEL.features), "features"
        )
    }


def _make_scorer(
    keys: Sequence[str], *extra_aggs: Column
) -> Callable[[DataFrame], DataFrame]:
    return lambda df: backtest_scores(df, keys, *extra_aggs)


def walk_forward_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build purged, expanding-window folds per market and horizon from rows with a non-null log return."""
    data = MarketData(spark, data_dir).by_day()
    targets_by_grain = {
        grain: data.targets(grain, data.tasks).filter("log_return IS NOT NULL")
        for grain in GRAINS
    }
    return union_all(
        [
            fold_table(df, MARKET_HORIZON_KEY, horizons_at(grain))
            for grain, df in targets_by_grain.items()
        ]
    )


def persistence_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the naive no-change forecast by market and horizon, as the baseline for all models."""
    data = MarketData(spark, data_dir)
    targets_df = union_all([data.targets(grain) for grain in GRAINS]).filter(
        "log_return IS NOT NULL"
    )
    baseline_df = targets_df.withColumnsRenamed(
        {"anchor": "predicted_price", "future_price": "actual_price"}
    )
    return price_scores(baseline_df, MARKET_HORIZON_KEY)


def boosted_backtest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backtest the 1- to 14-day boosted log-return models."""
    backtest_df = with_prices(
        _run_backtest(spark, data_dir, *specs.DAILY_MODELS.values())
    )
    output_df = backtest_df.selectExpr(
        *BAR_FOLD_COLUMNS, "anchor", "actual_price", "predicted_price"
    )
    return save_with_reports(
        output_df, out_dir, scores=_make_scorer(MARKET_HORIZON_KEY)
    )


def ridge_backtest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backtest the 28-day ridge model."""
    backtest_df = with_prices(_run_backtest(spark, data_dir, specs.MONTH_RIDGE))
    output_df = backtest_df.selectExpr(
        *PERIOD_FOLD_COLUMNS, "anchor", "actual_price", "predicted_price"
    )
    return save_with_reports(output_df, out_dir, scores=_make_scorer(["market_id"]))


def blended_backtest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backtest the production 28-day ensemble, which averages the ridge and boosted return predictions."""
    model_price_aggs = [
        F.max(F.when(F.col("model") == name, as_price("prediction"))).alias(
            f"{name}_price"
        )
        for name in ("ridge", "boosted")
    ]
    backtest_df = with_prices(
        blend(
            _run_backtest(spark, data_dir, specs.MONTH_RIDGE, specs.MONTH_BOOSTED),
            *model_price_aggs,
        )
    )
    output_df = backtest_df.selectExpr(
        *PERIOD_FOLD_COLUMNS,
        "anchor",
        "actual_price",
        "ridge_price",
        "boosted_price",
        "predicted_price",
    )
    return save_with_reports(output_df, out_dir, scores=_make_scorer(["market_id"]))


def bayesian_backtest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backtest the 90-day Bayesian model and measure the coverage of its 80% prediction interval."""
    covered_sql = "actual_price BETWEEN lower_bound AND upper_bound AS covered"
    backtest_df = with_prices(_run_backtest(spark, data_dir, specs.QUARTER_MODEL))
    output_df = backtest_df.selectExpr(
        *PERIOD_FOLD_COLUMNS, "anchor", "actual_price", *FORECAST_PRICES, covered_sql
    )
    return save_with_reports(
        output_df,
        out_dir,
        scores=_make_scorer(["market_id"], fraction_where("covered").alias("coverage")),
    )


def bear_regime_backtest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backtest the boosted classifier that predicts a price decline of more than 10% over six months."""
    backtest_df = _run_backtest(spark, data_dir, specs.REGIME_MODEL)
    predictions_df = backtest_df.selectExpr(
        *PERIOD_FOLD_COLUMNS, "int(y) AS bear", "prediction AS bear_probability"
    )
    output_df = predictions_df.withColumn(
        "regime_label", regime_label("bear_probability")
    )
    return save_with_reports(
        output_df, out_dir, scores=lambda df: classifier_scores(df, by=[])
    )


def _build_weekly_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return mean_panel(MarketData(spark, data_dir).panel(*STUDY_FEEDS), WEEK)
