"""Queries for individual feature families, full feature sets and prediction targets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from lotcast.data import MarketData, StudyData
from lotcast.features import cycle, outside, presets, seasonal, technical
from lotcast.features.family import add_feature_families
from lotcast.functions.dates import calendar_parts
from lotcast.functions.windows import TimeSeriesWindow
from lotcast.keys import BAR_KEY
from lotcast.models.samples import feature_values, staged_feature_tables
from lotcast.models.specs import QUARTER_MODEL
from lotcast.operators import panels, scaling
from lotcast.operators.panels import DAY, MONTH, WEEK
from lotcast.operators.versions import union_all
from lotcast.sources import sinks


def technical_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 33 lagged price and volume features for each bar."""
    return (
        MarketData(spark, data_dir)
        .features(DAY, technical.TECHNICAL_FEATURES)
        .drop("avg_price")
    )


def microstructure_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seven lagged dispersion, unsold share, auction count and lot size features for each bar."""
    return (
        MarketData(spark, data_dir)
        .features(DAY, technical.MICROSTRUCTURE_FEATURES)
        .drop("avg_price")
    )


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the date parts and 13 seasonal features for each bar."""
    date_parts = [part.alias(name) for name, part in calendar_parts("bar_date").items()]
    return (
        MarketData(spark, data_dir)
        .features(DAY, seasonal.SEASONAL_FEATURES)
        .select(*BAR_KEY, *date_parts, *seasonal.SEASONAL_FEATURES)
    )


def weather_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14 lagged rainfall, temperature, humidity and climate features for each bar."""
    return (
        MarketData(spark, data_dir)
        .features(DAY, outside.WEATHER_FEATURES)
        .drop("avg_price")
    )


def macro_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the six lagged exchange rate, oil, gold and equity features for each bar."""
    return (
        MarketData(spark, data_dir)
        .features(DAY, outside.MACRO_FEATURES)
        .drop("avg_price")
    )


def supply_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five features of the rival's exports and the main buyer's imports, per week and month."""
    resampled_df = panels.closing_panel(
        MarketData(spark, data_dir).panel("trade"), WEEK, MONTH
    )
    window = TimeSeriesWindow("period_end", ("market_id", "grain"))
    return add_feature_families(resampled_df, outside.supply(window)).select(
        *window.keys, window.time, *outside.SUPPLY_FEATURES
    )


def cycle_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the six monthly structural features: price-to-cost ratio, cycle age, search interest and volume trend."""
    return (
        MarketData(spark, data_dir)
        .features(MONTH, cycle.CYCLE_FEATURES)
        .drop("avg_price")
    )


def daily_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bar's price and the 73 candidate features for the 1- to 14-day models."""
    return MarketData(spark, data_dir).by_day().features(DAY, presets.DAILY_FEATURES)


def weekly_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's closing price and the 78 features for the 28-day models."""
    return MarketData(spark, data_dir).by_day().features(WEEK, presets.WEEKLY_FEATURES)


def calendar_week_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly features with a 52-week year for climate and baseline rainfall, cutting warm-up by five years."""
    daily_panel = (
        MarketData(spark, data_dir)
        .by_day()
        .panel(*presets.get_required_feeds(presets.WEEKLY_FEATURES))
    )
    weekly_panel = panels.at_grain(daily_panel, WEEK)
    return presets.build_features(
        weekly_panel, WEEK, presets.WEEKLY_FEATURES, outside.CALENDAR_WEEK_WINDOWS
    )


def monthly_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's closing price and the 62 candidate features for the 90-day and regime models."""
    return MarketData(spark, data_dir).features(MONTH, presets.MONTHLY_FEATURES)


def retrospective_cycle_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each market's price troughs using lookahead and compute the cycle age for each month."""
    monthly_panel = panels.closing_panel(
        MarketData(spark, data_dir).bars.select(*BAR_KEY, "avg_price"), MONTH
    )
    return add_feature_families(
        monthly_panel, cycle.build_lookahead_cycle_age(TimeSeriesWindow("period_end"))
    ).drop("grain", "avg_price")


def scaled_monthly_inputs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Median-impute and standardize the 90-day model's inputs, saving the scaling parameters to ``out_dir`` for reuse."""
    tables = staged_feature_tables(MarketData(spark, data_dir), [QUARTER_MODEL])
    values_df = feature_values(tables, QUARTER_MODEL).withColumnRenamed(
        "row_date", "period_end"
    )
    with sinks.get_output_versions(spark, out_dir).new("scaling") as version_dir:
        scaling_df = sinks.save(scaling.fit_scaling(values_df), version_dir)
    return scaling.apply_scaling(values_df, scaling_df).drop("value")


def forward_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each horizon's future price, price change and log return, plus the six-month bear and crash labels."""
    data = MarketData(spark, data_dir)
    return union_all([data.targets(grain) for grain in (DAY, WEEK, MONTH)])
