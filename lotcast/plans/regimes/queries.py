"""Queries for monthly price trends and analyst-labeled regimes and events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotcast.analytics import trends
from lotcast.data import MarketData


def trend_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly trend, volatility, overextension, volume and rainfall indicators."""
    metrics = trends.with_trend_metrics(MarketData(spark, data_dir).months("weather"))
    return metrics.select(
        "market_id",
        "period_end",
        "avg_price",
        "ma_3",
        "ma_6",
        "ma_12",
        *trends.TREND_INDICATORS,
    )


def trend_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the months with a moving-average crossover, a surge or a slump."""
    return trends.detect_trend_signals(
        trends.with_trend_metrics(MarketData(spark, data_dir).months())
    )


def warning_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return seven early-warning signals and the overall reversal risk for each market's latest month."""
    data = MarketData(spark, data_dir)
    return trends.build_warning_scorecard(
        trends.with_trend_metrics(data.months("finance", "climate")), data.markets
    )


def stress_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each market's price over two years under soft-landing, final-rally and crash scenarios."""
    return trends.project_stress_scenarios(MarketData(spark, data_dir).months())
