"""Queries that join bars with external feeds and resample them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotcast.data import ALL_FEEDS, STUDY_FEEDS, MarketData
from lotcast.keys import BAR_KEY
from lotcast.operators import panels
from lotcast.operators.panels import MONTH, WEEK
from lotcast.sources.schemas import FESTIVAL_FLAGS


def daily_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each bar with the weather, quote, climate, festival, trade and search interest feeds."""
    return MarketData(spark, data_dir).by_day().panel(*ALL_FEEDS)


def closing_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the daily panel to weekly and monthly closing values for the long-horizon models."""
    return panels.closing_panel(daily_panel(spark, data_dir), WEEK, MONTH)


def mean_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the daily panel to weekly and monthly means for the studies."""
    return panels.mean_panel(
        MarketData(spark, data_dir).panel(*STUDY_FEEDS), WEEK, MONTH
    ).drop("rival_temp_max_c")


def gap_filled_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled study covariates for each bar. Filling leading gaps introduces look-ahead bias."""
    filled_df = panels.fill_gaps(MarketData(spark, data_dir).panel(*STUDY_FEEDS))
    return filled_df.select(
        *BAR_KEY, "avg_price", *panels.STUDY_COVARIATES, *FESTIVAL_FLAGS, "n_filled"
    )


def point_in_time_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly feed values that had been published as of each bar's date."""
    data = MarketData(spark, data_dir)
    return panels.point_in_time_feeds(data.bars, data.climate, data.trade, data.search)
