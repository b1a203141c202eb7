"""Ingestion of raw rows and landed documents into cleaned reports, bars and warehouse feed tables."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lotcast.data import MarketData, StudyData
from lotcast.jobs.warehouse import WarehouseMarketData, Warehouse
from lotcast.operators import bars, feeds
from lotcast.operators.joins import upsample_to_daily
from lotcast.sources.tables import read_table


def current_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each auction report, flagged where quantity sold exceeds arrivals."""
    return bars.flag_oversold(MarketData(spark, data_dir).by_day().reports)


def daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one volume-weighted bar per market and trading day."""
    return MarketData(spark, data_dir).bars


def floored_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily bars used by the studies, with each auction's weight floored at 1 kg."""
    return StudyData(spark, data_dir).bars


def pending_fetch_ranges(
    spark: SparkSession, data_dir: str, run_date: date = date(2026, 6, 18)
) -> DataFrame:
    """Return the date ranges that a run on ``run_date`` must fetch for each weather region and quote symbol."""
    data = MarketData(spark, data_dir)
    return feeds.pending_fetch_ranges(
        data.markets, data.raw("weather_days"), data.raw("quote_days"), run_date
    )


def _after(
    loader: Callable[[MarketData, Warehouse], None],
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None,
) -> WarehouseMarketData:
    warehouse = Warehouse(spark, store_dir)
    loader(MarketData(spark, data_dir), warehouse)
    return WarehouseMarketData(warehouse, data_dir)
