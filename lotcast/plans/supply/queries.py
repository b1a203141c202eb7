"""Queries for world trade, production and the impact of prices on growers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotcast.analytics import structure, trade
from lotcast.data import MarketData
from lotcast.operators.feeds import monthly_trade, yearly_exports
from lotcast.sources.tables import read_table


def annual_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each market's monthly exports and imports into annual totals."""
    return trade.aggregate_annual_flows(
        monthly_trade(read_table(spark, data_dir, "trade_flows"))
    )


def top_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each market's top 15 export destinations and their annual shares."""
    return trade.get_top_partners(
        yearly_exports(read_table(spark, data_dir, "trade_flows"))
    )


def exports_vs_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the rival producer's annual world exports and their unit value with its production."""
    data = MarketData(spark, data_dir)
    return trade.compare_exports_to_production(
        yearly_exports(data.raw("trade_flows")), data.farms
    )


def producer_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each producer's annual production share, yield and long-run growth."""
    return trade.compute_producer_shares(MarketData(spark, data_dir).farms)


def dollar_price_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly USD prices with export and import unit prices and volumes, and their relationship to exports."""
    data = MarketData(spark, data_dir)
    return structure.compute_usd_prices(data.months("finance"), data.trade)


def structural_forces_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join monthly prices with production, cost, search interest, climate, rival supply and seasonal drivers."""
    data = MarketData(spark, data_dir)
    return structure.build_structural_drivers(
        data.months("climate"), data.farms, data.search, data.trade
    )
