"""Queries for auction house price premiums, auction schedules and churn."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotcast.analytics import houses
from lotcast.data import MarketData
from lotcast.operators.panels import DAY
from lotcast.sources import sinks
from lotcast.sources.files import staged


def _load_priced_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load prices and sold weights from the current reports, staged so that repeated reads do not rerun cleaning."""
    reports_df = MarketData(spark, data_dir).reports
    return staged(
        reports_df.select(
            "market_id", "auction_date", "auctioneer", "avg_price", "sold_kg"
        ),
        "reports",
    )


def auctioneer_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size and consistency of each auction house's premium over the same-day market price."""
    return houses.compute_auctioneer_premiums(_load_priced_reports(spark, data_dir))


def mix_adjusted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily prices adjusted for the long-run premiums of the auction houses active that day."""
    reports_df = _load_priced_reports(spark, data_dir)
    return houses.mix_adjusted_index(
        reports_df, houses.compute_auctioneer_premiums(reports_df)
    )


def auctioneer_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each auction house's most frequent auction weekday."""
    return houses.get_most_frequent_weekdays(MarketData(spark, data_dir).reports)


def auctioneer_churn(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report active, new and churned auction houses per year, saving each one's first and last dates to ``out_dir``."""
    with sinks.get_output_versions(spark, out_dir).new("tenures") as version_dir:
        tenures_df = sinks.save(
            houses.compute_auctioneer_tenures(MarketData(spark, data_dir).reports),
            version_dir,
        )
    return houses.compute_auctioneer_churn(tenures_df)


def dispersion_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure whether price dispersion across auction houses predicts the price move over the next 14 trading days."""
    return houses.compute_dispersion_quartiles(
        MarketData(spark, data_dir).features(DAY, ["disp_cv_ma14"])
    )
