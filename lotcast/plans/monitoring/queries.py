"""Queries that record forecasts, check them before publication, and score them against actuals."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lotcast.data import MarketData
from lotcast.jobs.warehouse import Warehouse
from lotcast.monitoring import ledgers
from lotcast.operators.panels import MONTH
from lotcast.sources.sinks import save_with_reports
from lotcast.sources.tables import read_table


def append_only_ledger(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Insert only the first forecast for each key into the audit ledger, and return the ledger."""
    table = Warehouse(spark, store_dir).first_forecasts
    table.insert_new(
        ledgers.forecast_ledger(
            read_table(spark, data_dir, "forecast_runs"), keep="first"
        )
    )
    return table.read()


def validate_forecasts(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    on: date | None = None,
) -> DataFrame:
    """Score all matured forecasts, or those due ``on`` a given date, and return the stored validation log."""
    data = MarketData(spark, data_dir)
    validation_log = Warehouse(spark, store_dir).validations
    validation_log.upsert(ledgers.validations(data.forecasts, data.bars, on))
    return validation_log.read()


def sanity_gate(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Check that each run's shortest-horizon forecast is within 10% of spot. Raise on failure if ``strict``."""
    data = MarketData(spark, data_dir)
    check_results = ledgers.run_sanity_checks(data.forecasts, data.bars)
    if strict:
        ledgers.require_sanity_checks_passed(check_results)
    return check_results
