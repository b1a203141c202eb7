"""Warehouse tables persisted across job runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotcast.data import MarketData
from lotcast.keys import (
    BAR_KEY,
    CLOSE_KEY,
    FORECAST_KEY,
    REPORT_KEY,
    RUN_KEY,
    SEARCH_KEY,
    TRADE_KEY,
    VALIDATION_KEY,
    WEATHER_KEY,
)
from lotcast.operators.versions import ORIGIN_COLUMNS, ORIGIN_SCHEMA
from lotcast.sources import schemas
from lotcast.sources.files import VersionedDirectory, create_scratch_dir
from lotcast.sources.schemas import build_ddl_columns
from lotcast.sources.store import KeyedTable

_AUCTION_METRICS_DDL = build_ddl_columns(schemas.AUCTION_MEASURES)
_RUN_DDL = "model_version string, run_id bigint"

REPORTS_SCHEMA = f"market_id bigint, auction_date date, auctioneer string, {_AUCTION_METRICS_DDL}, {ORIGIN_SCHEMA}"
BARS_SCHEMA = (
    f"market_id bigint, bar_date date, {_AUCTION_METRICS_DDL}, n_auctions bigint, "
    "price_disp_cv double, price_range_pct double, unsold_pct double, avg_lot_kg double"
)
WEATHER_SCHEMA = f"region_id bigint, obs_date date, {build_ddl_columns(schemas.WEATHER_MEASURES)}, {ORIGIN_SCHEMA}"
CLOSES_SCHEMA = f"symbol string, quote_date date, close_px double, {ORIGIN_SCHEMA}"
FINANCE_SCHEMA = f"quote_date date, {build_ddl_columns(schemas.SYMBOLS)}"
CLIMATE_SCHEMA = "climate_date date, year_season string, total double, anomaly double"
TRADE_SCHEMA = f"market_id bigint, flow_kind string, month_end date, {build_ddl_columns(schemas.TRADE_MEASURES)}, best_kg double"
SEARCH_SCHEMA = f"market_id bigint, month_end date, {build_ddl_columns(schemas.SEARCH_INDICES, 'int')}"
FESTIVALS_SCHEMA = f"cal_date date, {build_ddl_columns(schemas.FESTIVAL_FLAGS, 'int')}"
FORECASTS_SCHEMA = (
    "market_id bigint, forecast_date date, horizon_days int, target_date date, "
    f"{build_ddl_columns(schemas.FORECAST_PRICES)}, {_RUN_DDL}"
)
REGIME_CALLS_SCHEMA = f"market_id bigint, forecast_date date, bear_probability double, regime_label string, {_RUN_DDL}"
VALIDATIONS_SCHEMA = (
    "market_id bigint, target_date date, horizon_days int, forecast_date date, "
    "predicted_price double, actual_price double, abs_error double, pct_error double"
)
LOADED_FILES_SCHEMA = "file_id bigint, fetched_on date"

# Partition spans in months for low-volume tables and small calendar tables. The default is monthly partitioning.
YEAR, CENTURY = 12, 1200


class Warehouse:
    """Keyed tables stored under ``root``, or in a scratch directory if none is given.

    Tables with multiple sources track row-level provenance, so the result is the same regardless of
    load order or whether the sources are loaded in one run or incrementally.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or create_scratch_dir(spark, "warehouse")).rstrip("/")
        self.models_dir = f"{self.root}/models"
        self.exports_dir = f"{self.root}/exports"
        self.reports = self._table(
            "reports", REPORTS_SCHEMA, REPORT_KEY, "auction_date", ORIGIN_COLUMNS
        )
        self.ticker_reports = self._table(
            "ticker_reports", REPORTS_SCHEMA, REPORT_KEY, "auction_date", ORIGIN_COLUMNS
        )
        self.bars = self._table("bars", BARS_SCHEMA, BAR_KEY, "bar_date")
        self.weather = self._table(
            "weather", WEATHER_SCHEMA, WEATHER_KEY, "obs_date", ORIGIN_COLUMNS
        )
        self.closes = self._table(
            "closes",
            CLOSES_SCHEMA,
            CLOSE_KEY,
            "quote_date",
            ORIGIN_COLUMNS,
            months=CENTURY,
        )
        self.finance = self._table(
            "finance", FINANCE_SCHEMA, ["quote_date"], "quote_date", months=CENTURY
        )
        self.climate = self._table(
            "climate", CLIMATE_SCHEMA, ["year_season"], "climate_date", months=CENTURY
        )
        self.trade = self._table(
            "trade", TRADE_SCHEMA, TRADE_KEY, "month_end", months=YEAR
        )
        self.search = self._table(
            "search", SEARCH_SCHEMA, SEARCH_KEY, "month_end", months=YEAR
        )
        self.festivals = self._table(
            "festivals", FESTIVALS_SCHEMA, ["cal_date"], "cal_date", months=CENTURY
        )
        self.forecasts = self._table(
            "forecasts", FORECASTS_SCHEMA, FORECAST_KEY, "target_date", ["run_id"]
        )
        self.first_forecasts = self._table(
            "first_forecasts", FORECASTS_SCHEMA, FORECAST_KEY, "target_date"
        )
        self.suspect_forecasts = self._table(
            "suspect_forecasts",
            FORECASTS_SCHEMA,
            FORECAST_KEY,
            "target_date",
            months=YEAR,
        )
        self.regime_calls = self._table(
            "regime_calls",
            REGIME_CALLS_SCHEMA,
            RUN_KEY,
            "forecast_date",
            ["run_id"],
            months=YEAR,
        )
        self.validations = self._table(
            "validations", VALIDATIONS_SCHEMA, VALIDATION_KEY, "target_date"
        )

    def _table(self, table_name: str, *table_args, months: int = 1) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.root}/{table_name}", *table_args, months=months
        )

    def forecasts_due(self, bars_df: DataFrame) -> DataFrame:
        """Read stored forecasts whose target dates may match ``bars_df``, pruning all other partitions."""
        return self.forecasts.read_around(bars_df.selectExpr("bar_date AS target_date"))

    def loaded_files(self, feed: str) -> KeyedTable:
        """Return the table that tracks which landed files a feed's collector has processed."""
        return self._table(
            f"loaded_files/{feed}",
            LOADED_FILES_SCHEMA,
            ["file_id"],
            "fetched_on",
            months=YEAR,
        )

    def seen_history(self, table_name: str) -> VersionedDirectory:
        """Return the directory of digests that a collector uses to detect changes in a raw table."""
        return VersionedDirectory(self.spark, f"{self.root}/seen_history/{table_name}")


def _table_property(table_name: str) -> property:
    def read_table(market_data: WarehouseMarketData) -> DataFrame:
        table = getattr(market_data.warehouse, table_name)
        if not table.exists():
            raise FileNotFoundError(
                f"There is no table at {table.root}; run the daily job first."
            )
        return table.read().drop(*ORIGIN_COLUMNS)

    return property(read_table)


class WarehouseMarketData(MarketData):
    """:class:`MarketData` backed by the current warehouse tables.

    Markets and named periods are still read from ``data_dir``.
    """

    def __init__(self, warehouse: Warehouse, data_dir: str):
        super().__init__(warehouse.spark, data_dir)
        self.warehouse = warehouse

    reports = _table_property("reports")
    bars = _table_property("bars")
    weather = _table_property("weather")
    finance = _table_property("finance")
    climate = _table_property("climate")
    festivals = _table_property("festivals")
    trade = _table_property("trade")
    search = _table_property("search")
    forecasts = _table_property("forecasts")
    regime_calls = _table_property("regime_calls")
    validations = _table_property("validations")
