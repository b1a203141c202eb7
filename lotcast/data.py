"""Cleaned input tables shared by all jobs, exposed as lazy DataFrames."""

from __future__ import annotations

import math
from collections.abc import Collection
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from lotcast.features.presets import build_features, get_required_feeds
from lotcast.keys import BAR_KEY, MARKET_DAY_KEY
from lotcast.monitoring import ledgers
from lotcast.operators import bars, feeds, panels, targets
from lotcast.operators.panels import DAY
from lotcast.session import run_concurrently
from lotcast.sources.files import get_size_bytes, staged
from lotcast.sources.tables import read_table

STUDY_FEEDS = ("weather", "finance", "climate", "festivals")
ALL_FEEDS = (*STUDY_FEEDS, "trade", "search")
# Optional tables: price analysis and forecasting work without any of them.
FEED_TABLES = (
    "weather_days",
    "quote_days",
    "climate_index",
    "festival_days",
    "trade_flows",
    "search_interest",
)
# Target on-disk bytes of auction reports per task. The in-memory size is about 30 times larger.
REPORT_BYTES_PER_TASK = 8 << 20


class MarketData:
    """Bars, feeds and ledgers derived directly from the raw tables in ``data_dir``.

    Each is a lazy property, so a job reads only the tables it accesses.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._clean_weather = feeds.weather

    def raw(self, name: str, optional: bool = False) -> DataFrame:
        """Read a raw table. It must exist unless it is an external feed or ``optional`` is set."""
        return read_table(
            self.spark, self.data_dir, name, optional or name in FEED_TABLES
        )

    @cached_property
    def markets(self) -> DataFrame:
        return self.raw("markets")

    @cached_property
    def reports(self) -> DataFrame:
        return bars.current_reports(self.raw("auction_reports"))

    @cached_property
    def bars(self) -> DataFrame:
        return bars.daily_bars(self.reports)

    @cached_property
    def weather(self) -> DataFrame:
        return self._clean_weather(self.raw("weather_days"))

    @cached_property
    def finance(self) -> DataFrame:
        return feeds.finance(self.raw("quote_days"))

    @cached_property
    def climate(self) -> DataFrame:
        return feeds.climate(self.raw("climate_index"))

    @cached_property
    def festivals(self) -> DataFrame:
        return feeds.festivals(self.raw("festival_days"))

    @cached_property
    def trade(self) -> DataFrame:
        return feeds.monthly_trade(self.raw("trade_flows"))

    @cached_property
    def search(self) -> DataFrame:
        return feeds.monthly_search_interest(self.raw("search_interest"))

    @cached_property
    def farms(self) -> DataFrame:
        return feeds.farm_years(self.raw("farm_years"))

    @cached_property
    def forecasts(self) -> DataFrame:
        return ledgers.forecast_ledger(self.raw("forecast_runs"))

    @cached_property
    def regime_calls(self) -> DataFrame:
        return ledgers.regime_ledger(self.raw("forecast_runs"))

    @cached_property
    def validations(self) -> DataFrame:
        return ledgers.validations(self.forecasts, self.bars)

    @cached_property
    def tasks(self) -> int:
        """Partition count scaled to the auction reports' on-disk size, and at least the default parallelism."""
        size_bytes = sum(
            get_size_bytes(self.spark, f"{self.data_dir}/auction_reports.{extension}")
            for extension in ("parquet", "csv")
        )
        return max(
            self.spark.sparkContext.defaultParallelism,
            math.ceil(size_bytes / REPORT_BYTES_PER_TASK),
        )

    def by_day(self, start_dates: DataFrame | None = None) -> MarketData:
        """Repartition reports by market and day so cleaning and bar aggregation need one shuffle instead of two.

        Call this before accessing ``reports`` or ``bars``. Results are unchanged, and each market is still spread
        across all tasks. However, there is no map-side aggregation, so a single task reads all reports for a
        market and day, including duplicates. Similarly, weather cleaning reuses the panel's shuffle by region
        and month.

        If ``start_dates`` is given, reports are filtered to the listed markets, from each one's ``first_day`` onward.
        """
        self._clean_weather = feeds.weather_by_month
        valid_df = bars.filter_valid_reports(self.raw("auction_reports"))
        if start_dates is not None:
            valid_df = (
                valid_df.join(start_dates, "market_id")
                .filter("auction_date >= first_day")
                .select(valid_df.columns)
            )
        self.reports = bars.current_reports(
            valid_df.repartition(self.tasks, *MARKET_DAY_KEY)
        )
        return self

    def staging(self, *names: str) -> MarketData:
        """Eagerly materialize the named tables for jobs that read them repeatedly."""
        tables = run_concurrently(
            self.spark, *(partial(staged, getattr(self, name), name) for name in names)
        )
        for name, table in zip(names, tables):
            setattr(self, name, table)
        return self

    def panel(self, *feed_names: str) -> DataFrame:
        """Join the bars with the named feeds from :data:`ALL_FEEDS`."""
        markets = self.markets if "weather" in feed_names else None
        return panels.assemble_panel(
            self.bars,
            markets=markets,
            **{name: getattr(self, name) for name in feed_names},
        )

    def months(self, *feed_names: str) -> DataFrame:
        """Aggregate :meth:`panel` to monthly averages."""
        return panels.mean_panel(self.panel(*feed_names), panels.MONTH)

    def features(self, grain: str, names: Collection[str]) -> DataFrame:
        """Build model features at the given grain, reading only the required feeds."""
        return build_features(
            panels.at_grain(self.panel(*get_required_feeds(names)), grain), grain, names
        )

    def targets(self, grain: str, tasks: int | None = None) -> DataFrame:
        """Build targets for all horizons at the given grain. Multiple grains in one plan reuse the shuffle of the bars.

        Jobs that sort the large daily output downstream should set its partition count with ``tasks``.
        """
        prices_df = self.bars.select(*BAR_KEY, "avg_price")
        prices_df = (
            prices_df.repartition(tasks, "market_id")
            if tasks and grain == DAY
            else prices_df.repartition("market_id")
        )
        return targets.forward_targets(
            panels.at_grain(prices_df, grain), targets.horizons_at(grain)
        )


class StudyData(MarketData):
    """:class:`MarketData` for studies, with bars that floor each auction's weight at one kilogram."""

    @cached_property
    def bars(self) -> DataFrame:
        return bars.floored_daily_bars(self.reports)
