"""Clean external feeds and deduplicate each to one row per natural key.

For feeds that also arrive as landed files, pass those as ``files``; they take precedence over the history.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotcast.functions import dates
from lotcast.functions.numeric import finite_or_null, all_not_null
from lotcast.functions.windows import TimeSeriesWindow
from lotcast.keys import (
    CLOSE_KEY,
    MARKET_YEAR_KEY,
    REPORT_KEY,
    SEARCH_KEY,
    TRADE_KEY,
    WEATHER_KEY,
)
from lotcast.operators.bars import current_reports, filter_valid_reports
from lotcast.operators.fills import forward_fill
from lotcast.operators.versions import (
    ORIGIN_COLUMNS,
    nullify_non_finite,
    merge_sources,
    deduplicate_by_key,
    overlay,
    union_all,
    with_origin,
)
from lotcast.sources import landed
from lotcast.sources.schemas import (
    FARM_MEASURES,
    SEARCH_INDICES,
    SYMBOLS,
    TRADE_MEASURES,
    WEATHER_MEASURES,
)

# Source precedence, from lowest to highest: typed history, landed files, ticker pages.
HISTORY, LANDED, TICKER = 0, 1, 2
# The partner value that customs data uses for the total across all partners.
WORLD = "World"
# Backfill start dates for feeds with no history.
WEATHER_START = date(2014, 1, 1)
QUOTES_START = date(2014, 11, 1)


def _deduplicate_lines(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    return deduplicate_by_key(
        df.filter(all_not_null(*key_cols)), key_cols, ["line_id"]
    ).drop("line_id")


def typed_reports(reports: DataFrame) -> DataFrame:
    """Return the current reports from the typed table, with origin columns."""
    return with_origin(current_reports(reports), HISTORY, "report_id")


def report_versions(reports: DataFrame) -> DataFrame:
    """Return all valid report versions from the typed table, with origin columns."""
    return with_origin(filter_valid_reports(reports), HISTORY, "report_id")


def ticker_reports(files: DataFrame, markets: DataFrame) -> DataFrame:
    """Parse reports from landed ticker pages and add origin columns."""
    return with_origin(
        landed.ticker_records(files, markets), TICKER, "file_id", "record_no"
    )


def landed_reports(files: DataFrame, markets: DataFrame) -> DataFrame:
    """Union all report versions from landed history tables and ticker pages, with origin columns."""
    table_reports = with_origin(
        landed.history_table_rows(files), LANDED, "file_id", "row_no"
    )
    return union_all([table_reports, ticker_reports(files, markets)])


def merge_reports(
    reports: DataFrame, files: DataFrame, markets: DataFrame
) -> DataFrame:
    """Keep one report per market, day and auctioneer, preferring ticker pages, then history tables, then typed reports."""
    return overlay(
        report_versions(reports), [landed_reports(files, markets)], REPORT_KEY
    )


def weather(history: DataFrame) -> DataFrame:
    """Return the latest reading for each region and day."""
    return _deduplicate_lines(
        nullify_non_finite(history, WEATHER_MEASURES), WEATHER_KEY
    )


def weather_by_month(history: DataFrame) -> DataFrame:
    """Return :func:`weather` with an ``obs_month`` column, partitioned by region and month for building panels."""
    readings = nullify_non_finite(history, WEATHER_MEASURES).withColumn(
        "obs_month", F.trunc("obs_date", "month")
    )
    return _deduplicate_lines(
        readings.repartition("region_id", "obs_month"), [*WEATHER_KEY, "obs_month"]
    )


def merge_weather(history: DataFrame, files: DataFrame) -> DataFrame:
    """Upsert landed responses into the :func:`weather` readings, with origin columns."""
    readings = with_origin(
        nullify_non_finite(history, WEATHER_MEASURES).filter(all_not_null("obs_date")),
        HISTORY,
        "line_id",
    )
    landed_readings = with_origin(
        landed.weather_response_days(files), LANDED, "file_id", "place"
    )
    return overlay(readings, [landed_readings], WEATHER_KEY)


def _filter_valid_quotes(history: DataFrame) -> DataFrame:
    quotes = history.select(
        "line_id", *CLOSE_KEY, finite_or_null("close_px").alias("close_px")
    )
    return quotes.filter(F.col("symbol").isin(*SYMBOLS)).filter(
        all_not_null("quote_date", "close_px")
    )


def merge_closes(history: DataFrame, files: DataFrame) -> DataFrame:
    """Return the latest close per tracked symbol and date, with origin columns. Landed files override the history."""
    landed_closes = with_origin(
        landed.quote_file_closes(files).filter(F.col("symbol").isin(*SYMBOLS)),
        LANDED,
        "file_id",
    )
    return overlay(
        with_origin(_filter_valid_quotes(history), HISTORY, "line_id"),
        [landed_closes],
        CLOSE_KEY,
    )


def align_closes(closes: DataFrame, version: str) -> DataFrame:
    """Pivot closes to one row per quote date and one forward-filled column per symbol, using the highest ``version``.

    Pivoting first means the unpartitioned window sorts only one row per date, regardless of input size.
    """
    by_date = closes.groupBy("quote_date").agg(
        *(
            F.expr(
                f"max_by(close_px, {version}) FILTER (WHERE symbol = '{symbol}') AS {symbol}"
            )
            for symbol in SYMBOLS
        )
    )
    return forward_fill(by_date, SYMBOLS, TimeSeriesWindow("quote_date", keys=()))


def finance(history: DataFrame) -> DataFrame:
    """Apply :func:`align_closes` to the quote history only."""
    return align_closes(_filter_valid_quotes(history), "line_id")


def _dated_readings(lines: DataFrame) -> DataFrame:
    date_cols = {
        "climate_date": dates.season_date("yr", "season"),
        "year_season": F.concat_ws("_", "yr", "season"),
    }
    readings = nullify_non_finite(lines, ["total", "anomaly"]).withColumns(date_cols)
    return readings.drop("yr", "season").filter(all_not_null("climate_date"))


def climate(history: DataFrame) -> DataFrame:
    """Return the latest reading for each season, dated the 15th of its middle month."""
    return _deduplicate_lines(_dated_readings(history), ("climate_date", "year_season"))


def merge_climate(history: DataFrame, files: DataFrame) -> DataFrame:
    """Return the readings after applying all landed climate files in order.

    An empty fetch triggers a full history reload at that point. The last reload supersedes earlier ones,
    so the history is merged once, with that file's precedence. With no files, only the history is used.
    """
    lines = landed.climate_text_lines(files)
    failed_file_id = F.when(F.col("place").isNull(), F.col("file_id"))
    reload_file_id = lines.select(
        F.when(F.count("*") == 0, F.lit(0)).otherwise(F.max(failed_file_id))
    ).scalar()
    reloaded = history.withColumn("file_id", reload_file_id).filter(
        all_not_null("file_id")
    )
    sources = [
        with_origin(lines, LANDED, "file_id", "place"),
        with_origin(reloaded, LANDED, "file_id", "line_id"),
    ]
    return merge_sources(
        [_dated_readings(df) for df in sources], ("climate_date", "year_season")
    ).drop(*ORIGIN_COLUMNS)


def monthly_trade(flows: DataFrame) -> DataFrame:
    """Return monthly export and import totals for each market.

    ``best_kg`` is the more reliable weight: the reported quantity for exports where it is neither
    null nor 0, and the net weight otherwise.
    """
    totals = flows.filter(f"partner = '{WORLD}' AND flow_kind IN ('export', 'import')")
    monthly = nullify_non_finite(totals, TRADE_MEASURES).withColumn(
        "month_end", dates.period_month_end("period_code")
    )
    best_kg = F.expr("IF(flow_kind = 'export' AND qty_kg <> 0, qty_kg, net_wgt_kg)")
    return _deduplicate_lines(
        monthly.select("line_id", *TRADE_KEY, *TRADE_MEASURES), TRADE_KEY
    ).withColumn("best_kg", best_kg)


def yearly_exports(flows: DataFrame) -> DataFrame:
    """Return exports by market, partner and year, including the world total. Missing amounts are filled with 0."""
    yearly = flows.filter(
        (F.col("flow_kind") == "export") & dates.is_four_digit_year("period_code")
    )
    amount_cols = ["value_usd", "net_wgt_kg"]
    exports = yearly.select(
        "line_id",
        "market_id",
        "partner",
        F.col("period_code").alias("yr"),
        *amount_cols,
    )
    return _deduplicate_lines(
        nullify_non_finite(exports, amount_cols).fillna(0, amount_cols),
        ("market_id", "partner", "yr"),
    )


def monthly_search_interest(interest: DataFrame) -> DataFrame:
    """Return the latest search indices for each market and month, dated at month end."""
    monthly = interest.select(
        "line_id",
        "market_id",
        F.last_day("month_date").alias("month_end"),
        *SEARCH_INDICES,
    )
    return _deduplicate_lines(monthly, SEARCH_KEY)


def festivals(calendar: DataFrame) -> DataFrame:
    """Return the latest festival flags for each calendar day."""
    return _deduplicate_lines(calendar, ("cal_date",))


def farm_years(statistics: DataFrame) -> DataFrame:
    """Return the latest farm statistics for each market and year."""
    return _deduplicate_lines(
        nullify_non_finite(statistics, FARM_MEASURES), MARKET_YEAR_KEY
    )


def pending_fetch_ranges(
    markets: DataFrame, weather_days: DataFrame, quotes: DataFrame, run_date: date
) -> DataFrame:
    """Return the incremental date range to fetch for each weather region and symbol, starting after its latest row.

    Weather data is complete only once the day is over, so weather ranges end the day before ``run_date``.
    """
    today = F.lit(run_date)
    market_regions = markets.select(
        F.explode(F.array("home_region_id", "rival_region_id")).alias("region_id")
    )
    region_ranges = (
        weather_days.select(*WEATHER_KEY)
        .unionByName(market_regions, allowMissingColumns=True)
        .filter(all_not_null("region_id"))
        .groupBy("region_id")
        .agg(
            F.coalesce(F.date_add(F.max("obs_date"), 1), F.lit(WEATHER_START)).alias(
                "start_date"
            )
        )
        .select(
            F.lit("weather").alias("feed"),
            "region_id",
            "start_date",
            F.date_sub(today, 1).alias("end_date"),
        )
    )
    latest_dates = {
        symbol: F.max(F.when(F.col("symbol") == symbol, F.col("quote_date")))
        for symbol in SYMBOLS
    }
    symbol_ranges = (
        quotes.filter(finite_or_null("close_px").isNotNull())
        .select(
            *(
                F.coalesce(F.date_add(day, 1), F.lit(QUOTES_START)).alias(name)
                for name, day in latest_dates.items()
            )
        )
        .unpivot([], list(SYMBOLS), "feed", "start_date")
        .withColumn("end_date", today)
    )
    return region_ranges.unionByName(symbol_ranges, allowMissingColumns=True).filter(
        "start_date <= end_date"
    )
