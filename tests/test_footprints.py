"""Tests for query shuffles, disk usage, and how partition counts scale with input size."""

import re
import time
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from lotcast import data
from lotcast.keys import MARKET_DAY_KEY
from lotcast.operators.panels import MONTH, WEEK, assemble_panel, closing_panel
from lotcast.plans import all_queries
from lotcast.plans.forecasting import queries as forecasting
from lotcast.sources.files import get_size_bytes, staged
from lotcast.sources.schemas import WEATHER_MEASURES, build_ddl_columns
from tests.compare import assert_same_rows, get_physical_plan

QUERIES = all_queries()


def shuffles(df: DataFrame) -> list[list[str]]:
    """Return the partition keys, followed by the partition count, for each hash shuffle in the plan."""
    matches = re.findall(
        r"Exchange hashpartitioning\((.*)\), [A-Z_]+, ", get_physical_plan(df)
    )
    return [re.sub(r"#\d+L?", "", keys).split(", ") for keys in matches]


def get_shuffled_columns(df: DataFrame) -> list[set[str]]:
    """Return the input columns of each shuffle in the plan."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return [
        set(re.findall(r"(\w+)#", inputs))
        for inputs in re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    ]


def get_report_shuffle_keys(df: DataFrame) -> list[list[str]]:
    """Return the distinct partition keys used to shuffle auction reports."""
    return [
        list(keys)
        for keys in {
            tuple(shuffle[:-1]) for shuffle in shuffles(df) if "auction_date" in shuffle
        }
    ]


def test_single_shuffle_bars_match_two_shuffle_bars(spark, rough_dir):
    for source_cls in (data.MarketData, data.StudyData):
        bars = source_cls(spark, rough_dir).by_day().bars
        assert len(shuffles(bars)) == 1
        assert_same_rows(bars, source_cls(spark, rough_dir).bars)


def test_staged_table_leaves_no_shuffle_files(spark):
    local_dirs = [
        Path(jdir.getPath())
        for jdir in spark._jsc.sc().env().blockManager().diskBlockManager().localDirs()
    ]

    def list_shuffle_files() -> set[Path]:
        return {
            path
            for local_dir in local_dirs
            for path in local_dir.glob("*/shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    deadline = time.monotonic() + 20
    staged_df = staged(spark.range(100).repartition(3, "id"), "numbers")
    while list_shuffle_files() - existing_files and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files() - existing_files
    assert staged_df.count() == 100


@pytest.fixture
def ninth(spark, small_dir) -> int:
    """The bytes-per-task setting that splits the reports into nine tasks."""
    return get_size_bytes(spark, f"{small_dir}/auction_reports.parquet") // 9 + 1


def assert_prices_shuffled_twice(df: DataFrame) -> None:
    """Assert that prices are shuffled twice: as reports by market and day, then as bars by market."""
    assert get_report_shuffle_keys(df) == [MARKET_DAY_KEY]
    assert sum("avg_price" in columns for columns in get_shuffled_columns(df)) == 2


def test_daily_features_shuffle_prices_twice(spark, small_dir):
    assert_prices_shuffled_twice(QUERIES["daily_features"](spark, small_dir))


def test_missing_weather_is_not_filled_from_other_days_or_months(frame):
    days = date(2024, 1, 30), date(2024, 1, 31), date(2024, 3, 31)
    bars = frame(
        [(market, day) for market in (1, 2, 3) for day in days],
        "market_id bigint, bar_date date",
    )
    markets = frame(
        [(1, 7, 8), (2, None, 7)],
        "market_id bigint, home_region_id bigint, rival_region_id bigint",
    )
    readings = [
        (7, days[1], *[1.0] * 5),
        (8, days[2], *[2.0] * 5),
        (7, None, *[3.0] * 5),
        (None, days[0], *[4.0] * 5),
    ]
    weather = frame(
        readings,
        f"region_id bigint, obs_date date, {build_ddl_columns(WEATHER_MEASURES)}",
    )
    panel = (
        assemble_panel(bars, markets=markets, weather=weather)
        .orderBy("market_id", "bar_date")
        .collect()
    )
    assert [row.rain_mm for row in panel] == [None, 1.0, *[None] * 7]
    assert [row.rival_rain_mm for row in panel] == [
        None,
        None,
        2.0,
        None,
        1.0,
        *[None] * 4,
    ]


def test_calendar_week_features_shuffle_prices_twice(spark, small_dir):
    assert_prices_shuffled_twice(QUERIES["calendar_week_features"](spark, small_dir))


def test_weekly_features_shuffle_prices_twice(spark, small_dir):
    assert_prices_shuffled_twice(QUERIES["weekly_features"](spark, small_dir))


def test_daily_panel_shuffles_prices_twice(spark, small_dir):
    assert_prices_shuffled_twice(QUERIES["daily_panel"](spark, small_dir))


def test_ridge_backtest_shuffles_prices_twice(spark, small_dir, monkeypatch):
    monkeypatch.setattr(forecasting, "save_with_reports", lambda df, *_, **__: df)
    assert_prices_shuffled_twice(QUERIES["ridge_backtest"](spark, small_dir))


def test_closing_panels_shuffle_prices_twice(spark, small_dir):
    assert_prices_shuffled_twice(QUERIES["closing_panels"](spark, small_dir))


def test_walk_forward_folds_partition_count_scales_with_input_size(
    spark, small_dir, ninth, monkeypatch
):
    monkeypatch.setattr(data, "REPORT_BYTES_PER_TASK", ninth)
    market_shuffles = [
        keys
        for keys in shuffles(QUERIES["walk_forward_folds"](spark, small_dir))
        if "auction_date" not in keys
    ]
    assert market_shuffles == [
        ["market_id", "9"],
        ["market_id", "4"],
        ["market_id", "4"],
    ]


def test_mix_adjusted_index_shuffles_by_market_day_twice(spark, small_dir):
    index_df = QUERIES["mix_adjusted_index"](spark, small_dir)
    daily_shuffle_columns = [
        columns
        for columns in get_shuffled_columns(index_df)
        if "auction_date" in columns
    ]
    assert [shuffle[:-1] for shuffle in shuffles(index_df)].count(MARKET_DAY_KEY) == 2
    assert daily_shuffle_columns and not any(
        "sum" in columns for columns in daily_shuffle_columns
    )


def test_current_reports_partition_count_scales_with_input_size(
    spark, small_dir, ninth, monkeypatch
):
    monkeypatch.setattr(data, "REPORT_BYTES_PER_TASK", ninth)
    assert shuffles(QUERIES["current_reports"](spark, small_dir)) == [
        [*MARKET_DAY_KEY, "9"]
    ]


def test_closing_panels_shuffle_weather_readings_once(spark, rough_dir):
    closes = QUERIES["closing_panels"](spark, rough_dir)
    assert not [keys for keys in shuffles(closes) if "obs_date" in keys]
    assert_same_rows(
        closes,
        closing_panel(
            data.MarketData(spark, rough_dir).panel(*data.ALL_FEEDS), WEEK, MONTH
        ),
    )
