"""Tests for the invariants that keep results correct and query plans efficient at any scale."""

import re
from datetime import date

import numpy as np
from pyspark.sql import functions as F

from lotcast.data import MarketData
from lotcast.features.outside import WEATHER_FEATURES
from lotcast.features.presets import DAILY_FEATURES, MONTHLY_FEATURES, build_features
from lotcast.features.technical import MICROSTRUCTURE_FEATURES, TECHNICAL_FEATURES
from lotcast.operators.bars import current_reports
from lotcast.operators.panels import DAY, MONTH
from lotcast.plans import all_queries
from lotcast.sources.schemas import AUCTION_MEASURES, WEATHER_MEASURES
from tests.compare import assert_same_rows, get_physical_plan

QUERIES = all_queries()


def test_features_have_no_lookahead_leakage(spark, small_dir):
    cutoff = date(2022, 12, 31)
    full = MarketData(spark, small_dir)
    truncated = MarketData(spark, small_dir)
    truncated.bars = full.bars.where(F.col("bar_date") <= cutoff)
    for grain, names, date_col in (
        (DAY, DAILY_FEATURES, "bar_date"),
        (MONTH, MONTHLY_FEATURES, "period_end"),
    ):
        assert_same_rows(
            truncated.features(grain, names),
            full.features(grain, names).where(F.col(date_col) <= cutoff),
        )


def test_calendar_week_climate_lags_use_weekly_offsets(spark, small_dir):
    columns = [
        "market_id",
        "period_end",
        "climate_lag1",
        "climate_lag6m",
        "climate_lag12m",
    ]
    weekly_pdf = (
        QUERIES["calendar_week_features"](spark, small_dir)
        .select(columns)
        .toPandas()
        .sort_values("period_end")
    )
    for name, lag_weeks in (("climate_lag6m", 26), ("climate_lag12m", 52)):
        np.testing.assert_array_equal(
            weekly_pdf[name],
            weekly_pdf.groupby("market_id").climate_lag1.shift(lag_weeks - 1),
        )


def test_reports_are_partially_aggregated_before_each_shuffle_without_sorting(
    spark, small_dir
):
    plan = get_physical_plan(QUERIES["daily_bars"](spark, small_dir))
    partial_agg_pattern = r"Exchange hashpartitioning\(market_id#\d+L, auction_date.*\n.*HashAggregate.*partial_"
    assert len(re.findall(partial_agg_pattern, plan)) == 2
    assert plan.count("Exchange") == 2 and "Sort" not in plan and "Window" not in plan


def test_skewed_reports_are_deduplicated_and_evenly_partitioned(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows_per_group = 60_000
    duplicates, hot_market, other_markets = (
        session.range(rows_per_group).selectExpr(*key_exprs)
        for key_exprs in (
            ("-1L AS report_id", "1L AS market_id", "0 AS day", "'A' AS auctioneer"),
            ("id", "2L", "int(id % 2000)", "string(id)"),
            (f"id + {rows_per_group}", "3 + id DIV 2000", "int(id % 2000)", "'A'"),
        )
    )
    measure_exprs = [f"1D AS {name}" for name in AUCTION_MEASURES]
    reports = (
        duplicates.union(hot_market)
        .union(other_markets)
        .selectExpr("*", "date_from_unix_date(day) auction_date", *measure_exprs)
    )
    partition_sizes = [
        count
        for _, count in current_reports(reports)
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 2 * rows_per_group + 1
    assert len(partition_sizes) > 1 and max(partition_sizes) < 1.05 * min(
        partition_sizes
    )


def test_joins_resampling_and_all_features_share_one_shuffle_by_market(
    spark, small_dir
):
    plan = get_physical_plan(QUERIES["weekly_features"](spark, small_dir))
    assert (
        len(re.findall(r"Exchange hashpartitioning\(market_id#\d+L, \d+\)", plan)) == 1
    )


def test_daily_panel_is_unchanged_with_broadcast_joins_disabled(spark, small_dir):
    no_broadcast_session = spark.newSession()
    settings = {
        "autoBroadcastJoinThreshold": "-1",
        "shuffle.partitions": "7",
        "ansi.enabled": "false",
    }
    for setting, value in settings.items():
        no_broadcast_session.conf.set(f"spark.sql.{setting}", value)
    shuffled_df = QUERIES["daily_panel"](no_broadcast_session, small_dir)
    assert_same_rows(shuffled_df, QUERIES["daily_panel"](spark, small_dir))
    assert "Broadcast" not in get_physical_plan(shuffled_df)
