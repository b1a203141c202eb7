"""Test market analytics on time series with hand-computed expected values."""

from datetime import date

import pytest

from lotcast.analytics import houses, trade, trends
from lotcast.features.outside import CALENDAR_WEEK_WINDOWS
from lotcast.features.presets import build_features
from lotcast.operators.panels import DAY, WEEK
from lotcast.sources.schemas import build_ddl_columns
from tests.builders import day, rows

BARS_SCHEMA = "market_id int, bar_date date, avg_price double, max_price double, sold_kg double, arrived_kg double"
REPORTS_SCHEMA = "market_id int, auction_date date, auctioneer string, avg_price double, sold_kg double"


def test_indicator_warm_up_and_rsi_for_rising_and_flat_markets(frame):
    daily_bars = [
        (slope, day(n), 100.1 + slope * n, None, 5.0, 5.0)
        for slope in (0, 1)
        for n in range(1, 17)
    ]
    features_df = build_features(
        frame(daily_bars, BARS_SCHEMA), DAY, ["ma_7", "rsi_14", "boll_pos"]
    )
    assert rows(features_df.filter("ma_7 IS NULL"), "bar_date") == [
        (day(n),) for n in (1, 1, 2, 2, 3, 3)
    ]
    flat, rising = rows(
        features_df.filter("rsi_14 IS NOT NULL"), "market_id", "rsi_14", "boll_pos"
    )
    assert flat[1:] == (0, pytest.approx(0, abs=1e-10)) and rising[1] == pytest.approx(
        100
    )


def test_calendar_week_lags_are_populated_within_a_year(frame):
    measures = "avg_price rain_mm rival_rain_mm temp_max_c humidity_pct climate".split()
    weekly_rows = [(1, day(7 * n), *[float(n)] * len(measures)) for n in range(53)]
    panel_df = frame(
        weekly_rows, f"market_id int, period_end date, {build_ddl_columns(measures)}"
    )
    features_df = build_features(
        panel_df, WEEK, ["climate_lag6m", "climate_lag12m"], CALENDAR_WEEK_WINDOWS
    )
    assert rows(features_df)[-1][-2:] == (26, 0)


def test_stress_scenario_compounds_from_price_floor(frame):
    monthly_df = frame(
        [(1, day(31), 600.0)], "market_id int, period_end date, avg_price double"
    )
    projection = trends.project_stress_scenarios(
        monthly_df, {"dip": [-0.5, 0.1]}, floor=500.0, report_steps=(1, 2)
    ).first()
    assert (
        projection.price_1,
        projection.price_2,
        projection.worst_change_pct,
    ) == pytest.approx((500, 550, -100 / 6))


def test_mix_adjusted_price_is_independent_of_auctioneer(frame):
    same_day_reports = [
        (1, day(n), auctioneer, price, 1.0)
        for n in (1, 2)
        for auctioneer, price in (("Dear", 110.0), ("Cheap", 90.0))
    ]
    reports_df = frame(
        [
            *same_day_reports,
            (1, day(3), "Dear", 110.0, 1.0),
            (1, day(4), None, 70.0, 1.0),
        ],
        REPORTS_SCHEMA,
    )
    premiums_df = houses.compute_auctioneer_premiums(reports_df, least_auctions=2)
    assert rows(premiums_df, "auctioneer", "n", "share_above", "t_stat") == [
        ("Cheap", 2, 0, None),
        ("Dear", 2, 1, None),
    ]
    adjusted_prices = rows(
        houses.mix_adjusted_index(reports_df, premiums_df), "bar_date", "adjusted_price"
    )
    assert [price for _, price in adjusted_prices] == pytest.approx([100, 100, 100, 70])


def test_activity_gap_is_not_counted_as_exit_or_entry(frame):
    active_years = {"Paused": (2020, 2022), "Gone": (2020, 2021), "New": (2022,)}
    reports = [
        (1, date(year, 6, 1), auctioneer, 1.0, 1.0)
        for auctioneer, years in active_years.items()
        for year in years
    ]
    churn_df = houses.compute_auctioneer_churn(
        houses.compute_auctioneer_tenures(frame(reports, REPORTS_SCHEMA))
    )
    assert rows(churn_df) == [
        (1, 2020, 2, 2, 0),
        (1, 2021, 1, 0, 1),
        (1, 2022, 2, 1, 0),
    ]


def test_partner_share_denominator_includes_partners_outside_top_n(frame):
    export_values = {"World": 999.0, "B": 40.0, "A": 40.0, "C": 20.0}
    schema = (
        "market_id int, partner string, yr int, value_usd double, net_wgt_kg double"
    )
    exports_df = frame(
        [(1, partner, 2020, value, 1.0) for partner, value in export_values.items()],
        schema,
    )
    assert rows(
        trade.get_top_partners(exports_df, count=1), "partner", "share_pct"
    ) == [("A", 40.0)]
