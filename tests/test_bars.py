"""Tests for report cleaning and bar aggregation, using hand-computed expected values."""

import pytest

from lotcast.operators import bars, panels
from tests.builders import day, make_raw_table, report, rows


@pytest.fixture
def current(spark):
    return lambda *records: bars.current_reports(
        make_raw_table(spark, "auction_reports", list(records))
    )


def test_correction_replaces_entire_report(current):
    current_df = current(
        report(1, 1, 100.0),
        report(2, 1, 110.0, sold=None),
        report(2, 1, 110.0, sold=None),
    )
    assert rows(current_df, "report_id", "avg_price", "sold_kg") == [(2, 110.0, None)]


def test_invalid_correction_keeps_original_report(current):
    current_df = current(
        report(1, 1, 100.0),
        report(2, 1, float("nan")),
        report(3, 1, 90.0, auction_date=None),
    )
    assert rows(current_df, "report_id") == [(1,)]


def test_deduplication_by_auctioneer_is_exact_and_null_safe(current):
    names = ["A", "a", "A ", None, None]
    current_df = current(
        *(
            report(report_id, 1, 100.0, auctioneer=name)
            for report_id, name in enumerate(names)
        )
    )
    assert rows(current_df, "report_id") == [(0,), (1,), (2,), (4,)]


def test_oversold_quantity_is_flagged_and_capped(current):
    flagged_df = bars.flag_oversold(
        current(*(report(n, n, 9.0, sold) for n, sold in enumerate([None, 25.0, 99.0])))
    )
    assert rows(flagged_df, "oversold", "capped_sold_kg") == [
        (False, None),
        (True, 25.0),
        (True, 30.0),
    ]


def test_price_is_weighted_but_dispersion_is_not(current):
    bar = bars.daily_bars(
        current(report(1, 1, 100.0, 1.0), report(2, 1, 200.0, 3.0, auctioneer="B"))
    ).first()
    assert (bar.avg_price, bar.n_auctions, bar.unsold_pct, bar.avg_lot_kg) == (
        175,
        2,
        0.9,
        10,
    )
    assert (bar.price_disp_cv, bar.price_range_pct) == pytest.approx(
        (50 / 175, 100 / 175)
    )


def test_price_falls_back_to_unweighted_mean_without_sales(current):
    bar = bars.daily_bars(
        current(report(1, 1, 100.0, 0.0), report(2, 1, 200.0, None, auctioneer="B"))
    ).first()
    assert bar.avg_price == 150


def test_cancelled_auction_produces_bar_with_null_ratios(current):
    bar = bars.daily_bars(
        current(report(1, 1, 0.0, 0.0, lots=0.0, arrived_kg=0.0))
    ).first()
    assert (bar.avg_price, bar.price_disp_cv, bar.unsold_pct, bar.avg_lot_kg) == (
        0,
        0,
        None,
        None,
    )


def test_floored_bars_apply_minimum_weight_and_require_non_null_weights(current):
    reports = current(
        report(1, 1, 100.0, 0.0),
        report(2, 1, 200.0, 3.0, auctioneer="B"),
        report(3, 2, 100.0, None),
    )
    assert rows(bars.floored_daily_bars(reports), "bar_date", "avg_price") == [
        (day(1), 175.0)
    ]


def test_weekly_close_uses_last_non_null_values(current):
    reports = current(
        report(1, 4, 100.0, max_price=120.0),
        report(2, 5, 110.0, max_price=None),
        report(3, 6, 130.0),
    )
    weekly_df = panels.closing_panel(bars.daily_bars(reports), panels.WEEK)
    closes = rows(weekly_df, "period_end", "avg_price", "max_price", "sold_kg")
    assert closes == [(day(5), 110.0, 120.0, 20.0), (day(12), 130.0, 999.0, 10.0)]
