"""Tests for ledgers and accuracy reports, using hand-computed expected values."""

import pytest

from lotcast.monitoring import ledgers
from tests.builders import day, make_forecast_run, make_raw_table, rows

NAN, INF = float("nan"), float("inf")


@pytest.fixture
def runs(spark):
    return lambda *records: make_raw_table(spark, "forecast_runs", list(records))


@pytest.fixture
def bars(frame):
    """Return a factory that builds bars for market 1 from a mapping of day number to price."""
    schema = "market_id bigint, bar_date date, avg_price double"
    return lambda prices: frame(
        [(1, day(number), price) for number, price in prices.items()], schema
    )


def test_rerun_replaces_only_horizons_with_valid_predictions(runs):
    predictions = [
        None,
        {"predicted_price": 1.0},
        {"horizon_days": 7, "predicted_price": NAN},
        {"horizon_days": 1, "predicted_price": 102.0},
        {"horizon_days": 1, "predicted_price": 103.0, "upper_bound": INF},
        {"horizon_days": 2, "predicted_price": 104.0},
    ]
    runs_df = runs(
        make_forecast_run(1, 1, {1: 100.0, 7: 101.0}),
        make_forecast_run(2, 1, {}, predictions=predictions),
        make_forecast_run(3, 1, {}, predictions=None),
    )
    latest = rows(
        ledgers.forecast_ledger(runs_df),
        "horizon_days",
        "predicted_price",
        "upper_bound",
    )
    first = rows(
        ledgers.forecast_ledger(runs_df, keep="first"),
        "horizon_days",
        "predicted_price",
    )
    assert latest == [(1, 103.0, None), (2, 104.0, None), (7, 101.0, None)]
    assert first == [(1, 100.0), (2, 104.0), (7, 101.0)]


def test_rerun_without_probability_keeps_previous_regime(runs):
    runs_df = runs(
        *(
            make_forecast_run(n, 1, {}, bear_probability=prob)
            for n, prob in enumerate([0.1, 0.3, NAN, None])
        )
    )
    assert rows(ledgers.regime_ledger(runs_df), "run_id", "regime_label") == [
        (1, "MODERATE")
    ]


def test_archive_includes_other_horizons_only_on_days_without_bars(runs, bars):
    ledger = ledgers.forecast_ledger(
        runs(make_forecast_run(1, 1, {1: 101.0, 7: 107.0, 14: 114.0}))
    )
    archive = ledgers.forecast_archive(ledger, bars({2: 100.0, 8: 105.0}))
    expected = [(day(2), 100.0, None), (day(8), 105.0, 107.0), (day(15), None, 114.0)]
    assert rows(archive, "archive_date", "actual_price", "predicted_price") == expected
