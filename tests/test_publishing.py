"""Tests for published file contents and the checks that run before and after publishing."""

import json
from datetime import UTC, datetime

import pytest

from lotcast.data import MarketData
from lotcast.monitoring.ledgers import ImplausibleForecastError
from lotcast.plans.monitoring import queries
from tests.builders import day, make_forecast_run, report, rows, write_tables

NOON = datetime(2024, 3, 1, 12, tzinfo=UTC)
REPORTS = [report(1, 1, 300.0), report(2, 8, 310.04), report(3, 1, 50.0, market_id=2)]
BANDED_PREDICTION = {
    "horizon_days": 90,
    "predicted_price": 330.0,
    "lower_bound": 300.0,
    "upper_bound": 360.0,
}
RUNS = [
    make_forecast_run(1, 1, {7: 320.0}, model_version='v1, "beta"'),
    make_forecast_run(
        2,
        8,
        {},
        predictions=[BANDED_PREDICTION, {"horizon_days": 1, "predicted_price": 311.0}],
        bear_probability=0.6,
    ),
]


def test_sanity_gate_boundary_values(spark, tmp_path):
    runs = [
        make_forecast_run(n, n, {7: 500.0, 1: price})
        for n, price in enumerate([999.0, 109.0, 110.0, 111.0, 89.0, 1.0])
    ]
    data_dir = write_tables(
        tmp_path,
        auction_reports=[report(1, 1, 100.0), report(2, 5, 0.0)],
        forecast_runs=runs,
    )
    results = rows(queries.sanity_gate(spark, data_dir), "forecast_date", "passed")
    assert [passed for _, passed in results] == [True, True, True, False, False, False]
    with pytest.raises(ImplausibleForecastError):
        queries.sanity_gate(spark, data_dir, strict=True)


def test_full_validation_backfills_after_single_date_run(spark, tmp_path):
    reports = [report(1, 2, 100.0), report(2, 3, 100.0)]
    runs = [make_forecast_run(1, 1, {1: 90.0, 2: 95.0, 3: 99.0})]
    data_dir = write_tables(tmp_path, auction_reports=reports, forecast_runs=runs)
    store_dir = str(tmp_path / "store")
    assert rows(
        queries.validate_forecasts(spark, data_dir, store_dir, on=day(3)), "abs_error"
    ) == [(5.0,)]
    assert rows(
        queries.validate_forecasts(spark, data_dir, store_dir), "abs_error"
    ) == [(5.0,), (10.0,)]
