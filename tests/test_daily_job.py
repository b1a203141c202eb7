"""End-to-end tests for the daily job, from raw tables to published documents, using a few fast models."""

import json
from dataclasses import replace
from math import inf
from pathlib import Path

import pytest

from lotcast import cli
from lotcast.data import MarketData
from lotcast.jobs.warehouse import Warehouse
from lotcast.models.specs import DAILY_MODELS, QUARTER_MODEL, REGIME_MODEL
from lotcast.sources.schemas import FORECAST_PRICES
from tests.builders import day, make_forecast_run, report, rows, write_tables

# Trees shared across markets need a market-specific feature to distinguish SOARING from STEADY.
FAST_TREE_SPECS = [
    replace(spec.using([feature]), learner=replace(spec.learner, trees=5))
    for spec, feature in ((DAILY_MODELS[1], "lag_1"), (REGIME_MODEL, "month_sin"))
]
LAST_DAY = 1000
STEADY, SOARING, NEW = 1, 2, 3


def documents(warehouse, name: str) -> dict[int, dict]:
    export_dir = Path(warehouse.exports_dir, name)
    records = [
        json.loads(line)
        for path in export_dir.glob("part-*")
        for line in path.read_text().splitlines()
    ]
    return {document["market_id"]: document for document in records}


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    """Raw data for three markets: one with stable prices, one rising 20% per day, and one with a single bar."""
    reports = [report(n, n, 500.0 + n % 7) for n in range(0, LAST_DAY + 1, 5)]
    reports += [report(2000 + n, n, 100 * 1.2**n, market_id=SOARING) for n in range(30)]
    reports += [report(3000, 1, 700.0, market_id=NEW)]
    runs = [
        make_forecast_run(41, LAST_DAY - 1, {1: 520.0}),
        make_forecast_run(40, LAST_DAY - 6, {1: 520.0}),
    ]
    return MarketData(
        spark,
        write_tables(
            tmp_path_factory.mktemp("raw"), auction_reports=reports, forecast_runs=runs
        ),
    )


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    return Warehouse(spark, str(tmp_path_factory.mktemp("store")))


def test_cli_returns_success_and_failure_exit_codes(spark, source, tmp_path):
    assert (
        cli.main(
            [
                "query",
                "daily_bars",
                "--data",
                source.data_dir,
                "--out",
                str(tmp_path / "bars"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "bars")).count() == 232
    assert (
        cli.main(
            [
                "daily",
                "--data",
                str(tmp_path / "missing"),
                "--store",
                str(tmp_path / "store"),
            ]
        )
        == 1
    )
