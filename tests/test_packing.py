"""Tests for partitioning rows by month and the shuffle volume of the loads that rely on it."""

import pytest

from lotcast.jobs.warehouse import Warehouse
from lotcast.operators.bars import current_reports, daily_bars
from lotcast.sources.tables import read_table
from lotcast.streaming import landing
from tests.builders import day, rows
from tests.compare import assert_same_rows, get_physical_plan
from tests.shuffles import PACKED_SHUFFLE_INPUTS, capture_write_shuffles


def test_micro_batch_shuffles_only_packed_rows(spark, rough_dir, tmp_path, monkeypatch):
    warehouse = Warehouse(spark)
    reports = read_table(spark, rough_dir, "auction_reports").filter(
        "year(auction_date) = 2024"
    )
    reports.repartition(3).write.parquet(str(tmp_path / "landing"))
    shuffles = capture_write_shuffles(monkeypatch)
    landing.stream_bars(
        landing.LandingZone(str(tmp_path / "landing"), files_per_batch=1), warehouse
    ).awaitTermination()
    assert shuffles["reports"] == shuffles["bars"] == [PACKED_SHUFFLE_INPUTS] * 3
    assert_same_rows(warehouse.bars.read(), daily_bars(current_reports(reports)))
    assert "Aggregate" not in get_physical_plan(warehouse.bars.read())
