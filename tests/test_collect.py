"""Tests for merging collected feeds across multiple runs."""

import os

import pytest

from lotcast.data import MarketData
from lotcast.operators import feeds
from lotcast.plans.ingest import queries
from tests.builders import (
    day,
    make_landed_file,
    make_raw_table,
    report,
    rows,
    write_table,
)
from tests.compare import get_physical_plan


def test_typed_reports_are_merged_without_sort(spark, small_dir):
    data = MarketData(spark, small_dir)
    plan = get_physical_plan(
        feeds.merge_reports(
            data.raw("auction_reports"), data.raw("landed_files"), data.markets
        )
    )
    plan_above_scan = plan[: plan.index("FileScan parquet [report_id")]
    assert "HashAggregate" in plan_above_scan and "Sort" not in plan_above_scan


FETCHED = "SEAS YR TOTAL ANOM\nDJF 2020 27.0 0.9\n"
FAILED = "<h1>Back soon</h1>"


@pytest.mark.parametrize(
    ("bodies", "expected"),
    [
        ([], {"2020_DJF": 0.1, "2020_JFM": 0.2}),
        ([FETCHED], {"2020_DJF": 0.9}),
        ([FAILED, FETCHED], {"2020_DJF": 0.9, "2020_JFM": 0.2}),
        ([FETCHED, FAILED], {"2020_DJF": 0.1, "2020_JFM": 0.2}),
    ],
)
def test_failed_climate_fetch_falls_back_to_history(spark, bodies, expected):
    seasons = [
        {"line_id": n, "season": code, "yr": 2020, "anomaly": n / 10}
        for n, code in ((1, "DJF"), (2, "JFM"))
    ]
    files = make_raw_table(
        spark,
        "landed_files",
        [make_landed_file(n, "climate_text", body) for n, body in enumerate(bodies)],
    )
    merged_df = feeds.merge_climate(
        make_raw_table(spark, "climate_index", seasons), files
    )
    assert dict(rows(merged_df, "year_season", "anomaly")) == expected
