"""Tests for streaming queries across restarts with late, stale and duplicate input files."""

from lotcast.jobs.warehouse import Warehouse
from lotcast.monitoring.ledgers import forecast_ledger
from lotcast.operators.bars import current_reports, daily_bars
from lotcast.streaming import landing
from tests.builders import (
    day,
    make_forecast_run,
    make_landed_file,
    make_raw_table,
    report,
    rows,
    make_ticker_text,
    write_table,
)
from tests.shuffles import PACKED_SHUFFLE_INPUTS, capture_write_shuffles


def test_streamed_bars_match_batch_regardless_of_arrival_order(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "store"))
    landing_dir = tmp_path / "landing"
    initial = [
        report(5, 1, 100.0),
        report(6, 1, 200.0, auctioneer=None),
        report(7, 900, 300.0),
    ]
    stale_and_invalid = [report(1, 1, 999.0), report(99, 900, None)]
    late_arrivals = [report(8, 1, 400.0, auctioneer=None), report(5, 1, 100.0)]

    for run_idx, batches in enumerate([[initial], [stale_and_invalid, late_arrivals]]):
        for batch_idx, records in enumerate(batches):
            write_table(
                landing_dir / f"{run_idx}-{batch_idx}.parquet",
                "auction_reports",
                records,
            )
        stream = landing.stream_bars(
            landing.LandingZone(str(landing_dir), files_per_batch=1), warehouse
        )
        stream.awaitTermination()
        assert len(stream.recentProgress) == len(batches)

    expected_df = daily_bars(
        current_reports(
            make_raw_table(
                spark, "auction_reports", initial + stale_and_invalid + late_arrivals
            )
        )
    )
    assert rows(warehouse.bars.read()) == rows(expected_df)
    assert rows(expected_df, "avg_price") == [(250.0,), (300.0,)]


def test_price_correction_revalidates_using_only_its_ledger_partition(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "store"))
    landing_dir = tmp_path / "landing"
    runs = make_raw_table(
        spark,
        "forecast_runs",
        [make_forecast_run(1, 1, {1: 110.0, 7: 120.0, 90: 130.0})],
    )
    warehouse.forecasts.upsert(forecast_ledger(runs))
    (march_file,) = tmp_path.glob("store/forecasts/data/*/period=202403/*.parquet")
    march_file.write_text("damaged for the test")
    for report_id, price, expected_error in [(1, 100.0, 10.0), (2, 105.0, 5.0)]:
        write_table(
            landing_dir / f"{report_id}.parquet",
            "auction_reports",
            [report(report_id, 2, price)],
        )
        landing.stream_validations(
            landing.LandingZone(str(landing_dir)), warehouse
        ).awaitTermination()
        assert rows(warehouse.validations.read(), "target_date", "abs_error") == [
            (day(2), expected_error)
        ]


def test_ticker_stream_keeps_latest_page_and_ignores_invalid_pages(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "store"))
    landing_dir = tmp_path / "landing"
    first, second, older = (
        make_ticker_text("01-Jan-2024", price) for price in ("100", "101", "90")
    )
    pages = {7: first + second, 3: older, 9: None}
    for file_id, body in pages.items():
        write_table(
            landing_dir / f"{file_id}.parquet",
            "landed_files",
            [make_landed_file(file_id, "ticker_page", body)],
        )
    markets = make_raw_table(
        spark, "markets", [{"market_id": 1, "product": "Small Pod"}]
    )
    landing_zone = landing.LandingZone(str(landing_dir), files_per_batch=1)
    landing.stream_ticker_reports(landing_zone, warehouse, markets).awaitTermination()
    assert rows(landing.read_ticker_reports(warehouse), "file_id", "avg_price") == [
        (7, 101.0)
    ]


def test_validation_batch_deduplicates_report_versions_in_one_shuffle(
    spark, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, str(tmp_path / "store"))
    landing_dir = tmp_path / "landing"
    warehouse.forecasts.upsert(
        forecast_ledger(
            make_raw_table(
                spark, "forecast_runs", [make_forecast_run(1, 1, {1: 110.0})]
            )
        )
    )
    versions = [
        report(2, 2, 105.0),
        report(1, 2, 100.0),
        report(3, 2, None),
        report(2, 2, 105.0),
    ]
    write_table(landing_dir / "versions.parquet", "auction_reports", versions)
    shuffles = capture_write_shuffles(monkeypatch)
    landing.stream_validations(
        landing.LandingZone(str(landing_dir)), warehouse
    ).awaitTermination()
    assert shuffles["reports"] == shuffles["bars"] == [PACKED_SHUFFLE_INPUTS]
    assert rows(warehouse.validations.read(), "target_date", "abs_error") == [
        (day(2), 5.0)
    ]
