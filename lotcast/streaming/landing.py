"""Streaming ingestion of Parquet files from a landing zone into the warehouse.

The warehouse itself holds the streaming state. Its tables track the precedence of every stored report,
so out-of-order data and replayed batches do not change the result. There is no watermark:
a correction is applied even if it arrives years late. Checkpoints are stored under the warehouse root,
so a restarted stream resumes where it stopped.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from lotcast.jobs.collect import load_report_versions
from lotcast.jobs.warehouse import Warehouse
from lotcast.keys import REPORT_KEY
from lotcast.monitoring.ledgers import validations
from lotcast.operators import feeds
from lotcast.operators.versions import merge_sources
from lotcast.sources.schemas import AUCTION_MEASURES, RAW_SCHEMAS


@dataclass(frozen=True)
class LandingZone:
    """A landing directory with its batch size and trigger interval.

    Without an ``interval`` such as ``"10 minutes"``, a stream processes all available files and then stops.
    """

    folder: str
    files_per_batch: int = 1000
    interval: str | None = None


def _start_stream(
    name: str,
    table: str,
    landing: LandingZone,
    warehouse: Warehouse,
    process_batch: Callable[[DataFrame], None],
) -> StreamingQuery:
    reader = warehouse.spark.readStream.schema(RAW_SCHEMAS[table]).option(
        "maxFilesPerTrigger", landing.files_per_batch
    )
    trigger = (
        {"processingTime": landing.interval}
        if landing.interval
        else {"availableNow": True}
    )
    return (
        reader.parquet(landing.folder)
        .writeStream.foreachBatch(lambda batch_df, _: process_batch(batch_df))
        .option("checkpointLocation", f"{warehouse.root}/progress/{name}")
        .trigger(**trigger)
        .start()
    )


def stream_bars(landing: LandingZone, warehouse: Warehouse) -> StreamingQuery:
    """Update ``warehouse.bars`` as auction reports arrive, recomputing the days affected by each batch."""

    def process_batch(batch_df: DataFrame) -> None:
        load_report_versions(warehouse, feeds.report_versions(batch_df))

    return _start_stream("bars", "auction_reports", landing, warehouse, process_batch)


def stream_validations(landing: LandingZone, warehouse: Warehouse) -> StreamingQuery:
    """Update bars and score the forecasts for each new or changed bar. Run this instead of :func:`stream_bars`."""

    def rescore_forecasts(bars: DataFrame) -> None:
        warehouse.validations.put(validations(warehouse.forecasts_due(bars), bars))

    def process_batch(batch_df: DataFrame) -> None:
        load_report_versions(
            warehouse, feeds.report_versions(batch_df), on_bars=rescore_forecasts
        )

    return _start_stream(
        "validations", "auction_reports", landing, warehouse, process_batch
    )


def stream_ticker_reports(
    landing: LandingZone, warehouse: Warehouse, markets: DataFrame
) -> StreamingQuery:
    """Upsert the latest version of each auction report from landed ticker pages into ``warehouse.ticker_reports``."""

    def process_batch(batch_df: DataFrame) -> None:
        warehouse.ticker_reports.upsert(
            merge_sources([feeds.ticker_reports(batch_df, markets)], REPORT_KEY)
        )

    return _start_stream(
        "ticker_reports", "landed_files", landing, warehouse, process_batch
    )


def read_ticker_reports(warehouse: Warehouse) -> DataFrame:
    """Read the reports stored by :func:`stream_ticker_reports`, each with the file ID of its source page."""
    return warehouse.ticker_reports.read().selectExpr(
        *REPORT_KEY, "source_id AS file_id", *AUCTION_MEASURES
    )
