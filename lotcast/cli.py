"""Command-line interface: ``python -m lotcast COMMAND``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from lotcast.data import MarketData
from lotcast.jobs.daily import run_daily
from lotcast.jobs.warehouse import Warehouse
from lotcast.plans import all_queries
from lotcast.plans.publishing.queries import export_run
from lotcast.session import build_session
from lotcast.streaming import landing

log = logging.getLogger("lotcast")

DAILY_MODES = {
    "daily": "collect, score, forecast and publish; train only if no usable models are saved",
    "seed": "the first run: like daily, but always train",
    "retrain": "like daily, but replace the saved models",
}


def _run_daily(spark: SparkSession, options: argparse.Namespace) -> None:
    source = MarketData(spark, options.data)
    warehouse = Warehouse(spark, options.store)
    forecasts_df = run_daily(
        source,
        warehouse,
        force_retrain=options.command != "daily",
        strict=options.strict,
    )
    blocked_count = (
        forecasts_df.filter("NOT published").select("market_id").distinct().count()
    )
    log.info(
        "Published to %s. Markets held back by the sanity gate: %d.",
        warehouse.exports_dir,
        blocked_count,
    )


def _run_export(spark: SparkSession, options: argparse.Namespace) -> None:
    log.info(
        "Published %d documents.",
        export_run(spark, options.data, options.store).count(),
    )


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    landing_zone = landing.LandingZone(options.landing, interval=options.every)
    warehouse = Warehouse(spark, options.store)
    streams = {
        "bars": lambda: landing.stream_bars(landing_zone, warehouse),
        "validations": lambda: landing.stream_validations(landing_zone, warehouse),
        "tickers": lambda: landing.stream_ticker_reports(
            landing_zone, warehouse, MarketData(spark, options.data).markets
        ),
    }
    streams[options.name]().awaitTermination()


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    result_df = all_queries()[options.name](spark, options.data)
    if options.out:
        result_df.write.parquet(options.out)
    else:
        result_df.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="lotcast", description="Forecasts and analysis for commodity auctions."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, summary: str, handler, needs_store: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        subparser.add_argument("--data", required=True, help="the folder of raw tables")
        if needs_store:
            subparser.add_argument(
                "--store",
                required=True,
                help="the warehouse folder, created if it is missing",
            )
        return subparser

    for mode, summary in DAILY_MODES.items():
        daily_parser = add_command(mode, summary, _run_daily)
        daily_parser.add_argument(
            "--strict", action="store_true", help="fail on any implausible forecast"
        )
    add_command(
        "export",
        "publish again from the warehouse, without collecting or training",
        _run_export,
    )
    stream_parser = add_command(
        "stream", "load files into the warehouse as they land", _run_stream
    )
    stream_parser.add_argument("name", choices=["bars", "validations", "tickers"])
    stream_parser.add_argument(
        "--landing", required=True, help="the folder in which Parquet files land"
    )
    stream_parser.add_argument(
        "--every", help="keep running at this interval, such as '10 minutes'"
    )
    query_parser = add_command("query", "run one query", _run_query, needs_store=False)
    query_parser.add_argument(
        "name",
        choices=sorted(all_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    query_parser.add_argument(
        "--out",
        help="a new folder for the result as Parquet; without it, the first rows are shown",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 on failure."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        options.run(build_session(), options)
    except Exception:
        log.exception("The %s command failed.", options.command)
        return 1
    return 0
