"""Builders for small raw test tables. All names, pages and prices are synthetic."""

from __future__ import annotations

from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lotcast.sources.schemas import RAW_SCHEMAS


def day(day_number: int) -> date:
    """Convert a day number to a date, where day 1 is Monday, 1 January 2024."""
    return date(2023, 12, 31) + timedelta(day_number)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    collected = df.select(*columns or df.columns).collect()
    return sorted(
        map(tuple, collected),
        key=lambda row: [(value is not None, value) for value in row],
    )


def _to_arrow_table(table_name: str, records: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        records, to_arrow_schema(StructType.fromDDL(RAW_SCHEMAS[table_name]))
    )


def make_raw_table(
    spark: SparkSession, table_name: str, records: list[dict]
) -> DataFrame:
    """Create a DataFrame with a raw table's schema, filling missing fields with null."""
    return spark.createDataFrame(
        _to_arrow_table(table_name, records), RAW_SCHEMAS[table_name]
    )


def write_table(path: Path, table_name: str, records: list[dict]) -> None:
    """Write records of a raw table as one Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(table_name, records), path)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write raw tables to ``folder`` and return its path. ``markets`` defaults to a single market."""
    defaults = {
        "markets": [{"market_id": 1, "product": "Small Pod"}],
        "auction_reports": [],
    }
    for table_name, records in {**defaults, **tables}.items():
        write_table(folder / f"{table_name}.parquet", table_name, records)
    return str(folder)


def make_feed_rows(column_names: str, *records: tuple) -> list[dict]:
    """Build feed rows with a sequential ``line_id``. Records may omit trailing columns."""
    return [
        {"line_id": n, **dict(zip(column_names.split(), record))}
        for n, record in enumerate(records)
    ]


def report(
    report_id: int,
    day_number: int,
    price: float | None,
    sold: float | None = 10.0,
    **overrides,
) -> dict:
    """Build an auction report for the given day, defaulting to market 1 and auctioneer A."""
    defaults = {
        "market_id": 1,
        "auctioneer": "A",
        "lots": 2.0,
        "arrived_kg": 20.0,
        "max_price": 999.0,
    }
    return {
        **defaults,
        "report_id": report_id,
        "auction_date": day(day_number),
        "avg_price": price,
        "sold_kg": sold,
        **overrides,
    }


def make_landed_file(file_id: int, kind: str, body: str | None, **metadata) -> dict:
    """Build a landed file record, defaulting to market 1 if no metadata is given."""
    return {
        "file_id": file_id,
        "kind": kind,
        "body": body,
        **(metadata or {"market_id": 1}),
    }


def make_ticker_text(
    auction_date: str,
    price: str,
    auctioneer: str = "A",
    product: str = "Small Pod",
    sold: str = "10",
) -> str:
    """Build the text of one ticker page record."""
    return (
        f"<b>Spice: {product}</b>, Date of Auction: {auction_date},\n Auctioneer: {auctioneer}, No.of lots: 2, "
        f"Qty Arrived (Kgs): 20.0, Qty Sold (Kgs): {sold}, Max Price (Rs./Kg): 999.00, Avg. Price (Rs./Kg): {price} | "
    )


def make_html_table(*table_rows: list[str]) -> str:
    """Build an HTML table from rows of cell values."""
    return (
        "<table>"
        + "".join(
            "<tr>" + "".join(f"<td>{c}</td>" for c in row) + "</tr>"
            for row in table_rows
        )
        + "</table>"
    )


def make_forecast_run(
    run_id: int, day_number: int, prices: dict[int, float], **overrides
) -> dict:
    """Build a forecast run for market 1 on the given day, with one predicted price per horizon."""
    predictions = [
        {"horizon_days": days, "predicted_price": price}
        for days, price in prices.items()
    ]
    return {
        "run_id": run_id,
        "market_id": 1,
        "forecast_date": day(day_number),
        "predictions": predictions,
        **overrides,
    }
