"""Deduplicate auction reports and aggregate them to one bar per market and trading day.

Both steps use partial aggregation before the shuffle and group by date as well as market. Data skew
in a market, a day or a duplicated report therefore cannot overload a task, and downstream steps see
at most one row per market and date.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotcast.functions.aggregates import steady_mean, total
from lotcast.functions.numeric import (
    clip,
    all_not_null,
    zero_if_null,
    divide_if_positive,
)
from lotcast.keys import REPORT_KEY
from lotcast.operators.versions import nullify_non_finite, deduplicate_by_key
from lotcast.sources.schemas import AUCTION_MEASURES

MICROSTRUCTURE = (
    "n_auctions",
    "price_disp_cv",
    "price_range_pct",
    "unsold_pct",
    "avg_lot_kg",
)

# Sales can exceed arrivals because of carried-over stock, but a ratio above this is implausible.
OVERSOLD_CAP = 1.5


def filter_valid_reports(reports: DataFrame) -> DataFrame:
    """Keep reports that have a market, date and price. NaN and infinite values are treated as null."""
    cleaned = nullify_non_finite(
        reports.select("report_id", *REPORT_KEY, *AUCTION_MEASURES), AUCTION_MEASURES
    )
    return cleaned.filter(all_not_null("market_id", "auction_date", "avg_price"))


def current_reports(reports: DataFrame) -> DataFrame:
    """Return the latest valid report for each market, day and auctioneer."""
    return deduplicate_by_key(filter_valid_reports(reports), REPORT_KEY, ["report_id"])


def flag_oversold(reports: DataFrame, cap: float = OVERSOLD_CAP) -> DataFrame:
    """Add an ``oversold`` flag and ``capped_sold_kg``, which limits sales to ``cap`` times the arrivals."""
    sold = F.col("sold_kg")
    arrived = F.col("arrived_kg")
    return reports.withColumns(
        {
            "oversold": F.coalesce(sold > arrived, F.lit(False)),
            "capped_sold_kg": F.when(sold > cap * arrived, cap * arrived).otherwise(
                sold
            ),
        }
    )


def _aggregate_daily(
    reports: DataFrame, *price_aggs: Column, within: Sequence[str] = ()
) -> DataFrame:
    volume_aggs = [
        total(name).alias(name) for name in ("lots", "arrived_kg", "sold_kg")
    ]
    by_day = reports.groupBy(
        *within, "market_id", F.col("auction_date").alias("bar_date")
    )
    return by_day.agg(*volume_aggs, F.max("max_price").alias("max_price"), *price_aggs)


def daily_bars(reports: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Aggregate current reports to volume-weighted daily bars, with dispersion metrics across each day's auctions.

    No shuffle is needed if reports are already partitioned by the ``within`` columns, which must be constant per day.
    """
    price = steady_mean("avg_price", weight="sold_kg")
    spread = F.max("avg_price") - F.min("avg_price")
    return _aggregate_daily(
        reports,
        price.alias("avg_price"),
        F.count("*").alias("n_auctions"),
        zero_if_null(divide_if_positive(F.stddev_pop("avg_price"), price)).alias(
            "price_disp_cv"
        ),
        zero_if_null(divide_if_positive(spread, price)).alias("price_range_pct"),
        within=within,
    ).withColumns(
        {
            "unsold_pct": 1 - divide_if_positive("sold_kg", "arrived_kg"),
            "avg_lot_kg": divide_if_positive("arrived_kg", "lots"),
        }
    )


def floored_daily_bars(reports: DataFrame) -> DataFrame:
    """Build the daily bars used by the studies, with each auction's weight floored at 1 kg.

    Days with a null weight or a non-positive price are dropped.
    """
    has_all_weights = F.count("sold_kg") == F.count("*")
    return _aggregate_daily(
        reports,
        F.when(
            has_all_weights, steady_mean("avg_price", weight=clip("sold_kg", 1.0))
        ).alias("avg_price"),
        F.avg("avg_price").alias("simple_price"),
        F.count("auctioneer").alias("n_auctioneers"),
    ).filter("avg_price > 0")
