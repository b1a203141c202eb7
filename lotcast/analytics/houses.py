"""Auctioneer analytics for each market.

The number of auctioneers per market is unbounded, so nothing here sorts a market's reports in a single task.
Aggregations group by auctioneer or by day, and windows cover only one day's reports, bars or yearly counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotcast.functions.aggregates import fraction_where, steady_mean
from lotcast.functions.numeric import (
    ABSOLUTE_TOLERANCE,
    all_not_null,
    divide_if_positive,
    pct_change,
)
from lotcast.functions.windows import TimeSeriesWindow
from lotcast.keys import AUCTIONEER_KEY, MARKET_DAY_KEY

# Minimum multi-auction days required to report a premium, and the percentage above which it counts as positive.
MIN_AUCTIONS = 100
MIN_PREMIUM = 1e-7


def _drop_null_auctioneers(reports: DataFrame) -> DataFrame:
    return reports.filter("auctioneer IS NOT NULL")


def compute_auctioneer_premiums(
    reports: DataFrame, least_auctions: int = MIN_AUCTIONS
) -> DataFrame:
    """Compute each auctioneer's mean percent premium over the market on multi-auction days, with its t-statistic."""
    day_window = Window.partitionBy(*MARKET_DAY_KEY)
    daily_stats = {
        "market_price": steady_mean("avg_price", "sold_kg", day_window),
        "n_auctions": F.count("*").over(day_window),
    }
    multi_auction_df = reports.withColumns(daily_stats).filter(
        "n_auctions >= 2 AND market_price > 0"
    )
    premium = pct_change("avg_price", "market_price")
    n = F.count("*")
    mean = F.avg(premium)
    stddev = F.stddev_samp(premium)
    return (
        _drop_null_auctioneers(multi_auction_df)
        .groupBy(*AUCTIONEER_KEY)
        .agg(
            n.alias("n"),
            mean.alias("premium_pct"),
            fraction_where(premium > MIN_PREMIUM).alias("share_above"),
            F.when(
                stddev >= ABSOLUTE_TOLERANCE, F.try_divide(mean * F.sqrt(n), stddev)
            ).alias("t_stat"),
        )
        .filter(F.col("n") >= least_auctions)
    )


def mix_adjusted_index(reports: DataFrame, premiums: DataFrame) -> DataFrame:
    """Compute the daily volume-weighted price, before and after removing each auctioneer's average premium."""
    adjusted_price = divide_if_positive("avg_price", 1 + F.col("premium_pct") / 100)
    return (
        reports.join(
            premiums.select(*AUCTIONEER_KEY, "premium_pct"), AUCTIONEER_KEY, "left"
        )
        # Shuffle first: a day's reports are scattered, so map-side aggregation would merge few rows and widen them.
        .repartition(*MARKET_DAY_KEY)
        .groupBy("market_id", F.col("auction_date").alias("bar_date"))
        .agg(
            steady_mean("avg_price", weight="sold_kg").alias("avg_price"),
            steady_mean(
                F.coalesce(adjusted_price, "avg_price"), weight="sold_kg"
            ).alias("adjusted_price"),
            F.count(adjusted_price).alias("n_adjusted"),
        )
    )


def get_most_frequent_weekdays(reports: DataFrame) -> DataFrame:
    """Return each auctioneer's most frequent auction weekday, breaking ties by the earliest weekday."""
    weekday = F.weekday("auction_date")
    counts = F.array(*(F.count_if(weekday == day) for day in range(7)))
    counts_df = (
        _drop_null_auctioneers(reports)
        .groupBy(*AUCTIONEER_KEY)
        .agg(F.count("*").alias("n_auctions"), counts.alias("counts"))
    )
    max_count = F.array_max("counts")
    main_weekday = (F.array_position("counts", max_count) - 1).cast("int")
    return counts_df.select(
        *AUCTIONEER_KEY,
        "n_auctions",
        main_weekday.alias("main_weekday"),
        max_count.alias("n_on_weekday"),
    )


def compute_auctioneer_tenures(reports: DataFrame) -> DataFrame:
    """Return each auctioneer's first and last auction dates and active years."""
    return (
        _drop_null_auctioneers(reports)
        .groupBy(*AUCTIONEER_KEY)
        .agg(
            F.min("auction_date").alias("first_date"),
            F.max("auction_date").alias("last_date"),
            F.sort_array(F.collect_set(F.year("auction_date"))).alias("years"),
        )
    )


def compute_auctioneer_churn(tenures: DataFrame) -> DataFrame:
    """Count active, entering and exiting auctioneers per year. Exits are zero in a market's latest year."""
    year = F.col("yr")
    counts_df = (
        tenures.withColumn("yr", F.explode("years"))
        .groupBy("market_id", "yr")
        .agg(
            F.count("*").alias("n_active"),
            F.count_if(F.year("first_date") == year).alias("n_entered"),
            F.count_if(F.year("last_date") == year).alias("n_exited"),
        )
    )
    is_before_latest_year = year < F.max(year).over(Window.partitionBy("market_id"))
    return counts_df.withColumn(
        "n_exited", F.when(is_before_latest_year, F.col("n_exited")).otherwise(0)
    )


def compute_dispersion_quartiles(features: DataFrame, horizon: int = 14) -> DataFrame:
    """Summarize forward returns over ``horizon`` bars by market and quartile of recent price dispersion."""
    forward_return = pct_change(
        TimeSeriesWindow("bar_date").lead("avg_price", horizon), "avg_price"
    )
    dispersion_window = Window.partitionBy("market_id").orderBy(
        F.round("disp_cv_ma14", 9), "bar_date"
    )
    return (
        features.withColumn("move", forward_return)
        .filter(all_not_null("disp_cv_ma14", "move"))
        .withColumn("quartile", F.ntile(4).over(dispersion_window))
        .groupBy("market_id", "quartile")
        .agg(
            F.count("*").alias("n"),
            F.avg("disp_cv_ma14").alias("mean_dispersion"),
            F.avg("move").alias("mean_return_pct"),
            F.avg(F.abs("move")).alias("mean_abs_move_pct"),
        )
    )
