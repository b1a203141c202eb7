"""Ranking, top-N and recency filters for keyed series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotcast.functions.numeric import ColumnLike
from lotcast.keys import MARKET_KEY


def rank_by(*order: ColumnLike, keys: Sequence[str] = MARKET_KEY) -> Column:
    """Return the 1-based row number within each key. ``order`` should break all ties."""
    return F.row_number().over(Window.partitionBy(*keys).orderBy(*order))


def top_rows(
    df: DataFrame,
    n: int,
    rank_col: str,
    *order: ColumnLike,
    keys: Sequence[str] = MARKET_KEY,
) -> DataFrame:
    """Return the top ``n`` rows per key, with their row number in ``rank_col``.

    Spark also applies the limit before the shuffle, so a large group is never sorted in one task.
    """
    return df.withColumn(rank_col, rank_by(*order, keys=keys)).filter(
        F.col(rank_col) <= n
    )


def latest_rows(
    df: DataFrame, n: int, time_col: str, keys: Sequence[str] = MARKET_KEY
) -> DataFrame:
    """Return the latest ``n`` rows of each series. ``recency`` is 1 for the most recent row."""
    return top_rows(df, n, "recency", F.desc(time_col), keys=keys)


def on_latest_date(
    df: DataFrame, time_col: str, keys: Sequence[str] = MARKET_KEY
) -> DataFrame:
    """Return all rows on the latest date of each series."""
    recency = F.rank().over(Window.partitionBy(*keys).orderBy(F.desc(time_col)))
    return df.withColumn("_recency", recency).filter("_recency = 1").drop("_recency")


def days_before_latest(time_col: str, keys: Sequence[str] = MARKET_KEY) -> Column:
    """Return the number of calendar days between each row and the latest date of its series."""
    return F.datediff(F.max(time_col).over(Window.partitionBy(*keys)), time_col)


def last_days(
    df: DataFrame, days: int, time_col: str, keys: Sequence[str] = MARKET_KEY
) -> DataFrame:
    """Return the rows at most ``days`` calendar days before the latest date of their series."""
    return (
        df.withColumn("_age", days_before_latest(time_col, keys))
        .filter(F.col("_age") <= days)
        .drop("_age")
    )
