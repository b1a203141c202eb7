"""Time-based joins that Spark lacks. Each uses an equi-join or a sorted merge, never a nested loop join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotcast.functions.numeric import ascending_range
from lotcast.functions.windows import TimeSeriesWindow
from lotcast.keys import MARKET_KEY
from lotcast.operators.versions import union_all


def asof_join(
    left: DataFrame, *feeds: DataFrame, on: str, keys: Sequence[str] = MARKET_KEY
) -> DataFrame:
    """Join each left row to the latest row of each feed dated on or before it, with no lookback limit.

    Every input must have ``keys`` and the date column ``on``, and each feed must be unique on those
    columns. The whole matching row is used, including nulls. All inputs are merged in one shuffle,
    which leaves the result partitioned by ``keys`` for downstream window functions.
    """
    join_keys, packed_feeds = [*keys, on], {}
    for i, feed in enumerate(feeds):
        payload = ", ".join(name for name in feed.columns if name not in join_keys)
        packed_feeds[f"_feed_{i}"] = feed.selectExpr(
            *join_keys, f"struct({payload}) AS _feed_{i}"
        )
    merged_df = union_all(
        [left.withColumn("_is_left", F.lit(True)), *packed_feeds.values()]
    )
    # Nulls sort first, so feed rows precede left rows with the same date.
    window = TimeSeriesWindow(f"{on}, _is_left", keys)
    return (
        merged_df.withColumns({name: window.carried(name) for name in packed_feeds})
        .filter("_is_left")
        .selectExpr(*left.columns, *(f"{name}.*" for name in packed_feeds))
    )


def upsample_to_daily(feed: DataFrame, on: str, keys: Sequence[str] = ()) -> DataFrame:
    """Forward-fill a feed to one row per day between its first and last dates."""
    intervals_df = feed.withColumn(
        "_last_day", F.coalesce(F.date_sub(TimeSeriesWindow(on, keys).lead(on), 1), on)
    )
    return intervals_df.withColumn(on, F.explode(F.sequence(on, "_last_day"))).drop(
        "_last_day"
    )


def calendar_join(left: DataFrame, calendar: DataFrame, on: str) -> DataFrame:
    """Left-join a small table with one row per date, broadcasting it unless auto-broadcast is disabled."""
    broadcast_disabled = left.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    return left.join(
        calendar if broadcast_disabled else F.broadcast(calendar), on, "left"
    )


def shared_asof_join(left: DataFrame, feed: DataFrame, on: str) -> DataFrame:
    """As-of join a feed that is shared by all series and has one row per date.

    The feed is upsampled to daily rows and joined on date, which avoids sorting the left side.
    Dates after the end of the feed match its last row.
    """
    daily_df = upsample_to_daily(feed, on).withColumnRenamed(on, "_day")
    max_feed_date = feed.select(F.max(on)).scalar()
    return calendar_join(
        left.withColumn("_day", F.least(on, max_feed_date)), daily_df, "_day"
    ).drop("_day")


def nearest_join(
    left: DataFrame,
    right: DataFrame,
    on: str,
    tolerance: int,
    keys: Sequence[str] = MARKET_KEY,
) -> DataFrame:
    """Join each left row to the nearest right row within ``tolerance`` days, preferring the earlier date on ties.

    Each right row is exploded to only the dates for which it is the nearest match, then equi-joined.
    """
    window = TimeSeriesWindow(on, keys)
    days_before = F.least(
        F.floor((F.datediff(on, window.lag(on)) - 1) / 2), F.lit(tolerance)
    ).cast("int")
    days_after = F.least(
        F.floor(F.datediff(window.lead(on), on) / 2), F.lit(tolerance)
    ).cast("int")
    match_dates_df = right.withColumn(
        "_days", F.sequence(F.date_sub(on, days_before), F.date_add(on, days_after))
    )
    return left.join(
        match_dates_df.withColumn(on, F.explode("_days")).drop("_days"),
        [*keys, on],
        "left",
    )


def range_join(
    df: DataFrame,
    ranges: DataFrame,
    on: str,
    start: str,
    end: str,
    keys: Sequence[str] = MARKET_KEY,
) -> DataFrame:
    """Join each row to every range in its series that contains its date, with inclusive bounds.

    Ranges are binned by year and joined on ``keys`` and year. This spreads a series with many ranges
    across tasks, and each row is compared only with ranges that overlap its year.
    """
    binned_df = ranges.withColumn(
        "_year", F.explode(ascending_range(F.year(start), F.year(end)))
    )
    joined_df = df.withColumn("_year", F.year(on)).join(binned_df, [*keys, "_year"])
    return joined_df.filter(F.col(on).between(F.col(start), F.col(end))).drop("_year")
