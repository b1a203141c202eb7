"""Fill missing values in time series. Each series is filled independently."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotcast.functions.windows import TimeSeriesWindow


def forward_fill(
    df: DataFrame, columns: Sequence[str], window: TimeSeriesWindow
) -> DataFrame:
    """Fill nulls with the previous non-null value, with no lookback limit."""
    return df.withColumns({name: window.carried(name) for name in columns})


def backward_fill(
    df: DataFrame, columns: Sequence[str], window: TimeSeriesWindow
) -> DataFrame:
    """Fill nulls with the next non-null value. This leaks future data, so do not use it for model inputs."""
    return df.withColumns({name: window.upcoming(name) for name in columns})


def interpolate(df: DataFrame, column: str, window: TimeSeriesWindow) -> DataFrame:
    """Linearly interpolate nulls between the surrounding non-null values, by row position.

    Leading nulls stay null, and trailing nulls are forward-filled.
    """
    position = F.col("_position")
    known_point = (
        f"IF({column} IS NULL, NULL, named_struct('at', _position, 'value', {column}))"
    )
    with_neighbors = df.withColumn("_position", window.position()).withColumns(
        {"_before": window.carried(known_point), "_after": window.upcoming(known_point)}
    )
    before, after = F.col("_before"), F.col("_after")
    fraction = F.try_divide(position - before["at"], after["at"] - before["at"])
    interpolated = before["value"] + fraction * (after["value"] - before["value"])
    return with_neighbors.withColumn(
        column, F.coalesce(interpolated, before["value"])
    ).select(*df.columns)
