"""Chronological train/test splits for each time series.

A split adds three columns. ``position`` is the zero-based row index within the series. ``fold`` is set on
test rows only. ``train_rows`` is the number of leading rows available to train that fold's model.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotcast.functions.windows import TimeSeriesWindow
from lotcast.operators.targets import Horizon, lookup_by_horizon

# A model is fitted only if its training row count exceeds this threshold.
TOO_FEW_ROWS = 20


def walk_forward(
    df: DataFrame, keys: Sequence[str], horizons: Collection[Horizon]
) -> DataFrame:
    """Assign equal-sized test folds with an expanding training window. Rows after the last full fold are not tested.

    The last ``lead`` rows before a fold are purged from its training set, because their targets
    fall within the test period.
    """
    window = TimeSeriesWindow("row_date", keys)
    position = F.col("position")
    first_test = lookup_by_horizon(horizons, lambda h: h.first_test)
    fold_size = lookup_by_horizon(horizons, lambda h: h.fold_rows)
    fold_index = F.floor((position - first_test) / fold_size)
    test_start = first_test + fold_index * fold_size
    is_test_row = (position >= first_test) & (
        test_start + fold_size <= F.col("_length")
    )
    split_cols = {
        "fold": F.when(is_test_row, fold_index + 1).cast("int"),
        "train_rows": F.when(
            is_test_row, test_start - lookup_by_horizon(horizons, lambda h: h.lead)
        ),
    }
    indexed = df.withColumns(
        {"position": window.position(), "_length": window.length()}
    )
    return indexed.withColumns(split_cols).drop("_length")


def temporal_split(df: DataFrame, keys: Sequence[str], train_percent: int) -> DataFrame:
    """Create one fold that trains on the first ``train_percent`` of rows, rounded down. All rows get ``train_rows``."""
    window = TimeSeriesWindow("row_date", keys)
    train_rows = F.floor(window.length() * train_percent / 100)
    indexed = df.withColumns({"position": window.position(), "train_rows": train_rows})
    return indexed.withColumn(
        "fold", F.when(F.col("position") >= F.col("train_rows"), 1)
    )


def fold_table(
    df: DataFrame, keys: Sequence[str], horizons: Collection[Horizon]
) -> DataFrame:
    """Return one row per :func:`walk_forward` fold, with its train and test sizes and boundary dates."""
    window = TimeSeriesWindow("row_date", keys)
    date_col = "row_date"
    train_end_dates = [
        F.when(F.col("horizon_days") == h.days, window.lag(date_col, h.lead + 1))
        for h in horizons
    ]
    return (
        walk_forward(
            df.withColumn("train_end", F.coalesce(*train_end_dates)), keys, horizons
        )
        .filter("fold IS NOT NULL")
        .groupBy(*keys, "fold", "train_rows")
        .agg(
            F.count("*").alias("test_rows"),
            F.min("train_end").alias("train_end"),
            F.min(date_col).alias("test_start"),
            F.max(date_col).alias("test_end"),
        )
    )
