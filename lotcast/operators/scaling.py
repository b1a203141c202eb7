"""Per-market median imputation and standardization."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotcast.functions.numeric import ABSOLUTE_TOLERANCE, zero_if_null
from lotcast.keys import FEATURE_KEY


def _safe_divisor(stddev: Column) -> Column:
    """Return ``stddev``, or 1 if it is null or near zero, as for a constant feature."""
    return F.when(stddev >= ABSOLUTE_TOLERANCE, stddev).otherwise(1.0)


def impute_median(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill nulls with the column's exact per-market median, or 0 if the column is all null for that market."""
    market_window = Window.partitionBy("market_id")
    return df.withColumns(
        {
            name: F.coalesce(name, F.median(name).over(market_window), F.lit(0.0))
            for name in columns
        }
    )


def standardize(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Standardize ``columns`` using the mean and population standard deviation of each market's ``is_train`` rows."""
    market_window = Window.partitionBy("market_id")

    def compute_z_score(name: str) -> Column:
        train_value = F.when(F.col("is_train"), F.col(name))
        return (F.col(name) - F.avg(train_value).over(market_window)) / _safe_divisor(
            F.stddev_pop(train_value).over(market_window)
        )

    return df.withColumns({name: compute_z_score(name) for name in columns})


def fit_scaling(values_df: DataFrame) -> DataFrame:
    """Compute the imputation and scaling parameters (``median``, ``mean``, ``deviation``) as a table for reuse.

    ``values_df`` is in long format, with one ``feature`` and ``value`` per row. The median uses all of
    a market's rows; the mean and standard deviation use only its ``is_train`` rows, after imputation.
    """
    median = zero_if_null(F.median("value").over(Window.partitionBy(*FEATURE_KEY)))
    train_value = F.when(F.col("is_train"), F.coalesce("value", "median"))
    return (
        values_df.withColumn("median", median)
        .groupBy(*FEATURE_KEY, "median")
        .agg(
            F.avg(train_value).alias("mean"),
            _safe_divisor(F.stddev_pop(train_value)).alias("deviation"),
        )
    )


def apply_scaling(values_df: DataFrame, scaling_df: DataFrame) -> DataFrame:
    """Add ``filled`` and ``scaled`` columns using a :func:`fit_scaling` table, dropping unmatched rows."""
    filled = F.coalesce("value", "median")
    scaled = (filled - F.col("mean")) / F.col("deviation")
    return values_df.join(scaling_df, FEATURE_KEY).select(
        *values_df.columns, filled.alias("filled"), scaled.alias("scaled")
    )
