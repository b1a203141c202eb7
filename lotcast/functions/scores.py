"""Return-to-price conversion and forecast evaluation metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotcast.functions.aggregates import root_mean_square, fraction_where
from lotcast.functions.numeric import (
    ColumnLike,
    clip,
    column,
    divide_clamped,
    compare_with_tolerance,
)

# Z-score for a two-sided 80% interval of a normal distribution.
Z_80 = 1.28
# Absolute tolerance for price equality.
PRICE_TOLERANCE = 1e-6
# Lower bound on the total sum of squares, the denominator of R-squared.
MIN_VARIATION = 1e-10


def price_from_return(base_price: ColumnLike, log_return: ColumnLike) -> Column:
    """Convert a log return relative to ``base_price`` to a price."""
    return column(base_price) * F.exp(log_return)


def relative_error(predicted: ColumnLike, actual: ColumnLike) -> Column:
    """Return the absolute error as a fraction of the actual price, or 0 if that price is 0."""
    predicted = column(predicted)
    actual = column(actual)
    abs_error = F.abs(predicted - actual)
    return F.when(abs_error.isNotNull() & (actual == 0), 0.0).otherwise(
        F.try_divide(abs_error, actual)
    )


def accuracy_score(error_fraction: ColumnLike) -> Column:
    """Convert a relative error to a score from 100 (no error) to 0 (an error of 100% or more)."""
    return clip(100 * (1 - column(error_fraction)), 0.0)


def error_metrics(predicted: ColumnLike, actual: ColumnLike) -> list[Column]:
    """Return aggregate expressions for ``mae``, ``rmse``, ``mape`` (as a fraction) and ``r2``."""
    actual = column(actual)
    abs_error = F.abs(column(predicted) - actual)
    total_sum_squares = F.var_pop(actual) * F.count(actual)
    return [
        F.avg(abs_error).alias("mae"),
        root_mean_square(abs_error).alias("rmse"),
        F.avg(divide_clamped(abs_error, F.abs(actual))).alias("mape"),
        (
            1
            - divide_clamped(
                F.sum(abs_error * abs_error), total_sum_squares, MIN_VARIATION
            )
        ).alias("r2"),
    ]


def same_direction(
    predicted: ColumnLike, actual: ColumnLike, base_price: ColumnLike
) -> Column:
    """Return whether the predicted and actual prices are both above, below or equal to ``base_price``."""
    return compare_with_tolerance(
        predicted, base_price, PRICE_TOLERANCE
    ) == compare_with_tolerance(actual, base_price, PRICE_TOLERANCE)


def direction_accuracy(
    predicted: ColumnLike, actual: ColumnLike, base_price: ColumnLike
) -> Column:
    """Return the fraction of rows where :func:`same_direction` is true."""
    return fraction_where(same_direction(predicted, actual, base_price))


def within_band(actual: ColumnLike, lower: ColumnLike, upper: ColumnLike) -> Column:
    """Return whether the actual price is in the prediction interval (inclusive), or null if either bound is null."""
    lower, upper = column(lower), column(upper)
    in_bounds = column(actual).between(lower - PRICE_TOLERANCE, upper + PRICE_TOLERANCE)
    return F.when(lower.isNotNull() & upper.isNotNull(), in_bounds)
