"""Custom aggregates composed of Spark built-ins to preserve partial aggregation before a shuffle."""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from lotcast.functions.numeric import (
    ColumnLike,
    clip,
    column,
    zero_if_null,
    divide_if_positive,
)

# A standard deviation below this fraction of the values' magnitude is treated as rounding error.
RELATIVE_TOLERANCE = 1e-12


def total(value: ColumnLike) -> Column:
    """Return the sum, or 0 if all values are null."""
    return zero_if_null(F.sum(value))


def fraction_where(condition: ColumnLike) -> Column:
    """Return the fraction of rows where ``condition`` is true, ignoring rows where it is null."""
    return F.avg(column(condition).cast("double"))


def root_mean_square(value: ColumnLike) -> Column:
    """Return the root mean square (RMS) of the values."""
    value = column(value)
    return F.sqrt(F.avg(value * value))


def last_non_null(col_name: str, order_by: str) -> Column:
    """Return a column's latest non-null value. ``order_by`` may be any orderable SQL expression."""
    return F.expr(f"max_by({col_name}, IF({col_name} IS NULL, NULL, {order_by}))")


def steady_mean(
    value: ColumnLike,
    weight: ColumnLike | None = None,
    window: WindowSpec | None = None,
) -> Column:
    """Return the weighted mean if the total weight is positive, otherwise the unweighted mean.

    Constant input returns that exact value. Otherwise, floating-point rounding could make a constant
    price appear to change. If ``window`` is given, the mean is computed over that window.
    """

    def apply_window(agg_expr: Column) -> Column:
        return agg_expr if window is None else agg_expr.over(window)

    mean = apply_window(F.avg(value))
    if weight is not None:
        mean = F.coalesce(
            divide_if_positive(
                apply_window(F.sum(column(value) * column(weight))),
                apply_window(F.sum(weight)),
            ),
            mean,
        )
    min_value = apply_window(F.min(value))
    return F.when(min_value == apply_window(F.max(value)), min_value).otherwise(mean)


def has_variation(value: ColumnLike) -> Column:
    """Return whether the values vary by more than rounding error."""
    return F.stddev_pop(value) > RELATIVE_TOLERANCE * F.max(F.abs(value))


def correlation(x: ColumnLike, y: ColumnLike) -> Column:
    """Return the Pearson correlation of non-null pairs, or null if either column is constant across them."""
    x, y = column(x), column(y)
    x, y = F.when(y.isNotNull(), x), F.when(x.isNotNull(), y)
    r = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(has_variation(x) & has_variation(y), clip(r, -1.0, 1.0))


def correlation_over(
    x: Column, y: Column, window: WindowSpec, min_range: float = 1e-6
) -> Column:
    """Return the Pearson correlation of non-null pairs over a window.

    The result is null if either column's range is below ``min_range``.
    """
    x, y = F.when(y.isNotNull(), x), F.when(x.isNotNull(), y)
    has_min_range = [
        F.max(col).over(window) - F.min(col).over(window) >= min_range for col in (x, y)
    ]
    r = F.try_divide(
        F.covar_pop(x, y).over(window),
        F.stddev_pop(x).over(window) * F.stddev_pop(y).over(window),
    )
    return F.when(
        has_min_range[0] & has_min_range[1],
        F.greatest(F.least(r, F.lit(1.0)), F.lit(-1.0)),
    )
