"""Window functions for time series partitioned by key. Window sizes are in rows, not days.

Each series has at most one row per date, so the date range bounds the size of a window partition
regardless of the number of reports or markets. Aggregate raw reports to bars before using these functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotcast.keys import MARKET_KEY

# Rows per partial sum when aggregating large window frames.
BLOCK_ROWS = 28


def _frame_bound_sql(offset: int | None) -> str:
    if offset is None:
        return "UNBOUNDED PRECEDING"
    if offset == 0:
        return "CURRENT ROW"
    return f"{-offset} PRECEDING" if offset < 0 else f"{offset} FOLLOWING"


class TimeSeriesWindow:
    """Builder for window expressions partitioned by ``keys`` and ordered by ``order_by``.

    Expressions from one instance share a window specification, so together they require only one
    shuffle and one sort. ``value`` is a column name or SQL expression, and ``agg_func`` is the name
    of a SQL aggregate function. Feature plans contain hundreds of these expressions, so each is built
    as a SQL string, which takes one JVM call instead of dozens.
    """

    def __init__(self, order_by: str, keys: Sequence[str] = MARKET_KEY):
        self.time = order_by
        self.keys = tuple(keys)
        partition_clause = f"PARTITION BY {', '.join(keys)} " if keys else ""
        self._order = f"{partition_clause}ORDER BY {order_by}"

    def _over(self, start: int | None, end: int) -> str:
        return f"OVER ({self._order} ROWS BETWEEN {_frame_bound_sql(start)} AND {_frame_bound_sql(end)})"

    def lag(self, value: str, offset: int = 1) -> Column:
        """Return the value ``offset`` rows before the current row."""
        return F.expr(f"lag({value}, {offset}) OVER ({self._order})")

    def lead(self, value: str, offset: int = 1) -> Column:
        """Return the value ``offset`` rows after the current row."""
        return F.expr(f"lead({value}, {offset}) OVER ({self._order})")

    def position(self) -> Column:
        """Return the zero-based row index within the series."""
        return F.expr(f"row_number() OVER ({self._order}) - 1")

    def length(self) -> Column:
        """Return the total number of rows in the series."""
        return F.expr(
            f"count(*) OVER ({self._order} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
        )

    def running(self, agg_func: str, value: str) -> Column:
        """Return the cumulative aggregate up to and including the current row."""
        return F.expr(f"{agg_func}({value}) {self._over(None, 0)}")

    def carried(self, value: str) -> Column:
        """Forward-fill nulls with the last non-null value, with no lookback limit."""
        return F.expr(f"last({value}) IGNORE NULLS {self._over(None, 0)}")

    def upcoming(self, value: str) -> Column:
        """Backward-fill nulls with the next non-null value.

        Sorts in descending order because Spark rescans an UNBOUNDED FOLLOWING frame for every row.
        """
        return TimeSeriesWindow(f"{self.time} DESC", self.keys).carried(value)

    def between(
        self, agg_func: str, value: str, start: int, end: int, need: int
    ) -> Column:
        """Aggregate row offsets ``start`` to ``end``, returning null if fewer than ``need`` values are non-null."""
        over_clause = self._over(start, end)
        agg_sql = f"{agg_func}({value}) {over_clause}"
        return F.expr(
            agg_sql
            if need <= 1
            else f"IF(count({value}) {over_clause} >= {need}, {agg_sql}, NULL)"
        )

    def previous(
        self, agg_func: str, value: str, window_size: int, need: int | None = None
    ) -> Column:
        """Aggregate the last ``window_size`` rows, excluding the current row. Requires a full window by default."""
        return self.between(
            agg_func, value, -window_size, -1, window_size if need is None else need
        )

    def trailing(
        self, agg_func: str, value: str, window_size: int, need: int | None = None
    ) -> Column:
        """Aggregate the last ``window_size`` rows, including the current row. Requires a full window by default."""
        return self.between(
            agg_func, value, 1 - window_size, 0, window_size if need is None else need
        )

    def block_sums(self, *col_names: str) -> dict[str, Column]:
        """Return the partial sum columns that must be added before using :meth:`long_sum` or :meth:`long_mean`."""
        return {
            f"{col_name}_block": self.previous("sum", col_name, BLOCK_ROWS, need=1)
            for col_name in col_names
        }

    def _long_totals(self, col_name: str, window_size: int) -> tuple[str, str]:
        """Build SQL for a column's sum and count over the preceding ``window_size`` rows.

        The sum uses only values inside the frame. Subtracting cumulative sums would propagate rounding error from
        one very large value to every later row. Counts are integers, so subtracting cumulative counts is exact.
        """
        full_block_rows = window_size - window_size % BLOCK_ROWS
        partial_sums = [
            f"lag({col_name}_block, {offset}) OVER ({self._order})"
            for offset in range(0, full_block_rows, BLOCK_ROWS)
        ]
        if full_block_rows < window_size:
            partial_sums.append(
                f"sum({col_name}) {self._over(-window_size, -full_block_rows - 1)}"
            )
        count_sql = f"(count({col_name}) {self._over(None, -1)} - count({col_name}) {self._over(None, -window_size - 1)})"
        return (
            " + ".join(f"coalesce({partial_sum}, 0)" for partial_sum in partial_sums),
            count_sql,
        )

    def long_sum(self, col_name: str, window_size: int, need: int) -> Column:
        """Return the :meth:`previous` sum for windows of hundreds of rows.

        Uses block sums because Spark would otherwise re-aggregate the entire frame for every row.
        """
        sum_sql, count_sql = self._long_totals(col_name, window_size)
        return F.expr(f"IF({count_sql} >= {need}, {sum_sql}, NULL)")

    def long_mean(self, col_name: str, window_size: int, need: int) -> Column:
        """Return the :meth:`previous` mean, using block sums as in :meth:`long_sum`."""
        sum_sql, count_sql = self._long_totals(col_name, window_size)
        return F.expr(
            f"IF({count_sql} >= {need}, try_divide({sum_sql}, {count_sql}), NULL)"
        )
