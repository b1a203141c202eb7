"""Forecast horizons and their prediction targets."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotcast.functions.windows import TimeSeriesWindow
from lotcast.operators.panels import DAY, MONTH, WEEK, time_column

# Six-month price declines, in percent, beyond which a month gets the bear and crash labels.
BEAR_FALL, CRASH_FALL = 10, 20


@dataclass(frozen=True)
class Horizon:
    """A forecast horizon of ``days`` days, whose target is the price ``lead`` rows ahead at ``grain``.

    Its backtest starts at row ``first_test`` and advances by ``fold_rows`` rows per fold.
    """

    days: int
    grain: str
    lead: int
    first_test: int
    fold_rows: int

    @property
    def future_column(self) -> str:
        """Name of the future price column that :func:`with_future_prices` adds for this horizon."""
        return f"future_{self.days}"

    @property
    def date_column(self) -> str:
        """Name of the column holding the date on which the future price becomes known."""
        return f"future_date_{self.days}"


def weeks_ahead(weeks: int) -> Horizon:
    """Create a horizon of ``weeks`` weeks at the weekly grain."""
    return Horizon(7 * weeks, WEEK, lead=weeks, first_test=104, fold_rows=13)


HORIZONS = {
    **{
        days: Horizon(days, DAY, lead=days, first_test=500, fold_rows=120)
        for days in (1, 2, 3, 4, 5, 6, 7, 14)
    },
    28: weeks_ahead(4),
    90: Horizon(90, MONTH, lead=3, first_test=48, fold_rows=6),
    180: Horizon(180, MONTH, lead=6, first_test=48, fold_rows=6),
}
# The horizon used for regime classification rather than price forecasting.
REGIME_DAYS = 180


def horizons_at(grain: str) -> list[Horizon]:
    """Return the :data:`HORIZONS` with the given ``grain``."""
    return [horizon for horizon in HORIZONS.values() if horizon.grain == grain]


def lookup_by_horizon(
    horizons: Iterable[Horizon], get_value: Callable[[Horizon], int]
) -> Column:
    """Build a CASE expression that maps each row's ``horizon_days`` to ``get_value(horizon)``."""
    cases = " ".join(
        f"WHEN {horizon.days} THEN {get_value(horizon)}"
        for horizon in dict.fromkeys(horizons)
    )
    return F.expr(f"CASE horizon_days {cases} END")


def with_future_prices(panel: DataFrame, horizons: Iterable[Horizon]) -> DataFrame:
    """Add each horizon's future price and date, and rename the current date and price to ``row_date`` and ``anchor``."""
    horizons = list(horizons)
    window = TimeSeriesWindow(time_column(horizons[0].grain))
    future_cols = {
        horizon.future_column: window.lead("avg_price", horizon.lead)
        for horizon in horizons
    }
    future_cols |= {
        horizon.date_column: window.lead(window.time, horizon.lead)
        for horizon in horizons
    }
    return panel.withColumns(future_cols).withColumnsRenamed(
        {window.time: "row_date", "avg_price": "anchor"}
    )


def target_columns() -> dict[str, Column]:
    """Return the target expressions derived from ``anchor`` and ``future_price``. Unknown labels are null, not 0."""
    anchor_price = F.col("anchor")
    future_price = F.col("future_price")
    has_valid_prices = (anchor_price > 0) & (future_price > 0)
    pct_change = F.try_divide(future_price - anchor_price, anchor_price) * 100
    has_regime_label = has_valid_prices & (F.col("horizon_days") == REGIME_DAYS)
    return {
        "future_price": future_price,
        "price_change": future_price - anchor_price,
        "pct_change": pct_change,
        "log_return": F.when(
            has_valid_prices, F.ln(F.try_divide(future_price, anchor_price))
        ),
        "bear": F.when(has_regime_label, (pct_change < -BEAR_FALL).cast("int")),
        "crash": F.when(has_regime_label, (pct_change < -CRASH_FALL).cast("int")),
    }


def forward_targets(panel: DataFrame, horizons: Iterable[Horizon]) -> DataFrame:
    """Return all targets, with one row per panel row and horizon. Horizons must match the panel's grain."""
    horizons = list(horizons)
    horizon_structs = [
        F.expr(
            f"struct({horizon.days} AS horizon_days, row_date, anchor, {horizon.future_column} AS future_price)"
        )
        for horizon in horizons
    ]
    return (
        with_future_prices(panel, horizons)
        .select("market_id", F.inline(F.array(*horizon_structs)))
        .withColumns(target_columns())
    )
