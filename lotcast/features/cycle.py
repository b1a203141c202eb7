"""Features for a market's position in its multi-year cycle of planting, oversupply and shortage."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotcast.features.family import FeatureFamily
from lotcast.functions.costs import DEFAULT_COST_MODEL, CostModel
from lotcast.functions.dates import months_since
from lotcast.functions.numeric import ABSOLUTE_TOLERANCE, divide_clamped
from lotcast.functions.windows import TimeSeriesWindow

# The price smoothing window, and the radius within which a trough must be the minimum, both in rows.
SMOOTHING_WINDOW = 30
TROUGH_RADIUS = 6
# The length of a typical cycle.
CYCLE_MONTHS = 48

# Auxiliary (non-feature) column holding a trough's date on the row that confirms it.
TROUGH_COLUMN = "confirmed_trough"
CYCLE_FEATURES = (
    "price_to_cost",
    "months_since_trough",
    "cycle_age_norm",
    "plantation_ma12",
    "price_interest",
    "vol_vs_2yr",
)


def _is_trough(series: TimeSeriesWindow, reach: int, rows_ago: int) -> Column:
    """Check whether ``smooth_price`` at lag ``rows_ago`` is the minimum within ``reach`` rows on either side."""
    local_min = series.between(
        "min", "smooth_price", -rows_ago - reach, -rows_ago + reach, need=1
    )
    return F.coalesce(
        series.lag("smooth_price", rows_ago) <= local_min + ABSOLUTE_TOLERANCE,
        F.lit(False),
    )


def cycle_age_columns(trough_date: str, series: TimeSeriesWindow) -> dict[str, Column]:
    """Return the cycle age columns, measured from the latest non-null ``trough_date``."""
    age_months = months_since(series.carried(trough_date), series.time)
    return {
        "months_since_trough": age_months,
        "cycle_age_norm": age_months / CYCLE_MONTHS,
    }


def build_lookahead_cycle_age(
    series: TimeSeriesWindow, smooth: int = SMOOTHING_WINDOW, reach: int = TROUGH_RADIUS
) -> FeatureFamily:
    """Build ``smooth_price``, ``is_trough`` and cycle age from a centred moving average. Uses lookahead."""
    return FeatureFamily(
        inputs={
            "smooth_price": series.between(
                "avg", "avg_price", -(smooth // 2), (smooth - 1) // 2, need=smooth
            )
        },
        windows={"is_trough": _is_trough(series, reach, rows_ago=0)},
        formulas=cycle_age_columns(f"IF(is_trough, {series.time}, NULL)", series),
    )


def cycle(
    series: TimeSeriesWindow,
    costs: CostModel = DEFAULT_COST_MODEL,
    smooth: int = SMOOTHING_WINDOW,
    reach: int = TROUGH_RADIUS,
) -> FeatureFamily:
    """Build :data:`CYCLE_FEATURES`. To avoid lookahead, a trough counts only once confirmed ``reach`` rows later."""
    return FeatureFamily(
        inputs={"smooth_price": series.trailing("avg", "avg_price", smooth)},
        windows={
            TROUGH_COLUMN: F.when(
                _is_trough(series, reach, rows_ago=reach),
                series.lag(series.time, reach),
            ),
            "price_to_cost": series.lag("avg_price") / costs.cost_floor(series.time),
            "plantation_ma12": series.trailing("avg", "plantation_idx", 12, need=6),
            "recent_volume": series.previous("avg", "sold_kg", 3, need=1),
            "usual_volume": series.previous("avg", "sold_kg", 24, need=12),
        },
        formulas={
            **cycle_age_columns(TROUGH_COLUMN, series),
            "price_interest": F.col("price_idx").cast("double"),
            "vol_vs_2yr": divide_clamped("recent_volume", "usual_volume"),
        },
    )
