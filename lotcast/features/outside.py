"""Exogenous features: weather, climate, financial markets and world trade."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import functions as F

from lotcast.features.family import FeatureFamily
from lotcast.functions.labels import climate_phase
from lotcast.functions.numeric import divide_clamped, pct_change, kg_to_tonnes
from lotcast.functions.windows import TimeSeriesWindow

# Maps each rolling rainfall sum to its (source column, window size in rows).
RAIN_SUMS = {
    **{f"rain_cum_{n}": ("rain_mm", n) for n in (28, 56, 91, 182)},
    **{f"rival_rain_cum_{n}": ("rival_rain_mm", n) for n in (28, 91, 182)},
}
# Maps each quote percent-change feature to its (symbol, lookback in rows).
QUOTE_CHANGES = {
    "fx_pct_28": ("fx", 28),
    "fx_pct_90": ("fx", 90),
    "oil_pct_28": ("oil", 28),
    "gold_pct_28": ("gold", 28),
    "equity_pct_28": ("equity", 28),
}

CLIMATE_FEATURES = ("climate_lag1", "climate_lag6m", "climate_lag12m", "climate_phase")
WEATHER_FEATURES = (
    *(name for name in RAIN_SUMS if not name.startswith("rival")),
    "rain_anomaly",
    *(name for name in RAIN_SUMS if name.startswith("rival")),
    "temp_ma_28",
    "humidity_ma_28",
    *CLIMATE_FEATURES,
)
MACRO_FEATURES = ("fx_lvl", *QUOTE_CHANGES)
SUPPLY_FEATURES = (
    "export_mt_3",
    "export_pct_12",
    "export_unit_price",
    "import_mt_3",
    "import_pct_12",
)


@dataclass(frozen=True)
class WeatherWindows:
    """Grain-specific window sizes, in rows, for the weather features.

    A rainfall sum requires one observation per ``rows_per_value`` rows. The anomaly is the 28-row rainfall
    sum (at least ``recent_need`` observations) minus ``usual_share`` times the mean over ``year`` rows
    (at least ``year_need`` observations).
    """

    rows_per_value: int = 2
    half_year: int = 182
    year: int = 365
    year_need: int = 180
    recent_need: int = 14
    usual_share: float = 28 / 365


DAILY_WINDOWS = WeatherWindows()
MONTHLY_WINDOWS = WeatherWindows(
    4, half_year=6, year=12, year_need=6, recent_need=3, usual_share=1 / 12
)
# Weekly panels default to the daily window sizes, which take seven years to fill. Use these for shorter histories.
CALENDAR_WEEK_WINDOWS = WeatherWindows(
    half_year=26, year=52, year_need=26, usual_share=28 / 52
)


def weather(
    series: TimeSeriesWindow, sizes: WeatherWindows = DAILY_WINDOWS
) -> FeatureFamily:
    """Build :data:`WEATHER_FEATURES` from preceding rows only."""
    return FeatureFamily(
        inputs=series.block_sums("rain_mm", "rival_rain_mm"),
        windows={
            **{
                name: series.long_sum(rain_col, n, n // sizes.rows_per_value)
                for name, (rain_col, n) in RAIN_SUMS.items()
            },
            "recent_rain": series.long_sum("rain_mm", 28, sizes.recent_need),
            "usual_rain": series.long_mean("rain_mm", sizes.year, sizes.year_need),
            "temp_ma_28": series.previous("avg", "temp_max_c", 28, need=14),
            "humidity_ma_28": series.previous("avg", "humidity_pct", 28, need=14),
            "climate_lag1": series.lag("climate"),
            "climate_lag6m": series.lag("climate", sizes.half_year),
            "climate_lag12m": series.lag("climate", sizes.year),
        },
        formulas={
            "rain_anomaly": F.col("recent_rain")
            - F.col("usual_rain") * sizes.usual_share,
            "climate_phase": climate_phase("climate_lag1"),
        },
    )


def macro(series: TimeSeriesWindow) -> FeatureFamily:
    """Build :data:`MACRO_FEATURES` from preceding rows only."""
    pct_changes = {
        name: pct_change(series.lag(symbol), series.lag(symbol, lookback + 1))
        for name, (symbol, lookback) in QUOTE_CHANGES.items()
    }
    return FeatureFamily(windows={"fx_lvl": series.lag("fx"), **pct_changes})


def supply(series: TimeSeriesWindow) -> FeatureFamily:
    """Build :data:`SUPPLY_FEATURES`. The current row is included because its trade data covers a completed month."""
    flows = ("export", "import")
    return FeatureFamily(
        inputs={f"known_{flow}": series.carried(f"{flow}_kg") for flow in flows},
        windows={
            **{
                f"{flow}_mt_3": kg_to_tonnes(
                    series.trailing("sum", f"{flow}_kg", 3, need=1)
                )
                for flow in flows
            },
            **{
                f"{flow}_pct_12": pct_change(
                    f"known_{flow}", series.lag(f"known_{flow}", 12)
                )
                for flow in flows
            },
        },
        formulas={"export_unit_price": divide_clamped("export_usd", "export_kg")},
    )
