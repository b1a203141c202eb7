"""Lagged price, volume and auction microstructure features, computed only from preceding rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotcast.features.family import FeatureFamily
from lotcast.functions.numeric import growth_rate, divide_clamped, pct_change
from lotcast.functions.windows import TimeSeriesWindow
from lotcast.operators.bars import MICROSTRUCTURE

# Window sizes in rows.
LAGS = (1, 2, 3, 5, 7, 14, 21, 30)
MA_WINDOWS = (7, 14, 30, 60, 90)
STDDEV_WINDOWS = (7, 14, 30)
MIN_MAX_WINDOWS = (14, 30)
PCT_CHANGE_WINDOWS = (7, 14, 30)
VOLUME_WINDOWS = (7, 14, 30)
RSI_WINDOW = 14
SELL_THROUGH_WINDOW = 14

# Minimum denominators for the RSI and Bollinger Band position, to avoid division by zero.
MIN_LOSS = 1e-10
MIN_STDDEV = 0.01

TECHNICAL_FEATURES = (
    *(f"lag_{n}" for n in LAGS),
    *(f"ma_{n}" for n in MA_WINDOWS),
    *(f"std_{n}" for n in STDDEV_WINDOWS),
    *(f"{agg_func}_{n}" for agg_func in ("min", "max") for n in MIN_MAX_WINDOWS),
    *(f"pct_{n}" for n in PCT_CHANGE_WINDOWS),
    "rsi_14",
    "boll_pos",
    "price_vs_ma30",
    "price_vs_ma90",
    *(f"vol_ma_{n}" for n in VOLUME_WINDOWS),
    "vol_ratio",
    "sell_through_14",
    "max_avg_spread",
)
MICROSTRUCTURE_FEATURES = (
    "disp_cv_1",
    "disp_cv_ma14",
    "range_pct_1",
    "unsold_1",
    "unsold_ma14",
    "n_auctions_ma14",
    "lot_size_rel",
)


def technical(series: TimeSeriesWindow) -> FeatureFamily:
    """Build the :data:`TECHNICAL_FEATURES` family.

    Moving averages and standard deviations require half a window; other aggregates require a full window.
    """
    price_col = "avg_price"
    prev_price = F.col("lag_1")

    def rolling_agg(
        agg_func: str, value: str, window_size: int, min_periods: int
    ) -> Column:
        # Prices are never null, so the row index equals the number of preceding observations.
        return F.when(
            F.expr(f"earlier_rows >= {min_periods}"),
            series.previous(agg_func, value, window_size, need=1),
        )

    return FeatureFamily(
        inputs={
            "earlier_rows": series.position(),
            "move": F.col(price_col) - series.lag(price_col),
        },
        windows={
            **{
                f"lag_{n}": series.lag(price_col, n)
                for n in (*LAGS, *(n + 1 for n in PCT_CHANGE_WINDOWS))
            },
            **{f"ma_{n}": rolling_agg("avg", price_col, n, n // 2) for n in MA_WINDOWS},
            **{
                f"std_{n}": rolling_agg("stddev_samp", price_col, n, n // 2)
                for n in STDDEV_WINDOWS
            },
            **{
                f"min_{n}": rolling_agg("min", price_col, n, n) for n in MIN_MAX_WINDOWS
            },
            **{
                f"max_{n}": rolling_agg("max", price_col, n, n) for n in MIN_MAX_WINDOWS
            },
            **{
                f"vol_ma_{n}": series.previous("avg", "sold_kg", n, n // 2)
                for n in VOLUME_WINDOWS
            },
            "mean_gain": rolling_agg(
                "avg", "greatest(move, 0)", RSI_WINDOW, RSI_WINDOW + 1
            ),
            "mean_loss": rolling_agg(
                "avg", "greatest(-move, 0)", RSI_WINDOW, RSI_WINDOW + 1
            ),
            "recent_sold": series.previous("sum", "sold_kg", SELL_THROUGH_WINDOW),
            "recent_arrived": series.previous("sum", "arrived_kg", SELL_THROUGH_WINDOW),
            "last_sold": series.lag("sold_kg"),
            "last_max": series.lag("max_price"),
        },
        formulas={
            **{
                f"pct_{n}": pct_change(prev_price, f"lag_{n + 1}")
                for n in PCT_CHANGE_WINDOWS
            },
            "rsi_14": 100
            - 100 / (1 + divide_clamped("mean_gain", "mean_loss", MIN_LOSS)),
            "boll_pos": divide_clamped(
                prev_price - F.col("ma_30"), "std_30", MIN_STDDEV
            )
            / 2,
            "price_vs_ma30": divide_clamped(prev_price, "ma_30") - 1,
            "price_vs_ma90": divide_clamped(prev_price, "ma_90") - 1,
            "vol_ratio": divide_clamped("last_sold", "vol_ma_30"),
            "sell_through_14": divide_clamped("recent_sold", "recent_arrived"),
            "max_avg_spread": growth_rate("last_max", prev_price),
        },
    )


def microstructure(series: TimeSeriesWindow) -> FeatureFamily:
    """Build the :data:`MICROSTRUCTURE_FEATURES` family from forward-filled microstructure columns.

    Nulls occur in bars written before these columns were added, and on days without arrivals or lots.
    """
    return FeatureFamily(
        inputs={col_name: series.carried(col_name) for col_name in MICROSTRUCTURE},
        windows={
            "disp_cv_1": series.lag("price_disp_cv"),
            "disp_cv_ma14": series.previous("avg", "price_disp_cv", 14, need=7),
            "range_pct_1": series.lag("price_range_pct"),
            "unsold_1": series.lag("unsold_pct"),
            "unsold_ma14": series.previous("avg", "unsold_pct", 14, need=7),
            "n_auctions_ma14": series.previous("avg", "n_auctions", 14, need=7),
            "last_lot": series.lag("avg_lot_kg"),
            "usual_lot": series.previous("avg", "avg_lot_kg", 60, need=30),
        },
        formulas={"lot_size_rel": divide_clamped("last_lot", "usual_lot")},
    )
