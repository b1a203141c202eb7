"""Trend indicators, reversal warnings and stress scenarios for monthly average prices."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotcast.functions.dates import months_since
from lotcast.functions.numeric import (
    ABSOLUTE_TOLERANCE,
    snap_to_zero,
    divide_clamped,
    pct_change,
)
from lotcast.functions.windows import TimeSeriesWindow

TREND_INDICATORS = (
    "std_3",
    "std_6",
    "pct_3",
    "pct_6",
    "pct_12",
    "volume_trend",
    "price_vs_ma12",
    "vol_vs_ma12",
    "rain_vs_ma12",
    "ma_gap",
    "ma_above",
    "sell_through",
    "zscore",
)
# A three-month price change beyond this percentage counts as a regime shift.
SHIFT_PCT = 15

# Maps each early-warning signal to its (DANGER, WARNING) SQL conditions.
WARNING_THRESHOLDS = {
    "stretch": ("> 30", "> 15"),
    "trend": ("<= 0", "<= 5"),
    "momentum": ("< -5", "< 0"),
    "climate": ("< -0.5", "< 0"),
    "volume": ("> 20", "> 10"),
    "currency": ("<= -2", "<= 0"),
    "cycle": ("> 42", "> 30"),
}

# Monthly returns for months 1-6, 7-12 and 13-24, and the lower bound on projected prices.
STRESS_SCENARIOS = {
    "soft": [-0.005] * 6 + [-0.025] * 6 + [-0.005] * 12,
    "bull": [0.02] * 6 + [-0.005] * 6 + [-0.02] * 12,
    "crash": [-0.035] * 6 + [-0.025] * 6 + [0.005] * 12,
}
PRICE_FLOOR = 500.0


def with_trend_metrics(monthly_df: DataFrame) -> DataFrame:
    """Add ``ma_3``, ``ma_6``, ``ma_12`` and :data:`TREND_INDICATORS`, over full windows including the current row.

    ``rain_vs_ma12`` is null if the panel has no weather data.
    """
    series = TimeSeriesWindow("period_end")
    price_col = "avg_price"
    rain_expr = "rain_mm" if "rain_mm" in monthly_df.columns else "double(NULL)"
    windowed_df = monthly_df.withColumns(
        {
            **{f"ma_{n}": series.trailing("avg", price_col, n) for n in (3, 6, 12)},
            **{
                f"std_{n}": series.trailing("stddev_samp", price_col, n) for n in (3, 6)
            },
            **{
                f"pct_{n}": pct_change(price_col, series.lag(price_col, n))
                for n in (3, 6, 12)
            },
            "volume_trend": pct_change("sold_kg", series.lag("sold_kg", 3)),
            "vol_vs_ma12": pct_change("sold_kg", series.trailing("avg", "sold_kg", 12)),
            "rain_vs_ma12": pct_change(
                F.expr(rain_expr), series.trailing("avg", rain_expr, 12)
            ),
            "zscore": F.try_divide(
                F.col(price_col) - series.running("avg", price_col),
                series.running("stddev_samp", price_col),
            ),
        }
    )
    return windowed_df.withColumns(
        {
            "price_vs_ma12": pct_change(price_col, "ma_12"),
            "ma_gap": pct_change("ma_3", "ma_12"),
            "ma_above": F.when(
                F.col("ma_3") - F.col("ma_12") > ABSOLUTE_TOLERANCE, 1
            ).otherwise(0),
            "sell_through": divide_clamped("sold_kg", "arrived_kg") * 100,
        }
    )


def detect_trend_signals(metrics: DataFrame, shift_pct: float = SHIFT_PCT) -> DataFrame:
    """Detect 3/12-month moving average crossovers and three-month price changes beyond ``shift_pct``."""
    cross_direction = F.col("turn")
    price_change = F.col("pct_3")
    crossover = F.when(cross_direction > 0, "BULLISH").when(
        cross_direction < 0, "BEARISH"
    )
    regime_shift = F.when(price_change > shift_pct, "SURGE").when(
        price_change < -shift_pct, "SLUMP"
    )
    signal = F.explode(F.array_compact(F.array(crossover, regime_shift))).alias(
        "signal"
    )
    direction_df = metrics.withColumn(
        "turn", F.col("ma_above") - TimeSeriesWindow("period_end").lag("ma_above")
    )
    return direction_df.select(
        "market_id", "period_end", signal, "avg_price", price_change, "ma_3", "ma_12"
    )


def build_warning_scorecard(metrics: DataFrame, markets: DataFrame) -> DataFrame:
    """Score each market's latest month against :data:`WARNING_THRESHOLDS` and assign an overall risk level.

    Markets with fewer than 12 months of history are excluded.
    """
    series = TimeSeriesWindow("period_end")
    window_exprs = {
        "climate": series.carried("climate"),
        "volume": pct_change(
            series.trailing("avg", "sold_kg", 3), series.trailing("avg", "sold_kg", 12)
        ),
        "currency": pct_change("fx", series.lag("fx", 5)),
        "is_last": series.lead("period_end").isNull(),
    }
    latest_signals_df = (
        metrics.withColumns(window_exprs)
        .filter("is_last AND ma_12 IS NOT NULL")
        .withColumnsRenamed(
            {"price_vs_ma12": "stretch", "ma_gap": "trend", "pct_3": "momentum"}
        )
        .join(markets.select("market_id", "cycle_start"), "market_id", "left")
        .withColumn("cycle", months_since("cycle_start", "period_end"))
        .withColumns({signal: snap_to_zero(signal) for signal in WARNING_THRESHOLDS})
    )
    status_structs_sql = ", ".join(
        f"""struct('{name}' AS signal, {name} AS reading, CASE WHEN {name} {danger} THEN 'DANGER'
            WHEN {name} {warning} THEN 'WARNING' WHEN {name} IS NOT NULL THEN 'OK' END AS status)"""
        for name, (danger, warning) in WARNING_THRESHOLDS.items()
    )
    market_window = Window.partitionBy("market_id")
    danger_count, warning_count = (
        F.count_if(F.col("status") == status).over(market_window)
        for status in ("DANGER", "WARNING")
    )
    overall_risk = (
        F.when(danger_count >= 3, "HIGH")
        .when((danger_count == 2) | (warning_count >= 3), "MODERATE")
        .otherwise("LOW")
    )
    return latest_signals_df.selectExpr(
        "market_id", f"inline(array({status_structs_sql}))"
    ).withColumn("overall", overall_risk)


def project_stress_scenarios(
    monthly_df: DataFrame,
    scenario_returns: Mapping[str, Sequence[float]] = STRESS_SCENARIOS,
    floor: float = PRICE_FLOOR,
    report_steps: Sequence[int] = (6, 12, 24),
) -> DataFrame:
    """Compound each scenario's returns from every market's latest monthly price, bounded below by ``floor``."""
    base_price = F.col("base_price")

    def append_next_price(prices: Column, monthly_return: Column) -> Column:
        return F.array_append(
            prices,
            F.greatest(F.element_at(prices, -1) * (1 + monthly_return), F.lit(floor)),
        )

    scenarios = [
        F.struct(F.lit(name).alias("scenario"), F.lit(list(returns)).alias("returns"))
        for name, returns in scenario_returns.items()
    ]
    projected_df = (
        monthly_df.groupBy("market_id")
        .agg(F.max_by("avg_price", "period_end").alias("base_price"))
        .select("*", F.inline(F.array(*scenarios)))
        .withColumn(
            "prices",
            F.slice(
                F.aggregate("returns", F.array(base_price), append_next_price),
                2,
                F.size("returns"),
            ),
        )
    )
    return projected_df.select(
        "market_id",
        "scenario",
        base_price,
        *(F.get("prices", step - 1).alias(f"price_{step}") for step in report_steps),
        pct_change(F.array_min("prices"), base_price).alias("worst_change_pct"),
    )
