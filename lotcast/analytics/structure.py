"""Monthly prices joined with their structural drivers: world trade, production, costs, search interest and climate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotcast.analytics.farming import monthly_cost_curve
from lotcast.functions.aggregates import correlation_over
from lotcast.functions.numeric import divide_clamped, pct_change, kg_to_tonnes
from lotcast.functions.windows import TimeSeriesWindow
from lotcast.keys import MARKET_YEAR_KEY

_MARKET_MONTH_KEY = ["market_id", "period_end"]
_FLOW_MEASURES = ("mt", "usd", "unit_price", "mt_ma12")
_SEARCH_INDEX_COLUMNS = ("price_idx", "local_price_idx", "plantation_idx")


def _join_trade_flow(
    monthly_df: DataFrame, trade: DataFrame, flow_kind: str
) -> DataFrame:
    """Left-join one trade flow on market and month. Its moving average covers the last 12 non-null quantities."""
    flow_df = trade.filter(F.col("flow_kind") == flow_kind).select(
        "market_id",
        F.col("month_end").alias("period_end"),
        kg_to_tonnes("best_kg").alias(f"{flow_kind}_mt"),
        F.col("value_usd").alias(f"{flow_kind}_usd"),
        divide_clamped("value_usd", "best_kg").alias(f"{flow_kind}_unit_price"),
    )
    moving_avg = TimeSeriesWindow(
        "period_end", ["market_id", f"{flow_kind}_mt IS NULL"]
    ).trailing("avg", f"{flow_kind}_mt", 12)
    return monthly_df.join(flow_df, _MARKET_MONTH_KEY, "left").withColumn(
        f"{flow_kind}_mt_ma12", moving_avg
    )


def _price_correlation(value: Column) -> Column:
    return correlation_over(F.col("avg_price"), value, Window.partitionBy("market_id"))


def compute_usd_prices(monthly_df: DataFrame, trade: DataFrame) -> DataFrame:
    """Return monthly USD prices with trade metrics, and the correlations of local price with the export metrics."""
    joined_df = _join_trade_flow(
        _join_trade_flow(monthly_df, trade, "export"), trade, "import"
    )
    has_export_price = F.isnotnull("export_unit_price")
    correlation_cols = ("export_mt", "export_usd", "export_unit_price")
    return joined_df.select(
        *_MARKET_MONTH_KEY,
        "avg_price",
        F.try_divide("avg_price", "fx").alias("price_usd"),
        *(
            f"{flow_kind}_{measure}"
            for flow_kind in ("export", "import")
            for measure in _FLOW_MEASURES
        ),
        F.count("export_unit_price")
        .over(Window.partitionBy("market_id"))
        .alias("n_pairs"),
        *(
            _price_correlation(F.when(has_export_price, F.col(name))).alias(f"r_{name}")
            for name in correlation_cols
        ),
    )


def build_structural_drivers(
    monthly_df: DataFrame, farms: DataFrame, search: DataFrame, trade: DataFrame
) -> DataFrame:
    """Enrich monthly prices with cost, production, search interest, climate, rival supply and seasonality."""
    production_df = farms.selectExpr(
        *MARKET_YEAR_KEY,
        "home_production_mt AS production_mt",
        "try_divide(home_production_mt * 1000, home_area_ha) AS yield_kg_ha",
    )
    search_index_df = search.selectExpr(
        "market_id", "month_end AS period_end", *_SEARCH_INDEX_COLUMNS
    )
    costs_df = monthly_cost_curve(monthly_df, farms, keep=["climate"]).withColumn(
        "yr", F.year("period_end")
    )
    joined_df = _join_trade_flow(
        costs_df.join(production_df, MARKET_YEAR_KEY, "left").join(
            search_index_df, _MARKET_MONTH_KEY, "left"
        ),
        trade,
        "export",
    )
    has_search_index = F.col("price_idx").isNotNull()
    return joined_df.select(
        *_MARKET_MONTH_KEY,
        *(
            "avg_price",
            "cost_per_kg",
            "production_mt",
            "yield_kg_ha",
            *_SEARCH_INDEX_COLUMNS,
        ),
        *("climate", "export_mt", "export_mt_ma12"),
        pct_change(
            "avg_price", F.avg("avg_price").over(Window.partitionBy(MARKET_YEAR_KEY))
        ).alias("seasonal_dev"),
        *(
            _price_correlation(
                F.when(has_search_index, F.col(name).cast("double"))
            ).alias(f"r_{name}")
            for name in _SEARCH_INDEX_COLUMNS[:2]
        ),
    )
