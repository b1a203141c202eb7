"""World trade and production of each market's crop."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotcast.functions.aggregates import total
from lotcast.functions.numeric import (
    zero_if_null,
    divide_clamped,
    divide_if_positive,
    kg_to_tonnes,
)
from lotcast.keys import MARKET_YEAR_KEY
from lotcast.operators.feeds import WORLD
from lotcast.operators.ranking import top_rows
from lotcast.sources.schemas import PRODUCERS

TOP_PARTNERS = 15


def aggregate_annual_flows(trade: DataFrame) -> DataFrame:
    """Aggregate each market's monthly exports and imports by year."""
    return trade.groupBy("market_id", "flow_kind", F.year("month_end").alias("yr")).agg(
        kg_to_tonnes(total("best_kg")).alias("qty_mt"),
        total("value_usd").alias("value_usd"),
        F.count("best_kg").alias("months_reported"),
        F.avg(divide_clamped("value_usd", "best_kg")).alias("avg_unit_price"),
    )


def get_top_partners(exports: DataFrame, count: int = TOP_PARTNERS) -> DataFrame:
    """Return yearly exports to each market's top partners by total value, with their share across all partners."""
    bilateral_df = exports.filter(F.col("partner") != WORLD)
    agg_exprs = {
        "total_value_usd": F.sum("value_usd"),
        "total_kg": F.sum("net_wgt_kg"),
        "n_years": F.count("*"),
    }
    partners_df = bilateral_df.groupBy("market_id", "partner").agg(
        *(expr.alias(name) for name, expr in agg_exprs.items()),
        F.collect_list(F.struct("yr", "value_usd")).alias("years"),
    )
    yearly_totals_df = bilateral_df.groupBy(*MARKET_YEAR_KEY).agg(
        F.sum("value_usd").alias("year_value")
    )
    share = zero_if_null(divide_if_positive("value_usd", "year_value") * 100).alias(
        "share_pct"
    )
    return (
        top_rows(
            partners_df, count, "partner_rank", F.desc("total_value_usd"), "partner"
        )
        .select("*", F.inline("years"))
        .join(yearly_totals_df, MARKET_YEAR_KEY)
        .select(
            "market_id", "partner", "yr", "partner_rank", *agg_exprs, "value_usd", share
        )
    )


def compare_exports_to_production(exports: DataFrame, farms: DataFrame) -> DataFrame:
    """Join the rival producer's yearly worldwide exports and unit value with its production."""
    return (
        exports.filter(F.col("partner") == WORLD)
        .join(farms, MARKET_YEAR_KEY, "left")
        .select(
            *MARKET_YEAR_KEY,
            "value_usd",
            kg_to_tonnes("net_wgt_kg").alias("export_mt"),
            zero_if_null(divide_if_positive("value_usd", "net_wgt_kg")).alias(
                "unit_value"
            ),
            F.col("rival_production_mt").alias("production_mt"),
        )
    )


def compute_producer_shares(farms: DataFrame) -> DataFrame:
    """Compute each producer's yearly production share, yield, and growth from its first to last year with data."""
    stack_args = ", ".join(
        f"'{name}', {name}_production_mt, {name}_area_ha" for name in PRODUCERS
    )
    unpivoted_df = farms.selectExpr(
        *MARKET_YEAR_KEY,
        " + ".join(f"{name}_production_mt" for name in PRODUCERS) + " AS world_mt",
        f"stack({len(PRODUCERS)}, {stack_args}) AS (producer, production_mt, area_ha)",
    )
    production = F.col("production_mt")
    world_production = F.col("world_mt")
    observation = F.when(production.isNotNull(), F.struct("yr", production))
    producer_window = Window.partitionBy("market_id", "producer")
    first_last_df = unpivoted_df.withColumns(
        {
            "first": F.min(observation).over(producer_window),
            "last": F.max(observation).over(producer_window),
        }
    )
    elapsed_years = F.col("last.yr") - F.col("first.yr")
    first_production = F.col("first.production_mt")
    last_production = F.col("last.production_mt")
    growth_factor = F.when(
        (elapsed_years > 0) & (last_production > 0),
        divide_if_positive(last_production, first_production),
    )
    return first_last_df.select(
        *MARKET_YEAR_KEY,
        "producer",
        production,
        "area_ha",
        F.when(world_production <= 0, 0.0)
        .otherwise(F.try_divide(production, world_production) * 100)
        .alias("share_pct"),
        F.try_divide(production * 1000, "area_ha").alias("yield_kg_ha"),
        ((growth_factor - 1) * 100).alias("growth_pct"),
        ((F.pow(growth_factor, F.try_divide(F.lit(1), elapsed_years)) - 1) * 100).alias(
            "annual_growth_pct"
        ),
    )
