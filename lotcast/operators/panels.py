"""Enrich bars with external feeds and resample them to weekly and monthly grains."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotcast.functions import dates
from lotcast.functions.aggregates import last_non_null, steady_mean, total
from lotcast.functions.windows import TimeSeriesWindow
from lotcast.keys import BAR_KEY
from lotcast.operators.bars import MICROSTRUCTURE
from lotcast.operators.fills import backward_fill, forward_fill
from lotcast.operators.joins import asof_join, calendar_join, shared_asof_join
from lotcast.sources.schemas import FESTIVAL_FLAGS, SYMBOLS, WEATHER_MEASURES

DAY, WEEK, MONTH = "day", "week", "month"
PERIOD_END = {WEEK: dates.week_end, MONTH: F.last_day}

RIVAL_WEATHER = {
    f"rival_{name}": name for name in WEATHER_MEASURES if name != "humidity_pct"
}
_WEATHER_SIDES = {
    "home": {name: name for name in WEATHER_MEASURES},
    "rival": RIVAL_WEATHER,
}
TRADE_COLUMNS = ("export_kg", "export_usd", "import_kg", "import_usd")
SEARCH_COLUMNS = ("price_idx", "plantation_idx")
FEED_COLUMNS = (
    *WEATHER_MEASURES,
    *RIVAL_WEATHER,
    *SYMBOLS,
    "climate",
    *FESTIVAL_FLAGS,
    *TRADE_COLUMNS,
    *SEARCH_COLUMNS,
)
# Continuous covariates used by the studies; excludes flags.
STUDY_COVARIATES = (
    *WEATHER_MEASURES,
    "rival_rain_mm",
    "rival_temp_max_c",
    *SYMBOLS,
    "climate",
)


def time_column(grain: str) -> str:
    """Return the name of the date column for a panel at ``grain``."""
    return "bar_date" if grain == DAY else "period_end"


def _build_monthly_weather_feeds(
    bars: DataFrame, markets: DataFrame, weather: DataFrame
) -> list[DataFrame]:
    """Build a feed for each of :data:`_WEATHER_SIDES`, with one row per market and month that has a bar.

    Each row holds an array of the days with a reading and a parallel array per measure. Joining these few rows to
    the markets is much cheaper than shuffling every bar by both its home and rival regions.
    """
    month = F.trunc("bar_date", "month").alias("bar_date")
    market_months_df = (
        bars.select("market_id", month).distinct().join(markets, "market_id")
    )
    obs_month_sql = (
        "obs_month" if "obs_month" in weather.columns else "trunc(obs_date, 'month')"
    )
    readings_df = weather.selectExpr(
        "*", f"{obs_month_sql} AS bar_date", "tinyint(day(obs_date)) AS day"
    )
    sorted_readings = F.sort_array(
        F.collect_list(F.struct("day", *WEATHER_MEASURES))
    ).alias("days")
    monthly_weather_df = (
        readings_df.repartition("region_id", "bar_date")
        .groupBy("region_id", "bar_date")
        .agg(sorted_readings)
    )
    return [
        market_months_df.selectExpr(
            "market_id", "bar_date", f"{side}_region_id AS region_id"
        )
        .join(monthly_weather_df, ["region_id", "bar_date"], "left")
        .selectExpr(
            *BAR_KEY,
            f"days.day AS {side}_days",
            *(
                f"days.{source_col} AS {name}"
                for name, source_col in column_map.items()
            ),
        )
        for side, column_map in _WEATHER_SIDES.items()
    ]


def _extract_daily_weather(panel: DataFrame) -> DataFrame:
    """Replace the measure arrays from :func:`_build_monthly_weather_feeds` with the values for each bar's date."""
    weather_cols = {
        name: F.expr(
            f"get({name}, int(array_position({side}_days, tinyint(day(bar_date)))) - 1)"
        )
        for side, column_map in _WEATHER_SIDES.items()
        for name in column_map
    }
    return panel.withColumns(weather_cols)


def _select_trade_flow(trade: DataFrame, flow_kind: str) -> DataFrame:
    return trade.filter(f"flow_kind = '{flow_kind}'").selectExpr(
        "market_id",
        "month_end AS bar_date",
        f"best_kg AS {flow_kind}_kg",
        f"value_usd AS {flow_kind}_usd",
    )


def assemble_panel(
    bars: DataFrame,
    *,
    markets: DataFrame | None = None,
    weather: DataFrame | None = None,
    finance: DataFrame | None = None,
    climate: DataFrame | None = None,
    festivals: DataFrame | None = None,
    trade: DataFrame | None = None,
    search: DataFrame | None = None,
) -> DataFrame:
    """Enrich bars with the given feeds without dropping or duplicating rows.

    Weather (which requires ``markets``), festivals and quotes are matched on the bar date. Missing
    quotes are forward-filled from the market's earlier bars. Monthly feeds use an as-of join.

    Feeds that scale with the number of markets are joined in one shuffle, and calendar lookups preserve that
    partitioning. The result is partitioned by market, so features and resampling need no further shuffle.
    """
    monthly_feeds = (
        [] if weather is None else _build_monthly_weather_feeds(bars, markets, weather)
    )
    if trade is not None:
        monthly_feeds += [
            _select_trade_flow(trade, "export"),
            _select_trade_flow(trade, "import"),
        ]
    if search is not None:
        monthly_feeds.append(
            search.selectExpr("market_id", "month_end AS bar_date", *SEARCH_COLUMNS)
        )
    panel = asof_join(bars, *monthly_feeds, on="bar_date") if monthly_feeds else bars
    if weather is not None:
        panel = _extract_daily_weather(panel)
    if festivals is not None:
        panel = calendar_join(
            panel, festivals.withColumnRenamed("cal_date", "bar_date"), "bar_date"
        )
    if finance is not None:
        panel = calendar_join(
            panel, finance.withColumnRenamed("quote_date", "bar_date"), "bar_date"
        )
    if climate is not None:
        climate_feed = climate.selectExpr(
            "climate_date AS bar_date", "anomaly AS climate"
        )
        panel = shared_asof_join(panel, climate_feed, "bar_date")
    if finance is not None:
        panel = forward_fill(panel, SYMBOLS, TimeSeriesWindow("bar_date"))
    available_cols = set(panel.columns)
    return panel.selectExpr(
        *bars.columns, *(name for name in FEED_COLUMNS if name in available_cols)
    )


@dataclass(frozen=True)
class PublicationDelays:
    """Lag in days between a monthly reading's date and its publication, per source."""

    climate: int = 14
    trade: int = 30
    search: int = 7


def point_in_time_feeds(
    bars: DataFrame,
    climate: DataFrame,
    trade: DataFrame,
    search: DataFrame,
    delays: PublicationDelays = PublicationDelays(),
) -> DataFrame:
    """Return the latest monthly readings published as of each bar's date, with their observation dates."""
    trade_feeds = [
        trade.filter(f"flow_kind = '{flow_kind}'").selectExpr(
            "market_id",
            f"month_end + {delays.trade} AS bar_date",
            f"month_end AS {flow_kind}_month",
            f"best_kg AS {flow_kind}_kg",
        )
        for flow_kind in ("export", "import")
    ]
    search_feed = search.selectExpr(
        "market_id",
        f"month_end + {delays.search} AS bar_date",
        "month_end AS search_month",
        "plantation_idx",
    )
    climate_feed = climate.selectExpr(
        f"climate_date + {delays.climate} AS bar_date",
        "climate_date",
        "anomaly AS climate",
    )
    return asof_join(
        shared_asof_join(bars.select(*BAR_KEY), climate_feed, "bar_date"),
        *trade_feeds,
        search_feed,
        on="bar_date",
    )


def fill_gaps(panel: DataFrame) -> DataFrame:
    """Impute missing study covariates by forward fill, then backward fill, then with 0.

    Missing festival flags become 0. ``n_filled`` counts the imputed values in each row.
    """
    window = TimeSeriesWindow("bar_date")
    fill_cols = [*STUDY_COVARIATES, *FESTIVAL_FLAGS]
    with_null_count_df = panel.withColumn(
        "n_filled", F.expr(" + ".join(f"int({name} IS NULL)" for name in fill_cols))
    )
    forward_filled_df = forward_fill(with_null_count_df, STUDY_COVARIATES, window)
    return backward_fill(forward_filled_df, STUDY_COVARIATES, window).fillna(
        0, fill_cols
    )


def _last(name: str) -> Column:
    return last_non_null(name, "bar_date")


# Maps each column name to a function that builds its aggregate expression from that name.
AggregationRules = Mapping[str, Callable[[str], Column]]

ADDITIVE_COLUMNS = ("sold_kg", "arrived_kg", "rain_mm", "rival_rain_mm")

# Period-close aggregations, used by the forecasting models.
CLOSING_RULES: AggregationRules = {
    **dict.fromkeys(("avg_price", "max_price"), _last),
    **dict.fromkeys(ADDITIVE_COLUMNS, total),
    **dict.fromkeys(MICROSTRUCTURE, F.avg),
    **dict.fromkeys(("temp_max_c", "humidity_pct", *SYMBOLS, "climate"), _last),
    **dict.fromkeys((*TRADE_COLUMNS, *SEARCH_COLUMNS, *FESTIVAL_FLAGS), _last),
}

# Period-average aggregations, used by the studies.
MEAN_RULES: AggregationRules = {
    "avg_price": steady_mean,
    "max_price": F.max,
    **dict.fromkeys((*ADDITIVE_COLUMNS, "n_auctions"), total),
    "rain_days": F.count_if,
    **dict.fromkeys(
        ("temp_max_c", "temp_min_c", "humidity_pct", "rival_temp_max_c"), F.avg
    ),
    **dict.fromkeys((*SYMBOLS, "climate"), _last),
    **dict.fromkeys(FESTIVAL_FLAGS, F.max),
}

# Rainfall threshold, in millimetres, above which a day counts as a rain day.
RAIN_DAY_MM = 1


def resample(panel: DataFrame, rules: AggregationRules, *grains: str) -> DataFrame:
    """Aggregate to one row per market, grain and non-empty period. Rules for missing columns are skipped.

    Repartitioning by market is free if the panel is already partitioned that way, and downstream windows reuse it.
    """
    periods = [
        F.struct(
            F.lit(grain).alias("grain"),
            PERIOD_END[grain]("bar_date").alias("period_end"),
        )
        for grain in grains
    ]
    keys = ["market_id", "grain", "period_end"]
    value_cols = [name for name in rules if name in panel.columns]
    return (
        panel.repartition("market_id")
        .select("*", F.inline(F.array(*periods)))
        .groupBy(*keys)
        .agg(*(rules[name](name) for name in value_cols))
        .toDF(*keys, *value_cols)
    )


def closing_panel(panel: DataFrame, *grains: str) -> DataFrame:
    """Resample using :data:`CLOSING_RULES`."""
    return resample(panel, CLOSING_RULES, *grains)


def at_grain(panel: DataFrame, grain: str) -> DataFrame:
    """Resample a daily panel to ``grain`` using :data:`CLOSING_RULES`, or return it unchanged for ``DAY``."""
    return panel if grain == DAY else closing_panel(panel, grain)


def mean_panel(panel: DataFrame, *grains: str) -> DataFrame:
    """Resample using :data:`MEAN_RULES`."""
    if "rain_mm" in panel.columns:
        panel = panel.withColumn("rain_days", F.col("rain_mm") > RAIN_DAY_MM)
    return resample(panel, MEAN_RULES, *grains)
