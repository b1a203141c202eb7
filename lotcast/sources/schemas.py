"""Raw table schemas and shared column groups."""

from __future__ import annotations

from collections.abc import Iterable

AUCTION_MEASURES = ("lots", "arrived_kg", "sold_kg", "max_price", "avg_price")
WEATHER_MEASURES = (
    "precipitation_mm",
    "rain_mm",
    "temp_max_c",
    "temp_min_c",
    "humidity_pct",
)
TRADE_MEASURES = ("value_usd", "qty_kg", "net_wgt_kg")
SEARCH_INDICES = (
    "price_idx",
    "cultivation_idx",
    "farming_idx",
    "local_price_idx",
    "plantation_idx",
)
SYMBOLS = ("fx", "oil", "gold", "equity")
PRODUCERS = ("home", "rival", "other")
FARM_MEASURES = (
    *(f"{producer}_production_mt" for producer in PRODUCERS),
    *(f"{producer}_area_ha" for producer in PRODUCERS),
    "day_wage",
)
FESTIVAL_FLAGS = (
    "wedding_season",
    "harvest_season",
    "peak_harvest",
    "pre_eid_period",
    "pre_diwali_period",
    "pre_onam_period",
    "xmas_newyear",
)
FORECAST_PRICES = ("predicted_price", "lower_bound", "upper_bound")


def build_ddl_columns(names: Iterable[str], data_type: str = "double") -> str:
    """Build a DDL schema fragment for columns of the same type."""
    return ", ".join(f"{name} {data_type}" for name in names)


RAW_SCHEMAS = {
    "markets": "market_id bigint, product string, home_region_id bigint, rival_region_id bigint, cycle_start date",
    "auction_reports": (
        "report_id bigint, market_id bigint, auction_date date, auctioneer string, "
        f"{build_ddl_columns(AUCTION_MEASURES)}, received_at timestamp"
    ),
    "landed_files": (
        "file_id bigint, kind string, market_id bigint, region_id bigint, symbol string, "
        "fetched_at timestamp, body string"
    ),
    "weather_days": f"line_id bigint, region_id bigint, obs_date date, {build_ddl_columns(WEATHER_MEASURES)}",
    "trade_flows": (
        f"line_id bigint, market_id bigint, flow_kind string, partner string, period_code int, {build_ddl_columns(TRADE_MEASURES)}"
    ),
    "search_interest": f"line_id bigint, market_id bigint, month_date date, {build_ddl_columns(SEARCH_INDICES, 'int')}",
    "farm_years": f"line_id bigint, market_id bigint, yr int, {build_ddl_columns(FARM_MEASURES)}",
    "forecast_runs": (
        "run_id bigint, market_id bigint, forecast_date date, model_version string, bear_probability double, "
        f"predictions array<struct<horizon_days int, {build_ddl_columns(FORECAST_PRICES)}>>, created_at timestamp"
    ),
    "market_periods": (
        "period_id bigint, market_id bigint, kind string, label_text string, direction string, "
        "start_date date, end_date date, before_start date, before_end date, after_start date, after_end date"
    ),
    "quote_days": (
        "line_id bigint, symbol string, quote_date date, "
        "close_px double, high_px double, low_px double, open_px double, volume double"
    ),
    "climate_index": "line_id bigint, season string, yr int, total double, anomaly double",
    "festival_days": f"line_id bigint, cal_date date, {build_ddl_columns(FESTIVAL_FLAGS, 'int')}",
}
