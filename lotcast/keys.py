"""Table primary keys and common grouping keys."""

MARKET_KEY = ["market_id"]
MARKET_DAY_KEY = ["market_id", "auction_date"]
MARKET_YEAR_KEY = ["market_id", "yr"]
MARKET_HORIZON_KEY = ["market_id", "horizon_days"]
AUCTIONEER_KEY = ["market_id", "auctioneer"]

REPORT_KEY = ["market_id", "auction_date", "auctioneer"]
BAR_KEY = ["market_id", "bar_date"]

WEATHER_KEY = ["region_id", "obs_date"]
CLOSE_KEY = ["symbol", "quote_date"]
TRADE_KEY = ["market_id", "flow_kind", "month_end"]
SEARCH_KEY = ["market_id", "month_end"]

RUN_KEY = ["market_id", "forecast_date"]
FORECAST_KEY = ["market_id", "forecast_date", "horizon_days"]
VALIDATION_KEY = ["market_id", "target_date", "horizon_days"]

# "variant" identifies a feature set, and "model" identifies the estimator trained on it.
VARIANT_KEY = ["horizon_days", "variant"]
SPEC_KEY = ["horizon_days", "variant", "model"]
MODEL_KEY = ["market_id", *SPEC_KEY]
FEATURE_KEY = ["market_id", "feature"]
