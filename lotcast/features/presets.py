"""Feature sets for the forecasting models, and a single entry point for building them."""

from __future__ import annotations

import re
from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame

from lotcast.features import cycle, outside, seasonal, technical
from lotcast.features.cycle import CYCLE_FEATURES
from lotcast.features.family import add_feature_families
from lotcast.features.outside import (
    CLIMATE_FEATURES,
    DAILY_WINDOWS,
    MACRO_FEATURES,
    MONTHLY_WINDOWS,
    SUPPLY_FEATURES,
    WEATHER_FEATURES,
    WeatherWindows,
)
from lotcast.features.seasonal import (
    MONTHLY_SEASONAL_FEATURES,
    SEASONAL_FEATURES,
    CYCLICAL_DATE_FEATURES,
)
from lotcast.features.technical import LAGS, MICROSTRUCTURE_FEATURES, TECHNICAL_FEATURES
from lotcast.functions.windows import TimeSeriesWindow
from lotcast.operators.panels import MONTH, time_column
from lotcast.sources.schemas import FESTIVAL_FLAGS

# Candidate features for each grain.
DAILY_FEATURES = (
    *TECHNICAL_FEATURES,
    *MICROSTRUCTURE_FEATURES,
    *SEASONAL_FEATURES,
    *WEATHER_FEATURES,
    *MACRO_FEATURES,
)
WEEKLY_FEATURES = (*DAILY_FEATURES, *SUPPLY_FEATURES)
MONTHLY_FEATURES = (
    *TECHNICAL_FEATURES,
    *MONTHLY_SEASONAL_FEATURES,
    *WEATHER_FEATURES,
    *SUPPLY_FEATURES,
    *CYCLE_FEATURES,
)

# Default features for each model.
PRICE_HISTORY_FEATURES = (*(f"lag_{n}" for n in LAGS), "ma_7", "ma_14")
WEEK_AHEAD_FEATURES = (
    *TECHNICAL_FEATURES,
    *CYCLICAL_DATE_FEATURES,
    "wedding_season",
    *MACRO_FEATURES,
)
FORTNIGHT_FEATURES = (*TECHNICAL_FEATURES, *SEASONAL_FEATURES, *MACRO_FEATURES)
QUARTER_FEATURES = (
    *PRICE_HISTORY_FEATURES,
    "month_sin",
    "month_cos",
    "humidity_ma_28",
    *CLIMATE_FEATURES,
    *SUPPLY_FEATURES,
    *CYCLE_FEATURES,
)
REGIME_FEATURES = (
    *PRICE_HISTORY_FEATURES,
    *WEATHER_FEATURES,
    *SUPPLY_FEATURES,
    *CYCLE_FEATURES,
)

# Feeds the panel must include for each feature group.
REQUIRED_FEEDS = {
    FESTIVAL_FLAGS: ("festivals",),
    WEATHER_FEATURES: ("weather", "climate"),
    MACRO_FEATURES: ("finance",),
    SUPPLY_FEATURES: ("trade",),
    CYCLE_FEATURES: ("search",),
}
# Families for reporting feature importance. A feature belongs to the first family that lists it.
FEATURE_FAMILIES = {
    "price_volume": (*TECHNICAL_FEATURES, *MICROSTRUCTURE_FEATURES),
    "weather_climate": WEATHER_FEATURES,
    "macro": MACRO_FEATURES,
    "festival": FESTIVAL_FLAGS,
    "calendar": SEASONAL_FEATURES,
    "supply": SUPPLY_FEATURES,
    "cycle": CYCLE_FEATURES,
}


def is_price(feature: str) -> bool:
    """Check whether a feature from any set is a price or price difference, and so scales with the price level."""
    return bool(
        re.fullmatch(
            r"(lag|ma|mean|std|min|max|roll_mean|roll_std|change)_\d+", feature
        )
    )


def get_feature_family(feature: str) -> str:
    """Return the family under which a feature is reported."""
    return next(
        family for family, members in FEATURE_FAMILIES.items() if feature in members
    )


def get_required_feeds(features: Collection[str]) -> list[str]:
    """Return the feeds a panel must include to build ``features``."""
    return [
        feed
        for group, feeds in REQUIRED_FEEDS.items()
        if set(group) & set(features)
        for feed in feeds
    ]


def build_features(
    panel: DataFrame,
    grain: str,
    features: Collection[str],
    weather_windows: WeatherWindows | None = None,
) -> DataFrame:
    """Return the market, date, ``avg_price`` and ``features`` per panel row, computing only the required families."""
    series = TimeSeriesWindow(time_column(grain))
    window_sizes = weather_windows or (
        MONTHLY_WINDOWS if grain == MONTH else DAILY_WINDOWS
    )
    builders = {
        TECHNICAL_FEATURES: technical.technical,
        MICROSTRUCTURE_FEATURES: technical.microstructure,
        SEASONAL_FEATURES: seasonal.seasonal,
        WEATHER_FEATURES: partial(outside.weather, sizes=window_sizes),
        MACRO_FEATURES: outside.macro,
        SUPPLY_FEATURES: outside.supply,
        CYCLE_FEATURES: cycle.cycle,
    }
    families = [
        build(series)
        for members, build in builders.items()
        if set(members) & set(features)
    ]
    return add_feature_families(panel, *families).selectExpr(
        "market_id", series.time, "avg_price", *features
    )
