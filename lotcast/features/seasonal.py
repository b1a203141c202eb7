"""Calendar and seasonality features."""

from __future__ import annotations

from pyspark.sql import functions as F

from lotcast.features.family import FeatureFamily
from lotcast.functions.dates import encode_cyclical
from lotcast.functions.windows import TimeSeriesWindow
from lotcast.sources.schemas import FESTIVAL_FLAGS

# Low-supply and high-demand months, respectively.
LEAN_MONTHS = (3, 4, 5)
STRONG_MONTHS = (8, 9, 12, 1)

CYCLICAL_DATE_FEATURES = ("month_sin", "month_cos", "week_sin", "week_cos")
SEASONAL_FEATURES = (*CYCLICAL_DATE_FEATURES, *FESTIVAL_FLAGS, "is_lean", "is_strong")
MONTHLY_SEASONAL_FEATURES = ("month_sin", "month_cos", "is_lean", "is_strong")


def seasonal(series: TimeSeriesWindow) -> FeatureFamily:
    """Build the date-derived :data:`SEASONAL_FEATURES`. The festival flags are already in the panel."""
    month = F.month(series.time)
    return FeatureFamily(
        formulas={
            **encode_cyclical("month", month, 12),
            **encode_cyclical("week", F.weekofyear(series.time), 52),
            "is_lean": month.isin(*LEAN_MONTHS).cast("int"),
            "is_strong": month.isin(*STRONG_MONTHS).cast("int"),
        }
    )
