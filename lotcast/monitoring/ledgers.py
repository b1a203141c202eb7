"""Build the forecast and regime prediction ledgers, and join forecasts to actual prices."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotcast.functions.aggregates import last_non_null
from lotcast.functions.labels import regime_label
from lotcast.functions.numeric import ABSOLUTE_TOLERANCE, growth_rate, all_not_null
from lotcast.functions.scores import accuracy_score, relative_error
from lotcast.keys import FORECAST_KEY, RUN_KEY, VALIDATION_KEY
from lotcast.operators.joins import asof_join
from lotcast.operators.versions import nullify_non_finite, deduplicate_by_key
from lotcast.sources.schemas import FORECAST_PRICES

# A shortest-horizon forecast that deviates from spot by more than this fraction suggests a bug, not a price move.
SANITY_LIMIT = 0.10
# The forecast horizon, in days, that the archive reports alongside actual prices.
ARCHIVE_HORIZON = 7


class ImplausibleForecastError(ValueError):
    """Raised when a forecast run fails the sanity check."""


def forecast_ledger(runs: DataFrame, keep: str = "last") -> DataFrame:
    """Deduplicate forecasts by market, date and horizon, keeping the ``last`` or ``first`` across runs."""
    entries = runs.select(
        *RUN_KEY,
        "model_version",
        "run_id",
        F.posexplode("predictions").alias("place", "entry"),
    )
    valid_forecasts = nullify_non_finite(
        entries.select("*", "entry.*").drop("entry"), FORECAST_PRICES
    ).filter(all_not_null("market_id", "horizon_days", "predicted_price"))
    target_date = F.date_add("forecast_date", "horizon_days").alias("target_date")
    deduplicated = deduplicate_by_key(
        valid_forecasts, FORECAST_KEY, ["run_id", "place"], keep
    )
    return deduplicated.select(
        *FORECAST_KEY, target_date, *FORECAST_PRICES, "model_version", "run_id"
    )


def regime_ledger(runs: DataFrame) -> DataFrame:
    """Return the latest bear probability and its regime label for each market and date."""
    predictions = nullify_non_finite(
        runs.select(*RUN_KEY, "bear_probability", "model_version", "run_id"),
        ["bear_probability"],
    )
    deduplicated = deduplicate_by_key(
        predictions.filter(all_not_null("bear_probability")), RUN_KEY, ["run_id"]
    )
    label = regime_label("bear_probability").alias("regime_label")
    return deduplicated.select(
        *RUN_KEY, "bear_probability", label, "model_version", "run_id"
    )


def with_spot(forecasts: DataFrame, bars: DataFrame) -> DataFrame:
    """Add ``spot``: the market's latest price on or before ``forecast_date``."""
    spot_prices = bars.selectExpr(
        "market_id", "bar_date AS forecast_date", "avg_price AS spot"
    )
    return asof_join(forecasts, spot_prices, on="forecast_date")


def with_errors(ledger: DataFrame, bars: DataFrame) -> DataFrame:
    """Inner join forecasts to bars on market and target date, adding the actual price and forecast errors."""
    actuals = bars.selectExpr(
        "market_id", "bar_date AS target_date", "avg_price AS actual_price"
    )
    return ledger.join(actuals, ["market_id", "target_date"]).withColumns(
        {
            "abs_error": F.abs(F.col("predicted_price") - F.col("actual_price")),
            "pct_error": relative_error("predicted_price", "actual_price"),
        }
    )


def validations(
    ledger: DataFrame, bars: DataFrame, on: date | None = None
) -> DataFrame:
    """Return validation log rows for all matured forecasts, or only those whose target date is ``on``."""
    if on is not None:
        bars = bars.filter(F.col("bar_date") == on)
    return with_errors(ledger, bars).select(
        *VALIDATION_KEY,
        "forecast_date",
        "predicted_price",
        "actual_price",
        "abs_error",
        "pct_error",
    )


def run_sanity_checks(
    forecasts: DataFrame, bars: DataFrame, limit: float = SANITY_LIMIT
) -> DataFrame:
    """Check that the shortest-horizon forecast for each market and date is within ``limit`` of the spot price.

    The check passes if the spot price is missing and fails if it is 0.
    """
    shortest_horizon = deduplicate_by_key(
        forecasts.select(*FORECAST_KEY, "predicted_price"),
        RUN_KEY,
        ["horizon_days"],
        "first",
    )
    deviation = F.abs(growth_rate("predicted_price", "spot"))
    passed = F.coalesce(deviation <= limit + ABSOLUTE_TOLERANCE, F.col("spot").isNull())
    return with_spot(shortest_horizon, bars).withColumns(
        {"deviation": deviation, "passed": passed}
    )


def require_sanity_checks_passed(check_results: DataFrame) -> None:
    """Raise :class:`ImplausibleForecastError` if any run failed the sanity check."""
    failure = check_results.filter("NOT passed").first()
    if failure is not None:
        raise ImplausibleForecastError(
            f"Market {failure.market_id} on {failure.forecast_date}: the {failure.horizon_days}-day forecast "
            f"of {failure.predicted_price} is too far from the spot price of {failure.spot}."
        )


def forecast_archive(
    ledger: DataFrame, bars: DataFrame, horizon: int = ARCHIVE_HORIZON
) -> DataFrame:
    """Full outer join bars to their forecasts at ``horizon``. Dates without a bar keep forecasts of all horizons."""
    actuals = bars.selectExpr(
        "market_id", "bar_date AS archive_date", "avg_price AS actual_price"
    )
    forecast = F.expr(
        "struct(predicted_price, forecast_date AS model_run_date, horizon_days, model_version)"
    )
    by_day = ledger.groupBy(
        "market_id", F.col("target_date").alias("archive_date")
    ).agg(F.collect_list(forecast).alias("forecasts"))
    selected = F.filter(
        "forecasts",
        lambda x: F.col("actual_price").isNull() | (x["horizon_days"] == horizon),
    )
    return actuals.join(by_day, ["market_id", "archive_date"], "full").select(
        *actuals.columns, F.inline_outer(selected)
    )


def merge_uploads(archive: DataFrame, uploads: DataFrame) -> DataFrame:
    """Upsert the latest non-null uploaded prices into the archive, returning one scored row per market and date."""
    key_cols = ["market_id", "archive_date"]
    price_cols = ["actual_price", "predicted_price"]
    archived = archive.selectExpr(
        *key_cols, *price_cols, "0 AS source", "0L AS file_id", "-horizon_days AS place"
    )
    precedence = "struct(source, file_id, place)"
    merged = (
        archived.unionByName(uploads.withColumn("source", F.lit(1)))
        .groupBy(*key_cols)
        .agg(*(last_non_null(name, precedence).alias(name) for name in price_cols))
    )
    error = relative_error("predicted_price", "actual_price")
    return merged.withColumn("pct_error", error).withColumn(
        "score", accuracy_score("pct_error")
    )
