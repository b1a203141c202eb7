"""Publish daily, weekly and monthly prices for the full history, the last two years and the last month."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotcast.operators.panels import CLOSING_RULES, DAY, PERIOD_END
from lotcast.operators.ranking import days_before_latest
from lotcast.sources.publication import Publication
from lotcast.sources.schemas import build_ddl_columns
from lotcast.sources.sinks import write_csv

NAME = "price_archive"
# Lookback of each span, in calendar days before a market's latest bar.
SPAN_DAYS = {"all": None, "730d": 730, "30d": 30}

_KEY = ("market_id", "span", "grain", "period_end")
_MEASURES = ("avg_price", "max_price", "sold_kg")
_SCHEMA = f"market_id bigint, span string, grain string, period_end date, n_bars bigint, {build_ddl_columns(_MEASURES)}"


def archive_rows(
    bars: DataFrame, spans: Mapping[str, int | None] = SPAN_DAYS
) -> DataFrame:
    """Resample bars to period-end values for each span and grain. Partial periods include only bars within the span."""
    span_labels = [
        F.lit(name) if days is None else F.when(F.col("age") <= days, name)
        for name, days in spans.items()
    ]
    period_end_fns = {DAY: F.col, **PERIOD_END}.items()
    periods = [
        F.struct(F.lit(grain).alias("grain"), fn("bar_date").alias("period_end"))
        for grain, fn in period_end_fns
    ]
    return (
        bars.withColumn("age", days_before_latest("bar_date"))
        .withColumn("span", F.explode(F.array_compact(F.array(*span_labels))))
        .select("*", F.inline(F.array(*periods)))
        .groupBy(*_KEY)
        .agg(
            F.count("*").alias("n_bars"),
            *(CLOSING_RULES[name](name).alias(name) for name in _MEASURES),
        )
    )


def publish_archive(bars: DataFrame, publication: Publication) -> DataFrame:
    """Publish :func:`archive_rows` as CSV with a header, replacing the previous archive, and read it back."""
    write_sorted_csv = partial(
        write_csv, order=("market_id", "period_end", "span", "grain")
    )
    archive = archive_rows(bars.repartition(publication.parts, "market_id"))
    publication.publish({NAME: (archive, write_sorted_csv)})
    return bars.sparkSession.read.csv(
        publication.path(NAME), schema=_SCHEMA, header=True
    )
