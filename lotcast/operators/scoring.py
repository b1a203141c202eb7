"""Evaluation metrics for predicted prices and probabilities, grouped by arbitrary keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotcast.functions.numeric import clip, zero_if_null
from lotcast.functions.scores import error_metrics

# Probabilities in [0, 1] are split into this many buckets, which are ranked in parallel.
PROBABILITY_BUCKETS = 65_536


def price_scores(
    predictions: DataFrame, by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute ``n``, ``mae``, ``rmse``, ``mape`` and ``r2`` for ``predicted_price`` against ``actual_price``."""
    metrics = error_metrics("predicted_price", "actual_price")
    return predictions.groupBy(*by).agg(F.count("*").alias("n"), *metrics, *extra_aggs)


def backtest_scores(
    predictions: DataFrame, by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute :func:`price_scores` over the pooled test rows, plus the number of distinct ``folds``."""
    return price_scores(
        predictions, by, F.array_size(F.collect_set("fold")).alias("folds"), *extra_aggs
    )


def _rank_within(
    counts_df: DataFrame, group_cols: Sequence[str], order: str
) -> DataFrame:
    """Sum counts per group, adding each pair of a bear and a lower-ranked non-bear sample to ``pairs_won``."""
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    negatives_below = zero_if_null(
        F.sum(F.col("n") - F.col("n_bear")).over(preceding_window)
    )
    return (
        counts_df.withColumn(
            "pairs_won",
            F.col("pairs_won") + F.col("n_bear").cast("double") * negatives_below,
        )
        .groupBy(*group_cols)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("n", "n_bear", "pairs_won", "squared_error", "n_right")
            )
        )
    )


def classifier_scores(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``n``, ``n_bear``, ``auc``, ``brier`` and ``accuracy`` for ``bear_probability`` against ``bear``.

    The AUC is exact, with ties counting as 0.5. To avoid a pairwise join or a single-task sort, predictions
    are counted per probability and ranked within buckets, and then the bucket totals are ranked.
    AUC and Brier score are null for groups that contain only one class.
    """
    probability = F.col("bear_probability")
    label = F.col("bear")
    n, n_bear = F.col("n"), F.col("n_bear")
    n_pairs = n_bear.cast("double") * (n - n_bear)
    counts_df = (
        predictions.groupBy(*by, probability)
        .agg(
            F.count("*").alias("n"),
            F.count_if(label == 1).alias("n_bear"),
            F.sum((probability - label) ** 2).alias("squared_error"),
            F.count_if((probability > 0.5) == (label == 1)).alias("n_right"),
        )
        .withColumns(
            {
                "pairs_won": n_pairs / 2,
                "slice": F.floor(clip(probability, 0.0, 1.0) * PROBABILITY_BUCKETS),
            }
        )
    )
    buckets_df = _rank_within(counts_df, [*by, "slice"], "bear_probability")
    return _rank_within(buckets_df, by, "slice").select(
        *by,
        n,
        n_bear,
        F.try_divide("pairs_won", n_pairs).alias("auc"),
        F.when(n_pairs > 0, F.try_divide("squared_error", n)).alias("brier"),
        F.try_divide("n_right", n).alias("accuracy"),
    )
