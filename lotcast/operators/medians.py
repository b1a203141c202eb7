"""Exact medians of groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotcast.functions.numeric import finite_or_null
from lotcast.operators.versions import union_all
from lotcast.sources.files import staged

# Initial buckets are log-scaled (64 per power of two, for each sign), so choosing their bounds needs no scan.
_MAGNITUDE_BUCKET_SQL = (
    "IF(value = 0, 0, bigint(signum(value)) * floor(64 * (log2(abs(value)) + 1100)))"
)


def exact_medians(
    values_df: DataFrame,
    keys: Sequence[str],
    ranges: int = 4096,
    until: str | None = None,
) -> DataFrame:
    """Compute the exact ``median`` of each group's finite ``value``, averaging the middle two for even counts.

    Each pass builds a histogram and splits the bucket containing the median into ``ranges`` equal-width buckets.
    Counts are partially aggregated before the shuffle, so no task has to hold a whole group. All groups are processed
    in the same passes, usually three. Keys must be non-null, and groups with no finite values are omitted.

    For running medians, the last key must be an integer. A value contributes to every key from its own through the one
    in the ``until`` column. Only bucket counts and the few values near a median are replicated across those keys.
    """
    *prefix_keys, last_key = keys
    group_cols = [*keys, until] if until else keys

    def explode_running_key(df: DataFrame) -> DataFrame:
        return (
            df.withColumn(last_key, F.explode(F.sequence(last_key, until)))
            if until
            else df
        )

    values_df = values_df.select(
        *group_cols, finite_or_null("value").cast("double").alias("value")
    ).dropna(subset="value")
    window = Window.partitionBy(*keys)
    position_cols = {
        "total": F.coalesce("total", F.sum("size").over(window)),
        "below": F.col("below")
        + F.sum("size").over(window.orderBy("range"))
        - F.col("size"),
    }
    bucket_aggs = (
        F.count("*").alias("size"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    merge_aggs = (
        F.sum("size").alias("size"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
    )
    bucketed_df = values_df.selectExpr("*", f"{_MAGNITUDE_BUCKET_SQL} AS range")
    median_dfs = []
    counts_df = (
        explode_running_key(bucketed_df.groupBy(*group_cols, "range").agg(*bucket_aggs))
        .groupBy(*keys, "range")
        .agg(*merge_aggs)
    )
    counts_df = counts_df.selectExpr("*", "bigint(NULL) AS total", "0L AS below")
    while True:
        cumulative_df = counts_df.withColumns(position_cols)
        # If the middle two values are in different buckets, they are the lower bucket's max and the upper bucket's min.
        median_buckets_df = cumulative_df.filter(
            "below <= total DIV 2 AND below + size > (total - 1) DIV 2"
        )
        bounds_df = median_buckets_df.groupBy(*keys, "total").agg(
            F.expr(
                "count(*) = 2 OR bool_or(low = high OR size = 2 AND 2 * below + 2 = total) AS done"
            ),
            F.max("low").alias("low"),
            F.min("high").alias("high"),
            F.min("below").alias("below"),
        )
        bounds_df = staged(bounds_df, "middles")
        median_dfs.append(
            bounds_df.filter("done").selectExpr(
                *keys, "IF(low = high, low, low / 2 + high / 2) AS median"
            )
        )
        if (unresolved_df := bounds_df.filter("NOT done")).isEmpty():
            return union_all(median_dfs)
        target_buckets_df = unresolved_df.withColumnRenamed("low", "value").selectExpr(
            *prefix_keys, f"{_MAGNITUDE_BUCKET_SQL} AS range"
        )
        candidates_df = explode_running_key(
            bucketed_df.join(target_buckets_df, [*prefix_keys, "range"], "left_semi")
        )
        in_bounds_df = candidates_df.join(unresolved_df, list(keys)).filter(
            "value BETWEEN low AND high"
        )
        rebucketed_df = in_bounds_df.withColumn(
            "range", F.expr(f"floor((value - low) / (high - low) * {ranges})")
        )
        counts_df = rebucketed_df.groupBy(*keys, "total", "below", "range").agg(
            *bucket_aggs
        )
