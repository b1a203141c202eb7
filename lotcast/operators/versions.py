"""Deduplicate, merge and upsert keyed rows. All key comparisons are null-safe."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lotcast.functions.numeric import finite_or_null

# Lineage of a merged row: source priority, document or line ID, and position within that document or line.
ORIGIN_COLUMNS = ("source_rank", "source_id", "source_place")
ORIGIN_SCHEMA = "source_rank int, source_id bigint, source_place bigint"


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def nullify_non_finite(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace NaN and infinite values in ``columns`` with null."""
    return df.withColumns({name: finite_or_null(name) for name in columns})


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], keep: str = "last"
) -> DataFrame:
    """Keep the ``last`` or ``first`` row per key by ``order``, preserving the whole row including nulls.

    Uses an aggregate rather than a window, so duplicates of a hot key are combined before the
    shuffle. Rows that tie on ``order`` must be exact duplicates.
    """
    agg_func = {"last": "max_by", "first": "min_by"}[keep]
    value_cols = [name for name in df.columns if name not in keys]
    if len(order) == 1:
        # One buffer per column keeps this a hash aggregate and lets unused columns be pruned from the scan.
        deduplicated_df = df.groupBy(*keys).agg(
            *(
                F.expr(f"{agg_func}({name}, {order[0]}) AS {name}")
                for name in value_cols
            )
        )
    else:
        row_agg = F.expr(
            f"{agg_func}(struct({', '.join(value_cols)}), struct({', '.join(order)})) AS kept"
        )
        deduplicated_df = df.groupBy(*keys).agg(row_agg).selectExpr(*keys, "kept.*")
    return deduplicated_df.selectExpr(*df.columns)


def with_origin(
    df: DataFrame, source_rank: int, id_col: str, position_col: str | None = None
) -> DataFrame:
    """Replace a source's ID and position columns with :data:`ORIGIN_COLUMNS`."""
    origin_exprs = [
        F.lit(source_rank),
        F.col(id_col),
        (F.col(position_col) if position_col else F.lit(0)).cast("bigint"),
    ]
    return df.withColumns(dict(zip(ORIGIN_COLUMNS, origin_exprs))).drop(
        id_col, position_col or id_col
    )


def merge_sources(sources: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Union the sources and deduplicate by key, keeping the row that ranks highest by :data:`ORIGIN_COLUMNS`."""
    return deduplicate_by_key(union_all(sources), keys, ORIGIN_COLUMNS)


def overlay(
    history: DataFrame, updates: Sequence[DataFrame], keys: Sequence[str]
) -> DataFrame:
    """Merge like :func:`merge_sources`, with updates taking precedence over ``history``, whose rows have unique IDs.

    The small updates are merged first. A single priority column then orders all rows, so the history is
    hash-aggregated and never sorted.
    """
    merged_updates_df = merge_sources(updates, keys).withColumn(
        "_turn", F.lit(2**63 - 1)
    )
    prioritized_df = union_all(
        [history.withColumn("_turn", F.col("source_id")), merged_updates_df]
    )
    return deduplicate_by_key(prioritized_df, keys, ["_turn"]).drop("_turn")


def null_safe_join_condition(
    columns: Sequence[str], left_alias: str, right_alias: str
) -> Column:
    """Build a null-safe equality condition on ``columns`` between two aliased DataFrames."""
    return F.expr(
        " AND ".join(
            f"{left_alias}.{name} <=> {right_alias}.{name}" for name in columns
        )
    )


def anti_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` whose key does not occur in ``right``."""
    return left.alias("own").join(
        right.select(*keys).alias("other"),
        null_safe_join_condition(keys, "own", "other"),
        "left_anti",
    )


def upsert(current: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace whole rows with matching keys and insert rows with new keys."""
    return anti_join(current, updates, keys).unionByName(updates)


def insert_new(
    current: DataFrame, updates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Insert only rows with new keys. When keyed by series alone, ``updates`` is a fallback feed for missing series."""
    return current.unionByName(anti_join(updates, current, keys))


def conform_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match ``schema``, adding missing columns as nulls."""
    existing_cols = set(df.columns)
    source_exprs = {
        field: field.name if field.name in existing_cols else "NULL" for field in schema
    }
    return df.selectExpr(
        *(
            f"CAST({expr} AS {field.dataType.simpleString()}) AS {field.name}"
            for field, expr in source_exprs.items()
        )
    )
