"""Stable sharding by weighted rendezvous hashing (Thaler and Ravishankar, 1998), using only Spark SQL functions.

Each (key, shard) pair is hashed to a score, and the key is assigned to the shard with the lowest score. The
assignment therefore depends only on the key and the shards. Adding a shard or increasing its weight only moves
rows to that shard, and removing a shard only reassigns its own rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotcast.llm.frames import join_results, materialized, unique_column_name

_MIN_RANGES = 64


def rendezvous_shard(key: Column | str, weights: Sequence[float]) -> Column:
    """Return the shard for ``key`` as an index into ``weights``. Keys are distributed in proportion to weight.

    Add a shard by appending a weight, and remove one by setting its weight to 0. Keys are hashed as strings,
    so widening an id column's type does not change assignments. Null is a valid key.
    """
    if not any(weights) or not all(0 <= weight < math.inf for weight in weights):
        raise ValueError(
            "Weights must be finite, none negative and at least one positive"
        )
    key_str = (F.col(key) if isinstance(key, str) else key).cast("string")

    def score_shard(shard: int, weight: float) -> Column:
        """Draw an exponential score with rate ``weight``, so its chance of being lowest is proportional to weight."""
        uniform = (
            F.shiftrightunsigned(F.xxhash64(key_str, F.lit(shard)), 12) + 0.5
        ) / 2.0**52
        return F.struct(
            (-F.ln(uniform) / float(weight)).alias("time"), F.lit(shard).alias("shard")
        )

    return F.array_min(
        F.array(
            *(
                score_shard(shard, weight)
                for shard, weight in enumerate(weights)
                if weight
            )
        )
    )["shard"]


def assign_shards(
    df: DataFrame, key_col: str, weights: Sequence[float], range_size: int = 50_000
) -> DataFrame:
    """Add each row's ``shard`` from :func:`rendezvous_shard` and ``slot``, a contiguous 0-based index in the shard.

    Slots are ordered by key hash, giving each shard a deterministic pseudorandom order. To avoid sorting a whole
    shard in one task, hash ranges of about ``range_size`` rows are numbered independently and offset by the row
    counts of preceding ranges. Ranges skewed by a hot key are split further. Slot order is unspecified within
    those ranges and among rows with the same key. Empty input produces empty output.
    """
    placement_col, n_splits_col, offset_col = (
        unique_column_name(df, name) for name in ("place", "parts", "offset")
    )
    shard = rendezvous_shard(key_col, weights)
    n_ranges = max(
        math.ceil(df.count() * max(weights) / sum(weights) / range_size), _MIN_RANGES
    )
    key_hash = F.shiftrightunsigned(F.xxhash64(F.col(key_col).cast("string")), 1)
    fields = {
        "shard": shard,
        "range": F.shiftright(F.shiftright(key_hash, 32) * n_ranges, 31),
        "draw": key_hash,
        "serial": F.monotonically_increasing_id(),
    }
    # Materialize the nondeterministic row ids so that downstream steps and retries see the same values.
    with_placement = materialized(
        df.withColumn(
            placement_col,
            F.struct(*(expr.alias(name) for name, expr in fields.items())),
        ),
        "placed",
    )

    range_keys = {name: F.col(placement_col)[name] for name in ("shard", "range")}
    splits_per_range = (
        with_placement.groupBy(*range_keys.values())
        .agg(F.floor(F.count("*") / range_size))
        .toDF(*range_keys, n_splits_col)
    )
    with_splits = join_results(
        with_placement,
        materialized(
            splits_per_range.filter(F.col(n_splits_col) > 1), "crowded-ranges"
        ),
        range_keys,
    )
    partition_keys = {
        **range_keys,
        "part": F.pmod(
            F.xxhash64(F.col(placement_col)["serial"]),
            F.coalesce(n_splits_col, F.lit(1)),
        ),
    }

    partition_sizes = (
        with_splits.groupBy(*partition_keys.values())
        .count()
        .toDF(*partition_keys, "size")
    )
    start_offset = F.sum("size").over(
        Window.partitionBy("shard").orderBy("range", "part")
    ) - F.col("size")
    offsets = materialized(
        partition_sizes.select(*partition_keys, start_offset.alias(offset_col)),
        "slot-offsets",
    )
    partition_window = Window.partitionBy(*partition_keys.values()).orderBy(
        F.col(placement_col)["draw"], F.col(placement_col)["serial"]
    )
    output_cols = {
        "shard": partition_keys["shard"],
        "slot": F.col(offset_col) + F.row_number().over(partition_window) - 1,
    }
    return (
        join_results(with_splits, offsets, partition_keys)
        .withColumns(output_cols)
        .drop(placement_col, n_splits_col, offset_col)
    )
