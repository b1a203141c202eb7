"""Shared helpers for conversation operators: turn ordering and aggregation over arbitrarily large groups.

The data can be heavily skewed (one conversation may hold a third of all rows), so a conversation is never collected
or sorted in a single task. Instead, the table is range-partitioned, sorted and split into *segments* of bounded size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from lotcast.llm.frames import join_results, materialized, same_name_keys

SEGMENT_ROWS = 1024
# Matches any character except ASCII whitespace.
NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]"

_DIGEST_BATCH_SIZE = 10_000


def normalize_turns(turns: DataFrame) -> DataFrame:
    """Select ``conv_id``, ``turn``, ``role`` and ``text``, default the last two to empty, and add their ``digest``."""
    role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
        for name in ("role", "text")
    )
    hash_input = F.concat(
        F.octet_length("role").cast("string"), F.lit(":"), "role", "text"
    )
    return turns.select("conv_id", "turn", role, text).withColumn(
        "digest", F.unhex(F.sha2(hash_input, 256))
    )


def add_serial_numbers(
    df: DataFrame, order: Sequence[str], segment_rows: int = SEGMENT_ROWS
) -> DataFrame:
    """Add a ``serial`` that increases by conversation and ``order``, and a ``segment`` within which it is consecutive."""
    # Range partitioning samples its input first, and the salt lets it spread duplicate rows across partitions.
    salted = materialized(
        df.withColumn("salt", F.monotonically_increasing_id()), "turns"
    )
    range_sorted = (
        salted.repartitionByRange("conv_id", *order, "salt")
        .sortWithinPartitions("conv_id", *order)
        .drop("salt")
    )
    numbered = materialized(
        range_sorted.withColumn("serial", F.monotonically_increasing_id()),
        "ordered-turns",
    )
    return numbered.withColumn("segment", F.expr(f"serial DIV {segment_rows}"))


def sequence_turns(
    turns: DataFrame, *extra_columns: Column, segment_rows: int = SEGMENT_ROWS
) -> DataFrame:
    """Return ``conv_id``, ``turn``, ``digest`` and ``extra_columns``, numbered with :func:`add_serial_numbers`.

    Rows are ordered by turn (nulls first), role and text. Text is only included in the sort when turn numbers tie.
    """
    normalized = normalize_turns(turns)
    ties = (
        normalized.groupBy("conv_id", "turn")
        .agg(F.count("*").alias("tied"))
        .where("tied > 1")
    )
    tiebreaker = F.when(F.isnotnull("tied"), F.struct("role", "text")).alias("tie")
    with_ties = join_results(
        normalized, materialized(ties, "tied-turns"), same_name_keys("conv_id", "turn")
    )
    return add_serial_numbers(
        with_ties.select("conv_id", "turn", tiebreaker, "digest", *extra_columns),
        ["turn", "tie"],
        segment_rows,
    ).drop("tie")


def compute_running_totals(
    df: DataFrame, sums: Sequence[str] = (), xors: Sequence[str] = ()
) -> DataFrame:
    """Replace columns of :func:`add_serial_numbers` output with their cumulative sum or XOR per conversation.

    One window accumulates within each segment, and a second accumulates the segment totals.
    """
    agg_funcs = {**dict.fromkeys(sums, F.sum), **dict.fromkeys(xors, F.bit_xor)}
    preceding_window = (
        Window.partitionBy("conv_id")
        .orderBy("segment")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    segment_window = (
        Window.partitionBy("conv_id", "segment")
        .orderBy("serial")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    segment_totals = df.groupBy("conv_id", "segment").agg(
        *(agg_func(name).alias(name) for name, agg_func in agg_funcs.items())
    )
    offset = F.struct(
        *(
            agg_func(name).over(preceding_window).alias(name)
            for name, agg_func in agg_funcs.items()
        )
    )
    segment_offsets = segment_totals.select(
        "conv_id",
        "segment",
        F.when(F.count("*").over(preceding_window) > 0, offset).alias("carry"),
    )

    def build_running_total(name: str) -> Column:
        local_total = agg_funcs[name](name).over(segment_window)
        preceding_total = F.coalesce(F.col("carry")[name], F.lit(0))
        return (
            local_total + preceding_total
            if name in sums
            else local_total.bitwiseXOR(preceding_total)
        )

    with_offsets = join_results(
        df,
        materialized(segment_offsets.dropna(subset="carry"), "carries"),
        same_name_keys("conv_id", "segment"),
    )
    return with_offsets.withColumns(
        {name: build_running_total(name) for name in agg_funcs}
    ).drop("carry")


def hash_ordered_values(
    df: DataFrame, key: str, order: str, value: Column, separator: str
) -> DataFrame:
    """Compute the hex ``sha256`` of each ``key``'s values, sorted by ``order`` and joined with ``separator``.

    SHA-256 cannot be parallelized, so each group is streamed through a single task without being held in memory.
    """
    content = (
        F.coalesce(value.cast("string"), F.lit("")).cast("binary").alias("content")
    )
    ordered = (
        df.select(key, F.col(order).alias("order"), content)
        .repartition(key)
        .sortWithinPartitions(key, "order")
    )
    output_schema = df.select(key).schema.toNullable().add("sha256", "string")

    def iter_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        pairs = (
            pair
            for batch in batches
            for pair in zip(batch[key].to_pylist(), batch["content"].to_pylist())
        )
        for group_key, group in groupby(pairs, lambda pair: pair[0]):
            digest = hashlib.sha256(next(group)[1])
            for _, chunk in group:
                digest.update(separator.encode() + chunk)
            yield {key: group_key, "sha256": digest.hexdigest()}

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = iter_digests(batches)
        while records := list(islice(results, _DIGEST_BATCH_SIZE)):
            yield pa.RecordBatch.from_pylist(records, to_arrow_schema(output_schema))

    return ordered.drop("order").mapInArrow(hash_partition, output_schema)
