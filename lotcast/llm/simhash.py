"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002), using exact tiled comparison.

Two fingerprints within the Hamming radius differ in at most that many bit blocks, so they match on all the
others (Manku, Jain and Das Sarma, 2007). Each combination of matching blocks defines a *table*, which is
hash-partitioned on those blocks into *buckets*, so comparing only within buckets misses no matches. Within
a bucket, fingerprints with the same popcount are split into *tiles* of bounded size. Only tiles whose
popcounts differ by at most the radius are paired, and NumPy compares them with XOR and popcount.
"""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotcast.llm.arrays import expand_ranges, steps
from lotcast.llm.components import connected_components, find_component_roots
from lotcast.llm.frames import (
    join_results,
    compute_group_count,
    materialized,
    unique_column_name,
)
from lotcast.llm.texts import Texts, Words
from lotcast.llm.xxh64 import xxh64

FINGERPRINT_BITS = 64
HASH_SEED = 42
# Beyond this many tables, replicating the fingerprints costs more than comparing larger buckets.
MAX_TABLES = 128
_BATCH_BYTES = 1 << 19
_SHINGLE_BATCH_SIZE = 1 << 17
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float32)


def _compute_fingerprints(texts: Texts, shingle_words: int) -> np.ndarray:
    words = Words.of(texts)
    word_counts = words.counts
    data = words.spaced.data.tobytes()
    shingle_counts = np.where(
        word_counts > 0, np.maximum(word_counts - shingle_words + 1, 1), 0
    )
    text_indices, positions = expand_ranges(shingle_counts)
    first_words = words.offsets[text_indices] + positions
    starts = words.spaced.offsets[first_words]
    ends = (
        words.spaced.offsets[
            first_words + np.minimum(word_counts, shingle_words)[text_indices]
        ]
        - 1
    )

    bit_counts = np.zeros((len(texts), 8, 8))
    for batch in steps(len(text_indices), _SHINGLE_BATCH_SIZE):
        hashes = xxh64(data, starts[batch], ends[batch], HASH_SEED)
        first = text_indices[batch.start]
        stop = text_indices[batch.stop - 1] + 1
        bin_offsets = (text_indices[batch] - first) * 256
        for byte_index, values in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
            histograms = np.bincount(
                bin_offsets + values, minlength=(stop - first) * 256
            ).reshape(-1, 256)
            bit_counts[first:stop, byte_index] += (
                histograms.astype(np.float32) @ _BITS_OF_BYTE
            )
    majority = 2 * bit_counts.reshape(-1, FINGERPRINT_BITS) > shingle_counts[:, None]
    return np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()


def simhash(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute a text's 64-bit fingerprint: the bits set in over half of its word shingles' XXH64 hashes.

    A-Z are lowercased, and words are split on ASCII whitespace. Every occurrence of a shingle counts. A text
    with fewer than ``shingle_words`` words is a single shingle. A null or a text with no words has fingerprint 0.
    """

    def fingerprint_batch(column):
        chunks = [
            _compute_fingerprints(batch, shingle_words)
            for batch in Texts.of(column).in_portions(_BATCH_BYTES)
        ]
        return pa.chunked_array(chunks, pa.int64()).combine_chunks()

    return F.arrow_udf(fingerprint_batch, "bigint")(text)


def build_table_masks(radius: int, num_buckets: int) -> list[int]:
    """Build bit masks wide enough to fill ``num_buckets``. Fingerprints within ``radius`` match on at least one."""
    num_blocks = radius + 1
    while (
        2 ** (FINGERPRINT_BITS // num_blocks * (num_blocks - radius)) < 4 * num_buckets
        and math.comb(num_blocks + 1, radius) <= MAX_TABLES
    ):
        num_blocks += 1
    block_masks = [
        sum(1 << bit for bit in range(block, FINGERPRINT_BITS, num_blocks))
        for block in range(num_blocks)
    ]
    masks = [
        sum(selected) for selected in combinations(block_masks, num_blocks - radius)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _build_tiles(
    fingerprints: DataFrame, radius: int, num_buckets: int, tile_size: int
) -> DataFrame:
    """Group fingerprints by ``table``, ``bucket`` and ``weight``, salting oversized groups to keep tiles small."""
    masks = F.array(
        *(F.lit(mask).cast("bigint") for mask in build_table_masks(radius, num_buckets))
    )
    bucketed = fingerprints.select(
        "fingerprint", F.posexplode(masks).alias("table", "mask")
    ).select(
        "fingerprint",
        "table",
        F.pmod(
            F.xxhash64(F.col("fingerprint").bitwiseAND(F.col("mask"))),
            F.lit(num_buckets),
        ).alias("bucket"),
        F.bit_count("fingerprint").alias("weight"),
    )
    group_keys = ["table", "bucket", "weight"]
    skewed_groups = (
        bucketed.groupBy(group_keys)
        .agg(F.ceil(F.count("*") / tile_size).alias("parts"))
        .filter("parts > 1")
    )
    salt = F.pmod(F.xxhash64("fingerprint"), F.coalesce("parts", F.lit(1))).alias(
        "part"
    )
    salted = bucketed.join(
        materialized(skewed_groups, "crowded-tiles"), group_keys, "left"
    )
    return salted.groupBy(*group_keys, salt).agg(
        F.collect_list("fingerprint").alias("tile")
    )


def _compare_tiles(tile_pairs: pa.RecordBatch, radius: int) -> pa.RecordBatch:
    """Compare each tile pair and reduce its matches to at most one edge per fingerprint, preserving connectivity."""
    sides = [
        np.split(tiles.flatten().to_numpy(), np.cumsum(tiles.value_lengths())[:-1])
        for tiles in tile_pairs.columns
    ]
    edges = [np.zeros((2, 0), np.int64)]
    for left, right in zip(*sides):
        distances = np.bitwise_count((left[:, None] ^ right).view(np.uint64))
        matches = np.flatnonzero((distances <= radius) & (distances > 0))
        if len(matches):
            nodes = np.concatenate([left, right])
            roots = nodes[
                find_component_roots(
                    len(nodes), matches // len(right), matches % len(right) + len(left)
                )
            ]
            edges.append(np.stack([nodes, roots])[:, nodes != roots])
    return pa.record_batch(list(np.concatenate(edges, axis=1)), names=["a", "b"])


def build_fingerprint_edges(
    fingerprints: DataFrame, radius: int, bucket_size: int = 4096, tile_size: int = 1024
) -> DataFrame:
    """Build edges ``(a, b)`` between distinct ``fingerprint`` values.

    The edges yield the same connected components as the full set of pairs within ``radius``. A skewed bucket
    gets more tiles rather than larger ones, and its tile pairs are distributed across all tasks.
    """
    if not 0 <= radius < FINGERPRINT_BITS:
        raise ValueError(f"radius must be from 0 to {FINGERPRINT_BITS - 1}")
    num_buckets = math.ceil(fingerprints.count() / bucket_size) or 1
    tiles = materialized(
        _build_tiles(fingerprints, radius, num_buckets, tile_size), "tiles"
    )
    probe_weight = F.explode(F.sequence("weight", F.col("weight") + radius)).alias(
        "weight"
    )
    tile_key = F.struct("weight", "part").alias("place")
    probes = tiles.select(
        "table", "bucket", probe_weight, tile_key, F.col("tile").alias("own")
    )
    tile_pairs = probes.join(tiles, ["table", "bucket", "weight"]).filter(
        F.col("place") <= F.struct("weight", "part")
    )

    def compare_batches(batches):
        return (_compare_tiles(batch, radius) for batch in batches)

    num_partitions = compute_group_count(
        fingerprints.sparkSession, tiles.count() * tile_size, 1 << 20
    )
    repartitioned = tile_pairs.repartition(
        num_partitions, "table", "bucket", "place", "weight", "part"
    )
    return repartitioned.select("own", "tile").mapInArrow(
        compare_batches, "a bigint, b bigint"
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    radius: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
    **sizes: int,
) -> DataFrame:
    """Return each input row's id, ``fingerprint`` (bigint) and the ``component_id`` of its near-duplicate group.

    Rows match when their fingerprints differ in at most ``radius`` bits, and ``component_id`` is the minimum
    id in the connected component. All texts with no words match. Rows that share an id are evaluated separately,
    each on its own text. Null ids are ignored in the minimum, so ``component_id`` is null only if all of the
    group's ids are null. ``sizes`` are passed to :func:`build_fingerprint_edges` and do not affect the result.
    """
    fingerprints = docs.select(
        F.col(id_col).alias("id"), simhash(text_col, shingle_words).alias("fingerprint")
    )
    groups = _assign_components(
        materialized(fingerprints, "fingerprints"), radius, **sizes
    )
    return groups.select(F.col("id").alias(id_col), "fingerprint", "component_id")


def _assign_components(df: DataFrame, radius: int, **sizes: int) -> DataFrame:
    """Add ``label`` and ``component_id`` to ``(id, fingerprint)`` rows, comparing only distinct fingerprints."""
    fingerprints = materialized(
        df.groupBy("fingerprint").agg(F.min("id").alias("least")),
        "distinct-fingerprints",
    )
    labels = connected_components(
        build_fingerprint_edges(fingerprints, radius, **sizes)
    ).toDF("fingerprint", "label")
    labelled = fingerprints.join(labels, "fingerprint", "left").withColumn(
        "label", F.coalesce("label", "fingerprint")
    )
    component_ids = materialized(
        labelled.groupBy("label").agg(F.min("least").alias("component_id")),
        "components",
    )
    return df.join(labelled.join(component_ids, "label"), "fingerprint")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    radius: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the row with the minimum id in each group from :func:`find_near_duplicate_groups`.

    Ties on id are broken by the text hash. If both tie, an arbitrary row is kept.
    """
    join_keys = {
        "id": F.col(id_col),
        "digest": F.xxhash64(F.col(text_col).cast("string")),
    }
    fingerprints = docs.select(
        *(expr.alias(name) for name, expr in join_keys.items()),
        simhash(text_col, shingle_words),
    )
    groups = _assign_components(
        materialized(fingerprints.toDF(*join_keys, "fingerprint"), "fingerprints"),
        radius,
    )
    min_id_rows = groups.filter(F.col("id").eqNullSafe(F.col("component_id")))
    copy_counts = min_id_rows.groupBy("label", "id", "digest").agg(
        F.count("*").alias("copies")
    )
    canonical = (
        copy_counts.groupBy("label")
        .agg(F.min(F.struct("id", "digest", "copies")).alias("row"))
        .select("row.*")
    )

    count_col = unique_column_name(docs, "copies")
    canonical = materialized(canonical.toDF(*join_keys, count_col), "chosen")
    joined = join_results(docs, canonical, join_keys)
    unique_docs = joined.filter(F.col(count_col) == 1)
    if canonical.filter(F.col(count_col) > 1).isEmpty():
        return unique_docs.drop(count_col)
    return unique_docs.union(
        joined.filter(F.col(count_col) > 1).dropDuplicates([id_col, text_col])
    ).drop(count_col)
