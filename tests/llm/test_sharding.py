"""Test rendezvous sharding for balance, stability and slot assignment."""

import math
from collections import Counter, defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

from lotcast.llm.sharding import assign_shards, rendezvous_shard
from tests.compare import get_physical_plan
from tests.llm.corpus import DOCS_SCHEMA, make_edge_case_rows


def reference_shard(key: int | None, weights: list[float]) -> int:
    """Return the shard with the lowest weighted rendezvous score. Spark's xxhash64 uses seed 42 and skips nulls."""
    seed = 42 if key is None else xxhash.xxh64_intdigest(str(key).encode(), 42)
    hashes = [
        xxhash.xxh64_intdigest(shard.to_bytes(4, "little"), seed)
        for shard in range(len(weights))
    ]
    return min(
        range(len(weights)),
        key=lambda shard: -math.log(((hashes[shard] >> 12) + 0.5) / 2**52)
        / weights[shard],
    )


def test_shard_sizes_match_weights_and_resharding_moves_minimal_keys(spark):
    weight_configs = [(1, 2, 1), (1, 2, 1, 1), (1, 0, 1)]
    shard_cols = [rendezvous_shard("id", weights) for weights in weight_configs]
    rows = (
        spark.range(20_000)
        .select(
            *shard_cols, rendezvous_shard(F.col("id").cast("int"), weight_configs[0])
        )
        .collect()
    )
    sizes = Counter(row[0] for row in rows)
    assert [sizes[n] / len(rows) for n in range(3)] == pytest.approx(
        [0.25, 0.5, 0.25], abs=0.015
    )
    assert all(
        after_add in (original, 3) and int_key_shard == original
        for original, after_add, _, int_key_shard in rows
    )
    assert sum(row[1] == 3 for row in rows) / len(rows) == pytest.approx(0.2, abs=0.015)
    assert all(
        after_remove != 1 and original in (1, after_remove)
        for original, _, after_remove, _ in rows
    )


def test_slots_are_contiguous_with_skewed_keys(frame):
    rows = [
        *((n, "plain") for n in range(600)),
        *[(7, "hot")] * 300,
        *[(None, "none")] * 40,
        *make_edge_case_rows(),
    ]
    docs_df = frame(rows, DOCS_SCHEMA).withColumns(
        {name: F.lit("clash") for name in ("place", "parts", "offset", "shard")}
    )
    sharded_df = assign_shards(docs_df, "doc_id", [1, 1, 3], range_size=10)
    actual = sharded_df.collect()
    slots_by_shard = defaultdict(list)
    for row in actual:
        assert (
            row.shard == reference_shard(row.doc_id, [1, 1, 3])
            and (row.place, row.parts, row.offset) == ("clash",) * 3
        )
        slots_by_shard[row.shard].append(row.slot)
    assert Counter(row[:2] for row in actual) == Counter(rows)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert not any(
        keyword in get_physical_plan(sharded_df)
        for keyword in ("Python", "Arrow", "Pandas", "SinglePartition")
    )


def test_empty_input_returns_no_rows(frame):
    assert assign_shards(frame([], DOCS_SCHEMA), "doc_id", [1]).collect() == []


@pytest.mark.parametrize("weights", [[], [0], [1, -1], [float("nan")]])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError):
        rendezvous_shard("id", weights)
