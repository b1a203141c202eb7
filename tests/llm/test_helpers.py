"""Tests for the helpers shared by the operators."""

from collections import Counter

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lotcast.llm.arrays import iter_batch_ranges
from lotcast.llm.frames import assign_balanced_groups
from lotcast.llm.parcels import PARCEL_SCHEMA, ShuffleRouter, pack, unpack
from lotcast.llm.texts import Words
from lotcast.llm.xxh64 import xxh64
from tests.llm.corpus import as_texts, words_of


def test_pack_round_trips_arrays():
    columns = [
        np.array([-1, 2**62]),
        np.zeros(0, np.uint16),
        np.arange(999, dtype=np.uint32)[::3],
        np.ones(2, np.int8),
    ]
    for original, unpacked in zip(columns, unpack(pack(*columns)), strict=True):
        np.testing.assert_array_equal(unpacked, original, strict=True)


@pytest.mark.parametrize("strings", [[], ["", ""], ["one", "", "日本語" * 200]])
def test_pack_round_trips_texts_between_numeric_columns(strings):
    before, texts, after = unpack(pack(np.arange(3), as_texts(strings), np.arange(2)))
    assert [text.decode() for text in texts.to_arrow().to_pylist()] == strings
    assert (before.tolist(), after.tolist()) == ([0, 1, 2], [0, 1])


@pytest.mark.parametrize(
    ("groups", "shuffles"), [(1, 1), (1024, 1), (1025, 2), (25_000_000, 3)]
)
def test_sender_fan_out_is_bounded_for_any_group_count(groups, shuffles):
    router = ShuffleRouter(groups)
    targets = np.random.default_rng(0).integers(groups, size=50_000)
    assert len(router.widths) == shuffles
    assert len(router.send(7, targets, [targets])) <= router.fan_out
    assert len(router.send(7, targets[:0], [targets[:0]])) == 0


def test_forwarded_records_reach_targets_in_per_sender_order(spark):
    router = ShuffleRouter(23, fan_out=3)
    targets = np.random.default_rng(0).integers(23, size=(23, 100))
    sent = [
        router.send(n, target_ids, [np.full(100, n), np.arange(100)]).to_pylist()
        for n, target_ids in enumerate(targets)
    ]
    received = {}
    for row in router.forwarded(
        spark.createDataFrame(sum(sent, []), PARCEL_SCHEMA)
    ).collect():
        for sender, seq_num in zip(*unpack(row.parcel)):
            received.setdefault((sender, row.target), []).append(seq_num)
    assert received == {
        (n, target): np.flatnonzero(target_ids == target).tolist()
        for n, target_ids in enumerate(targets)
        for target in target_ids
    }


def test_skewed_key_is_balanced_across_groups(spark):
    skewed_df = spark.range(9000).selectExpr("IF(id % 3 = 0, NULL, id) AS deal")
    balanced_df, num_groups = assign_balanced_groups(
        skewed_df, F.xxhash64("deal"), F.lit(2), 600, "group"
    )
    actual = Counter(map(tuple, balanced_df.collect()))
    group_sizes = Counter(group for _, group in actual.elements())
    assert num_groups == len(group_sizes) == 30 and max(group_sizes.values()) < 400
    assert Counter(value for value, _ in actual.elements()) == Counter(
        n if n % 3 else None for n in range(9000)
    )
    assert Counter(map(tuple, balanced_df.repartition(3).collect())) == actual


def test_batches_keep_ranges_intact_and_isolate_oversized_ranges():
    assert list(iter_batch_ranges(np.array([0, 2, 4, 4, 20, 21]), 5)) == [
        (0, 3),
        (3, 4),
        (4, 5),
    ]


@settings(deadline=None, max_examples=60, database=None)
@given(st.lists(st.none() | st.text("aZÉ \t\n\v\x00\x85")))
def test_word_tokenization_matches_regex(strings):
    words = Words.of(as_texts(strings))
    tokens = [word[:-1] for word in words.spaced.to_arrow().to_pylist()]
    assert [
        tokens[start:end] for start, end in zip(words.offsets, words.offsets[1:])
    ] == list(map(words_of, strings))


def test_vectorized_xxh64_matches_xxhash_at_every_length():
    data = np.random.default_rng(0).bytes(100)
    lengths = np.arange(101)
    expected = [xxhash.xxh64_intdigest(data[100 - length :], 42) for length in lengths]
    assert xxh64(data, 100 - lengths, np.full(101, 100), 42).tolist() == expected
