"""Tests for benchmark decontamination against a brute-force sliding-window comparison."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import functions as F

from lotcast.llm import decontamination
from lotcast.llm.decontamination import (
    SpacedSeeds,
    drop_contaminated,
    flag_contamination,
    find_skipped_items,
)
from tests.llm.corpus import DOCS_SCHEMA, make_edge_case_rows, random_text

ITEMS = [(n, random_text(700 + n, 13 + 4 * n)) for n in range(6)]
BENCHMARK = [
    *ITEMS,
    ITEMS[0],
    (6, ITEMS[1][1]),
    (7, random_text(7, 10)),
    (8, random_text(8, 5)),
    (9, None),
    (None, random_text(9, 20)),
]
SEVEN_WORDS = "What is the capital city of Peru?"
CHINESE = "下列哪一项是光合作用过程中最先产生的有机物质？"
BENCHMARK += [
    (10, SEVEN_WORDS),
    (11, CHINESE),
    (12, random_text(12, 12)),
    (13, "Zugzwang"),
    (14, ITEMS[5][1][20:]),
]
ITEM_SCHEMA = "item_id bigint, text string"


def brute_force_contamination(text):
    def hash_words(string):
        return np.array(
            [
                hash(word)
                for word in re.findall(r"[一-鿿]|[^\W_一-鿿]+", (string or "").lower())
            ]
        )

    doc_hashes = hash_words(text)
    overlap_positions = set()
    matched_ids = set()
    for item_id, item_text in BENCHMARK:
        item_hashes = hash_words(item_text)
        width = min(len(item_hashes), 13)
        if 0 < width <= len(doc_hashes):
            distances = (
                sliding_window_view(doc_hashes, width)[:, None]
                != sliding_window_view(item_hashes, width)
            ).sum(axis=2)
            for start in np.flatnonzero(distances.min(axis=1) <= 2 * width // 13):
                overlap_positions.update(range(start, start + width))
                matched_ids.add(item_id)
    return (
        bool(matched_ids),
        len(overlap_positions),
        len(matched_ids),
        min(matched_ids - {None}, default=None),
    )


def make_contaminated_rows():
    rng, rows = random.Random(0), []
    for n in range(150):
        words = (BENCHMARK[n % len(BENCHMARK)][1] or "none").split()[
            : rng.choice([12, 13, 13, 14, 40])
        ]
        for _ in range(n % 5):
            words[rng.randrange(len(words))] = "other"
        passage = rng.choice([" ", ", ", " — "]).join(words)
        rows.append(
            (
                n,
                f"{random_text(n + 20, n % 4 * 9)} «{passage.upper() if n % 2 else passage}» {random_text(-n, n % 3)}",
            )
        )
    prefix = ITEMS[0][1].split()[:9]
    suffix = ITEMS[0][1].split()[9:]
    split_item_rows = [(200, " ".join(prefix)), (201, " ".join(suffix))]
    trailing_item_row = (202, f"{random_text(1, 20_000)} {ITEMS[4][1]}")
    one_substitution = " ".join(["other", *random_text(12, 12).split()[1:]])
    short_item_rows = [
        (203, f"Quiz: {SEVEN_WORDS}"),
        (204, f"问题{CHINESE}答"),
        (205, one_substitution),
    ]
    return [
        *rows,
        *short_item_rows,
        *split_item_rows,
        trailing_item_row,
        (None, ITEMS[2][1]),
        (9005, ITEMS[3][1]),
    ]


def test_overlaps_match_brute_force(frame):
    rows = make_contaminated_rows() + make_edge_case_rows()
    docs_df = frame(rows, DOCS_SCHEMA).withColumns(
        {name: F.lit("clash") for name in ("contaminated", "id", "digest", "seed")}
    )
    benchmark_df = frame(BENCHMARK, ITEM_SCHEMA)
    expected = [brute_force_contamination(text) for _, text in rows]
    flagged_df = flag_contamination(docs_df, benchmark_df)
    actual = flagged_df.select(
        "doc_id", "text", "contaminated", "overlap_words", "n_items", "first_item"
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(
        (*row, *result) for row, result in zip(rows, expected)
    )
    assert 40 < sum(result[0] for result in expected) < 130
    assert {203, 204, 205} <= {row.doc_id for row in actual if row.contaminated}

    clean_rows = [
        (*row, *["clash"] * 4) for row, result in zip(rows, expected) if not result[0]
    ]
    assert Counter(
        map(tuple, drop_contaminated(docs_df, benchmark_df).collect())
    ) == Counter(clean_rows)


def test_shared_prefix_does_not_cause_join_explosion(frame, monkeypatch):
    def make_shared_prefix_rows(tag: str) -> list[tuple]:
        return [
            (n, f"{ITEMS[0][1]} " + " ".join(f"{tag}{n}x{pos}" for pos in range(5)))
            for n in range(2000)
        ]

    row_counts = []
    original_materialized = decontamination.materialized

    def materialize_and_count(df, purpose):
        row_counts.append(
            (materialized_df := original_materialized(df, purpose)).count()
        )
        return materialized_df

    monkeypatch.setattr(decontamination, "materialized", materialize_and_count)
    seeds = SpacedSeeds(substitutions=1)
    docs_df = frame(make_shared_prefix_rows("d"), DOCS_SCHEMA)
    benchmark_df = frame(make_shared_prefix_rows("i"), ITEM_SCHEMA)
    flagged_rows = flag_contamination(docs_df, benchmark_df, seeds).collect()
    assert Counter(
        (row.overlap_words, row.n_items, row.first_item) for row in flagged_rows
    ) == {(14, 2000, 0): 2000}
    assert max(row_counts) < 100 * 2000


def test_items_below_min_length_are_reported_as_skipped(frame):
    benchmark_df = frame(BENCHMARK, ITEM_SCHEMA)
    assert [row.item_id for row in find_skipped_items(benchmark_df).collect()] == [9]
    skipped_rows = find_skipped_items(
        benchmark_df, SpacedSeeds(least_words=8)
    ).collect()
    assert sorted(row.item_id for row in skipped_rows) == [8, 9, 10, 13]


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="would miss"):
        SpacedSeeds(masks=("1111111",))


def test_empty_benchmark_flags_no_documents(frame):
    flagged_df = flag_contamination(frame(ITEMS, DOCS_SCHEMA), frame([], ITEM_SCHEMA))
    assert [row.contaminated for row in flagged_df.collect()] == [False] * len(ITEMS)


def test_empty_corpus_returns_no_rows(frame):
    assert (
        flag_contamination(
            frame([], DOCS_SCHEMA), frame(BENCHMARK, ITEM_SCHEMA)
        ).collect()
        == []
    )
