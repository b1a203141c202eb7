"""Test suffix sorting and substring deduplication against brute force."""

import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lotcast.llm.suffix_dedup import remove_duplicate_substrings
from lotcast.llm.suffix_sort import PolynomialPowers, PrefixHashes, sort_suffixes
from tests.llm.corpus import DOCS_SCHEMA, make_edge_case_rows, random_text


def brute_force_dedup(rows, min_length):
    """Yield each row's ID, size in bytes, removed spans, retained bytes and retained text."""
    ranked_docs = [
        (float("inf") if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    first_seen_rank = {}
    for rank, data in sorted(ranked_docs):
        for start in range(len(data) - min_length + 1):
            first_seen_rank.setdefault(data[start : start + min_length], rank)
    for (doc_id, text), (rank, data) in zip(rows, ranked_docs):
        removal_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if first_seen_rank[data[start : start + min_length]] < rank:
                removal_mask[start : start + min_length] = b"x" * min_length
        retained_bytes = bytes(
            value for value, is_removed in zip(data, removal_mask) if not is_removed
        )
        spans = tuple(run.span() for run in re.finditer(b"x+", removal_mask))
        retained_text = "".join(
            data[slice(*run.span())].decode(errors="ignore")
            for run in re.finditer(b"\0+", removal_mask)
        )
        yield doc_id, len(data), spans, retained_bytes, text and retained_text


def make_duplicate_span_rows():
    passage = random_text(1, 60)
    line = random_text(2, 14)
    multibyte_text = "語" * 20
    rows = [
        (
            n,
            f"{random_text(100 + n, n % 40)} {passage * (n % 7 == 0)} {line * (n % 3 == 0)} {n}",
        )
        for n in range(120)
    ]
    min_length_text = "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMN"
    special_cases = [
        *(
            min_length_text,
            f"<{min_length_text}>",
            min_length_text[:49],
            min_length_text[:25],
            min_length_text[25:],
        ),
        *(f"一{multibyte_text}一", f"亀{multibyte_text}丁"),
        *("ab" * 400, "ba" * 300, "x" * 70, random_text(3, 30) * 3),
        *[random_text(4, 80)] * 30,
        random_text(9004, 30_000)[5000:90_000].replace("ka lo", "ka, lo"),
        random_text(9007, 40),
    ]
    return [*rows, *enumerate(special_cases, 10_000), *make_edge_case_rows()]


@settings(deadline=None, max_examples=60, database=None)
@given(
    st.lists(st.integers(1, 20), min_size=1, max_size=5),
    st.integers(1, 12),
    st.sampled_from([1, 2**64 - 1, 131]),
)
def test_suffixes_are_sorted_for_any_hash_base(sizes, depth, base):
    data = np.random.default_rng(sizes).choice(
        np.array([0, 1, 255], np.uint8), sum(sizes) + depth
    )
    order, lcp_lengths = sort_suffixes(
        data, np.arange(sum(sizes)), np.array(sizes), depth, PolynomialPowers(base)
    )
    buckets = np.repeat(np.arange(len(sizes)), sizes)
    keys = [
        (bucket, *data[start : start + depth]) for start, bucket in enumerate(buckets)
    ]
    assert sorted(order) == list(range(len(keys))) and [
        keys[n] for n in order
    ] == sorted(keys)
    for previous, current, lcp_length in zip(order, order[1:], lcp_lengths[1:]):
        assert lcp_length == sum(
            keys[previous][: n + 2] == keys[current][: n + 2] for n in range(depth)
        )


def test_verification_detects_hash_collision():
    data = np.frombuffer(b"bacabc", np.uint8)
    left = np.array([0])
    right = np.array([3])
    assert PrefixHashes(data, PolynomialPowers(1)).common_extension(left, right, 3) == [
        3
    ]
    order, lcp_lengths = sort_suffixes(
        data, np.array([0, 3]), np.array([2]), 3, PolynomialPowers(1)
    )
    assert order.tolist() == [1, 0] and lcp_lengths.tolist() == [0, 0]


@pytest.mark.parametrize(
    ("length", "sizes"),
    [
        (50, {}),
        (17, {"block_bytes": 40_000, "crowd": 8}),
        (50, {"block_bytes": 30_000, "crowd": 8, "fan_out": 3}),
    ],
)
def test_deduplication_matches_brute_force_and_preserves_other_columns(
    frame, length, sizes
):
    rows = make_duplicate_span_rows()
    colliding_columns = {
        name: F.col("doc_id")
        for name in ("block", "row", "cut", "id", "added", "a.b", "KEPT")
    }
    output_rows = remove_duplicate_substrings(
        frame(rows, DOCS_SCHEMA).withColumns(colliding_columns), length, **sizes
    ).collect()
    actual = [
        (r.doc_id, r.n_bytes, tuple(map(tuple, r.removed_spans)), bytes(r.kept), r.text)
        for r in output_rows
    ]
    assert Counter(actual) == Counter(brute_force_dedup(rows, length))
    assert all(
        row[name] == row.doc_id
        for row in output_rows
        for name in colliding_columns
        if name != "KEPT"
    )


def test_heavily_duplicated_rows_are_handled_consistently_across_blocks(frame):
    duplicate_text = f"{random_text(5, 30)} {random_text(1, 60)}"
    rows = [
        *make_duplicate_span_rows(),
        *[(60, duplicate_text)] * 200,
        *[(None, duplicate_text)] * 200,
        (20_000, random_text(5, 30)),
    ]
    output_rows = remove_duplicate_substrings(
        frame(rows, DOCS_SCHEMA), block_bytes=30_000
    ).collect()
    actual = [
        (r.doc_id, r.n_bytes, tuple(map(tuple, r.removed_spans)), bytes(r.kept), r.text)
        for r in output_rows
    ]
    assert Counter(actual) == Counter(brute_force_dedup(rows, 50))


def test_empty_input_returns_no_rows(frame):
    assert remove_duplicate_substrings(frame([], DOCS_SCHEMA)).collect() == []
