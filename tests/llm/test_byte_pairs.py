"""Tests for byte-level BPE, with tiktoken as the reference, and for its perfect hash."""

import base64
import hashlib
import random
import unicodedata

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lotcast.llm.byte_pairs import (
    SPLIT_PATTERN,
    Encoder,
    Vocabulary,
    decode_bytes,
    encode_bytes,
)
from lotcast.llm.perfect_hash import PerfectHash
from lotcast.llm.queries import BYTE_RANKS_FILE, byte_pair_encoding, get_tokenizer_path
from lotcast.llm.texts import Texts
from tests.llm.corpus import DOCS_SCHEMA, as_texts, make_edge_case_rows

BYTE_RANKS = {bytes([value]): value for value in range(256)}


def make_tiktoken_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load(get_tokenizer_path(BYTE_RANKS_FILE))


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return Encoder(vocabulary)


@pytest.fixture(scope="module")
def library():
    with open(get_tokenizer_path(BYTE_RANKS_FILE), "rb") as ranks_file:
        return make_tiktoken_encoding(
            {
                base64.b64decode(token): int(rank)
                for token, rank in map(bytes.split, ranks_file)
            }
        )


def encode_texts(encoder: Encoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = encoder.encode(as_texts(texts))
    return [part.tolist() for part in np.split(ids, offsets[1:-1])]


@pytest.mark.parametrize("size", [1, 2, 3, 1000])
def test_hash_is_minimal_and_perfect(size):
    keys = Texts.of(pa.array([b"k" * (n % 50) + str(n).encode() for n in range(size)]))
    assert sorted(PerfectHash.of(keys).slots(keys)) == list(range(size))


def test_whole_token_lookup_matches_all_and_only_vocabulary_tokens(vocabulary):
    ids, is_token = vocabulary.whole_ids(vocabulary.tokens.take(vocabulary.slot_ids))
    assert is_token.all() and (ids == vocabulary.slot_ids).all()
    assert not vocabulary.whole_ids(as_texts([f"no token {n}" for n in range(1000)]))[
        1
    ].any()


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.text("ab 's't\n\r\t\x1c\x85\xa0 é́日本🙂1²٣.<|>", max_size=40),
        min_size=1,
        max_size=4,
    )
)
def test_token_ids_match_tiktoken(encoder, library, texts):
    assert encode_texts(encoder, texts) == [
        library.encode_ordinary(text) for text in texts
    ]


def test_pretokenization_matches_tiktoken_for_assigned_code_points(encoder, library):
    characters = [
        char
        for char in map(chr, range(0xF0000))
        if unicodedata.category(char) not in ("Cn", "Cs")
    ]
    texts = [
        "".join(f"{char}'s" for char in characters[i : i + 16])
        for i in range(0, len(characters), 16)
    ]
    mismatches = [
        text
        for text, ids in zip(texts, encode_texts(encoder, texts))
        if ids != library.encode_ordinary(text)
    ]
    assert [hex(ord(text[0])) for text in mismatches] == []


def test_handles_merge_ties_arbitrary_ranks_and_unreachable_tokens():
    rng = random.Random(5)
    words = list(
        dict.fromkeys(
            "".join(rng.choices("abc", k=rng.randint(2, 5))).encode() for _ in range(60)
        )
    )
    ranks = BYTE_RANKS | dict(zip(words, rng.sample(range(300, 999), len(words))))
    texts = ["".join(rng.choices("aabbc ", k=rng.randint(0, 30))) for _ in range(2000)]
    assert encode_texts(Encoder(Vocabulary.of(ranks)), texts) == make_tiktoken_encoding(
        ranks
    ).encode_ordinary_batch(texts)


def test_edge_case_rows_match_tiktoken_and_round_trip(frame, vocabulary, library):
    rows = [
        *make_edge_case_rows(),
        (1, "<|endoftext|>"),
        (2, "ab" * 20_000),
        (3, "many words " * 200_000),
    ]
    docs_df = frame(rows, DOCS_SCHEMA).withColumns(
        dict.fromkeys(("n_tokens", "added", "decoded"), F.lit("clash"))
    )
    actual = decode_bytes(encode_bytes(docs_df, vocabulary), vocabulary).collect()
    assert len(actual) == len(rows)
    for row in actual:
        assert row.token_ids == library.encode_ordinary(
            row.text or ""
        ) and row.n_tokens == len(row.token_ids)
        assert (row.decoded, row.added) == ((row.text or "").encode(), "clash")


def test_handles_unknown_ids_invalid_utf8_and_empty_tables(
    spark, frame, vocabulary, library
):
    (token_id,) = library.encode_ordinary("the")
    token_ids_df = frame(
        [(None,), ([],), ([token_id, None, -4, 10**9, token_id],)],
        "token_ids array<int>",
    )
    assert [
        row.decoded for row in decode_bytes(token_ids_df, vocabulary).collect()
    ] == [b"", b"", b"thethe"]
    invalid_utf8_df = spark.sql("SELECT string(X'61FF') AS text")
    assert (
        encode_bytes(invalid_utf8_df, vocabulary, decode=True)
        .select("decoded")
        .first()[0]
        == "a�".encode()
    )
    assert encode_bytes(frame([], DOCS_SCHEMA), vocabulary).count() == 0
    with pytest.raises(ValueError, match="256 bytes"):
        Vocabulary.of({b"a": 0})


def test_full_table_digests_match_tiktoken(spark, small_dir, library):
    def compute_expected_row(text: str) -> tuple:
        ids = library.encode_ordinary(text)
        return len(ids), *(
            hashlib.sha256(part.encode()).hexdigest()
            for part in (",".join(map(str, ids)), text)
        )

    docs = spark.read.parquet(f"{small_dir}/documents.parquet").collect()
    actual = {row[0]: row[1:] for row in byte_pair_encoding(spark, small_dir).collect()}
    assert actual == {doc.doc_id: compute_expected_row(doc.text or "") for doc in docs}
