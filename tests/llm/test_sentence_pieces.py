"""Test SentencePiece encoding against the reference library and check the properties of BPE dropout."""

import os

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lotcast.llm.arrays import GOLDEN_GAMMA, mix64
from lotcast.llm.merges import MERGED_AWAY, Encoder
from lotcast.llm.queries import PIECE_MODEL_FILE, load_piece_model
from lotcast.llm.sentence_pieces import decode_tokens, encode_texts
from tests.llm.corpus import DOCS_SCHEMA, as_texts, make_edge_case_rows, random_text

SENTENCE = (
    "The international understanding of tokenization    is   never quite complete."
)
TEXTS = [
    SENTENCE,
    " ",
    "  a\n\tb ",
    " " * 200,
    "internationalization" * 20,
    *(text or "" for _, text in make_edge_case_rows()),
]


@pytest.fixture(scope="module")
def model():
    return load_piece_model()


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)
    )


def encoded(encoder, texts):
    ids, offsets = encoder.encode(as_texts(texts), np.arange(len(texts)))
    return [part.tolist() for part in np.split(ids, offsets[1:-1])]


def test_token_ids_match_sentencepiece_without_dropout(model, library):
    assert encoded(Encoder(model), TEXTS) == library.encode(TEXTS)


def test_arbitrary_text_round_trips_with_dropout(model, library):
    encoder = Encoder(model, 0.3)

    @settings(deadline=None, max_examples=60, database=None)
    @given(st.lists(st.text() | st.text("the ▁\n"), min_size=1))
    def check_round_trip(texts):
        ids, offsets = encoder.encode(as_texts(texts), np.arange(len(texts)))
        assert model.decode(ids, offsets).to_arrow().to_pylist() == [
            text.encode() for text in texts
        ]

    check_round_trip()
    assert library.decode(encoded(encoder, TEXTS)) == TEXTS


def test_vectorized_merge_matches_heap_merge_over_full_text(model):
    encoder = Encoder(model, 0.25)
    text = f"{SENTENCE} {random_text(1, 300)}"
    symbols = encoder.character_ids[[ord(character) for character in f" {text}"]]
    position_keys = mix64(mix64(np.zeros(1)) + np.arange(len(symbols), dtype=np.uint64))
    expected_ids = [
        piece
        for piece in encoder._merge_with_heap(symbols, position_keys)
        if piece != MERGED_AWAY
    ]
    assert encoded(encoder, [text]) == [expected_ids]


def test_dropout_matches_brute_force_over_sentencepiece_vocab(model, library):
    def hash_int(value: int) -> int:
        return int(mix64(np.array([value % 2**64], np.uint64))[0])

    def reference_encode(text: str, key: int) -> list[int]:
        parts = list(enumerate(f" {text}".replace(" ", "▁")))
        while True:
            merges = []
            for index, ((position, left), (_, right)) in enumerate(
                zip(parts, parts[1:])
            ):
                piece_id = library.piece_to_id(left + right)
                random_value = (
                    (hash_int(hash_int(key) + position) ^ hash_int(piece_id))
                    * int(GOLDEN_GAMMA)
                    % 2**64
                    / 2**64
                )
                if not library.is_unknown(piece_id) and random_value >= 0.25:
                    merges.append((-library.get_score(piece_id), index))
            if not merges:
                return [library.piece_to_id(part) for _, part in parts]
            _, index = min(merges)
            parts[index : index + 2] = [
                (parts[index][0], parts[index][1] + parts[index + 1][1])
            ]

    texts = [SENTENCE, SENTENCE, random_text(2, 15)]
    assert encoded(Encoder(model, 0.25), texts) == [
        reference_encode(text, key) for key, text in enumerate(texts)
    ]


def test_merges_are_skipped_at_configured_dropout_rate(model):
    lengths = [len(ids) for ids in encoded(Encoder(model, 0.1), ["a"] * 20_000)]
    assert lengths.count(2) / len(lengths) == pytest.approx(0.1, abs=0.01)
    assert len(encoded(Encoder(model, 1.0), [SENTENCE])[0]) == len(SENTENCE) + 1


def test_document_encoding_is_deterministic_and_lossless(frame, model):
    docs_df = frame(
        [(1, SENTENCE * 5), (2, SENTENCE * 5), *make_edge_case_rows()], DOCS_SCHEMA
    ).withColumn("n_tokens", F.lit("clash"))

    def get_token_ids(rows):
        return {(row.doc_id, row.text): row.token_ids for row in rows}

    rows = decode_tokens(
        encode_texts(docs_df, model), model, text_col="decoded"
    ).collect()
    assert len(rows) == 13 and all(
        row.lossless and row.decoded == (row.text or "") for row in rows
    )
    assert all(row.n_tokens == len(row.token_ids) for row in rows)
    baseline_ids = get_token_ids(rows)
    assert baseline_ids == get_token_ids(
        encode_texts(docs_df.coalesce(1), model).collect()
    )
    assert baseline_ids[1, SENTENCE * 5] != baseline_ids[2, SENTENCE * 5]
    assert (
        baseline_ids[1, SENTENCE * 5]
        != get_token_ids(encode_texts(docs_df.limit(1), model, seed=1).collect())[
            1, SENTENCE * 5
        ]
    )


def test_handles_invalid_token_ids_and_malformed_utf8(spark, frame, model):
    lead_byte_id = int(model.byte_ids[0xC3])
    token_ids_df = frame(
        [(None,), ([],), ([1, None, -4, 10**6, 2],), ([lead_byte_id],)],
        "token_ids array<int>",
    )
    assert [
        row.text for row in decode_tokens(token_ids_df.coalesce(1), model).collect()
    ] == ["", "", "", "�"]
    assert (
        encode_texts(spark.sql("SELECT 1 AS doc_id, string(X'61FF') AS text"), model)
        .select("lossless")
        .first()[0]
    )
    assert encode_texts(frame([], DOCS_SCHEMA), model).collect() == []
