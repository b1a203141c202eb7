"""Tests for the byte-level quality classifier: gradients, chunk coverage and held-out accuracy."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from lotcast.llm.byte_network import (
    CHUNK_BYTES,
    CHUNK_STRIDE,
    FILTER_WIDTH,
    ByteNetwork,
    Chunks,
)
from lotcast.llm.quality import (
    drop_low_quality,
    sample_labelled_docs,
    score_quality,
    train_classifier,
)
from tests.llm.corpus import DOCS_SCHEMA, as_texts, make_edge_case_rows, random_text

LABELS_SCHEMA = "doc_id bigint, quality int"


def document(doc_id):
    """Build a synthetic (doc_id, text, quality) row. Every third document is low quality."""
    text = random_text(doc_id, 10 + doc_id % 70)
    noisy_variants = (
        text.replace(" ", " | "),
        text.upper().replace(" ", "!! "),
        text.replace(" ", "### "),
    )
    return (
        (doc_id, text, 1)
        if doc_id % 3
        else (doc_id, noisy_variants[doc_id // 3 % 3], 0)
    )


def test_scores_match_reference_forward_pass():
    network = ByteNetwork.drawn(np.random.default_rng(1))

    def compute_reference_score(text: bytes) -> float:
        symbols = [*text, *[256] * (CHUNK_BYTES - len(text))]
        chunk_logits = []
        for start in [
            *range(0, len(symbols) - CHUNK_BYTES, CHUNK_STRIDE),
            len(symbols) - CHUNK_BYTES,
        ]:
            positions = range(start, start + CHUNK_BYTES - FILTER_WIDTH + 1)
            patches = [
                network.embedding[symbols[pos : pos + FILTER_WIDTH]].ravel()
                for pos in positions
            ]
            pooled = [
                max(patch @ weights for patch in patches)
                for weights in network.filters.T
            ]
            chunk_logits.append(
                np.tanh(pooled @ network.hidden + network.hidden_bias) @ network.output
            )
        return 1 / (1 + np.exp(-np.mean(chunk_logits) - network.output_bias[0]))

    texts = ["", "é", "x" * CHUNK_BYTES, random_text(1, 20), random_text(2, 400)]
    expected = [compute_reference_score(text.encode()) for text in texts]
    np.testing.assert_allclose(
        network.probabilities(as_texts(texts)), expected, atol=1e-6
    )


def test_gradients_match_finite_differences():
    network = ByteNetwork(
        *(
            weights.astype(float)
            for weights in ByteNetwork.drawn(np.random.default_rng(0))
        )
    )
    texts = as_texts(["short text", random_text(1, 40)[:60]])
    labels = np.array([0, 1])
    gradients = network.gradients(
        Chunks(texts).symbols(*Chunks(texts).covering()), labels
    )

    def compute_loss():
        return -np.log(np.abs(1 - labels - network.probabilities(texts))).mean()

    for weights, gradient in zip(network, gradients):
        max_grad_index = np.abs(gradient).argmax()
        base_loss = compute_loss()
        weights.flat[max_grad_index] += 1e-7
        assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
            gradient.flat[max_grad_index], rel=1e-3
        )


@pytest.mark.parametrize("length", [0, 1, CHUNK_BYTES, CHUNK_BYTES + 1, 1000])
def test_chunks_cover_every_filter_position(length):
    _, starts = Chunks(as_texts(["x" * length])).covering()
    covered_positions = {
        start + offset
        for start in starts
        for offset in range(CHUNK_BYTES - FILTER_WIDTH + 1)
    }
    assert len(starts) and covered_positions >= set(range(length - FILTER_WIDTH + 1))


def test_classifies_held_out_documents_and_scores_edge_cases(frame):
    rows = [document(n) for n in range(400)]
    labels = [(n, quality) for n, _, quality in rows[:200]] + [
        (1, 1),
        (None, 0),
        (2, None),
        (4, 7),
        (77_777, 0),
    ]
    noisy_suffix_row = (500, f"{random_text(1, 300)} {document(69)[1] * 40}")
    docs_df = frame(
        [*(row[:2] for row in rows), noisy_suffix_row, *make_edge_case_rows()],
        DOCS_SCHEMA,
    )
    docs_df = docs_df.withColumns(
        {"score": F.lit("clash"), "label": F.lit("clash"), "quality": F.lit(0)}
    )
    network = train_classifier(docs_df, frame(labels, LABELS_SCHEMA), updates=80)

    scored_rows = score_quality(docs_df, network).collect()
    rows_by_id = {row.doc_id: row for row in scored_rows}
    assert len(scored_rows) == 412 and all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
        for row in scored_rows
    )
    assert (
        np.mean([rows_by_id[n].predicted == quality for n, _, quality in rows[200:]])
        >= 0.98
    )
    assert (rows_by_id[500].predicted, rows_by_id[9004].predicted) == (0, 1)
    assert rows_by_id[9000].score == pytest.approx(rows_by_id[9001].score)
    filtered_df = drop_low_quality(docs_df, network)
    assert filtered_df.columns == docs_df.columns and filtered_df.count() == sum(
        row.predicted for row in scored_rows
    )


def test_sample_respects_row_and_byte_limits(frame):
    docs_df = frame(
        [(n, f"{n:010}") for n in range(50)] * 2 + [(50, "x" * 999)], DOCS_SCHEMA
    )
    labels_df = frame([(n, 1) for n in range(500)], LABELS_SCHEMA)
    assert (
        sample_labelled_docs(
            docs_df, labels_df, "quality", most_rows=20, most_bytes=10**6, seed=0
        ).count()
        == 20
    )
    assert (
        sample_labelled_docs(
            docs_df, labels_df, "quality", most_rows=99, most_bytes=75, seed=0
        ).count()
        == 7
    )


def test_classifier_trained_without_labels_accepts_all_documents(frame):
    network = train_classifier(frame([], DOCS_SCHEMA), frame([], LABELS_SCHEMA))
    assert network.probabilities(as_texts(["anything", None])).tolist() == [1, 1]
    assert score_quality(frame([], DOCS_SCHEMA), network).collect() == []
