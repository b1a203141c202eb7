"""Tests for each stage of the corpus pipeline, using synthetic documents."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lotcast.llm import queries
from lotcast.llm.frames import materialized
from lotcast.llm.sentence_pieces import decode_tokens
from tests.llm.corpus import DOCS_SCHEMA, make_edge_case_rows, random_text
from tests.llm.test_quality import LABELS_SCHEMA, document

PASSAGE = random_text(801, 60)
ITEM = random_text(802, 30)
LONG = random_text(803, 900)
SAMPLE_DOCUMENTS = {
    "original": (1000, LONG),
    "copy": (1001, LONG),
    "near copy": (1002, f"{LONG} ka"),
    "first with passage": (1003, f"{random_text(804, 200)}\n{PASSAGE}"),
    "second with passage": (1004, f"{random_text(805, 200)} {PASSAGE}"),
    "only the passage": (1005, PASSAGE),
    "leak": (1006, f"{random_text(806, 100)} {ITEM} {random_text(807, 100)}"),
}


def make_documents_df(frame, rows):
    colliding_columns = {
        name: F.lit("clash")
        for name in ("score", "kept", "others", "n_bytes", "contaminated")
    }
    standard_columns = {
        "lang": F.lit(None).cast("string"),
        "n_chars": F.length("text").cast("bigint"),
    }
    return frame(rows, DOCS_SCHEMA).withColumns(
        {**standard_columns, **colliding_columns}
    )


@pytest.fixture(scope="module")
def data_dir(frame, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("corpus")
    rows = [document(n) for n in range(90)]
    tables = {
        "documents": make_documents_df(
            frame,
            [
                *(row[:2] for row in rows),
                *SAMPLE_DOCUMENTS.values(),
                *make_edge_case_rows(),
            ],
        ),
        "labels": frame([(n, quality) for n, _, quality in rows], LABELS_SCHEMA),
        "benchmark": frame([(1, ITEM)], "item_id bigint, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


def test_applies_each_stage_and_preserves_clean_documents(spark, data_dir):
    encoded_df = corpus_pipeline.run(spark, data_dir)
    rows = {
        row.doc_id: row
        for row in decode_tokens(encoded_df, queries.load_piece_model()).collect()
    }
    assert {n for n in range(90) if n in rows} == {n for n in range(90) if n % 3}
    retained_samples = [name for name, (n, _) in SAMPLE_DOCUMENTS.items() if n in rows]
    assert retained_samples == ["original", "first with passage", "second with passage"]
    assert (rows[1000].text, rows[1003].text) == (
        LONG,
        SAMPLE_DOCUMENTS["first with passage"][1],
    )
    assert rows[1004].text == f"{random_text(805, 200)} " and rows[1004].n_chars == len(
        rows[1004].text
    )
    assert all(
        row.lossless and row.score == row.kept == row.others == row.n_bytes == "clash"
        for row in rows.values()
    )


def test_empty_table_keeps_schema_between_stages(spark, frame, data_dir):
    docs_df = empty_df = make_documents_df(frame, [])
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == empty_df.dtypes
        docs_df = materialized(stage(spark, docs_df, data_dir), name)
    assert docs_df.isEmpty()
