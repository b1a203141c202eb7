"""Tests for every query and the pipeline on tables with only null or empty content and colliding column names."""

import hashlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from lotcast.llm import queries
from tests.abreast import get_job_name, run_selected_jobs

IDS = pa.array([None, 0, 0, 100])
TEXTS = pa.array([None, None, None, ""])
COLLIDING_COLUMNS = (
    "id digest score held_out size shard fingerprint vector label n_tokens".split()
)


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("degenerate")
    tables = {
        "documents": {"doc_id": IDS, "text": TEXTS, "n_chars": pa.nulls(4, pa.int64())},
        "benchmark": {"item_id": IDS, "text": TEXTS},
        "labels": {"doc_id": IDS, "quality": pa.nulls(4, pa.int32())},
        "embeddings": {
            "vec_id": IDS,
            "embedding": pa.array([[], None, [], []], pa.list_(pa.float32())),
        },
    }
    for name, columns in tables.items():
        pq.write_table(
            pa.table(columns | dict.fromkeys(COLLIDING_COLUMNS, ["clash"] * 4)),
            data_dir / f"{name}.parquet",
        )
    jobs = {**vars(queries), "pipeline": corpus_pipeline.run}
    return run_selected_jobs(
        request,
        {
            name: lambda q=q: q(spark, str(data_dir)).collect()
            for name, q in jobs.items()
        },
    )


@pytest.fixture
def values(request, results):
    """Return the rows of the query that the test is named after, without the ID column."""
    return [row[1:] for row in results[get_job_name(request.node)].result()]


def test_pipeline(values):
    assert [row[-3:] for row in values] == [(0, [], True)]


def test_suffix_dedup(values):
    assert values == [(0, 0, 0, hashlib.sha256().hexdigest())] * 4


def test_piece_encoding(values):
    assert values == [([], 0, True)] * 4


def test_language_model_scores(values):
    assert [row[1:3] for row in values] == [(1, 1)] * 4


def test_simhash_groups(values):
    assert values == [("0" * 16, 0)] * 4


def test_nearest_vectors(values):
    assert sorted(values) == [(1, 0, 0), (1, 100, 0)]


def test_quality_scores(values):
    assert [row[1:] for row in values] == [(1, 1)] * 4


def test_document_shards(values):
    assert [row[:3] for row in values] == [(1, 0, "key")] * 4 and len(
        {row[3:5] for row in values}
    ) == 4


def test_benchmark_overlap(values):
    assert values == [(False, 0, 0, None)] * 4


def test_byte_pair_encoding(values):
    assert values == [(0, *[hashlib.sha256().hexdigest()] * 2)] * 4
