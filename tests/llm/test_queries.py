"""Test the full-table queries on the provided tables against brute-force reference implementations."""

import hashlib
import zlib

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from lotcast.llm import queries
from tests.abreast import get_job_name, run_selected_jobs
from tests.llm.test_language_model import ReferenceLanguageModel
from tests.llm.test_simhash import reference_simhash, cluster_fingerprints
from tests.llm.test_suffix_dedup import brute_force_dedup


@pytest.fixture(scope="module")
def results(request, spark, small_dir):
    jobs = {
        name: lambda query=query: query(spark, small_dir).collect()
        for name, query in vars(queries).items()
    }
    return run_selected_jobs(request, jobs)


@pytest.fixture
def result(request, results):
    """Return the sorted rows of the query that the test is named after."""
    return sorted(results[get_job_name(request.node)].result())


def pairs(data_dir: str, table: str, column: str) -> list[tuple]:
    return sorted(
        (row["doc_id"], row[column])
        for row in pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    )


def is_held_out(doc_id: int, num_folds: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % num_folds == 2


def test_suffix_dedup(result, small_dir):
    assert result == [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes, _ in brute_force_dedup(
            pairs(small_dir, "documents", "text"), 50
        )
    ]


def test_language_model_scores(result, small_dir):
    docs = pairs(small_dir, "documents", "text")
    reference_model = ReferenceLanguageModel(
        [text for doc_id, text in docs if not is_held_out(doc_id, 7)], 3
    )
    for row, (doc_id, text) in zip(result, docs, strict=True):
        assert (row.held_out, row.train_tokens) == (
            is_held_out(doc_id, 7),
            reference_model.words.total(),
        )
        assert (row.n_tokens, row.n_known, row.base_score, row.score) == pytest.approx(
            reference_model.scores(text), 1e-9
        )


def test_simhash_groups(result, small_dir):
    fingerprints = {
        doc_id: reference_simhash(text)
        for doc_id, text in pairs(small_dir, "documents", "text")
    }
    groups = cluster_fingerprints(set(fingerprints.values()))
    min_doc_ids = {
        group: min(doc_id for doc_id, value in fingerprints.items() if value in group)
        for group in groups.values()
    }
    assert result == [
        (doc_id, f"{value:016x}", min_doc_ids[groups[value]])
        for doc_id, value in fingerprints.items()
    ]


def test_quality_scores(result, small_dir):
    labels = dict(pairs(small_dir, "labels", "quality"))
    assert all(row.held_out == is_held_out(row.doc_id, 4) for row in result)
    holdout_rows = [row for row in result if row.held_out and row.doc_id in labels]
    assert np.mean([row.predicted == labels[row.doc_id] for row in holdout_rows]) > 0.9


def test_nearest_vectors(result, small_dir):
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW embeddings AS FROM '{small_dir}/embeddings.parquet'")
        assert result == sorted(conn.sql(queries.NEAREST_VECTORS_SQL).fetchall())


def test_document_shards(result, small_dir):
    contents = [
        (doc_id, text.encode())
        for doc_id, text in pairs(small_dir, "documents", "text")
    ]
    assert [row[:4] for row in result] == [
        (doc_id, len(data) + 1, zlib.crc32(data), "key") for doc_id, data in contents
    ]
    assert all(row.grown_shard in (row.shard, 8) for row in result)
