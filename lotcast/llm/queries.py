"""Queries that run each operator on its full input table in a data directory, using production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotcast.llm.byte_network import ByteNetwork
from lotcast.llm.byte_pairs import Vocabulary, encode_bytes
from lotcast.llm.decontamination import flag_contamination
from lotcast.llm.frames import join_results, same_name_keys
from lotcast.llm.language_model import score_texts, train_model
from lotcast.llm.merges import PieceModel
from lotcast.llm.prefix_trie import PrefixTrie, build_trie
from lotcast.llm.quality import score_quality, train_classifier
from lotcast.llm.sentence_pieces import encode_texts
from lotcast.llm.sharding import assign_shards, rendezvous_shard
from lotcast.llm.simhash import find_near_duplicate_groups
from lotcast.llm.structure_repair import Repairs, repair_conversations
from lotcast.llm.suffix_dedup import remove_duplicate_substrings
from lotcast.llm.turns import hash_ordered_values
from lotcast.llm.vector_search import build_index, quantize_vectors, top_k

PIECE_MODEL_FILE = "piece_bpe_32k.model"
BYTE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
SHARD_WEIGHTS = (1.0,) * 8

# Brute-force DuckDB equivalent of :func:`nearest_vectors`, assuming all vectors have the same dimension.
NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON v.vec_id <> q.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores
QUALIFY rank <= 10
"""


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir``, which defaults to the TOKENIZER_DIR environment variable."""
    if not (directory := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(
            f"Give the folder that holds {name}, or set TOKENIZER_DIR to it"
        )
    return os.path.join(directory, name)


def load_piece_model(tokenizer_dir: str | None = None) -> PieceModel:
    """Load the SentencePiece model from the tokenizer directory."""
    return PieceModel.load(get_tokenizer_path(PIECE_MODEL_FILE, tokenizer_dir))


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus(spark, data_dir, "documents").select("doc_id", "text")


def _is_held_out(n_folds: int) -> Column:
    """Flag rows in the held-out evaluation fold. Rows with a null id are never held out."""
    return (
        (F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds)
        .eqNullSafe(2)
        .alias("held_out")
    )


def train_quality_network(docs: DataFrame, data_dir: str) -> ByteNetwork:
    """Train the quality classifier on the labelled ``docs``, excluding the held-out fold."""
    return train_classifier(
        docs,
        read_corpus(docs.sparkSession, data_dir, "labels").filter(~_is_held_out(4)),
    )


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove substrings of 50+ bytes seen in earlier documents; return removal counts and a hash of the remainder."""
    removed_bytes = F.aggregate(
        "removed_spans",
        F.lit(0).cast("bigint"),
        lambda total, span: total + span.end - span.start,
    )
    return remove_duplicate_substrings(_read_texts(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        F.size("removed_spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def piece_encoding(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids with 10% BPE dropout, and flag whether it round-trips."""
    return encode_texts(
        _read_texts(spark, data_dir), load_piece_model(tokenizer_dir)
    ).drop("text")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability and perplexity under a trigram model trained on 6/7 of the corpus."""
    docs = _read_texts(spark, data_dir)
    model = train_model(docs.filter(~_is_held_out(7)))
    train_tokens = F.lit(model.tokens).cast("bigint").alias("train_tokens")
    return score_texts(docs, model).select(
        "doc_id",
        _is_held_out(7),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its connected component of near-duplicates."""
    groups = find_near_duplicate_groups(_read_texts(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 other vectors by inner product for each vector whose id is divisible by 100."""
    vectors = quantize_vectors(read_corpus(spark, data_dir, "embeddings"))
    return top_k(
        build_index(vectors), vectors.filter("id % 100 = 0")
    ).withColumnRenamed("id", "vec_id")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, training on 3/4 of the labels."""
    docs = _read_texts(spark, data_dir)
    return score_quality(docs, train_quality_network(docs, data_dir)).select(
        "doc_id", _is_held_out(4), "score", "predicted"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot across eight equal shards, and its shard if a ninth were added."""
    content = F.coalesce("text", F.lit("")).cast("binary")
    metadata_cols = {
        "size": F.octet_length(content).cast("bigint") + 1,
        "text_crc32": F.crc32(content),
        "law": F.lit("key"),
    }
    docs = _read_texts(spark, data_dir).withColumns(metadata_cols).drop("text")
    rebalanced_shard = rendezvous_shard("doc_id", (*SHARD_WEIGHTS, 1.0))
    return assign_shards(docs, "doc_id", SHARD_WEIGHTS).withColumn(
        "grown_shard", rebalanced_shard
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag and measure each document's benchmark contamination, allowing two substitutions per 13-word window."""
    flagged = flag_contamination(
        _read_texts(spark, data_dir), read_corpus(spark, data_dir, "benchmark")
    )
    return flagged.select(
        "doc_id", "contaminated", "overlap_words", "n_items", "first_item"
    )


def byte_pair_encoding(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count, with hashes of the token ids and decoded bytes."""
    vocabulary = Vocabulary.load(get_tokenizer_path(BYTE_RANKS_FILE, tokenizer_dir))
    ids_hash = F.sha2(
        F.array_join(F.col("token_ids").cast("array<string>"), ","), 256
    ).alias("ids_sha256")
    encoded = encode_bytes(_read_texts(spark, data_dir), vocabulary, decode=True)
    return encoded.select(
        "doc_id", "n_tokens", ids_hash, F.sha2("decoded", 256).alias("decoded_sha256")
    )


def _with_digest(df: DataFrame, digests: DataFrame, key: str, name: str) -> DataFrame:
    empty_digest = F.sha2(F.lit(""), 256)
    return (
        join_results(df, digests, same_name_keys(key))
        .withColumn(name, F.coalesce("sha256", empty_digest))
        .drop("sha256")
    )


def summarize_trie(trie: PrefixTrie) -> DataFrame:
    """Return each node's statistics and a hash of the ids of the conversations that end there."""
    end_digests = hash_ordered_values(
        trie.ends, "node", "conv_id", F.col("conv_id"), ","
    )
    return _with_digest(trie.nodes, end_digests, "node", "ends_sha256").drop(
        "node", "digest"
    )


def summarize_repairs(repairs: Repairs) -> DataFrame:
    """Return each conversation's faults and repair, with a hash of its repaired turns as ``role:text`` lines."""
    turn_digests = hash_ordered_values(
        repairs.turns, "conv_id", "position", F.concat_ws(":", "role", "text"), "\n"
    )
    return _with_digest(repairs.report, turn_digests, "conv_id", "repaired_sha256")


def conversation_trie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each distinct conversation prefix: the conversations that share it and the words saved by reuse."""
    return summarize_trie(build_trie(read_corpus(spark, data_dir, "conversations")))


def conversation_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation's faults and the minimum-cost edits that make user and assistant turns alternate."""
    return summarize_repairs(
        repair_conversations(read_corpus(spark, data_dir, "conversations"))
    )
