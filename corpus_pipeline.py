"""From raw documents to token ids for training: filter, deduplicate, decontaminate and encode.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the
last preserve the input columns, and each returns an empty DataFrame for empty input.
Run it with ``python corpus_pipeline.py DATA_DIR OUT_DIR``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotcast.llm.decontamination import drop_contaminated
from lotcast.llm.frames import ScratchTable
from lotcast.llm.quality import drop_low_quality
from lotcast.llm.queries import (
    PIECE_MODEL_FILE,
    load_piece_model,
    train_quality_network,
    read_corpus,
    get_tokenizer_path,
)
from lotcast.llm.sentence_pieces import encode_texts
from lotcast.llm.simhash import drop_near_duplicates
from lotcast.llm.suffix_dedup import remove_duplicate_substrings
from lotcast.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on ``labels``. Null text is treated as empty."""
    return drop_low_quality(docs, train_quality_network(docs, sf_dir))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the lowest id in each SimHash cluster. Texts without words form one cluster."""
    return drop_near_duplicates(docs, shingle_words=4, radius=4)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove substrings of 50 bytes or more that appear in an earlier document, and recompute ``n_chars``.

    Documents whose entire text is removed are dropped. Texts that were already empty or null pass through.
    """
    deduped_df = remove_duplicate_substrings(
        docs.select("doc_id", "text", F.struct("*").dropFields("text").alias("others")),
        min_length=50,
    )
    updated_cols = {"text": F.col("text"), "n_chars": F.length("text").cast("bigint")}
    filtered_df = deduped_df.filter("n_bytes = 0 OR text != ''")
    return filtered_df.select(
        *(
            updated_cols.get(name, F.col("others")[name]).alias(name)
            for name in docs.columns
        )
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap a ``benchmark`` item. Empty and null texts never match."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece token ids and a round-trip flag. Null text yields no ids."""
    return encode_texts(docs, load_piece_model()).drop("text")


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", decontaminate),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared scratch directory."""
    get_tokenizer_path(
        PIECE_MODEL_FILE
    )  # Fail fast on a missing setting, rather than after four stages.
    docs = read_corpus(spark, sf_dir, "documents")
    previous_table = None
    for name, stage in STAGES:
        stage_table = ScratchTable(stage(spark, docs, sf_dir), name)
        if previous_table:
            previous_table.discard()
        docs = stage_table.rows
        previous_table = stage_table
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("out_dir", help="a new folder for the encoded documents")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(arguments.out_dir)
