"""Document quality classification with a byte-level convolutional network."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotcast.llm.byte_network import ByteNetwork, train_network
from lotcast.llm.frames import materialized
from lotcast.llm.texts import Texts

THRESHOLD = 0.7
_BATCH_BYTES = 1 << 20


def sample_labelled_docs(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    most_rows: int,
    most_bytes: int,
    seed: int,
) -> DataFrame:
    """Deterministically sample whole documents within both limits, returning ``rank``, ``text`` and ``label``."""
    valid_labels = (
        labels.filter(F.col(label_col).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(label_col).alias("label"))
    )
    matched_labels = valid_labels.join(docs.select("doc_id").distinct(), "doc_id")
    sampled_labels = matched_labels.orderBy(
        F.xxhash64("doc_id", F.lit(seed)), "doc_id"
    ).limit(most_rows)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    rank = F.xxhash64("doc_id", "text", F.lit(seed)).alias("rank")
    candidates = materialized(
        texts.select(rank, "text", "label").distinct(), "quality-sample"
    )

    sizes = candidates.select("rank", F.octet_length("text").alias("size")).filter(
        F.col("size") <= most_bytes
    )
    cumulative_bytes = F.sum("size").over(Window.orderBy("rank")).alias("so_far")
    within_limits = (
        sizes.orderBy("rank")
        .limit(most_rows)
        .select("rank", cumulative_bytes)
        .filter(F.col("so_far") <= most_bytes)
    )
    return candidates.join(F.broadcast(within_limits), "rank", "left_semi")


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    most_rows: int = 4000,
    most_bytes: int = 32 << 20,
    updates: int = 500,
    seed: int = 0,
) -> ByteNetwork:
    """Train a classifier for the 0/1 ``label_col`` of ``labels`` on the ``text`` of ``docs``, joined on ``doc_id``.

    Spark samples at most ``most_rows`` labelled documents and ``most_bytes`` of text as the training set.
    Text is the only feature. Labels other than 0 or 1, null ids and labels with no matching document are
    ignored, and conflicting labels resolve to 0. Null text is treated as empty. If no document is
    labelled 0, there are no negative examples and every text scores 1.
    """
    sample = (
        sample_labelled_docs(docs, labels, label_col, most_rows, most_bytes, seed)
        .toArrow()
        .sort_by("rank")
    )
    return train_network(
        Texts.of(sample["text"]), sample["label"].to_numpy(), updates, seed
    )


def _predict_probability(network: ByteNetwork, text_col: str):
    def predict_batch(text_array):
        batch_scores = map(
            network.probabilities, Texts.of(text_array).in_portions(_BATCH_BYTES)
        )
        return pa.array(np.concatenate([np.zeros(0), *batch_scores]))

    return F.arrow_udf(predict_batch, "double")(F.col(text_col).cast("string"))


def score_quality(
    docs: DataFrame,
    network: ByteNetwork,
    threshold: float = THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Add ``score``, the full text's probability of label 1, and ``predicted``: 1 if ``score >= threshold``, else 0.

    Requires no shuffle. Empty text is scored normally, and null text is treated as empty.
    """
    scored = docs.withColumn("score", _predict_probability(network, text_col))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_low_quality(
    docs: DataFrame,
    network: ByteNetwork,
    threshold: float = THRESHOLD,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that :func:`score_quality` predicts as 1, with their columns unchanged."""
    return docs.filter(_predict_probability(network, text_col) >= threshold)
