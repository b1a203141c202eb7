"""Tests for the Kneser-Ney model against a dictionary-based reference implementation."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from lotcast.llm.language_model import (
    FALLBACK_DISCOUNTS,
    KneserNeyModel,
    estimate_discounts,
    score_texts,
    train_model,
)
from tests.llm.corpus import DOCS_SCHEMA, make_edge_case_rows, random_text, words_of

START, END = "start", "end"


class ReferenceLanguageModel:
    def __init__(self, texts, order):
        sentences = [[START, *words_of(text), END] for text in texts]
        self.order = order
        self.words = Counter(word for sentence in sentences for word in sentence[1:])
        counts = Counter(
            tuple(s[max(n - order, 0) : n])
            for s in sentences
            for n in range(2, len(s) + 1)
        )
        for length in range(order, 1, -1):
            counts.update([ngram[1:] for ngram in counts if len(ngram) == length])
        counts_of_counts = Counter(
            (len(ngram), count) for ngram, count in counts.items()
        )
        discounts = [
            estimate_discounts(*(counts_of_counts[n, k] for k in (1, 2, 3, 4)))
            for n in range(order + 1)
        ]
        self.kept = defaultdict(float)
        self.total = Counter()
        self.reserve = defaultdict(float)
        for ngram, count in counts.items():
            discount = discounts[len(ngram)][min(count, 3) - 1]
            self.kept[ngram] = count - discount
            self.total[ngram[:-1]] += count
            self.reserve[ngram[:-1]] += discount

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.words) + 1)
        backoff_prob = self.probability(ngram[1:])
        total = self.total[ngram[:-1]]
        return (
            (self.kept[ngram] + self.reserve[ngram[:-1]] * backoff_prob) / total
            if total
            else backoff_prob
        )

    def scores(self, text):
        tokens = [START, *words_of(text), END]
        smoothed_total = self.words.total() + len(self.words) + 1
        ngrams = [
            tuple(tokens[max(n - self.order, 0) : n]) for n in range(2, len(tokens) + 1)
        ]
        counts = [self.words[token] for token in tokens[1:]]
        base_score = sum(math.log10((count + 1) / smoothed_total) for count in counts)
        return (
            len(counts),
            sum(map(bool, counts)),
            base_score,
            sum(math.log10(self.probability(ngram)) for ngram in ngrams),
        )


TRAINING = [
    *((n, random_text(n, n % 60, syllables=1 + n % 3)) for n in range(200)),
    *make_edge_case_rows(),
]
HELD_OUT = [
    (500, random_text(500, 300, syllables=2)),
    (501, "never seen words KA lo"),
    (502, random_text(502, 50, syllables=5)),
]


def assert_scores_match(scored_df, reference):
    for row in scored_df.collect():
        assert (row.n_tokens, row.n_known, row.base_score, row.score) == pytest.approx(
            reference.scores(row.text), 1e-9
        )
        assert row.perplexity == pytest.approx(10 ** (-row.score / row.n_tokens))


def test_discounts_match_published_formula():
    assert estimate_discounts(100, 50, 20, 10) == pytest.approx((0.5, 1.4, 2.0))
    assert (
        estimate_discounts(5, 0, 1, 1)
        == estimate_discounts(100, 1, 50, 1)
        == FALLBACK_DISCOUNTS
    )


def test_reference_probabilities_sum_to_one_for_each_context():
    model = ReferenceLanguageModel([text for _, text in TRAINING], 3)
    for context in [
        (START,),
        (START, b"ka"),
        (b"ka", b"lo"),
        (b"?", b"lo"),
        (b"ka", b"?"),
    ]:
        assert sum(
            model.probability((*context, word)) for word in [*model.words, b"?"]
        ) == pytest.approx(1)


def test_trigram_scores_match_reference(frame):
    model = train_model(frame(TRAINING, DOCS_SCHEMA), shard_size=6000)
    reference = ReferenceLanguageModel([text for _, text in TRAINING], 3)
    assert (model.tokens, model.vocabulary) == (
        reference.words.total(),
        len(reference.words),
    )
    docs_df = frame(TRAINING + HELD_OUT, DOCS_SCHEMA).withColumns(
        {"score": F.lit("clash"), "added": F.lit(1)}
    )
    assert_scores_match(score_texts(docs_df, model), reference)
    assert score_texts(frame([], DOCS_SCHEMA), model).collect() == []


def test_scores_match_reference_with_multi_stage_aggregation(frame):
    model = train_model(
        frame(TRAINING, DOCS_SCHEMA).repartition(5, "doc_id"),
        shard_size=6000,
        fan_out=3,
    )
    reference = ReferenceLanguageModel([text for _, text in TRAINING], 3)
    assert min(model.shards[1:]) > 3
    assert_scores_match(
        score_texts(frame(TRAINING + HELD_OUT, DOCS_SCHEMA), model), reference
    )


def test_four_gram_model_loaded_from_remote_storage_matches_reference(
    spark, frame, tmp_path
):
    spark.sparkContext._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.models.link./all", tmp_path.as_uri()
    )
    train_model(
        frame(TRAINING[:200], DOCS_SCHEMA), order=4, folder="viewfs://models/all/new"
    )
    scored_df = score_texts(
        frame(TRAINING[:20] + HELD_OUT, DOCS_SCHEMA),
        KneserNeyModel.load(spark, "viewfs://models/all/new"),
    )
    assert_scores_match(
        scored_df, ReferenceLanguageModel([text for _, text in TRAINING[:200]], 4)
    )


def test_model_trained_on_empty_corpus_has_no_known_tokens(frame):
    (row,) = score_texts(
        frame(HELD_OUT[1:2], DOCS_SCHEMA), train_model(frame([], DOCS_SCHEMA), order=2)
    ).collect()
    assert (row.n_tokens, row.n_known, row.base_score, row.score) == (6, 0, 0, 0)
