"""An interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998), for perplexity scoring.

Spark counts the vocabulary, then the highest-order n-grams, and derives each lower order from the one above.
Every stage is pre-aggregated map-side and partitioned by the hash of the full n-gram, so frequent words and
contexts do not cause skew. No n-grams are pruned. The model is stored as sorted hash arrays, and scoring is
a map-only scan with no shuffle.

Text is tokenized by splitting on ASCII whitespace, lowercasing A-Z and appending an end-of-sequence (EOS)
token. Words and n-grams are identified by 64-bit hashes.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotcast.llm.arrays import (
    expand_ranges,
    mix64,
    lengths_to_offsets,
    run_offsets,
    hashes_to_shards,
    steps,
)
from lotcast.llm.frames import (
    ScratchTable,
    compute_group_count,
    repartition_and_group,
    materialized,
    with_struct_fields,
)
from lotcast.llm.hash_arrays import (
    SHARD_SCHEMA,
    MappedTable,
    WorkerFolder,
    serialize_shard,
    write_shards,
)
from lotcast.llm.parcels import (
    FAN_OUT,
    PARCEL_SCHEMA,
    ShuffleRouter,
    unpack_parcels,
    pack,
    unpack,
)
from lotcast.llm.texts import Texts, Words
from lotcast.sources.files import create_scratch_dir

START_ID, UNKNOWN_ID, FIRST_ID = 0, 1, 2
# The EOS token is the empty string, which never occurs as a word.
END_HASH = np.uint64(xxhash.xxh64_intdigest(b""))
# Discounts for counts of 1, 2 and 3+, used when the corpus is too small or too uniform to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

_COUNT_BATCH_BYTES = 3 << 20
_SCORE_BATCH_BYTES = 2 << 20
_TOKEN_BATCH_SIZE = 3 << 18
_COUNT_STATS = ("size", "total", "n1", "n2", "n3", "n4", "seen")
_SCORE_FIELDS = "n_tokens bigint, n_known bigint, base_score double, score double"


@dataclass(frozen=True)
class KneserNeyModel:
    """Metadata for a trained model: the location of its hash arrays and its corpus-level statistics."""

    folder: str
    arrays: str
    tokens: int
    vocabulary: int
    # Shard counts: the vocabulary first, then each n-gram order starting from 1.
    shards: Sequence[int]
    # The sum of adjusted unigram counts, and the discounted mass reserved for backoff.
    root_total: float
    root_reserve: float

    @property
    def order(self) -> int:
        return len(self.shards) - 1

    @staticmethod
    def load(spark: SparkSession, folder: str) -> KneserNeyModel:
        """Load the model that :func:`train_model` wrote to ``folder``."""
        return KneserNeyModel(
            **json.loads(spark.read.text(f"{folder}/manifest").first()[0])
            | {"folder": folder}
        )


class _TokenBatch:
    """A batch of texts flattened into one ``sequence`` of token ids.

    Each text is left-padded with ``order - 1`` start tokens. ``places`` holds the positions of non-padding tokens.
    """

    def __init__(self, texts: Texts, vocabulary: MappedTable, order: int):
        words = Words.of(texts)
        hashes, codes = words.distinct()
        ids, counts = vocabulary.look_up(np.append(hashes, END_HASH))
        codes = np.insert(codes, words.offsets[1:], len(hashes))
        self.order = order
        self.lengths = words.counts + 1
        self.counts = counts[codes]
        self.places = np.arange(len(codes)) + (expand_ranges(self.lengths)[0] + 1) * (
            order - 1
        )
        self.sequence = np.full(
            len(codes) + len(texts) * (order - 1), START_ID, np.uint32
        )
        self.sequence[self.places] = np.where(counts > 0, ids, UNKNOWN_ID).astype(
            np.uint32
        )[codes]

    def stretches(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded chunks of the sequence, including left context, with their non-padding token positions."""
        for chunk in steps(len(self.places), _TOKEN_BATCH_SIZE):
            positions = self.places[chunk]
            start = positions[0] - self.order + 1
            yield self.sequence[start : positions[-1] + 1], positions - start


def _extend_hashes(hashes: np.ndarray | int, ids: np.ndarray) -> np.ndarray:
    """Extend each n-gram hash by one token. The empty n-gram hashes to 0."""
    return mix64(hashes + ids.astype(np.uint64))


def _hash_ngrams(id_columns: Sequence[np.ndarray]) -> np.ndarray:
    hashes = 0
    for ids in id_columns:
        hashes = _extend_hashes(hashes, ids)
    return hashes


def _sum_by_ngram(
    columns: Sequence[np.ndarray], order: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Group by n-gram (the first ``order`` columns) and sum the other columns. The result is sorted by hash."""
    hashes = _hash_ngrams(columns[:order])
    sort_idx = np.argsort(hashes)
    group_offsets = run_offsets(hashes[sort_idx])
    first_idx = sort_idx[group_offsets[:-1]]
    sums = (
        np.diff(lengths_to_offsets(column[sort_idx])[group_offsets])
        for column in columns[order:]
    )
    downcast_sums = [
        column.astype(np.min_scalar_type(column.max(initial=0))) for column in sums
    ]
    return hashes[first_idx], [
        *(ids[first_idx] for ids in columns[:order]),
        *downcast_sums,
    ]


def _aggregate_and_shard(
    columns: Sequence[np.ndarray], order: int, router: ShuffleRouter
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Aggregate records by n-gram and return their target shards and summed columns."""
    hashes, columns = _sum_by_ngram(columns, order)
    return hashes_to_shards(hashes, router.groups), columns


def _route_ngrams(
    columns: Sequence[np.ndarray], order: int, router: ShuffleRouter
) -> list[pa.RecordBatch]:
    return router.send(
        TaskContext.get().partitionId(), *_aggregate_and_shard(columns, order, router)
    ).to_batches()


def _is_valid_ngram(id_columns: Sequence[np.ndarray]) -> np.ndarray:
    """Return a mask of the n-grams with at most one start token.

    The others exist only to propagate a shorter n-gram's count down to its own order.
    """
    return (
        id_columns[1] != START_ID
        if len(id_columns) > 1
        else np.ones(len(id_columns[0]), bool)
    )


def _build_lower_order_records(
    id_columns: Sequence[np.ndarray], counts: np.ndarray
) -> list[np.ndarray]:
    """Build the next lower order's records: a continuation count per suffix and context statistics per prefix.

    Each record holds its token ids, its count and its context statistics: the total count of the n-grams that
    extend it, and how many of those have a count of 1, 2 and 3+.
    """
    seen = counts > 0
    valid = _is_valid_ngram(id_columns)
    continuations = np.where(valid, 1, counts)[seen]
    totals = counts[seen & valid]
    ids = [
        np.concatenate([suffix[seen], context[seen & valid]])
        for suffix, context in zip(id_columns[1:], id_columns)
    ]
    context_stats = totals, *(
        mask.view(np.uint8) for mask in (totals == 1, totals == 2, totals > 2)
    )
    return [
        *ids,
        np.pad(continuations, (0, len(totals))),
        *(np.pad(x, (len(continuations), 0)) for x in context_stats),
    ]


class _NgramCounts:
    """N-gram counts for one order: a scratch table with one parcel per shard, plus summary statistics."""

    def __init__(self, parcels_df: DataFrame, order: int, router: ShuffleRouter):
        def aggregate_shard(key, table):
            _, columns = _sum_by_ngram(unpack_parcels(table), order)
            counts = columns[order][_is_valid_ngram(columns[:order])]
            stats = (
                len(columns[0]),
                counts.sum(),
                *((counts == n).sum() for n in (1, 2, 3, 4)),
                (counts > 0).sum(),
            )
            summary = {name: [int(value)] for name, value in zip(_COUNT_STATS, stats)}
            return pa.table(
                {
                    "shard": pa.array([key[0].as_py()], pa.int32()),
                    "parcel": [pack(*columns)],
                    **summary,
                }
            )

        schema = "shard int, parcel binary, " + ", ".join(
            f"{name} bigint" for name in _COUNT_STATS
        )
        self.order, self.route = order, router
        parcels_df = router.forwarded(
            parcels_df,
            combine=lambda columns: _aggregate_and_shard(columns, order, router),
        )
        counts_df = repartition_and_group(
            parcels_df, "target", router.groups
        ).applyInArrow(aggregate_shard, schema)
        self.table = ScratchTable(counts_df, f"{order}-grams")
        self.rows = self.table.rows
        self.tally = self.rows.select(
            *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in _COUNT_STATS)
        ).first()

    @property
    def discounts(self) -> np.ndarray:
        return np.array(
            estimate_discounts(
                self.tally.n1, self.tally.n2, self.tally.n3, self.tally.n4
            )
        )

    def lower(self, shard_size: int) -> _NgramCounts:
        order = self.order
        num_shards = compute_group_count(
            self.rows.sparkSession, 2 * self.tally.size, shard_size
        )
        router = replace(self.route, groups=num_shards)

        def derive_lower_order(batches):
            for parcel in (parcel for batch in batches for parcel in batch["parcel"]):
                columns = unpack(parcel.as_py())
                yield from _route_ngrams(
                    _build_lower_order_records(columns[:order], columns[order]),
                    order - 1,
                    router,
                )

        return _NgramCounts(
            self.rows.select("parcel").mapInArrow(derive_lower_order, PARCEL_SCHEMA),
            order - 1,
            router,
        )

    def write(self, path: str, higher_discounts: np.ndarray | None) -> None:
        """Write each n-gram's discounted count and, below the highest order, its context total and backoff mass."""
        order = self.order
        discounts = np.append(0, self.discounts)

        def build_shards(batches):
            for shard, parcel in (
                row for batch in batches for row in zip(batch["shard"], batch["parcel"])
            ):
                columns = unpack(parcel.as_py())
                counts, *context_stats = columns[order:]
                values = [counts - discounts[np.minimum(counts, 3)]]
                if context_stats:
                    values += context_stats[0], sum(
                        d * n for d, n in zip(higher_discounts, context_stats[1:])
                    )
                yield serialize_shard(
                    shard.as_py(),
                    _hash_ngrams(columns[:order]),
                    np.column_stack(values),
                )

        write_shards(
            self.rows.select("shard", "parcel").mapInArrow(build_shards, SHARD_SCHEMA),
            path,
        )


def estimate_discounts(
    n1: int, n2: int, n3: int, n4: int
) -> tuple[float, float, float]:
    """Estimate the discounts for counts of 1, 2 and 3+ from the number of n-grams with each count from 1 to 4."""
    if not (n1 and n2 and n3):
        return FALLBACK_DISCOUNTS
    y = n1 / (n1 + 2 * n2)
    discounts = 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS


def _write_vocabulary(
    texts_df: DataFrame, path: str, shard_size: int
) -> tuple[int, int, int]:
    """Write each token's id and count. Return the total token count, vocabulary size and shard count."""

    def count_words(batches):
        for chunk in (
            chunk
            for batch in batches
            for chunk in Texts.of(batch[0]).in_portions(_COUNT_BATCH_BYTES)
        ):
            hashes, codes = Words.of(chunk).distinct()
            counts = np.append(np.bincount(codes, minlength=len(hashes)), len(chunk))
            yield pa.record_batch(
                {"word": np.append(hashes, END_HASH).view(np.int64), "n": counts}
            )

    counts_df = (
        texts_df.mapInArrow(count_words, "word bigint, n bigint")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )
    counts_df = materialized(counts_df, "vocabulary")
    num_tokens, vocab_size = counts_df.select(
        F.coalesce(F.sum("n"), F.lit(0)), F.count("*")
    ).first()
    num_shards = compute_group_count(texts_df.sparkSession, vocab_size, shard_size)

    def assign_word_ids(key, table):
        hashes = table["word"].to_numpy().view(np.uint64)
        counts = table["n"].to_numpy()
        hashes, counts = np.sort(hashes), counts[np.argsort(hashes)]
        # Frequent words get small ids, which compress well in parcels.
        ids = (
            FIRST_ID
            + np.argsort(np.argsort(-counts, kind="stable")) * num_shards
            + key[0].as_py()
        )
        if ids.max() >= 1 << 32:
            raise OverflowError("The vocabulary does not fit 32-bit ids")
        return pa.table(
            serialize_shard(key[0].as_py(), hashes, np.column_stack([ids, counts]))
        )

    vocab_df = counts_df.withColumn(
        "shard", F.shiftright(F.shiftrightunsigned("word", 32) * num_shards, 32)
    )
    write_shards(
        repartition_and_group(vocab_df, "shard", num_shards).applyInArrow(
            assign_word_ids, SHARD_SCHEMA
        ),
        path,
    )
    return num_tokens, vocab_size, num_shards


def train_model(
    docs: DataFrame,
    order: int = 3,
    folder: str | None = None,
    text_col: str = "text",
    shard_size: int = 600_000,
    fan_out: int = FAN_OUT,
) -> KneserNeyModel:
    """Train a model on all of ``docs`` and write it to ``folder``.

    ``folder`` must be a new directory readable by all executors, and defaults to a scratch directory.

    Null texts are treated as empty (a single EOS token), and rows are not deduplicated. With no input rows,
    the model assigns probability 1 to every token. Each task holds about ``shard_size`` n-grams. With more than
    ``fan_out`` shards, counts are aggregated over multiple shuffle stages. Neither setting affects scores.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    spark = docs.sparkSession
    texts_df = docs.select(F.col(text_col).cast("string"))
    folder = (folder or create_scratch_dir(spark, "language-model")).rstrip("/")
    model_id = uuid.uuid4().hex
    num_tokens, vocab_size, num_vocab_shards = _write_vocabulary(
        texts_df, f"{folder}/{model_id}-0", shard_size
    )
    vocab_folder = WorkerFolder.of(spark, f"{folder}/{model_id}-0")
    router = ShuffleRouter(compute_group_count(spark, num_tokens, shard_size), fan_out)

    def count_ngrams(batches):
        vocabulary = MappedTable(vocab_folder.local(), num_vocab_shards, 2)
        for chunk in (
            chunk
            for batch in batches
            for chunk in Texts.of(batch[0]).in_portions(_COUNT_BATCH_BYTES)
        ):
            for sequence, positions in _TokenBatch(
                chunk, vocabulary, order
            ).stretches():
                id_columns = [
                    sequence[positions - lag] for lag in reversed(range(order))
                ]
                yield from _route_ngrams(
                    [*id_columns, np.ones(len(positions), np.uint8)], order, router
                )

    levels = [
        _NgramCounts(texts_df.mapInArrow(count_ngrams, PARCEL_SCHEMA), order, router)
    ]
    while levels[0].order > 1:
        levels.insert(0, levels[0].lower(shard_size))
    for level, higher_level in zip(reversed(levels), [None, *reversed(levels)]):
        level.write(
            f"{folder}/{model_id}-{level.order}",
            higher_level and higher_level.discounts,
        )
        level.table.discard()

    root_stats = levels[0].tally
    backoff = float(
        levels[0].discounts
        @ [
            root_stats.n1,
            root_stats.n2,
            root_stats.seen - root_stats.n1 - root_stats.n2,
        ]
    )
    shard_counts = [num_vocab_shards, *(level.route.groups for level in levels)]
    model = KneserNeyModel(
        folder,
        model_id,
        num_tokens,
        vocab_size,
        shard_counts,
        root_stats.total,
        backoff,
    )
    spark.range(1, numPartitions=1).select(F.lit(json.dumps(asdict(model)))).write.text(
        f"{folder}/manifest"
    )
    return model


class _Scorer:
    """A task-local scorer backed by the model's lookup tables."""

    def __init__(self, model: KneserNeyModel, folders: Sequence[WorkerFolder]):
        widths = [2, *[3] * (model.order - 1), 1]
        self.model = model
        self.vocabulary, *self.tables = map(
            MappedTable, (folder.local() for folder in folders), model.shards, widths
        )

    def _log_probabilities(
        self, sequence: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return log10 probabilities, interpolating the uniform distribution with each order whose context was seen."""
        probs = np.full(len(positions), 1 / (self.model.vocabulary + 1))
        hashes = 0
        context = (self.model.root_total, self.model.root_reserve)
        for table in self.tables:
            hashes = _extend_hashes(hashes, sequence)
            counts, *context_stats = table.look_up(hashes)
            total, backoff = context
            np.divide(
                counts[positions] + backoff * probs, total, out=probs, where=total > 0
            )
            hashes = np.roll(hashes, 1)
            context = [column[positions - 1] for column in context_stats]
        return np.log10(probs)

    def score(self, texts: Texts) -> pa.StructArray:
        tokens = _TokenBatch(texts, self.vocabulary, self.model.order)
        per_token = {
            "n_known": (tokens.counts > 0).astype(np.int64),
            "base_score": np.log10(
                (tokens.counts + 1) / (self.model.tokens + self.model.vocabulary + 1)
            ),
            "score": np.concatenate(
                [self._log_probabilities(*chunk) for chunk in tokens.stretches()]
            ),
        }
        sums = [
            np.add.reduceat(values, lengths_to_offsets(tokens.lengths)[:-1])
            for values in per_token.values()
        ]
        return pa.StructArray.from_arrays(
            [tokens.lengths, *sums], ["n_tokens", *per_token]
        )


def score_texts(
    docs: DataFrame, model: KneserNeyModel, text_col: str = "text"
) -> DataFrame:
    """Score each text in full, treating null as empty (a single EOS token), and add these columns:

    - ``n_tokens`` and ``n_known``: the total and in-vocabulary token counts;
    - ``score``: the log10 probability of the text, with all out-of-vocabulary words mapped to one unknown token;
    - ``base_score``: the log10 probability under a baseline unigram model with add-one smoothing;
    - ``perplexity``: ``10 ** (-score / n_tokens)``.
    """
    folders = [
        WorkerFolder.of(docs.sparkSession, f"{model.folder}/{model.arrays}-{n}")
        for n in range(model.order + 1)
    ]

    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = _Scorer(model, folders)
        for batch in batches:
            yield from map(
                scorer.score, Texts.of(batch).in_portions(_SCORE_BATCH_BYTES)
            )

    scored_df = with_struct_fields(
        docs, F.arrow_udf(score_batches, _SCORE_FIELDS)(F.col(text_col).cast("string"))
    )
    return scored_df.withColumn(
        "perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens"))
    )
