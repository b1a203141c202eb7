"""Remove substrings that already occur in an earlier document, using a distributed suffix array.

A *window* is the first ``min_length`` bytes of a suffix. Its *anchor* (minimizer) is the shorter substring
with the minimum hash, so equal windows have equal anchors. Suffixes are partitioned by anchor, and
consecutive windows that share an anchor are shuffled together as one *run*:

1. Documents are partitioned into blocks of a few megabytes. This is the only shuffle of full texts.
2. Each block counts its anchors. A suffix whose anchor is unique in the corpus cannot match and is not shuffled.
3. The remaining runs are deduplicated within each block and sent to their anchor's shard. A skewed anchor
   would overload its shard, so its windows are partitioned by their own hashes instead.
4. Each shard sorts its suffixes. In a group of equal windows, all but the earliest document's are duplicates.
5. The duplicates are sent back to their source blocks and removed from the text.

Hashes are used only for partitioning and comparison. Every match is verified on the bytes, and none is missed.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lotcast.llm.arrays import (
    expand_ranges,
    mix64,
    lengths_to_offsets,
    iter_batch_ranges,
    run_offsets,
    hashes_to_shards,
    steps,
)
from lotcast.llm.frames import (
    assign_balanced_groups,
    repartition_and_group,
    unique_column_name,
)
from lotcast.llm.parcels import FAN_OUT, PARCEL_SCHEMA, ShuffleRouter, unpack_parcels
from lotcast.llm.suffix_sort import PolynomialPowers, PrefixHashes, sort_suffixes
from lotcast.llm.texts import Texts

LONE, SHARED, CROWDED = 0, 1, 2
# Maximum offset of an anchor within its window. Larger values mean fewer runs but more false-positive candidates.
MAX_REACH = 25
# Windows hashed per batch. Their positions must fit in the low half of a 32-bit rank.
_WINDOWS_PER_SCAN = 1 << 15
_COMBINED_BYTES = 1 << 24
_SORTED_SUFFIXES = 1 << 17
_DEDUP_RESULT_SCHEMA = "n_bytes bigint, removed_spans array<struct<start: bigint, end: bigint>>, kept binary, text string"


class SuffixRuns(NamedTuple):
    """Runs of ``windows`` suffixes beginning at ``start``, whose anchor is at offset ``lead`` and hashes to ``key``."""

    start: np.ndarray
    windows: np.ndarray
    lead: np.ndarray
    key: np.ndarray

    def take(self, selection: np.ndarray | slice) -> SuffixRuns:
        return SuffixRuns(*(column[selection] for column in self))

    @staticmethod
    def joined(chunks: list[SuffixRuns]) -> SuffixRuns:
        empty = SuffixRuns(
            *(np.zeros(0, dtype) for dtype in (np.int64, np.uint8, np.uint8, np.uint64))
        )
        return SuffixRuns(*map(np.concatenate, zip(empty, *chunks)))


def _alternating_mask(bounds: np.ndarray) -> np.ndarray:
    """Build a mask that alternates over the intervals between consecutive ``bounds``, starting with true."""
    return np.repeat(np.arange(len(bounds) - 1) % 2 == 0, np.diff(bounds))


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


class Block:
    """A group of documents sorted by id, so that every pass derives the same runs from it."""

    def __init__(self, table: pa.Table, length: int):
        self.table = table.sort_by([("id", "ascending"), ("text", "ascending")])
        self.texts = Texts.of(self.table["text"])
        self.ids = self.table["id"].fill_null(np.iinfo(np.int64).max).to_numpy()
        self.length = length
        self.reach = min(MAX_REACH, length // 2)

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.texts.offsets, positions, "right") - 1

    def pieces(self) -> SuffixRuns:
        """Return all windows that fit within a single text, grouped into runs that share an anchor."""
        offsets = self.texts.offsets
        polynomial = PolynomialPowers()
        chunks = []
        start_limits = np.maximum(offsets[1:] - self.length + 1, offsets[:-1])
        is_valid_start = _alternating_mask(
            np.append(np.column_stack([offsets[:-1], start_limits]), offsets[-1])
        )
        positions = np.arange(_WINDOWS_PER_SCAN + self.reach, dtype=np.uint32)
        for batch in steps(len(is_valid_start) - self.length + 1, _WINDOWS_PER_SCAN):
            data = self.texts.data[batch.start : batch.stop + self.length - 1]
            hashes = PrefixHashes(data, polynomial).sliding(self.length - self.reach)
            ranks = (hashes >> 48).astype(np.uint32) << 16 | positions[: len(hashes)]
            anchors = np.where(
                is_valid_start[batch],
                _sliding_minimum(ranks, self.reach + 1) & 0xFFFF,
                0xFFFF,
            )
            run_bounds = run_offsets(anchors)
            is_valid_run = is_valid_start[batch][run_bounds[:-1]]
            starts = run_bounds[:-1][is_valid_run]
            window_counts = np.diff(run_bounds)[is_valid_run].astype(np.uint8)
            anchor_pos = anchors[starts]
            chunks.append(
                SuffixRuns(
                    starts + batch.start,
                    window_counts,
                    (anchor_pos - starts).astype(np.uint8),
                    mix64(hashes[anchor_pos]),
                )
            )
        return SuffixRuns.joined(chunks)

    def candidates(self, anchor_statuses: pa.Table) -> SuffixRuns:
        """Return runs whose anchor is not unique. Runs with a skewed anchor are split into separately keyed windows."""
        runs = self.pieces()
        if not len(runs.key):
            return runs
        shards, statuses = unpack_parcels(anchor_statuses)
        status_by_anchor = statuses[np.argsort(shards, kind="stable")]
        run_statuses = status_by_anchor[np.unique(runs.key, return_inverse=True)[1]]
        skewed_runs = runs.take(run_statuses == CROWDED)
        run_indices, positions = expand_ranges(skewed_runs.windows)
        starts = skewed_runs.start[run_indices] + positions
        windows = sliding_window_view(self.texts.data, self.length)
        weights = mix64(np.arange(self.length))
        chunks = [runs.take(run_statuses == SHARED)]
        for batch in steps(len(starts), _WINDOWS_PER_SCAN):
            ones = np.ones(batch.stop - batch.start, np.uint8)
            chunks.append(
                SuffixRuns(
                    starts[batch],
                    ones,
                    ones - 1,
                    mix64(windows[starts[batch]] @ weights),
                )
            )
        runs = SuffixRuns.joined(chunks)
        return runs.take(np.argsort(runs.start, kind="stable"))

    def bytes_of(self, runs: SuffixRuns) -> Texts:
        width = self.length + self.reach
        lengths = runs.windows.astype(np.int64) + self.length - 1
        rows = sliding_window_view(np.pad(self.texts.data, (0, width)), width)[
            runs.start
        ]
        in_run = np.tri(self.reach + 1, width, self.length - 1, bool)[runs.windows - 1]
        return Texts(rows[in_run], lengths_to_offsets(lengths))

    def leaders(self, runs: SuffixRuns) -> np.ndarray:
        """Return the index of each run's canonical copy: either the run itself or an earlier identical run."""
        canonical = np.arange(len(runs.key))
        for batch in steps(len(canonical), _COMBINED_BYTES // self.length + 1):
            codes = (
                self.bytes_of(runs.take(batch))
                .to_arrow()
                .dictionary_encode()
                .indices.to_numpy()
            )
            canonical[batch] = (
                batch.start + run_offsets(np.maximum.accumulate(codes))[codes]
            )
        return canonical


@dataclass(frozen=True)
class _DedupTasks:
    """The per-block and per-shard deduplication stages. There are ``route.groups`` blocks and as many shards."""

    length: int
    route: ShuffleRouter
    crowd: int

    def _send(
        self, key: tuple, targets: np.ndarray, *columns: np.ndarray | Texts
    ) -> pa.Table:
        """Send records to ``targets``, prepending the sender's id as the first column."""
        sender = key[0].as_py()
        return self.route.send(
            sender, targets, [np.full(len(targets), sender, np.uint32), *columns]
        )

    def count_anchors(self, key: tuple, docs: pa.Table) -> pa.Table:
        anchors, counts = np.unique(
            Block(docs, self.length).pieces().key, return_counts=True
        )
        # The shard implies the high bits. Collisions in the low bits only cause some extra sorting.
        columns = anchors.astype(np.uint32), counts.astype(np.uint32)
        return self._send(key, hashes_to_shards(anchors, self.route.groups), *columns)

    def judge_anchors(self, key: tuple, messages: pa.Table) -> pa.Table:
        block_ids, anchors, counts = unpack_parcels(messages)
        anchor_indices = np.unique(anchors, return_inverse=True)[1]
        totals = np.bincount(anchor_indices, counts)[anchor_indices]
        statuses = np.select(
            [totals == 1, totals <= self.crowd], [LONE, SHARED], CROWDED
        ).astype(np.uint8)
        return self._send(key, block_ids, statuses)

    def send_pieces(
        self, key: tuple, docs: pa.Table, anchor_statuses: pa.Table
    ) -> pa.Table:
        block = Block(docs, self.length)
        runs = block.candidates(anchor_statuses)
        run_indices = np.flatnonzero(block.leaders(runs) == np.arange(len(runs.key)))
        run_indices = run_indices[np.argsort(runs.key[run_indices])]
        canonical_runs = runs.take(run_indices)
        doc_ids = block.ids[block.rows_at(canonical_runs.start)]
        texts = block.bytes_of(canonical_runs)
        columns = (
            run_indices.astype(np.uint32),
            doc_ids,
            canonical_runs.key.astype(np.uint32),
            canonical_runs.lead,
            texts,
        )
        return self._send(
            key, hashes_to_shards(canonical_runs.key, self.route.groups), *columns
        )

    def find_repeats(self, key: tuple, messages: pa.Table) -> pa.Table:
        """Find each run's first and last windows that occur in an earlier document, and send them to its block."""
        block_ids, run_indices, doc_ids, keys, anchor_offsets, texts = unpack_parcels(
            messages
        )
        key_order = np.argsort(keys)
        window_counts = (texts.lengths - self.length + 1).astype(np.uint8)
        texts = texts.take(key_order)
        key_bounds = run_offsets(keys[key_order])
        polynomial = PolynomialPowers()
        first_dups, last_dups = np.zeros((2, len(run_indices)), np.int8)
        for start, stop in iter_batch_ranges(
            lengths_to_offsets(window_counts[key_order])[key_bounds], _SORTED_SUFFIXES
        ):
            batch = key_order[key_bounds[start] : key_bounds[stop]]
            batch_texts = texts.between(key_bounds[start], key_bounds[stop])
            runs = SuffixRuns(
                batch_texts.offsets[:-1],
                window_counts[batch],
                anchor_offsets[batch],
                keys[batch],
            )
            first_dups[batch], last_dups[batch] = self._repeated_windows(
                batch_texts.data, runs, doc_ids[batch], polynomial
            )
        matched = np.flatnonzero(last_dups >= 0)
        return self._send(
            key,
            block_ids[matched],
            run_indices[matched],
            first_dups[matched],
            last_dups[matched],
        )

    def _repeated_windows(
        self,
        data: np.ndarray,
        runs: SuffixRuns,
        doc_ids: np.ndarray,
        polynomial: PolynomialPowers,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find each run's first and last duplicate windows, using a suffix array bucketed by anchor key and offset."""
        run_indices, positions = expand_ranges(runs.windows)
        buckets = (runs.key.astype(np.int64) << 8 | runs.lead)[run_indices] - positions
        bucket_order = np.argsort(buckets)
        starts = (runs.start[run_indices] + positions)[bucket_order]
        bucket_sizes = np.diff(run_offsets(buckets[bucket_order]))
        order, lcp = sort_suffixes(data, starts, bucket_sizes, self.length, polynomial)

        suffix_array = bucket_order[order]
        suffix_doc_ids = doc_ids[run_indices[suffix_array]]
        is_group_start = lcp < self.length
        min_doc_ids = np.minimum.reduceat(
            suffix_doc_ids, np.flatnonzero(is_group_start)
        )[np.cumsum(is_group_start) - 1]
        is_duplicate = np.empty(len(run_indices), bool)
        is_duplicate[suffix_array] = suffix_doc_ids > min_doc_ids
        run_starts = lengths_to_offsets(runs.windows)[:-1]
        first_dups = np.minimum.reduceat(
            np.where(is_duplicate, positions, MAX_REACH), run_starts
        )
        return first_dups, np.maximum.reduceat(
            np.where(is_duplicate, positions, -1), run_starts
        )

    def _spans(
        self, block: Block, anchor_statuses: pa.Table, duplicates: pa.Table
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge duplicate windows into maximal byte spans and return their start and end offsets in the block."""
        runs = block.candidates(anchor_statuses)
        canonical = block.leaders(runs)
        rows = block.rows_at(runs.start)
        first_dups, last_dups = np.full((2, len(canonical)), -1)
        if len(duplicates):
            _, run_indices, *dup_bounds = unpack_parcels(duplicates)
            first_dups[run_indices], last_dups[run_indices] = dup_bounds
        in_later_doc = block.ids[rows] > block.ids[rows[canonical]]
        first_dups = np.where(in_later_doc, 0, first_dups[canonical])
        last_dups = np.where(in_later_doc, runs.windows - 1, last_dups[canonical])
        # All windows in a run overlap, so the first and last duplicates cover every byte between them.
        has_dups = last_dups >= 0
        starts = (runs.start + first_dups)[has_dups]
        ends = (runs.start + last_dups + self.length)[has_dups]
        rows = rows[has_dups]
        is_boundary = np.ones(len(starts) + 1, bool)
        is_boundary[1:-1] = (starts[1:] > ends[:-1]) | (rows[1:] != rows[:-1])
        return starts[is_boundary[:-1]], ends[is_boundary[1:]]

    def cut_repeats(self, docs: pa.Table, responses: pa.Table) -> pa.Table:
        block = Block(docs, self.length)
        is_status = responses["is_verdict"].to_numpy()
        starts, ends = self._spans(
            block, responses.filter(is_status), responses.filter(~is_status)
        )

        texts, rows = block.texts, block.rows_at(starts)
        spans = pa.StructArray.from_arrays(
            [starts - texts.offsets[rows], ends - texts.offsets[rows]], ["start", "end"]
        )
        span_offsets = np.searchsorted(starts, texts.offsets).astype(np.int32)
        deduped_text = _remove_spans(
            texts, *_expand_to_char_boundaries(texts, starts, ends)
        ).view(pa.string())
        fields = {
            "n_bytes": pa.array(texts.lengths),
            "removed_spans": pa.ListArray.from_arrays(span_offsets, spans),
            "kept": _remove_spans(texts, starts, ends),
            "text": pc.if_else(
                block.table["text"].is_null().combine_chunks(), None, deduped_text
            ),
        }
        return pa.table(
            {
                "row": block.table["row"],
                "cut": pa.StructArray.from_arrays(fields.values(), list(fields)),
            }
        )


def _remove_spans(texts: Texts, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Remove the spans and return binary values. Spans must be sorted, non-overlapping and each within one text."""
    keep_mask = _alternating_mask(
        np.concatenate(
            [[0], np.column_stack([starts, ends]).ravel(), texts.offsets[-1:]]
        )
    )
    removed_before = lengths_to_offsets(ends - starts)[
        np.searchsorted(starts, texts.offsets)
    ]
    return (
        Texts(texts.data[keep_mask], texts.offsets - removed_before)
        .to_arrow()
        .cast(pa.binary())
    )


def _expand_to_char_boundaries(
    texts: Texts, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand spans to UTF-8 character boundaries, by at most three bytes on each side."""
    next_rows = np.searchsorted(texts.offsets, starts, "right")
    for _ in range(3):
        starts = starts - (
            (texts.data[starts] & 0xC0 == 0x80)
            & (starts > texts.offsets[next_rows - 1])
        )
        ends = ends + (
            (texts.data.take(ends, mode="clip") & 0xC0 == 0x80)
            & (ends < texts.offsets[next_rows])
        )
    return np.maximum(starts, np.append(0, ends)[:-1]), ends


def remove_duplicate_substrings(
    docs: DataFrame,
    min_length: int = 50,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_bytes: int = 4 << 20,
    crowd: int = 1 << 16,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Remove every substring of ``min_length`` UTF-8 bytes that also occurs in a document with a smaller id.

    Substrings are matched against the original input and never cross documents. ``text_col`` is replaced with
    the remaining text, excluding partially removed characters. These columns are added:

    - ``n_bytes``: the size of the input text;
    - ``removed_spans``: the maximal removed spans, as byte offsets ``start`` and ``end`` (exclusive);
    - ``kept``: the exact remaining bytes.

    A null text has zero bytes and stays null. Duplicates within a document, or among rows with the same id,
    are retained. Null ids sort last.

    A task holds about ``block_bytes`` of text at a time and never splits a text; copies of a text are distributed
    across blocks, even if they share an id. ``crowd`` is the skew threshold: an anchor that occurs more often is
    distributed across all shards. With more than ``fan_out`` blocks, runs need an extra shuffle to reach their
    shard. None of these three settings affects the result.
    """
    if min_length < 2:
        raise ValueError("min_length must be at least 2")
    nested = docs.select(
        F.col(id_col).cast("bigint").alias("id"),
        F.col(text_col).cast("string").alias("text"),
        F.struct("*").withField(text_col, F.lit("")).alias("row"),
    )
    row_size = F.coalesce(F.octet_length("text"), F.lit(0)) + min_length
    assigned, num_groups = assign_balanced_groups(
        nested, F.xxhash64("id", "text"), row_size, block_bytes, "block"
    )
    blocks = repartition_and_group(assigned, "block", num_groups)
    router = ShuffleRouter(num_groups, fan_out)
    tasks = _DedupTasks(min_length, router, crowd)

    def group_by_target(messages: DataFrame):
        return repartition_and_group(messages, "target", num_groups)

    def apply_and_route(grouped, task) -> DataFrame:
        return router.forwarded(grouped.applyInArrow(task, PARCEL_SCHEMA))

    anchor_counts = apply_and_route(
        blocks, lambda key, rows: tasks.count_anchors(key, rows)
    )
    anchor_statuses = apply_and_route(
        group_by_target(anchor_counts), lambda key, rows: tasks.judge_anchors(key, rows)
    )
    runs = apply_and_route(
        blocks.cogroup(group_by_target(anchor_statuses)),
        lambda key, rows, messages: tasks.send_pieces(key, rows, messages),
    )
    duplicates = apply_and_route(
        group_by_target(runs), lambda key, rows: tasks.find_repeats(key, rows)
    )
    responses = anchor_statuses.withColumn("is_verdict", F.lit(True)).union(
        duplicates.withColumn("is_verdict", F.lit(False))
    )
    schema = (
        StructType()
        .add("row", assigned.schema["row"].dataType)
        .add("cut", StructType.fromDDL(_DEDUP_RESULT_SCHEMA))
    )
    result = blocks.cogroup(group_by_target(responses)).applyInArrow(
        lambda rows, messages: tasks.cut_repeats(rows, messages), schema
    )

    result_col = unique_column_name(docs)
    added_cols = {
        name: F.col(result_col)[name] for name in ("n_bytes", "removed_spans", "kept")
    }
    flattened = result.select("row.*", F.col("cut").alias(result_col))
    return flattened.withColumns(
        {text_col: F.col(result_col)["text"], **added_cols}
    ).drop(result_col)
