"""Detect benchmark passages in training documents, using spaced seeds to tolerate word substitutions.

A mask such as ``111001011`` hashes the words at its ones and ignores those at its zeros (Ma, Tromp and Li,
2002). Masks are validated to be *lossless*: wherever the allowed substitutions fall in a window, at least
one mask placement avoids them all. Training and benchmark seeds are joined on their hashes, and the windows
around each hit are then verified. Items shorter than the window use separate masks.

Two windows match if and only if they are equal after masking the same few positions in both. Each distinct
window is therefore verified by looking up its masked variants, so a passage shared by m documents and n items
costs O(m + n) rather than O(m * n).

Before the join, a fixed-size Bloom filter drops training seeds that cannot match any benchmark seed, which is
nearly all of them. A larger benchmark only increases the filter's false positive rate.
"""

from __future__ import annotations

import string
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotcast.llm.arrays import mix64, steps
from lotcast.llm.frames import (
    join_results,
    salted_left_join,
    materialized,
    unique_column_name,
)
from lotcast.llm.texts import Texts, Words

# Words are separated by any non-alphanumeric ASCII character, and by non-ASCII punctuation, symbols and spaces.
_WORD_BYTES = (string.ascii_letters + string.digits).encode()
_NORMALIZATION_TABLE = bytes(
    value if value > 127 or value in _WORD_BYTES else ord(" ") for value in range(256)
)
_NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7F\pL\pN\pM]"
# These scripts do not separate words with spaces, so each character is treated as a word.
_UNSPACED_SCRIPT_PATTERN = (
    r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])"
)

# Address width of the Bloom filter. With one 64-bit block per address, the filter takes 8 MB.
_BLOOM_ADDRESS_BITS = 20
_PADDING_HASH = 0
_BATCH_BYTES = 1 << 19
_SEED_BATCH_SIZE = 1 << 14
_SEED_FIELDS = "seed bigint, length int, start int, context array<bigint>"


@dataclass(frozen=True)
class SpacedSeeds:
    """An overlap rule (``window`` words with at most ``substitutions`` mismatches) and the masks used to apply it.

    Shorter items must match in full, with the allowed substitutions scaled proportionally and rounded down. Items
    with fewer than ``least_words`` words are skipped; see :func:`find_skipped_items`.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("11110111", "110011111", "11101001011")
    least_words: int = 1

    def __post_init__(self):
        if not all(
            set(mask) <= {"0", "1"} and "1" in mask and len(mask) <= self.window
            for mask in self.masks
        ):
            raise ValueError("A mask is made of ones and zeros, and fits the window")
        shifts = [
            (mask, shift)
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        placements = [
            {shift + pos for pos in _get_match_positions(mask)}
            for mask, shift in shifts
        ]
        for replaced in combinations(range(self.window), self.substitutions):
            if not any(positions.isdisjoint(replaced) for positions in placements):
                raise ValueError(
                    f"The masks would miss a window with substitutions at {replaced}"
                )

    @property
    def margin(self) -> int:
        """The maximum offset of a seed from the start of a window that contains it."""
        return self.window - min(map(len, self.masks))

    def tolerated(self, length: int) -> int:
        """Return the number of substitutions allowed in a window of ``length`` words."""
        return length * self.substitutions // self.window

    def masks_for(self, length: int) -> tuple[str, ...]:
        """Return the masks for ``length``. Short windows use k + 1 disjoint masks, so one avoids all k substitutions."""
        if length == self.window:
            return self.masks
        num_masks = self.tolerated(length) + 1
        return tuple(
            "".join("01"[pos % num_masks == i] for pos in range(length))
            for i in range(num_masks)
        )


def _get_match_positions(mask: str) -> list[int]:
    return [pos for pos, bit in enumerate(mask) if bit == "1"]


def _locate_bloom_bits(seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each seed's Bloom filter block address and a mask of the two bits it sets in that block."""
    one = np.uint64(1)
    return (seeds >> 64 - _BLOOM_ADDRESS_BITS).view(np.int64), one << (
        seeds >> 32 & 63
    ) | one << (seeds >> 38 & 63)


def _iter_word_batches(texts: pa.Array) -> Iterator[Words]:
    """Yield normalized words in batches, never splitting a text across batches."""
    for chunk in Texts.of(texts).in_portions(_BATCH_BYTES):
        lowered = pc.utf8_lower(chunk.to_arrow().view(pa.large_string()))
        spaced = pc.replace_substring_regex(lowered, _UNSPACED_SCRIPT_PATTERN, r" \1 ")
        yield Words.of(
            Texts.of(
                pc.replace_substring_regex(spaced, _NON_ASCII_SEPARATOR_PATTERN, " ")
            ),
            _NORMALIZATION_TABLE,
        )


def _iter_seed_batches(
    rule: SpacedSeeds,
    lengths: Collection[int],
    passing: Broadcast | None,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the seeds of the ``text`` column for the given window ``lengths``, with their ``owner`` and context words.

    ``passing`` is an optional broadcast Bloom filter that seeds must pass. Without it, the texts are treated as
    benchmark items, each with a single window length.
    """
    context_offsets = np.arange(-rule.margin, rule.window)
    bloom_filter = passing and passing.value
    masks = [
        (length, mask_idx, mask)
        for length in lengths
        for mask_idx, mask in enumerate(rule.masks_for(length))
    ]
    for batch in batches:
        row_offset = 0
        for words in _iter_word_batches(batch["text"]):
            hashes, counts = np.take(*words.distinct()), words.counts
            for length, mask_idx, mask in masks:
                weights = mix64(np.arange(length) + (length << 40 | mask_idx << 20)) | 1
                for span in steps(len(hashes) - len(mask) + 1, _SEED_BATCH_SIZE):
                    seeds = sum(
                        hashes[pos:][span] * weights[pos]
                        for pos in _get_match_positions(mask)
                    )
                    starts = np.arange(span.start, span.stop)
                    if passing:
                        addresses, bits = _locate_bloom_bits(seeds)
                        starts = starts[bloom_filter[addresses] & bits == bits]
                    rows = np.searchsorted(words.offsets, starts, "right") - 1
                    is_valid = starts + len(mask) <= words.offsets[rows + 1]
                    if not passing:
                        is_valid &= np.minimum(counts[rows], rule.window) == length
                    if not is_valid.any():
                        continue
                    starts, rows = starts[is_valid], rows[is_valid]
                    idx = starts[:, None] + context_offsets
                    in_bounds = (idx >= words.offsets[rows, None]) & (
                        idx < words.offsets[rows + 1, None]
                    )
                    context = np.where(
                        in_bounds, hashes.take(idx, mode="clip"), _PADDING_HASH
                    ).view(np.int64)
                    yield pa.record_batch(
                        {
                            "owner": batch["owner"].take(row_offset + rows),
                            "seed": seeds[starts - span.start].view(np.int64),
                            "length": np.full(len(rows), length, np.int32),
                            "start": (starts - words.offsets[rows]).astype(np.int32),
                            "context": pa.ListArray.from_arrays(
                                range(0, idx.size + 1, len(context_offsets)),
                                context.ravel(),
                            ),
                        }
                    )
            row_offset += len(counts)


def _to_valid_utf8(name: str) -> Column:
    return F.make_valid_utf8(F.col(name).cast("string"))


def _extract_seeds(
    rows: DataFrame, owner: Column, text_col: str, *seed_args
) -> DataFrame:
    texts = rows.select(owner.alias("owner"), _to_valid_utf8(text_col).alias("text"))
    schema = f"owner {texts.schema['owner'].dataType.simpleString()}, {_SEED_FIELDS}"
    return materialized(
        texts.mapInArrow(partial(_iter_seed_batches, *seed_args), schema), "seeds"
    )


def _build_bloom_filter(seeds: DataFrame) -> np.ndarray:
    """Build a Bloom filter of all ``seeds``, aggregating its fixed number of blocks in Spark."""
    bits = F.expr(
        "shiftleft(1L, int(shiftright(seed, 32) & 63)) | shiftleft(1L, int(shiftright(seed, 38) & 63))"
    )
    addresses, blocks = (
        seeds.groupBy(F.shiftrightunsigned("seed", 64 - _BLOOM_ADDRESS_BITS))
        .agg(F.bit_or(bits))
        .toArrow()
    )
    bloom_filter = np.zeros(1 << _BLOOM_ADDRESS_BITS, np.int64)
    bloom_filter[addresses.to_numpy()] = blocks.to_numpy()
    return bloom_filter.view(np.uint64)


def _find_candidate_windows(
    seeds: DataFrame, other_seeds: DataFrame, rule: SpacedSeeds
) -> DataFrame:
    """Return each ``window`` that shares a seed with ``other_seeds``, with its ``words``, ``owner`` and ``start``."""
    hits = salted_left_join(
        seeds,
        other_seeds.selectExpr("seed", "true AS hit").distinct(),
        ["seed"],
        "owner",
    ).filter("hit")
    shifted = hits.selectExpr(
        "*",
        f"explode(sequence(0, IF(length = {rule.window}, {rule.margin}, 0))) AS back",
    )
    words_expr = f"slice(context, {rule.margin + 1} - back, length) AS words"
    windows = shifted.selectExpr("owner", "start - back AS start", words_expr)
    complete_windows = windows.filter(
        f"NOT array_contains(words, {_PADDING_HASH})"
    ).distinct()
    return materialized(
        complete_windows.withColumn("window", F.xxhash64("words")), "windows"
    )


def _hash_masked_windows(windows: DataFrame, kept: str, rule: SpacedSeeds) -> DataFrame:
    """Return the ``kept`` column and a hash (``form``) for every way of masking a window's allowed substitutions."""
    lengths = range(1, rule.window + 1)
    position_combos = [
        combinations(map(str, range(length)), rule.tolerated(length))
        for length in lengths
    ]
    combo_exprs = [
        [f"array({', '.join(combo)})" for combo in combos] for combos in position_combos
    ]
    by_length = ", ".join(f"array({', '.join(exprs)})" for exprs in combo_exprs)
    blanks_expr = f"explode(element_at(CAST(array({by_length}) AS array<array<array<int>>>), size(parts))) AS blanks"
    return (
        windows.select(kept, "words")
        .distinct()
        .selectExpr(
            kept,
            "transform(words, (word, place) -> xxhash64(word, place, size(words))) AS parts",
        )
        .selectExpr("*", "aggregate(parts, 0L, (hash, part) -> hash ^ part) AS whole")
        .selectExpr("*", blanks_expr)
        .selectExpr(
            kept,
            "aggregate(blanks, whole, (hash, place) -> hash ^ parts[place]) AS form",
        )
    )


def _verify_matches(
    doc_windows: DataFrame, item_windows: DataFrame, rule: SpacedSeeds
) -> tuple[DataFrame, DataFrame]:
    """Return the item ``groups`` for each matching document window, and a group membership table.

    A group is the set of items that share a masked variant, identified by the XOR of their hashes.
    """
    variants = (
        _hash_masked_windows(item_windows, "owner", rule)
        .distinct()
        .withColumn("item", F.xxhash64("owner", F.isnull("owner")))
    )
    variants = materialized(variants, "item-forms")
    group = F.struct(
        F.count("*").alias("size"),
        F.bit_xor("item").alias("name"),
        F.min("owner").alias("first"),
    )
    groups = materialized(
        variants.groupBy("form").agg(group.alias("group")), "item-groups"
    )
    members = (
        groups.groupBy("group.name")
        .agg(F.min("form").alias("form"))
        .join(variants, "form")
        .select("name", "item")
    )
    matches = salted_left_join(
        _hash_masked_windows(doc_windows, "window", rule), groups, ["form"], "window"
    ).dropna(subset="group")
    return matches.groupBy("window").agg(
        F.collect_set("group").alias("groups")
    ), materialized(members, "members")


def _document_key(id_col: str, text_col: str) -> dict[str, Column]:
    """Return a composite key of id and text hash, so different texts with the same id are evaluated separately."""
    return {"id": F.col(id_col), "digest": F.xxhash64(F.col(text_col).cast("string"))}


def _find_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: SpacedSeeds, id_col: str, text_col: str
) -> DataFrame:
    """Return one row of overlap statistics per contaminated document."""
    item_seeds = _extract_seeds(
        benchmark,
        F.col("item_id"),
        "text",
        rule,
        range(max(rule.least_words, 1), rule.window + 1),
        None,
    )
    lengths = item_seeds.select(F.collect_set("length")).first()[0]
    bloom_filter = _build_bloom_filter(item_seeds)
    owner = F.struct(
        *(value.alias(name) for name, value in _document_key(id_col, text_col).items())
    )
    doc_seeds = _extract_seeds(
        docs,
        owner,
        text_col,
        rule,
        lengths,
        docs.sparkSession.sparkContext.broadcast(bloom_filter),
    )
    doc_windows = _find_candidate_windows(doc_seeds, item_seeds, rule)
    verified, members = _verify_matches(
        doc_windows, _find_candidate_windows(item_seeds, doc_seeds, rule), rule
    )
    overlaps = materialized(
        salted_left_join(doc_windows, verified, ["window"], "owner").dropna(
            subset="groups"
        ),
        "overlaps",
    )

    positions = overlaps.selectExpr(
        "owner", "explode(sequence(start, start + size(words) - 1))"
    ).distinct()
    coverage = positions.groupBy("owner").agg(F.count("*").alias("overlap_words"))
    groups = overlaps.select("owner", F.explode("groups").alias("group")).distinct()
    largest = groups.groupBy("owner").agg(
        F.max("group").alias("largest"), F.min("group.first").alias("first_item")
    )
    # Count each document's largest group by its size, and expand only the other groups to count additional items.
    other_groups = (
        groups.join(largest, "owner")
        .filter("group != largest")
        .select("owner", "group.name", "largest")
    )
    other_items = (
        other_groups.join(members, "name")
        .select("owner", "item", "largest.name")
        .distinct()
    )
    extra_counts = (
        other_items.join(members, ["name", "item"], "left_anti")
        .groupBy("owner")
        .count()
    )
    totals = largest.join(coverage, "owner").join(extra_counts, "owner", "left")
    return totals.selectExpr(
        "owner.*",
        "overlap_words",
        "largest.size + coalesce(count, 0) AS n_items",
        "first_item",
    )


def find_skipped_items(
    benchmark: DataFrame, rule: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return the benchmark items that cannot match because they have no words or fewer than ``rule.least_words``."""

    def count_words(texts):
        return pa.array(
            np.concatenate([words.counts for words in _iter_word_batches(texts)])
        )

    return benchmark.filter(
        F.arrow_udf(count_words, "bigint")(_to_valid_utf8("text"))
        < max(rule.least_words, 1)
    )


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: SpacedSeeds = SpacedSeeds(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Check each document's full text against ``benchmark``, which has ``item_id`` and ``text`` columns.

    Matching ignores case and punctuation. Adds the following columns:

    - ``contaminated``: whether the text overlaps any item according to ``rule``;
    - ``overlap_words``: the number of words covered by overlaps;
    - ``n_items`` and ``first_item``: the count and minimum of the matching item ids.

    Items may have any length, and in scripts without spaces each character is a word. Null and empty texts never
    match. Duplicate items count once, null is treated as a regular id, and an empty input returns no rows.
    """
    flagged = join_results(
        docs,
        _find_overlaps(docs, benchmark, rule, id_col, text_col),
        _document_key(id_col, text_col),
    )
    counts = {name: F.coalesce(name, F.lit(0)) for name in ("overlap_words", "n_items")}
    return flagged.withColumns({**counts, "contaminated": F.col("n_items").isNotNull()})


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: SpacedSeeds = SpacedSeeds(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop the rows that :func:`flag_contamination` would flag and return the rest unchanged."""
    join_keys = _document_key(id_col, text_col)
    flag_col = unique_column_name(docs, "contaminated")
    flagged = _find_overlaps(docs, benchmark, rule, id_col, text_col).select(
        *join_keys, F.lit(True).alias(flag_col)
    )
    # Materialize the flagged keys so Spark knows their size and shuffles the texts only if it cannot broadcast the keys.
    return (
        join_results(docs, materialized(flagged, "contaminated"), join_keys)
        .filter(F.col(flag_col).isNull())
        .drop(flag_col)
    )
