"""Byte-level BPE encoding and decoding in a single scan, without a shuffle.

A regex splits each text into pre-tokens, which are resolved in two stages. Most are already in the vocabulary
and are looked up in batches with a minimal perfect hash. The rest go through BPE merging, using a heap of
candidate merges over a linked list of their bytes. The vocabulary (about 1 MB) is serialized with the tasks.

Letters and digits are defined by the Unicode tables of the ``regex`` package. A tokenizer with older tables may
split differently around characters added in later Unicode versions.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from heapq import heapify, heappop, heappush
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotcast.llm.arrays import lengths_to_offsets, iter_batch_ranges
from lotcast.llm.frames import with_struct_fields
from lotcast.llm.perfect_hash import PerfectHash
from lotcast.llm.texts import Texts

# Standard byte-level pre-tokenization pattern: contractions, letters, digits, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_BATCH_BYTES = 1 << 20
_PRE_TOKEN_BATCH_SIZE = 1 << 18
# Per-task merge cache limits: maximum number of entries and maximum pre-token size in bytes.
_REMEMBERED, _REMEMBERED_BYTES = 1 << 19, 32


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary: ``tokens`` maps ids (also merge ranks) to bytes, and ``slot_ids`` maps ``index`` slots to ids.

    Unused ids have empty entries, and one extra empty entry follows the last token.
    """

    tokens: Texts
    index: PerfectHash
    slot_ids: np.ndarray
    pattern: str

    @staticmethod
    def of(ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Build a vocabulary from uniquely ranked tokens, including all 256 bytes, and a non-capturing pattern."""
        if any(bytes([value]) not in ranks for value in range(256)) or len(
            set(ranks.values())
        ) < len(ranks):
            raise ValueError(
                "A byte-level vocabulary has all 256 bytes, and a rank of its own for every token"
            )
        if regex.compile(pattern).groups:
            raise ValueError(
                "The split pattern must not capture; write its groups as (?:...)"
            )
        tokens_by_id = dict(zip(ranks.values(), ranks))
        ids = np.fromiter(ranks.values(), np.int32)
        tokens = Texts.of(
            pa.array(
                [tokens_by_id.get(token_id, b"") for token_id in range(ids.max() + 2)]
            )
        )
        index = PerfectHash.of(tokens.take(ids))
        return Vocabulary(
            tokens, index, ids[np.argsort(index.slots(tokens.take(ids)))], pattern
        )

    @staticmethod
    def load(path: str, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Load a ``.tiktoken`` file, which has one base64-encoded token and its rank per line."""
        with open(path, "rb") as file:
            entries = [line.split() for line in file if line.strip()]
        return Vocabulary.of(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def whole_ids(self, pre_tokens: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the single candidate id for each pre-token and a mask of which candidates match exactly."""
        ids = self.slot_ids[self.index.slots(pre_tokens)]
        return ids, pc.equal(
            self.tokens.to_arrow().take(ids), pre_tokens.to_arrow()
        ).to_numpy(zero_copy_only=False)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each list ``ids[offsets[i]:offsets[i + 1]]`` to bytes, skipping unknown ids."""
        token_bytes = self.tokens.take(
            np.minimum(ids.astype(np.uint64), len(self.tokens) - 1)
        )
        return (
            Texts(token_bytes.data, token_bytes.offsets[offsets])
            .to_arrow()
            .cast(pa.binary())
        )


def apply_bpe_merges(ranks: Mapping[bytes, int], word: bytes) -> list[int]:
    """Encode ``word`` by merging the lowest-ranked adjacent pair (leftmost on ties) until no pair forms a token.

    Segments form a linked list indexed by start offset. Each heap entry packs a rank and an offset, and is stale
    if that rank no longer matches ``pair_ranks`` at the offset. Runs in O(n log n) for n bytes.
    """
    size, get_rank = len(word), ranks.get
    next_start = [*range(1, size + 1)]
    prev_start = [*range(-1, size)]
    pair_ranks = [get_rank(word[pos : pos + 2]) for pos in range(size - 1)] + [None]
    heap = [
        rank * size + pos for pos, rank in enumerate(pair_ranks) if rank is not None
    ]
    heapify(heap)
    while heap:
        entry = heappop(heap)
        if pair_ranks[start := entry % size] != entry // size:
            continue
        middle = next_start[start]
        end = next_start[start] = next_start[middle]
        prev_start[end], pair_ranks[middle] = start, None
        pair_ranks[start] = rank = (
            get_rank(word[start : next_start[end]]) if end < size else None
        )
        if rank is not None:
            heappush(heap, rank * size + start)
        if (left := prev_start[start]) >= 0:
            pair_ranks[left] = rank = get_rank(word[left:end])
            if rank is not None:
                heappush(heap, rank * size + left)
    ids, start = [], 0
    while start < size:
        ids.append(ranks[word[start : next_start[start]]])
        start = next_start[start]
    return ids


class _MergeCache(dict):
    """Cache of BPE merge results as packed 32-bit ids. Stores only short pre-tokens and is cleared when full."""

    def __init__(self, vocabulary: Vocabulary):
        self.ranks = {
            token: rank
            for rank, token in enumerate(vocabulary.tokens.to_arrow().to_pylist())
        }

    def __missing__(self, word: bytes) -> bytes:
        packed = array("i", apply_bpe_merges(self.ranks, word)).tobytes()
        if len(self) == _REMEMBERED:
            self.clear()
        if len(word) <= _REMEMBERED_BYTES:
            self[word] = packed
        return packed


class Encoder:
    """Per-task BPE encoder, reused across batches. Pre-tokens are deduplicated within a batch before lookup."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.splitter = regex.compile(vocabulary.pattern)
        self.merges = _MergeCache(vocabulary)

    def _ids(self, pre_tokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of the pre-tokens and their offsets."""
        encoded = pre_tokens.dictionary_encode()
        distinct = Texts.of(encoded.dictionary)
        ids, in_vocab = self.vocabulary.whole_ids(distinct)
        misses = distinct.to_arrow().filter(~in_vocab).to_numpy(zero_copy_only=False)
        merged = pa.array(list(map(self.merges.__getitem__, misses)), pa.binary())
        combined = Texts.joined(
            [Texts(ids.view(np.uint8), 4 * np.arange(len(ids) + 1)), Texts.of(merged)]
        )
        indices = np.where(
            in_vocab, np.arange(len(ids)), len(ids) + np.cumsum(~in_vocab) - 1
        )
        packed = combined.take(indices[encoded.indices.to_numpy()])
        return packed.data.view(np.int32), packed.offsets // 4

    def _long_text(self, text: str) -> np.ndarray:
        """Encode a single text in batches to avoid holding all its pre-tokens in memory."""
        matches = (match[0] for match in self.splitter.finditer(text, concurrent=False))
        id_chunks = [np.zeros(0, np.int32)]
        while batch := list(islice(matches, _PRE_TOKEN_BATCH_SIZE)):
            id_chunks.append(self._ids(pa.array(batch, pa.large_string()))[0])
        return np.concatenate(id_chunks)

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Encode valid UTF-8 texts, returning the flattened token ids and the offsets that delimit each text."""
        strings = texts.to_arrow().view(pa.large_string()).to_pylist()
        if len(strings) == 1:
            ids = self._long_text(strings[0])
            return ids, np.array([0, len(ids)])
        split = partial(self.splitter.findall, concurrent=False)
        pre_tokens = pa.array(list(map(split, strings)), pa.list_(pa.string()))
        ids, offsets = self._ids(pre_tokens.flatten())
        return ids, offsets[pre_tokens.offsets.to_numpy()]


def encode_bytes(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    decode: bool = False,
) -> DataFrame:
    """Tokenize each text in full, adding ``token_ids``, ``n_tokens`` and, if ``decode`` is set, ``decoded`` bytes.

    The ids match tiktoken's, with special tokens treated as ordinary text. A null text is treated as empty and
    has no tokens. Invalid UTF-8 bytes are replaced with U+FFFD. Texts and pre-tokens may have any length.
    Duplicate rows are kept and get identical ids, and an empty input returns no rows.
    """
    field_types = {"token_ids": "array<int>", "n_tokens": "bigint"} | (
        {"decoded": "binary"} if decode else {}
    )

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(vocabulary)
        for batch in batches:
            for chunk in Texts.of(batch).in_portions(_BATCH_BYTES):
                ids, offsets = encoder.encode(chunk)
                fields = [
                    pa.ListArray.from_arrays(offsets.astype(np.int32), ids),
                    np.diff(offsets),
                ]
                fields += [vocabulary.decode(ids, offsets)] if decode else []
                yield pa.StructArray.from_arrays(fields, list(field_types))

    encode_udf = F.arrow_udf(encode, ", ".join(map(" ".join, field_types.items())))
    return with_struct_fields(
        docs, encode_udf(F.make_valid_utf8(F.col(text_col).cast("string")))
    )


def decode_bytes(
    rows: DataFrame, vocabulary: Vocabulary, tokens_col: str = "token_ids"
) -> DataFrame:
    """Decode each list of token ids into a binary ``decoded`` column. A partial list may end mid-character.

    A null list decodes to empty bytes. Null and out-of-vocabulary ids are skipped.
    """

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            offsets = lengths_to_offsets(
                id_lists.value_lengths().fill_null(0).to_numpy()
            )
            ids = id_lists.flatten().fill_null(-1).to_numpy()
            for start, stop in iter_batch_ranges(offsets, _BATCH_BYTES):
                yield vocabulary.decode(
                    ids[offsets[start] : offsets[stop]],
                    offsets[start : stop + 1] - offsets[start],
                )

    return rows.withColumn("decoded", F.arrow_udf(decode, "binary")(tokens_col))
