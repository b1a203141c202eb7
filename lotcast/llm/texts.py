"""Text batches stored in a contiguous byte array, and word tokenization."""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from lotcast.llm.arrays import lengths_to_offsets, iter_batch_ranges

SPACE = ord(" ")
# Lowercases A-Z, and maps tab, line feed, vertical tab, form feed and carriage return to spaces.
ASCII_FOLDING = bytes.maketrans(
    string.ascii_uppercase.encode() + b"\t\n\v\f\r",
    string.ascii_lowercase.encode() + b"     ",
)


@dataclass(frozen=True)
class Texts:
    """Byte strings stored contiguously: string ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @staticmethod
    def of(column: pa.Array | pa.ChunkedArray) -> Texts:
        """Build a batch from the UTF-8 bytes of a string or binary column. Nulls become empty strings."""
        values = column.cast(pa.large_binary())
        values = (
            values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
        )
        values = values.fill_null(b"") if values.null_count else values
        if not len(values):
            return Texts(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        _, offsets, data = values.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
        return Texts(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @staticmethod
    def joined(batches: Sequence[Texts]) -> Texts:
        """Concatenate one or more batches in order."""
        lengths = np.concatenate([batch.lengths for batch in batches])
        return Texts(
            np.concatenate([batch.data for batch in batches]),
            lengths_to_offsets(lengths),
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def between(self, start: int, stop: int) -> Texts:
        """Return a zero-copy slice of the texts from index ``start`` to ``stop`` (exclusive)."""
        offsets = self.offsets[start : stop + 1]
        return Texts(self.data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def in_portions(self, max_bytes: int) -> Iterator[Texts]:
        """Yield whole texts in chunks of up to ``max_bytes``, so memory use is independent of the batch size."""
        return (
            self.between(start, stop)
            for start, stop in iter_batch_ranges(self.offsets, max_bytes)
        )

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def take(self, indices: np.ndarray) -> Texts:
        return Texts.of(self.to_arrow().take(indices))


@dataclass(frozen=True)
class Words:
    """Tokenized texts, with one space after each word. Text ``i`` has words ``offsets[i]:offsets[i + 1]``."""

    spaced: Texts
    offsets: np.ndarray

    @staticmethod
    def of(texts: Texts, translation_table: bytes = ASCII_FOLDING) -> Words:
        """Normalize the bytes with ``translation_table`` and split on spaces."""
        padded = np.insert(texts.data, texts.offsets[1:], SPACE)
        data = np.frombuffer(padded.tobytes().translate(translation_table), np.uint8)
        in_word = data != SPACE
        is_word_end = np.roll(in_word, 1) & ~in_word
        compacted = data[in_word | is_word_end]
        word_offsets = np.concatenate([[0], np.flatnonzero(compacted == SPACE) + 1])
        offsets = np.searchsorted(
            np.flatnonzero(is_word_end), texts.offsets + np.arange(len(texts) + 1)
        )
        return Words(Texts(compacted, word_offsets), offsets)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def distinct(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the 64-bit hashes of the distinct words, and each word's index into those hashes."""
        encoded = self.spaced.to_arrow().dictionary_encode()
        words = Texts.of(encoded.dictionary).data.tobytes().split(b" ")[:-1]
        return (
            np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)),
            encoded.indices.to_numpy(),
        )
