"""Small numpy idioms that the tasks share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble integers one-to-one into evenly spread unsigned 64-bit values."""
    mixed = values.astype(np.uint64)
    mixed += GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of consecutive ranges starts, and where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def expand_ranges(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every element of consecutive ranges: the number of its range, and its place in that range."""
    offsets = lengths_to_offsets(lengths)
    owners = np.repeat(np.arange(len(lengths)), lengths)
    return owners, np.arange(offsets[-1]) - offsets[owners]


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts, and where the last one ends."""
    changes = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=changes[1:-1])
    return np.flatnonzero(changes)


def iter_batch_ranges(offsets: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Cut consecutive ranges into ``(first, stop)`` portions of at most ``size``. A larger range is alone in one."""
    first = 0
    while first < len(offsets) - 1:
        stop = max(
            first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1
        )
        yield first, stop
        first = stop


def steps(count: int, size: int) -> Iterator[slice]:
    """Slices of at most ``size`` that cover ``count`` elements."""
    return (slice(first, min(first + size, count)) for first in range(0, count, size))


def hashes_to_shards(hashes: np.ndarray, shards: int) -> np.ndarray:
    """The shard that owns each hash. Shards own equal ranges of 64-bit values."""
    return (hashes >> 32) * np.uint64(shards) >> 32


def iter_shard_slices(
    sorted_hashes: np.ndarray, shards: int
) -> Iterator[tuple[int, slice]]:
    """The shards that own some of the hashes, each with its slice."""
    numbers = hashes_to_shards(sorted_hashes, shards)
    offsets = run_offsets(numbers)
    return zip(
        numbers[offsets[:-1]].tolist(),
        map(slice, offsets[:-1].tolist(), offsets[1:].tolist()),
    )
