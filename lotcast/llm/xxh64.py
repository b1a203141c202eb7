"""Vectorized XXH64 hashing of substrings, following the public xxHash specification.

The overhead of calling the hash library far exceeds the cost of hashing a few words, so strings too short for
the algorithm's main loop are hashed with NumPy array operations. Longer strings fall back to the library.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import xxhash

from lotcast.llm.arrays import run_offsets

# The five XXH64 primes and the stripe size of the main loop, in bytes.
_P1 = 0x9E3779B185EBCA87
_P2 = 0xC2B2AE3D27D4EB4F
_P3 = 0x165667B19E3779F9
_P4 = 0x85EBCA77C2B2AE63
_P5 = 0x27D4EB2F165667C5
_STRIPE = 32


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return values << bits | values >> 64 - bits


def _hash_short(data: bytes, starts: np.ndarray, length: int, seed: int) -> np.ndarray:
    def read_uint(width: int, offset: int) -> np.ndarray:
        return np.ndarray(len(data) - width + 1, f"<u{width}", data, strides=(1,))[
            offset:
        ][starts].astype(np.uint64)

    state = np.full(len(starts), (seed + _P5 + length) % 2**64, np.uint64)
    for offset in range(0, length - 7, 8):
        state = (
            _rotate_left(state ^ _rotate_left(read_uint(8, offset) * _P2, 31) * _P1, 27)
            * _P1
            + _P4
        )
    if length & 4:
        state = _rotate_left(state ^ read_uint(4, length & ~7) * _P1, 23) * _P2 + _P3
    for offset in range(length & ~3, length):
        state = _rotate_left(state ^ read_uint(1, offset) * _P5, 11) * _P1
    for shift, prime in ((33, _P2), (29, _P3)):
        state = (state ^ state >> shift) * prime
    return state ^ state >> 32


def xxh64(data: bytes, starts: np.ndarray, ends: np.ndarray, seed: int) -> np.ndarray:
    """Return the unsigned 64-bit hash of each ``data[start:end]``."""
    lengths = np.minimum(ends - starts, _STRIPE).astype(np.uint8)
    hashes = np.empty(len(starts), "<u8")
    order = np.argsort(lengths, kind="stable")
    for indices in np.split(order, run_offsets(lengths[order]))[1:-1]:
        if (length := int(lengths[indices[0]])) < _STRIPE:
            hashes[indices] = _hash_short(data, starts[indices], length, seed)
        else:
            strings = map(
                data.__getitem__,
                map(slice, starts[indices].tolist(), ends[indices].tolist()),
            )
            hashes[indices] = np.fromiter(
                map(xxhash.xxh64_intdigest, strings, repeat(seed)),
                np.uint64,
                len(indices),
            )
    return hashes
