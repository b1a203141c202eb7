"""Minimal perfect hashing for a static set of byte strings, using hash and displace (Belazzougui et al., 2009)."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

import numpy as np

from lotcast.llm.arrays import mix64, run_offsets
from lotcast.llm.texts import Texts
from lotcast.llm.xxh64 import xxh64

_KEYS_PER_BUCKET = 2
_PILOT_BATCH_SIZE = 64


def _hash_keys(keys: Texts, seed: int) -> np.ndarray:
    return xxh64(keys.data.tobytes(), keys.offsets[:-1], keys.offsets[1:], seed)


def _compute_slots(hashes: np.ndarray, pilots: np.ndarray, size: int) -> np.ndarray:
    return (mix64(hashes ^ pilots.astype(np.uint64)) % size).astype(np.int64)


def _first_fit(hashes: np.ndarray, occupied: np.ndarray) -> tuple[int, np.ndarray]:
    """Return the smallest pilot that maps a bucket's keys to distinct free slots, along with those slots."""
    for start in count(0, _PILOT_BATCH_SIZE):
        slots = np.sort(
            _compute_slots(
                hashes,
                np.arange(start, start + _PILOT_BATCH_SIZE)[:, None],
                len(occupied),
            )
        )
        valid_idx = np.flatnonzero(
            ~occupied[slots].any(axis=1) & (slots[:, 1:] != slots[:, :-1]).all(axis=1)
        )
        if len(valid_idx):
            return start + int(valid_idx[0]), slots[valid_idx[0]]


@dataclass(frozen=True)
class PerfectHash:
    """A collision-free mapping of ``size`` keys to slots in ``[0, size)``, using two bytes per key.

    Each bucket has a pilot value that displaces its keys. For a single-key bucket, the pilot is negative and
    stores the bitwise complement of the key's slot.
    """

    size: int
    seed: int
    pilots: np.ndarray

    @staticmethod
    def of(keys: Texts) -> PerfectHash:
        """Build a perfect hash from one or more distinct keys."""
        size = len(keys)
        if not 0 < size == len(keys.to_arrow().unique()):
            raise ValueError("A perfect hash needs one or more distinct keys")
        seed = next(
            seed for seed in count() if len(np.unique(_hash_keys(keys, seed))) == size
        )
        hashes = _hash_keys(keys, seed)
        pilots = np.zeros(size // _KEYS_PER_BUCKET + 1, np.int32)
        hashes = hashes[np.argsort(hashes % len(pilots))]
        buckets = hashes % len(pilots)
        occupied = np.zeros(size, bool)
        offsets = run_offsets(buckets)
        bucket_sizes = np.diff(offsets)
        for i in np.argsort(-bucket_sizes, kind="stable")[
            : np.count_nonzero(bucket_sizes > 1)
        ]:
            pilots[buckets[offsets[i]]], slots = _first_fit(
                hashes[offsets[i] : offsets[i + 1]], occupied
            )
            occupied[slots] = True
        pilots[buckets[offsets[:-1][bucket_sizes == 1]]] = ~np.flatnonzero(~occupied)
        return PerfectHash(size, seed, pilots)

    def slots(self, keys: Texts) -> np.ndarray:
        """Return each key's slot. Unknown keys map to an arbitrary slot, so callers must check key equality."""
        hashes = _hash_keys(keys, self.seed)
        pilots = self.pilots[hashes % len(self.pilots)]
        return np.where(pilots < 0, ~pilots, _compute_slots(hashes, pilots, self.size))
