"""Suffix sorting with hash-based comparisons.

Prefix sums of a polynomial hash give any substring's hash in constant time. A binary search over these
hashes finds the longest common prefix (LCP) of two suffixes, and the next byte determines their order, so
each merge sort comparison takes logarithmic time. A hash collision can only overestimate the LCP. The
final order is therefore verified against the bytes, and the sort is retried with a new base if it is wrong.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from lotcast.llm.arrays import (
    GOLDEN_GAMMA,
    expand_ranges,
    mix64,
    lengths_to_offsets,
    steps,
)

_VERIFY_BATCH_BYTES = 1 << 20


class PolynomialPowers:
    """Powers of an odd base modulo 2**64 and their inverses, computed on demand and cached."""

    def __init__(self, base: int = int(GOLDEN_GAMMA)):
        self.base = base
        self.powers = self.inverses = np.zeros(0, np.uint64)

    def reach(self, size: int) -> None:
        if size > len(self.powers):
            self.powers = np.cumprod(np.full(size, self.base, np.uint64)) * np.uint64(
                self.base
            )
            self.inverses = np.cumprod(
                np.full(size, pow(self.base, -1, 1 << 64), np.uint64)
            )

    def another(self) -> PolynomialPowers:
        return PolynomialPowers(int(mix64(np.array([self.base], np.uint64))[0]) | 1)


class PrefixHashes:
    """Hashes of all prefixes of ``data``. Equal substrings have equal hashes, regardless of offset or buffer."""

    def __init__(self, data: np.ndarray, polynomial: PolynomialPowers):
        polynomial.reach(len(data))
        self.data, self.scales = data, polynomial.inverses
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * polynomial.powers[: len(data)], out=self.sums[1:])

    def sliding(self, length: int) -> np.ndarray:
        """Return the rolling hash of every substring of ``length`` bytes."""
        return (self.sums[length:] - self.sums[:-length]) * self.scales[
            : len(self.sums) - length
        ]

    def common_extension(
        self, left: np.ndarray, right: np.ndarray, depth: int
    ) -> np.ndarray:
        """Return the hash-based LCP length of the suffixes at ``left`` and ``right``, capped at ``depth``."""
        sums, left_scale, right_scale = self.sums, self.scales[left], self.scales[right]
        start_diff = sums[left] * left_scale - sums[right] * right_scale
        lcp = np.full(len(left), depth)
        mismatches = np.flatnonzero(
            sums[left + depth] * left_scale - sums[right + depth] * right_scale
            != start_diff
        )
        if len(mismatches):
            left, right, left_scale, right_scale, start_diff = (
                x[mismatches]
                for x in (left, right, left_scale, right_scale, start_diff)
            )
            low = np.zeros(len(mismatches), np.int64)
            remaining = depth
            while remaining > 1:
                half = remaining // 2
                mid = low + half
                low += half * (
                    sums[left + mid] * left_scale - sums[right + mid] * right_scale
                    == start_diff
                )
                remaining -= half
            lcp[mismatches] = low
        return lcp

    def precedes(self, left: np.ndarray, right: np.ndarray, depth: int) -> np.ndarray:
        """Return whether each ``left`` suffix sorts strictly before its ``right`` suffix, comparing ``depth`` bytes."""
        compare_offsets = np.minimum(
            self.common_extension(left, right, depth), depth - 1
        )
        return self.data[left + compare_offsets] < self.data[right + compare_offsets]


def _merge_sort(
    hashes: PrefixHashes, starts: np.ndarray, bucket_sizes: np.ndarray, depth: int
) -> np.ndarray:
    """Sort all buckets at once with a bottom-up merge sort.

    Elements of each right run are placed by binary search, and the left run fills the remaining slots.
    """
    order = np.arange(len(starts))
    slots = np.arange(len(starts))
    buckets, positions = expand_ranges(bucket_sizes)
    sizes, width = bucket_sizes[buckets], 1
    while (unsorted := sizes > width).any():
        slots = slots[unsorted]
        positions = positions[unsorted]
        sizes = sizes[unsorted]
        in_right = positions & width > 0
        right_slots = slots[in_right]
        suffixes = starts[order]
        left_ends = right_slots - positions[in_right] % width

        to_insert = np.flatnonzero(
            hashes.precedes(suffixes[right_slots], suffixes[left_ends - 1], depth)
        )
        search_suffixes = suffixes[right_slots[to_insert]]
        low = left_ends[to_insert] - width
        step = width // 2
        while step:
            low += step * ~hashes.precedes(
                search_suffixes, suffixes[low + step - 1], depth
            )
            step //= 2
        insertion_points = left_ends.copy()
        insertion_points[to_insert] = low
        # Right-run elements keep their relative order even after a hash collision, so the result is always a permutation.
        targets = right_slots - (left_ends - np.maximum.accumulate(insertion_points))

        is_free = np.ones(len(order), bool)
        is_free[targets] = False
        order[targets], order[slots[is_free[slots]]] = (
            order[right_slots],
            order[slots[~in_right]],
        )
        width *= 2
    return order


def _compute_verified_lcp(
    data: np.ndarray, suffixes: np.ndarray, sizes: np.ndarray, depth: int
) -> np.ndarray | None:
    """Return each suffix's LCP length with its predecessor in the bucket, or None if any pair is out of order."""
    windows = sliding_window_view(data, depth)
    lcp = np.zeros(len(suffixes), np.int64)
    out_of_order = np.zeros(len(suffixes), bool)
    for batch in steps(len(suffixes) - 1, _VERIFY_BATCH_BYTES // depth + 1):
        batch_suffixes = suffixes[batch.start : batch.stop + 1]
        prefixes = windows[batch_suffixes]
        compare_offsets = (prefixes[:-1] != prefixes[1:]).argmax(axis=1)
        prev_bytes = data[batch_suffixes[:-1] + compare_offsets]
        next_bytes = data[batch_suffixes[1:] + compare_offsets]
        lcp[1:][batch], out_of_order[1:][batch] = (
            np.where(prev_bytes == next_bytes, depth, compare_offsets),
            prev_bytes > next_bytes,
        )
    bucket_starts = lengths_to_offsets(sizes)[:-1]
    lcp[bucket_starts], out_of_order[bucket_starts] = 0, False
    return None if out_of_order.any() else lcp


def sort_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    bucket_sizes: np.ndarray,
    depth: int,
    polynomial: PolynomialPowers,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of ``data`` at ``starts`` by their first ``depth`` bytes, within consecutive buckets.

    Return the suffix array, as indices into ``starts``, and its LCP array. Every suffix must have at least
    ``depth`` bytes, and every bucket must be non-empty. The result is exact for any base.
    """
    while True:
        order = _merge_sort(PrefixHashes(data, polynomial), starts, bucket_sizes, depth)
        lcp = _compute_verified_lcp(data, starts[order], bucket_sizes, depth)
        if lcp is not None:
            return order, lcp
        polynomial = polynomial.another()
