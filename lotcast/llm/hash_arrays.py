"""Read-only tables of sorted 64-bit hashes, written in shards by Spark and memory-mapped by workers.

Each shard is one file containing a header, the distinct value rows, the sorted hashes, a directory of bucket
offsets, and a row index for each hash. N-gram counts have few distinct rows, so this lossless dictionary encoding
takes about ten bytes per entry (Pauls and Klein, 2011). The operating system pages the files in on demand and
shares them among the workers on a machine, so a table does not need to fit in memory.
"""

from __future__ import annotations

import mmap
import os
from dataclasses import dataclass
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotcast.llm.arrays import mix64, lengths_to_offsets, run_offsets, iter_shard_slices
from lotcast.sources.files import mounted_path

SHARD_SCHEMA = "shard int, image binary"
_ENTRIES_PER_SLOT = 8
# Default Linux limit on memory mappings per process (vm.max_map_count).
_MAX_MAP_COUNT = 65_530
# Shards mapped by this process across all tables. Each holds one memory mapping and one file descriptor.
_MAPPED_SHARDS: WeakSet[_MappedShard] = WeakSet()


def serialize_shard(
    shard_id: int, sorted_hashes: np.ndarray, values: np.ndarray
) -> pa.RecordBatch:
    """Serialize distinct hashes and their value matrix (one row per hash) into a :data:`SHARD_SCHEMA` record."""
    values = np.ascontiguousarray(values, "<f8")
    digests = np.zeros(len(values), np.uint64)
    for column in values.view(np.uint64).T:
        digests = mix64(digests ^ column)
    codes = pa.array(digests).dictionary_encode().indices.to_numpy()
    distinct_rows = values[run_offsets(np.maximum.accumulate(codes))[:-1]]
    # Hashes are uniformly distributed, so bucketing by their leading bits gives a few entries per slot.
    deltas = sorted_hashes - sorted_hashes[0]
    shift = (
        int(deltas[-1]) * _ENTRIES_PER_SLOT // max(len(deltas), 2 * _ENTRIES_PER_SLOT)
    ).bit_length()
    slot_sizes = np.bincount((deltas >> shift).view(np.int64))
    header = np.array(
        [len(deltas), *distinct_rows.shape, len(slot_sizes), shift, slot_sizes.max()],
        "<i8",
    )
    directory = lengths_to_offsets(slot_sizes)[:-1].astype("<u4")
    codes = codes.astype(np.min_scalar_type(len(distinct_rows)))
    parts = header, distinct_rows, sorted_hashes.astype("<u8"), directory, codes
    return pa.record_batch(
        {
            "shard": pa.array([shard_id], pa.int32()),
            "image": [b"".join(x.tobytes() for x in parts)],
        }
    )


def write_shards(shards: DataFrame, path: str) -> None:
    """Write each serialized shard to its own file, using Spark's commit protocol on any supported file system.

    The text writer copies the bytes unchanged. Its trailing newline comes after the arrays and is never read.
    """
    files = shards.select("shard", F.col("image").cast("string"))
    files.write.partitionBy("shard").text(path, compression="none")


@dataclass(frozen=True)
class WorkerFolder:
    """A folder accessible to workers, either mounted at ``path`` or distributed by Spark under that name."""

    path: str
    shipped: bool

    @staticmethod
    def of(spark: SparkSession, folder: str) -> WorkerFolder:
        """Use a mounted folder in place, or copy a remote folder once to each executor's local disk."""
        if path := mounted_path(spark, folder):
            return WorkerFolder(path, False)
        spark.sparkContext.addFile(folder, recursive=True)
        return WorkerFolder(folder.rpartition("/")[2], True)

    def local(self) -> Path:
        return Path(SparkFiles.get(self.path) if self.shipped else self.path)


class _MappedShard:
    def __init__(self, path: Path):
        with path.open("rb") as file:
            remaining = memoryview(mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ))
        _MAPPED_SHARDS.add(self)

        def read_array(dtype, count: int) -> np.ndarray:
            nonlocal remaining
            array = np.frombuffer(remaining, dtype, count)
            remaining = remaining[array.nbytes :]
            return array

        num_entries, num_rows, width, num_slots, self.shift, max_slot_size = read_array(
            "<i8", 6
        ).tolist()
        self.rows, self.hashes = read_array("<f8", num_rows * width).reshape(
            num_rows, width
        ), read_array("<u8", num_entries)
        self.directory, self.codes = read_array("<u4", num_slots), read_array(
            np.min_scalar_type(num_rows), num_entries
        )
        self.steps = [
            1 << bit for bit in reversed(range((max_slot_size - 1).bit_length()))
        ]

    def look_up(self, query_hashes: np.ndarray) -> np.ndarray:
        """Look up values by binary search from each hash's slot, vectorized so that memory accesses overlap."""
        slots = (query_hashes - self.hashes[0] >> self.shift).view(np.int64)
        positions = self.directory.take(slots, mode="clip").astype(np.int64)
        for step in self.steps:
            positions += step * (
                self.hashes.take(positions + step, mode="clip") <= query_hashes
            )
        found = self.hashes.take(positions, mode="clip") == query_hashes
        return (
            self.rows.take(self.codes.take(positions, mode="clip"), axis=0)
            * found[:, None]
        )


class MappedTable:
    """A worker's memory-mapped view of the table in ``folder``, with ``width`` values per entry.

    Shards are mapped lazily and cached until the process reaches a quarter of its memory mapping or open file
    limit; any further shards are remapped for each lookup. Every lookup scans the shards in the same order, so
    caching the first ones gives a better hit rate than LRU eviction would.
    """

    def __init__(self, folder: Path, num_shards: int, width: int):
        self.folder = folder
        self.shards = num_shards
        self.width = width
        self.present = {path.name for path in folder.iterdir()}
        self.mapped: dict[int, _MappedShard] = {}

    def _shard(self, shard_id: int) -> _MappedShard:
        if shard_id in self.mapped:
            return self.mapped[shard_id]
        (path,) = (self.folder / f"shard={shard_id}").glob("part-*")
        shard = _MappedShard(path)
        if len(_MAPPED_SHARDS) <= min(_MAX_MAP_COUNT, os.sysconf("SC_OPEN_MAX")) // 4:
            self.mapped[shard_id] = shard
        return shard

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        """Return the values as an array of shape ``(width, len(hashes))``, with zeros for missing hashes."""
        order = np.argsort(hashes)
        runs = run_offsets(sorted_hashes := hashes[order])
        unique_hashes = sorted_hashes[runs[:-1]]
        values = np.zeros((len(unique_hashes), self.width))
        for shard_id, shard_slice in iter_shard_slices(unique_hashes, self.shards):
            if f"shard={shard_id}" in self.present:
                values[shard_slice] = self._shard(shard_id).look_up(
                    unique_hashes[shard_slice]
                )
        inverse_idx = np.empty(len(hashes), np.int64)
        inverse_idx[order] = np.repeat(np.arange(len(unique_hashes)), np.diff(runs))
        return values.take(inverse_idx, axis=0).T
