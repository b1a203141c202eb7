"""Tests for memory-mapped tables with more shards than the process's open file limit."""

import resource

import numpy as np

from lotcast.llm.arrays import iter_shard_slices
from lotcast.llm.hash_arrays import MappedTable, serialize_shard

NUM_SHARDS = 2000


def test_reads_2000_shards_with_open_file_limit_of_256(tmp_path):
    hashes = np.unique(
        np.random.default_rng(0).integers(0, 2**64, 40 * NUM_SHARDS, np.uint64)
    )
    keys = hashes[::2]
    values = np.arange(1.0, len(hashes[::2]) + 1)
    for shard_id, shard_slice in iter_shard_slices(keys, NUM_SHARDS):
        (shard_dir := tmp_path / f"shard={shard_id}").mkdir()
        (shard_dir / "part-0").write_bytes(
            serialize_shard(shard_id, keys[shard_slice], values[shard_slice, None])[
                "image"
            ][0].as_py()
        )

    original_limits = resource.getrlimit(resource.RLIMIT_NOFILE)
    resource.setrlimit(resource.RLIMIT_NOFILE, (256, original_limits[1]))
    try:
        tables = [MappedTable(tmp_path, NUM_SHARDS, 1) for _ in range(4)]
        results = [table.look_up(hashes)[0] for table in tables * 2]
    finally:
        resource.setrlimit(resource.RLIMIT_NOFILE, original_limits)
    assert all(
        (result[::2] == values).all() and not result[1::2].any() for result in results
    )
    assert 0 < sum(len(table.mapped) for table in tables) <= 64
