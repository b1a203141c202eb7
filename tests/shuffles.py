"""Capture the shuffles in the physical plans of warehouse writes."""

from __future__ import annotations

import re
from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from tests.compare import get_physical_plan

# Expected Exchange inputs for a plan that shuffles only packed batches.
PACKED_SHUFFLE_INPUTS = {"MapInArrow _packed"}


def capture_write_shuffles(
    monkeypatch: pytest.MonkeyPatch,
) -> dict[str, list[set[str]]]:
    """Record the plan operators that feed a shuffle in each subsequent Parquet write, keyed by target table."""
    shuffles_by_table = defaultdict(list)
    original_write = DataFrameWriter.parquet

    def record_and_write(writer: DataFrameWriter, path: str, **options) -> None:
        shuffle_inputs = re.findall(
            r"- Exchange .*\n[^A-Z]*([\w ]+)", get_physical_plan(writer._df)
        )
        shuffles_by_table[Path(path).parent.parent.name].append(set(shuffle_inputs))
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return shuffles_by_table
