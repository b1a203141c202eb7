"""Batched shuffles. A *parcel* is a binary blob holding the records that one task sends to one group.

Each shuffled row costs tens of bytes and about a microsecond. Operators that emit nearly one record per word
therefore shuffle one row per (sender, group) pair, with compressed columns that take a few bytes per record.

Sender and group counts both grow with the corpus, so the number of pairs grows quadratically, until each
parcel would hold a single record. :class:`ShuffleRouter` caps the parcels per sender by adding shuffle stages.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from lotcast.llm.arrays import lengths_to_offsets, run_offsets
from lotcast.llm.frames import repartition_and_group
from lotcast.llm.texts import Texts

PARCEL_SCHEMA = "target int, parcel binary"
# One shuffle stage supports about a thousand groups, two a million and three a billion.
FAN_OUT = 1024
_TEXT_TYPE_CODE = "T"

Columns = Sequence[np.ndarray | Texts]


def pack(*columns: np.ndarray | Texts) -> bytes:
    """Serialize and compress text and integer columns. Splitting into byte planes makes small values compress well."""
    header, arrays = [len(columns)], []
    for column in columns:
        is_texts = isinstance(column, Texts)
        header += ord(_TEXT_TYPE_CODE if is_texts else column.dtype.char), len(column)
        arrays += (
            (column.lengths.astype(np.uint32), column.data) if is_texts else (column,)
        )
    stream = zstandard.ZstdCompressor(level=1).compressobj(
        sum(array.nbytes for array in arrays)
    )
    parts = [np.array(header, "<u4").tobytes()]
    for array in arrays:
        for plane in (
            np.ascontiguousarray(array).view(np.uint8).reshape(-1, array.itemsize).T
        ):
            parts += stream.compress(plane.tobytes()), stream.flush(
                zstandard.COMPRESSOBJ_FLUSH_BLOCK
            )
    return b"".join([*parts, stream.flush()])


def unpack(parcel: bytes) -> Columns:
    """Deserialize the columns of a parcel created by :func:`pack`."""
    num_columns = int.from_bytes(parcel[:4], "little")
    header = (
        np.frombuffer(parcel, "<u4", 2 * num_columns, 4)
        .reshape(num_columns, 2)
        .tolist()
    )
    planes = np.frombuffer(
        zstandard.decompress(parcel[4 + 8 * num_columns :]), np.uint8
    )
    columns = []
    for type_code, length in header:
        column = np.empty(
            length, np.uint32 if chr(type_code) == _TEXT_TYPE_CODE else chr(type_code)
        )
        for plane in column.view(np.uint8).reshape(length, column.itemsize).T:
            plane[:], planes = planes[:length], planes[length:]
        if chr(type_code) == _TEXT_TYPE_CODE:
            offsets = lengths_to_offsets(column)
            column = Texts(planes[: offsets[-1]].copy(), offsets)
            planes = planes[offsets[-1] :]
        columns.append(column)
    return columns


def _concat_parts(parts: Columns) -> np.ndarray | Texts:
    return Texts.joined(parts) if isinstance(parts[0], Texts) else np.concatenate(parts)


def _slice_column(
    column: np.ndarray | Texts, start: int, stop: int
) -> np.ndarray | Texts:
    return (
        column.between(start, stop) if isinstance(column, Texts) else column[start:stop]
    )


def unpack_parcels(table: pa.Table) -> Columns:
    """Unpack one or more parcels and concatenate their columns in row order."""
    return [
        _concat_parts(parts)
        for parts in zip(*(unpack(parcel.as_py()) for parcel in table["parcel"]))
    ]


def _build_parcels(
    sender_id: int, targets: np.ndarray, columns: Columns, width: int
) -> pa.Table:
    """Build one parcel per range of ``width`` targets. Senders are assigned round-robin to the groups in a range."""
    range_ids = targets // width
    if width > 1:
        columns = [targets.astype(np.uint32), *columns]
    if (range_ids[1:] < range_ids[:-1]).any():
        sort_idx = np.argsort(range_ids, kind="stable")
        range_ids, columns = range_ids[sort_idx], [
            column.take(sort_idx) for column in columns
        ]
    offsets = run_offsets(range_ids)
    receivers = range_ids[offsets[:-1]] * width + sender_id % width
    parcels = [
        pack(*(_slice_column(column, *bounds) for column in columns))
        for bounds in pairwise(offsets.tolist())
    ]
    return pa.table(
        {"target": receivers.astype(np.int32), "parcel": pa.array(parcels, pa.binary())}
    )


@dataclass(frozen=True)
class ShuffleRouter:
    """A multi-stage shuffle to ``groups`` numbered groups, capped at about ``fan_out`` parcels per sender.

    Each stage routes a record to a narrower range of groups containing its target. Records with the same
    sender and target stay together and in order.
    """

    groups: int
    fan_out: int = FAN_OUT

    def __post_init__(self):
        if self.fan_out < 2:
            raise ValueError("fan_out must be at least 2")

    @property
    def widths(self) -> list[int]:
        """The number of groups per range at each shuffle stage. The last is always 1."""
        widths = [math.ceil(self.groups / self.fan_out)]
        while widths[-1] > 1:
            widths.append(math.ceil(widths[-1] / self.fan_out))
        return widths

    def send(self, sender_id: int, targets: np.ndarray, columns: Columns) -> pa.Table:
        """Pack records by target into :data:`PARCEL_SCHEMA` rows. ``sender_id`` must be stable across task retries."""
        return _build_parcels(sender_id, targets, columns, self.widths[0])

    def forwarded(
        self,
        df: DataFrame,
        combine: Callable[[Columns], tuple[np.ndarray, Columns]] | None = None,
    ) -> DataFrame:
        """Reshuffle the output of :meth:`send` until each parcel's ``target`` is the final target of its records.

        ``combine`` optionally pre-aggregates records at each intermediate stage and returns new targets and columns.
        """

        def make_repacker(width: int):
            def repack(key, table):
                targets, *columns = unpack_parcels(table)
                if combine:
                    targets, columns = combine(columns)
                return _build_parcels(key[0].as_py(), targets, columns, width)

            return repack

        for width in self.widths[1:]:
            df = repartition_and_group(df, "target", self.groups).applyInArrow(
                make_repacker(width), PARCEL_SCHEMA
            )
        return df
