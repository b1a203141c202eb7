"""Upserts on plain Parquet, for clusters without a table format that supports MERGE."""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from datetime import date
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lotcast.operators import versions
from lotcast.sources import files
from lotcast.sources.tables import create_empty_df

# A partition is compacted once it has this many delta writes on top of its base write.
MOST_CHANGES = 24


class TableSnapshot(NamedTuple):
    """Table metadata at version ``number``: the columns common to all files, and each partition's ordered write IDs."""

    number: int
    columns: list[str]
    periods: dict[str, list[str]]


class KeyedTable:
    """A table with one row per ``key``, partitioned into periods of ``months`` by the date column ``time``.

    The key must determine that date. A write adds files with only the changed rows under ``data``, then commits
    a snapshot under ``log`` that lists the active writes. Writes are therefore atomic, and a no-op write creates
    no new version. Reads, writes and compaction scan only the relevant partitions. If ``precedence`` columns are
    given, an existing row is replaced only by one with equal or higher precedence, so the result does not depend
    on load order. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        time: str,
        precedence: Sequence[str] = (),
        months: int = 1,
    ):
        self.spark, self.root = spark, path.rstrip("/")
        self.ddl = schema
        self.key = tuple(key)
        self.time = time
        self.precedence = tuple(precedence)
        self.months = months
        first_month = f"(year({time}) * 12 + month({time}) - 1) DIV {months} * {months}"
        self._period = f"int({first_month} DIV 12 * 100 + {first_month} % 12 + 1)"

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    def _log_path(self, number: int) -> str:
        return f"{self.root}/log/{number:08d}.json"

    def edition(self) -> TableSnapshot:
        """Return the latest snapshot, or version 0 if there is none. Uses binary search to avoid listing the log."""
        version, step = 0, 1
        while files.exists(self.spark, self._log_path(version + step)):
            version, step = version + step, 2 * step
        while step := step // 2:
            version += step * files.exists(self.spark, self._log_path(version + step))
        if not version:
            return TableSnapshot(0, self.schema.names, {})
        return TableSnapshot(
            **json.loads(files.read_text(self.spark, self._log_path(version)))
        )

    def exists(self) -> bool:
        """Return whether the table exists. The first write creates it, even if that write is empty."""
        return files.exists(self.spark, self._log_path(1))

    def _scan(
        self, parts: Collection[tuple[str, str]], within: str = "true"
    ) -> DataFrame:
        """Scan the given (write ID, period) pairs, including the ``_edition`` version column."""
        read_schema = f"{self.ddl}, _edition int"
        if not parts:
            return create_empty_df(self.spark, read_schema)
        paths = (f"{self.root}/data/{write}/period={period}" for write, period in parts)
        return (
            self.spark.read.schema(read_schema)
            .option("recursiveFileLookup", True)
            .parquet(*paths)
            .filter(within)
        )

    def _read(
        self, periods: Collection[str] | None = None, within: str = "true"
    ) -> DataFrame:
        """Read the current rows in ``periods``, each with the version (``_edition``) that last changed it."""
        partitions = [
            item
            for item in self.edition().periods.items()
            if periods is None or item[0] in periods
        ]
        df = self._scan([(writes[-1], period) for period, writes in partitions], within)
        if delta_parts := [
            (write, period) for period, writes in partitions for write in writes[1:]
        ]:
            older_df = self._scan(
                [
                    (write, period)
                    for period, writes in partitions
                    for write in writes[:-1]
                ],
                within,
            )
            delta_keys = self._scan(delta_parts, within).select(*self.key, "_edition")
            is_superseded = versions.null_safe_join_condition(
                self.key, "own", "later"
            ) & F.expr("own._edition < later._edition")
            df = df.union(
                older_df.alias("own").join(
                    delta_keys.alias("later"), is_superseded, "left_anti"
                )
            )
        return df

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        return self._read().drop("_edition")

    def _period_of(self, day: date) -> int:
        year, month = divmod(
            (day.year * 12 + day.month - 1) // self.months * self.months, 12
        )
        return year * 100 + month + 1

    def read_from(self, start_date: date) -> DataFrame:
        """Read rows dated on or after ``start_date``, pruning earlier partitions."""
        periods = [
            period
            for period in self.edition().periods
            if int(period) >= self._period_of(start_date)
        ]
        return self._read(periods, f"{self.time} >= DATE '{start_date}'").drop(
            "_edition"
        )

    def written_after(self, version: int, dated_before: date) -> DataFrame:
        """Read rows dated before ``dated_before`` and upserted after ``version``, without scanning older writes."""
        partitions = [
            item
            for item in self.edition().periods.items()
            if int(item[0]) <= self._period_of(dated_before)
        ]
        parts = [
            (write, period)
            for period, writes in partitions
            for write in writes
            if int(write.split("-")[0]) > version
        ]
        return self._scan(
            parts, f"_edition > {version} AND {self.time} < DATE '{dated_before}'"
        ).drop("_edition")

    def _reach(self, df: DataFrame) -> tuple[set[str], str]:
        """Return the periods in ``df`` and a predicate with one date range per run of consecutive months."""
        month = F.year(self.time) * 12 + F.month(self.time)
        bounds_df = df.groupBy(month).agg(
            F.min(self.time).alias(self.time), F.max(self.time)
        )
        month_bounds = sorted(bounds_df.selectExpr("*", self._period).collect())
        affected_months = {month_index for month_index, *_ in month_bounds}
        starts = [
            min_date
            for month_index, min_date, _, _ in month_bounds
            if month_index - 1 not in affected_months
        ]
        ends = [
            max_date
            for month_index, _, max_date, _ in month_bounds
            if month_index + 1 not in affected_months
        ]
        predicates = [
            f"{self.time} BETWEEN DATE '{start}' AND DATE '{end}'"
            for start, end in zip(starts, ends)
        ]
        return {str(period) for *_, period in month_bounds}, " OR ".join(predicates)

    def read_around(self, df: DataFrame) -> DataFrame:
        """Read existing rows that could match ``df``, using one date range per run of consecutive months in it."""
        return self._read(*self._reach(df)).drop("_edition")

    def versions_around(self, df: DataFrame) -> DataFrame:
        """Like :meth:`read_around`, but without a shuffle. Keys may repeat; the highest ``_edition`` is current."""
        partitions = self.edition().periods
        periods, predicate = self._reach(df) if partitions else (set(), "false")
        return self._scan(
            [
                (write, period)
                for period in sorted(periods)
                for write in partitions.get(period, ())
            ],
            predicate,
        )

    def changes(self, df: DataFrame, existing_df: DataFrame) -> DataFrame:
        """Return new or changed rows in ``df``, excluding those whose existing row has higher precedence."""
        keep_existing = versions.null_safe_join_condition(
            self.schema.names, "new", "old"
        )
        if self.precedence:
            new_rank, old_rank = (
                F.struct(*(f"{side}.{name}" for name in self.precedence))
                for side in ("new", "old")
            )
            keep_existing |= old_rank > new_rank
        incoming_df = versions.conform_schema(df, self.schema).alias("new")
        return incoming_df.join(
            existing_df.alias("old"),
            versions.null_safe_join_condition(self.key, "new", "old") & keep_existing,
            "left_anti",
        )

    def _write(
        self, df: DataFrame, number: int, prepartitioned: bool = False
    ) -> dict[str, list[str]]:
        """Write uncommitted data files and return the write ID for each partition written."""
        write_id = f"{number:08d}-{uuid.uuid4().hex[:8]}"
        write_dir = f"{self.root}/data/{write_id}"
        # Compaction does not modify rows, so they keep their original version numbers.
        versioned_df = (
            df if "_edition" in df.columns else df.withColumn("_edition", F.lit(number))
        )
        conformed_df = versions.conform_schema(
            versioned_df, StructType([*self.schema]).add("_edition", "integer")
        )
        output_df = conformed_df.withColumn("period", F.expr(self._period))
        sorted_df = (
            output_df if prepartitioned else output_df.hint("rebalance", "period")
        ).sortWithinPartitions("period", self.time)
        sorted_df.write.partitionBy("period").parquet(write_dir, compression="zstd")
        periods = [
            entry.removeprefix("period=")
            for entry in files.list_dir(self.spark, write_dir)
            if "=" in entry
        ]
        if not periods:
            files.remove_temp_dir(self.spark, write_dir)
        return {period: [write_id] for period in periods}

    def _commit(self, snapshot: TableSnapshot) -> None:
        files.write_text(
            self.spark, self._log_path(snapshot.number), json.dumps(snapshot._asdict())
        )

    @contextmanager
    def writing(
        self, df: DataFrame, prepartitioned: bool = False
    ) -> Iterator[DataFrame]:
        """Upsert rows unconditionally, yielding the written rows before they are committed.

        The write commits when the block exits. Write derived tables inside the block: after a failure,
        the uncommitted rows are still detected as changes, so a retry repeats the downstream writes.
        Set ``prepartitioned`` to skip the shuffle when each task already holds only a few periods.
        """
        version, columns, partitions = self.edition()
        new_writes = self._write(df, version + 1, prepartitioned)
        yield self._scan(
            [(write, period) for period, (write,) in new_writes.items()]
        ).drop("_edition")
        if new_writes or not version:
            partitions |= {
                period: partitions.get(period, []) + writes
                for period, writes in new_writes.items()
            }
            self._commit(TableSnapshot(version + 1, columns, partitions))
        if periods_to_compact := [
            period
            for period, writes in partitions.items()
            if len(writes) > MOST_CHANGES
        ]:
            self.compact(periods_to_compact)

    def put(self, df: DataFrame) -> None:
        """Upsert whole rows by key without comparing them to existing rows."""
        with self.writing(df):
            pass

    @contextmanager
    def meeting(self, df: DataFrame) -> Iterator[tuple[DataFrame, DataFrame]]:
        """Yield ``df``, materialized for reuse unless the table is empty, and the existing rows that could match it."""
        if not self.edition().periods:
            yield df, create_empty_df(self.spark, self.schema)
            return
        with files.staged_briefly(df, "incoming") as incoming_df:
            yield incoming_df, self.read_around(incoming_df)

    def upsert(self, df: DataFrame) -> None:
        """Upsert whole rows, writing only those that change the table. ``df`` must have one row per key."""
        with self.meeting(df) as (incoming_df, existing_df):
            self.put(self.changes(incoming_df, existing_df))

    def insert_new(self, df: DataFrame) -> None:
        """Insert rows whose key is not yet in the table. ``df`` must have one row per key."""
        with self.meeting(df) as (incoming_df, existing_df):
            self.put(versions.anti_join(incoming_df, existing_df, self.key))

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        version = self.edition().number + 1
        self._commit(
            TableSnapshot(version, self.schema.names, self._write(df, version))
        )

    def compact(self, periods: Collection[str]) -> None:
        """Compact the given partitions (e.g. ``202401``) into a single write, leaving other partitions unchanged."""
        version, columns, partitions = self.edition()
        self._commit(
            TableSnapshot(
                version + 1,
                columns,
                partitions | self._write(self._read(periods), version + 1),
            )
        )

    def migrate(self) -> None:
        """Rewrite the table if its files lack columns in the current schema, filling those columns with nulls."""
        if not set(self.schema.names) <= set(self.edition().columns):
            self.replace(self.read())

    def superseded(self) -> list[str]:
        """List directories not in the latest snapshot. They are safe to delete when no reader or writer is active."""
        active_parts = {
            (write, f"period={period}")
            for period, writes in self.edition().periods.items()
            for write in writes
        }
        data_dir = f"{self.root}/data"
        return [
            f"{data_dir}/{write}/{partition_dir}"
            for write in files.list_dir(self.spark, data_dir)
            for partition_dir in files.list_dir(self.spark, f"{data_dir}/{write}")
            if "=" in partition_dir and (write, partition_dir) not in active_parts
        ]
