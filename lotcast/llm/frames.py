"""DataFrame utilities shared by the operators."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from lotcast.sources.files import remove_temp_dir, save, create_scratch_dir

# Hash partitioning distributes groups unevenly; several groups per task reduces the skew.
_GROUPS_PER_TASK = 4


def unique_column_name(rows: DataFrame, name: str = "added") -> str:
    """Return a temporary column name that does not collide with any column in ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as columns, replacing existing columns with the same names."""
    struct_col = unique_column_name(rows)
    nested = rows.withColumn(struct_col, struct)
    return nested.withColumns(
        {
            name: F.col(struct_col)[name]
            for name in nested.schema[struct_col].dataType.names
        }
    ).drop(struct_col)


def join_results(
    rows: DataFrame, results: DataFrame, on: Mapping[str, Column]
) -> DataFrame:
    """Left-join ``results`` onto ``rows``, replacing existing columns with the same names.

    ``on`` maps the join keys of ``results`` to expressions over ``rows``. The join is null-safe.
    """
    struct_col = unique_column_name(rows)
    key_cols = {name: unique_column_name(rows, f"key_{name}") for name in on}
    # Compute the keys before the join so their source columns are shuffled only if needed downstream.
    keyed = rows.withColumns({key_cols[name]: expr for name, expr in on.items()})
    conditions = [
        F.col(struct_col)[name].eqNullSafe(F.col(key)) for name, key in key_cols.items()
    ]
    result_cols = {
        name: F.col(struct_col)[name] for name in results.columns if name not in on
    }
    joined = keyed.join(
        results.select(F.struct("*").alias(struct_col)), conditions, "left"
    )
    return joined.withColumns(result_cols).drop(struct_col, *key_cols.values())


def same_name_keys(*names: str) -> dict[str, Column]:
    """Build the ``on`` argument of :func:`join_results` for join keys with the same names on both sides."""
    return {name: F.col(name) for name in names}


def salted_left_join(
    rows: DataFrame, lookup: DataFrame, join_keys: Sequence[str], salt_by: str
) -> DataFrame:
    """Left-join ``rows``, which may be heavily skewed, to a ``lookup`` table that is unique on ``join_keys``.

    Rows are salted by hashing the ``salt_by`` column. Each key is looked up once per salt, and the matches are
    joined back on key and salt.
    """
    num_salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = rows.withColumn("salt", F.pmod(F.xxhash64(salt_by), F.lit(num_salts)))
    matches = salted.select(*join_keys, "salt").distinct().join(lookup, list(join_keys))
    return salted.join(matches, [*join_keys, "salt"], "left").drop("salt")


def compute_group_count(
    spark: SparkSession, total_size: int | None, target_size: int
) -> int:
    """Return the number of groups needed for an average size of ``target_size``, with at least one per core."""
    return max(
        math.ceil((total_size or 0) / target_size),
        spark.sparkContext.defaultParallelism,
    )


def repartition_and_group(
    rows: DataFrame, group_col: str, num_groups: int
) -> GroupedData:
    """Group by a column with ``num_groups`` evenly distributed values, scaling the partition count with the data."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(
        max(math.ceil(num_groups / _GROUPS_PER_TASK), 2 * cores), group_col
    ).groupBy(group_col)


class ScratchTable:
    """A DataFrame written to a new shared scratch directory, which lets Spark clean up upstream shuffle files."""

    def __init__(self, rows: DataFrame, purpose: str):
        self.folder = create_scratch_dir(rows.sparkSession, purpose)
        self.rows = save(rows, f"{self.folder}/rows")

    def discard(self) -> None:
        """Delete the scratch directory now rather than when the application ends."""
        remove_temp_dir(self.rows.sparkSession, self.folder)


def materialized(rows: DataFrame, purpose: str) -> DataFrame:
    """Checkpoint ``rows`` to a :class:`ScratchTable` to compute them once, truncate lineage and survive executor loss."""
    return ScratchTable(rows, purpose).rows


def assign_balanced_groups(
    rows: DataFrame, digest: Column, size: Column, target_size: int, group_col: str
) -> tuple[DataFrame, int]:
    """Bucket rows by ``digest`` so ``size`` sums to about ``target_size`` per group; return the rows and group count.

    The group id is added as ``group_col`` and is stable across passes and retries. Rows with the same digest share
    a group, unless they alone exceed ``target_size``, in which case they are salted across all groups.
    """
    key = unique_column_name(rows, "deal")
    keyed = rows.withColumn(key, digest)
    key_stats = keyed.groupBy(key).agg(
        F.count("*").alias("copies"), F.sum(size).alias("load")
    )
    hot_key = F.when(
        (F.col("copies") > 1) & (F.col("load") > target_size), F.col(key)
    ).alias(key)
    totals = materialized(
        key_stats.groupBy(hot_key).agg(F.sum("load").alias("load")), "loads"
    )
    total_size, num_hot_keys = totals.select(F.sum("load"), F.count(key)).first()
    if num_hot_keys:
        # Only a generated id distinguishes these rows. It is nondeterministic, so materialize it to keep it stable.
        salted = keyed.join(totals, key, "left_semi").withColumn(
            key, F.xxhash64(F.monotonically_increasing_id())
        )
        keyed = keyed.join(totals, key, "left_anti").unionByName(
            materialized(salted, "repeated-rows")
        )
    num_groups = compute_group_count(rows.sparkSession, total_size, target_size)
    return (
        keyed.withColumn(group_col, F.pmod(key, F.lit(num_groups)).cast("int")).drop(
            key
        ),
        num_groups,
    )
