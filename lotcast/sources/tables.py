"""Raw table readers. Schemas are explicit, so building a plan reads no data."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lotcast.operators.versions import conform_schema
from lotcast.sources.files import exists
from lotcast.sources.schemas import RAW_SCHEMAS

log = logging.getLogger(__name__)


def create_empty_df(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return conform_schema(spark.range(0), struct_type).limit(0)


def literal_frame(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """Create a small DataFrame of config rows. Using Arrow embeds them in the plan with a known size."""
    struct_type = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row)) for row in rows],
        to_arrow_schema(struct_type),
    )
    return spark.createDataFrame(arrow_table, struct_type)


def read_feed_csv(
    spark: SparkSession,
    path: str,
    schema: str,
    column_mapping: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a CSV feed with a header row. A missing file returns no rows, and malformed values become null.

    The header must match the schema's column order, so that a reordered file fails instead of
    being misread. ``column_mapping`` maps source column names to internal names.
    """
    if exists(spark, path):
        df = spark.read.csv(
            path, schema=schema, header=True, enforceSchema=False, escape='"'
        )
    else:
        df = create_empty_df(spark, schema)
    return df.withColumnsRenamed(dict(column_mapping or {}))


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the table exists in ``data_dir`` as Parquet or CSV."""
    return any(
        exists(spark, f"{data_dir}/{name}.{extension}")
        for extension in ("parquet", "csv")
    )


def read_table(
    spark: SparkSession, data_dir: str, name: str, optional: bool = False
) -> DataFrame:
    """Read ``NAME.parquet`` from ``data_dir``, falling back to ``NAME.csv``.

    Raise if the table is missing, unless it is ``optional``; in that case, log a warning and return no rows.
    """
    path = f"{data_dir}/{name}.parquet"
    if exists(spark, path):
        return spark.read.schema(RAW_SCHEMAS[name]).parquet(path)
    if not has_table(spark, data_dir, name):
        if not optional or not exists(spark, data_dir):
            raise FileNotFoundError(f"No table {name} in {data_dir}")
        log.warning("There is no %s in %s; going on without it.", name, data_dir)
    return read_feed_csv(spark, f"{data_dir}/{name}.csv", RAW_SCHEMAS[name])
