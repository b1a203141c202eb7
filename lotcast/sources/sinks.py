"""Output sinks for JSON documents, the CSV archive, and results with their reports."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotcast.sources.files import VersionedDirectory, save, create_scratch_dir
from lotcast.sources.landed import ARCHIVE_HEADERS

ARCHIVE_SCHEMA_TEMPLATE = (
    "market_id bigint, {archive_date} date, {actual_price} double, {predicted_price} double, "
    "model_run_date date, horizon_days int, model_version string"
).format(**ARCHIVE_HEADERS)


def get_output_versions(spark: SparkSession, out_dir: str | None) -> VersionedDirectory:
    """Return the versioned directory at ``out_dir``, defaulting to a new scratch directory."""
    return VersionedDirectory(spark, out_dir or create_scratch_dir(spark, "output"))


def to_json_documents(
    documents: DataFrame, updated_at: datetime | None = None
) -> DataFrame:
    """Serialize each nested row to a JSON ``document`` with a UTC timestamp, keyed by ``market_id``."""
    timestamp = (
        (updated_at or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    json_col = F.to_json(
        F.struct(F.lit(timestamp).alias("updated_at"), "*"),
        {"ignoreNullFields": "false"},
    )
    return documents.select("market_id", json_col.alias("document"))


def write_documents(json_df: DataFrame, path: str) -> None:
    """Write the output of :func:`to_json_documents` as JSON Lines, one market's document per line."""
    json_df.sortWithinPartitions("market_id").select("document").write.text(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read the documents written by :func:`write_documents`."""
    market_id = F.get_json_object("value", "$.market_id").cast("bigint")
    return spark.read.text(path).select(
        market_id.alias("market_id"), F.col("value").alias("document")
    )


def write_csv(rows: DataFrame, path: str, order: Sequence[str]) -> None:
    """Write each partition as CSV with a header row, sorted by ``order``."""
    rows.sortWithinPartitions(*order).write.csv(
        path,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def write_archive(archive: DataFrame, path: str) -> None:
    """Write an archive with its published headers, sorted by market and date. Expects input partitioned by market."""
    sort_cols = [
        name
        for name in ("market_id", "archive_date", "horizon_days")
        if name in archive.columns
    ]
    write_csv(
        archive.withColumnsRenamed(ARCHIVE_HEADERS),
        path,
        [ARCHIVE_HEADERS.get(name, name) for name in sort_cols],
    )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read the forecast archive written by :func:`write_archive`."""
    df = spark.read.csv(
        path, schema=ARCHIVE_SCHEMA_TEMPLATE, header=True, escape='"', multiLine=True
    )
    return df.withColumnsRenamed(
        {header: name for name, header in ARCHIVE_HEADERS.items()}
    )


def save_with_reports(
    result: DataFrame, out_dir: str | None, **reports: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Save ``result`` and the named reports derived from it in a new output version, computing the result once."""
    with get_output_versions(result.sparkSession, out_dir).new("run") as version_dir:
        saved_df = save(result, f"{version_dir}/result")
        for name, build_report in reports.items():
            build_report(saved_df).write.parquet(f"{version_dir}/{name}")
    return saved_df
