"""Hadoop file system utilities, including scratch space and atomically committed versioned directories."""

from __future__ import annotations

import re
import threading
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, SparkSession

FINISHED_MARKER = "_FINISHED"
VERSION_DIR_PATTERN = re.compile(r"/(\d{8})-\w+$")

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_cleanup_sessions: list[SparkSession] = []
_cleanup_lock = threading.Lock()


def _get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects, for which PySpark has no public wrapper."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_dir(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of a file or directory in bytes, or 0 if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return (
        fs.getContentSummary(hadoop_path).getLength() if fs.exists(hadoop_path) else 0
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.tmp")
    with closing(fs.create(temp_path)) as stream:
        stream.write(text.encode())
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"Cannot create {path}; is another writer at work?")


def replace_file(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target``, overwriting it atomically if the file system supports it."""
    (fs, source_path), (_, target_path) = _get_fs_and_path(
        spark, source
    ), _get_fs_and_path(spark, target)
    rename_enum = getattr(spark._jvm, "org.apache.hadoop.fs.Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    options[0] = rename_enum.OVERWRITE
    fs.mkdirs(target_path.getParent())
    file_context_class = getattr(spark._jvm, "org.apache.hadoop.fs.FileContext")
    file_context = file_context_class.getFileContext(fs.getUri(), fs.getConf())
    file_context.rename(
        fs.makeQualified(source_path), fs.makeQualified(target_path), options
    )


def remove_temp_dir(spark: SparkSession, folder: str) -> None:
    """Recursively delete a directory. Use only on randomly named directories that the caller has just created."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.delete(hadoop_path, True)
    fs.cancelDeleteOnExit(hadoop_path)


def mounted_path(spark: SparkSession, path: str) -> str | None:
    """Return the local file system path for ``path``, or None if it is in remote storage."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def _get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a path in the Spark warehouse if executors can access it."""
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    ):
        return checkpoint_dir.rstrip("/")
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
    if mounted_path(spark, warehouse_dir) and not re.fullmatch(
        r"local(\[.*\])?", spark.sparkContext.master
    ):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that the driver and all executors share"
        )
    return f"{warehouse_dir}/scratch"


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Make a new folder under ``spark.checkpoint.dir``. It lasts until the application ends."""
    path = f"{_get_shared_dir(spark)}/lotcast-{purpose}-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as soon as a job ends, instead of waiting for driver garbage collection.

    The setting is session-wide, so it stays enabled until the last thread exits this context.
    """
    with _cleanup_lock:
        if (
            manages_setting := spark in _cleanup_sessions
            or spark.conf.get(_SHUFFLE_CLEANUP_KEY) != "true"
        ):
            spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
            _cleanup_sessions.append(spark)
    try:
        yield
    finally:
        with _cleanup_lock:
            if manages_setting:
                _cleanup_sessions.remove(spark)
                spark.conf.set(
                    _SHUFFLE_CLEANUP_KEY, str(spark in _cleanup_sessions).lower()
                )


def save(frame: DataFrame, path: str, **options: str) -> DataFrame:
    """Write a DataFrame as Parquet, clean up its shuffle files, and read it back."""
    with freeing_shuffles(frame.sparkSession):
        frame.write.options(**options).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def staged(frame: DataFrame, purpose: str) -> DataFrame:
    """Materialize a DataFrame to a scratch table for reuse by downstream steps.

    Unlike a cache, the table survives executor loss, truncates the lineage, and gives the
    optimizer accurate size statistics.
    """
    return save(frame, f"{create_scratch_dir(frame.sparkSession, purpose)}/rows")


@contextmanager
def staged_briefly(frame: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Like :func:`staged`, but delete the table on exit, so that micro-batches do not accumulate scratch files."""
    scratch_dir = create_scratch_dir(frame.sparkSession, purpose)
    try:
        yield save(frame, f"{scratch_dir}/rows")
    finally:
        remove_temp_dir(frame.sparkSession, scratch_dir)


class VersionedDirectory:
    """Numbered version directories under one root, which are immutable and never deleted.

    A version becomes visible only once its completion marker is written, so readers never see partial
    output and a failed write needs no recovery. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _started(self) -> list[str]:
        paths = (f"{self.root}/{name}" for name in list_dir(self.spark, self.root))
        return [path for path in paths if VERSION_DIR_PATTERN.search(path)]

    def newest_first(self) -> Iterator[str]:
        """Iterate over the paths of committed versions, newest first."""
        return (
            path
            for path in reversed(self._started())
            if exists(self.spark, f"{path}/{FINISHED_MARKER}")
        )

    def latest(self) -> str | None:
        """Return the path of the latest committed version, or None if there is none."""
        return next(self.newest_first(), None)

    @contextmanager
    def new(self, label: str) -> Iterator[str]:
        """Yield the path of the next version, and commit it if the block exits without error."""
        version_paths = self._started()
        next_version = (
            int(VERSION_DIR_PATTERN.search(version_paths[-1])[1]) + 1
            if version_paths
            else 1
        )
        path = f"{self.root}/{next_version:08d}-{label}"
        yield path
        fs, marker_path = _get_fs_and_path(self.spark, f"{path}/{FINISHED_MARKER}")
        fs.createNewFile(marker_path)
