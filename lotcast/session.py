"""Spark session setup and concurrent job submission."""

from __future__ import annotations

import os
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

# Performance tuning only; these settings do not affect results.
DEFAULT_SETTINGS = {
    # A feature plan generates more classes than the default cache size of 100, so each task would recompile them.
    "spark.sql.codegen.cache.maxEntries": "5000",
    # PySpark otherwise records the call site of every column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Adaptive query execution regenerates the full plan description after every stage.
    "spark.sql.ui.explainMode": "simple",
    # Warehouse tables have one partition per month, and a few hundred are faster to list on the driver.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
    # Fitting a model creates hundreds of small broadcasts, each of which allocates a full block.
    "spark.broadcast.blockSize": "256k",
    "spark.ui.enabled": "false",
}
# Over TCP, every short Python task waits 40 ms for an ACK. Local only: cluster paths may be too long for Unix sockets.
LOCAL_SETTINGS = {
    "spark.python.unix.domain.socket.enabled": str(os.name == "posix").lower()
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Omit ``master`` when running under ``spark-submit``."""
    defaults = DEFAULT_SETTINGS | (
        LOCAL_SETTINGS if master and master.startswith("local") else {}
    )
    builder = SparkSession.builder.appName("lotcast").config(
        map={**defaults, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(
    spark: SparkSession, *jobs: Callable[[], Result], at_most: int | None = None
) -> list[Result]:
    """Run independent jobs concurrently, so that small jobs do not leave the cluster idle.

    ``at_most`` limits the concurrency. If any job fails, the first failure is raised after all jobs have finished.
    """
    with ThreadPoolExecutor(at_most or max(len(jobs), 1)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
