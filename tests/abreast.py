"""Helpers to run a test module's Spark jobs concurrently. On small tables, planning and scheduling dominate runtime."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor, wait

import pytest
from pyspark.sql import SparkSession


def get_job_name(test: pytest.Item) -> str:
    return test.name.removeprefix("test_")


def run_selected_jobs(
    request: pytest.FixtureRequest, jobs: Mapping[str, Callable]
) -> dict[str, Future]:
    """Run the jobs whose names match the requesting module's selected tests, and wait for all of them to finish."""
    selected_names = [
        get_job_name(test)
        for test in request.session.items
        if test.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(jobs[name]) for name in selected_names}


def run_and_count_jobs(spark: SparkSession, func: Callable) -> tuple[object, int]:
    """Run ``func`` and return its result and Spark job count. Polls for job IDs because Spark evicts old jobs."""
    group_id, job_ids = uuid.uuid4().hex, set()

    def run_in_job_group():
        spark.sparkContext.setJobGroup(group_id, "counted")
        return func()

    with ThreadPoolExecutor(1) as pool:
        future, done = pool.submit(run_in_job_group), False
        while not done:
            done = wait([future], timeout=5).done
            spark._jsc.sc().listenerBus().waitUntilEmpty(60_000)
            job_ids.update(
                spark.sparkContext.statusTracker().getJobIdsForGroup(group_id)
            )
    return future.result(), len(job_ids)
