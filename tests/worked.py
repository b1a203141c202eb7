"""Helpers for running queries on small synthetic datasets and comparing the results with hand-computed values."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from lotcast.plans import all_queries


def make_row_selector(
    spark: SparkSession, data_dir: str, query_names: Iterable[str]
) -> Callable[..., list[tuple]]:
    """Run the queries concurrently and return a function that filters, projects and sorts a query's result rows."""
    queries = all_queries()
    with ThreadPoolExecutor(4) as pool:
        futures = {
            name: pool.submit(
                lambda query=queries[name]: query(spark, data_dir).collect()
            )
            for name in query_names
        }

    def select_rows(name: str, columns: str, **filters) -> list[tuple]:
        rows = (
            row
            for row in futures[name].result()
            if all(row[key] == value for key, value in filters.items())
        )
        return sorted(tuple(row[column] for column in columns.split()) for row in rows)

    return select_rows


def approx_rows(*rows: tuple) -> list[tuple]:
    """Wrap each row's numeric values in pytest.approx to tolerate rounding error."""
    return [
        tuple(pytest.approx(x, abs=1e-9) if type(x) in (int, float) else x for x in row)
        for row in rows
    ]
