"""Predefined queries and jobs. Each takes a SparkSession and the directory containing the raw tables.

Queries are grouped by subject. Those that can be expressed in SQL have a ``.sql`` file of the same
name alongside them; see :mod:`lotcast.plans.statements`. Those that persist tables or write files
also take an output directory, which defaults to a new temporary directory.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

SUBJECTS = (
    "ingest",
    "panels",
    "features",
    "forecasting",
    "monitoring",
    "publishing",
    "prices",
    "regimes",
    "supply",
    "houses",
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public query functions of all subjects, keyed by name."""
    modules = [import_module(f"{__name__}.{subject}.queries") for subject in SUBJECTS]
    return {
        name: query
        for module in modules
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }
