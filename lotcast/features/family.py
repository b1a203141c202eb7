"""Declare feature families and apply several of them in a single pass."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame


@dataclass(frozen=True)
class FeatureFamily:
    """Column expressions applied in three steps, each of which may reference earlier steps' columns by name.

    ``inputs`` prepare the panel, ``windows`` apply window functions, and ``formulas`` combine the
    results. Some columns are intermediate, so the caller selects the final features.
    """

    inputs: Mapping[str, Column] = field(default_factory=dict)
    windows: Mapping[str, Column] = field(default_factory=dict)
    formulas: Mapping[str, Column] = field(default_factory=dict)


def add_feature_families(panel: DataFrame, *families: FeatureFamily) -> DataFrame:
    """Add the columns of all families, batched by step so Spark evaluates their window functions together."""
    for step in zip(
        *((family.inputs, family.windows, family.formulas) for family in families)
    ):
        if columns := {
            name: expr for family_exprs in step for name, expr in family_exprs.items()
        }:
            panel = panel.withColumns(columns)
    return panel
