"""Fit one linear model per market, for many markets and models in a single Spark job.

Samples are grouped by market and model. Each group has at most one row per date, which limits it to a
few megabytes, so the job scales with the number of groups. Tasks are deterministic, so a retry after
executor loss produces the same result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lotcast.keys import MODEL_KEY, SPEC_KEY
from lotcast.models.learners import Parameters
from lotcast.models.specs import ModelSpec
from lotcast.operators.folds import TOO_FEW_ROWS

PREDICTION_COLUMNS = "prediction double, spread double"
SCORE_DROP_SCHEMA = (
    "horizon_days int, variant string, model string, place int, drop double"
)
# R-squared is meaningless when the target's range is below this tolerance.
CONSTANT_TARGET_TOLERANCE = 1e-12

# A task yields its result in chunks: sample row indices, and those rows' values for each new column.
ResultChunk = tuple[Sequence[int], Sequence[Sequence]]
Task = Callable[[ModelSpec, "History"], Iterable[ResultChunk]]


class History:
    """The samples for one market and model as arrays, sorted by date. Missing feature values are NaN."""

    def __init__(self, table: pa.Table):
        self.table = table.sort_by("row_date")
        values = (
            self.table["x"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        )
        self.x = values.reshape(len(table), -1)

    def __getitem__(self, name: str) -> np.ndarray:
        return self.table[name].to_numpy()

    def fitted_folds(self, spec: ModelSpec) -> Iterator[tuple[np.ndarray, Parameters]]:
        """Return each fold's test indices and the parameters fitted on its training rows."""
        fold = self["fold"]
        train_rows = self["train_rows"]
        y = self["y"]
        test_indices = [
            np.flatnonzero(fold == fold_id)
            for fold_id in np.unique(fold[~np.isnan(fold)])
        ]
        return zip(
            test_indices,
            spec.learner.fit_growing(
                self.x, y, [int(train_rows[idx[0]]) for idx in test_indices]
            ),
        )


class Result:
    """A task's output schema: the ``kept`` sample columns followed by the ``added`` columns."""

    def __init__(self, samples: DataFrame, kept: Sequence[str], added: str):
        self.kept = list(kept)
        self.schema = StructType(
            [*(samples.schema[name] for name in kept), *StructType.fromDDL(added)]
        ).toNullable()

    def assemble(self, samples: pa.Table, chunks: Iterable[ResultChunk]) -> pa.Table:
        """Concatenate a task's result chunks into one table, converting NaN to null."""
        schema = to_arrow_schema(self.schema)
        tables = [schema.empty_table()]
        for row_idx, columns in chunks:
            added = [pa.array(values, from_pandas=True) for values in columns]
            tables.append(
                pa.table(
                    [*samples.select(self.kept).take(row_idx).columns, *added],
                    schema=schema,
                )
            )
        return pa.concat_tables(tables).combine_chunks()


def _find_spec(key: tuple[pa.Scalar, ...], specs: Sequence[ModelSpec]) -> ModelSpec:
    _, *spec_key = (part.as_py() for part in key)
    return next(spec for spec in specs if spec.key == tuple(spec_key))


def apply_per_model(
    samples: DataFrame,
    specs: Sequence[ModelSpec],
    task: Task,
    kept: Sequence[str],
    added: str,
) -> DataFrame:
    """Run ``task`` for each market and model, returning the ``kept`` sample columns and the ``added`` columns."""
    result = Result(samples, kept, added)

    def process_group(key, table):
        history = History(table)
        return result.assemble(history.table, task(_find_spec(key, specs), history))

    return samples.groupBy(*MODEL_KEY).applyInArrow(process_group, result.schema)


def predict_folds(samples: DataFrame, specs: Sequence[ModelSpec]) -> DataFrame:
    """Return test rows with the ``prediction`` and ``spread`` of their fold's model. Samples must already be split."""

    def task(spec, history):
        for test_idx, params in history.fitted_folds(spec):
            x = history.x[test_idx]
            yield test_idx, (
                spec.learner.predict(params, x),
                spec.learner.spread(params, x),
            )

    return apply_per_model(
        samples, specs, task, samples.drop("x").columns, PREDICTION_COLUMNS
    )


def shuffle_drops(
    samples: DataFrame, specs: Sequence[ModelSpec], n_repeats: int, seed: int
) -> DataFrame:
    """Compute permutation importance as the drop in R-squared per market, fold and feature index (``place``)."""

    def task(spec, history):
        for test_idx, params in history.fitted_folds(spec):
            idx = np.tile(test_idx, (n_repeats, 1))
            idx, permuted_idx = (
                idx.ravel(),
                np.random.default_rng([seed, test_idx[0]])
                .permuted(idx, axis=1)
                .ravel(),
            )
            x, y = history.x[idx], history["y"][idx, None]
            if np.ptp(y) > CONSTANT_TARGET_TOLERANCE:
                permuted_preds = spec.learner.predict_swapped(
                    params, x, history.x[permuted_idx]
                )
                error_increase = (permuted_preds - y) ** 2 - (
                    spec.learner.predict(params, x)[:, None] - y
                ) ** 2
                yield [0], ([error_increase.mean(axis=0) / y.var()],)

    drops_df = apply_per_model(samples, specs, task, SPEC_KEY, "drops array<double>")
    return drops_df.select(*SPEC_KEY, F.posexplode("drops").alias("place", "drop"))


def fit(samples: DataFrame, specs: Sequence[ModelSpec]) -> DataFrame:
    """Fit each model on all its samples, if it has enough. Return one row per ``parameter`` with its ``values``."""

    def task(spec, history):
        if len(history.x) > TOO_FEW_ROWS:
            params = spec.learner.fit(history.x, history["y"])
            yield [0] * len(params), (
                list(params),
                [values.astype(float) for values in params.values()],
            )

    return apply_per_model(
        samples, specs, task, MODEL_KEY, "parameter string, values array<double>"
    )


def predict(
    params_df: DataFrame, inputs: DataFrame, specs: Sequence[ModelSpec]
) -> DataFrame:
    """Add ``prediction`` and ``spread`` using the parameters from :func:`fit`. Rows without a model are dropped."""
    result = Result(inputs, inputs.drop("x").columns, PREDICTION_COLUMNS)

    def predict_group(key, model, table):
        if not len(model) or not len(table):
            return result.assemble(table, [])
        learner = _find_spec(key, specs).learner
        history = History(table)
        params = {
            name.as_py(): values.values.to_numpy()
            for name, values in zip(model["parameter"], model["values"])
        }
        outputs = learner.predict(params, history.x), learner.spread(params, history.x)
        return result.assemble(history.table, [(np.arange(len(table)), outputs)])

    return (
        params_df.groupBy(*MODEL_KEY)
        .cogroup(inputs.groupBy(*MODEL_KEY))
        .applyInArrow(predict_group, result.schema)
    )
