"""Backtesting, training and inference for any mix of per-market linear models and models shared across markets."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotcast.keys import MODEL_KEY
from lotcast.models import per_market
from lotcast.models.ensembles import Ensemble, CustomEstimator
from lotcast.models.refits import FoldCalendar
from lotcast.models.samples import (
    FeatureTables,
    Samples,
    matches_specs,
    training_samples,
)
from lotcast.models.shared import TreeModels
from lotcast.models.specs import ModelSpec, split_linear_and_shared
from lotcast.models.supplied import CustomModels
from lotcast.operators.folds import TOO_FEW_ROWS, walk_forward
from lotcast.operators.versions import union_all
from lotcast.session import run_concurrently
from lotcast.sources.files import staged

SharedModels = TreeModels | CustomModels


def group_shared_specs(
    specs: Sequence[ModelSpec],
) -> dict[type[SharedModels], list[ModelSpec]]:
    """Group shared model specs by the class that fits and stores their models."""
    learner_types = {TreeModels: Ensemble, CustomModels: CustomEstimator}
    grouped = {
        cls: [spec for spec in specs if isinstance(spec.learner, base)]
        for cls, base in learner_types.items()
    }
    return {cls: group for cls, group in grouped.items() if group}


def fit_shared(
    samples: DataFrame, n_stages: Mapping[ModelSpec, int]
) -> list[SharedModels]:
    """Fit one model per spec and stage. The model for stage ``n`` is trained on samples with ``stage <= n``."""
    by_class = {
        cls: {spec: n_stages[spec] for spec in group}
        for cls, group in group_shared_specs(list(n_stages)).items()
    }
    fit_tasks = (
        partial(cls.fit, samples, stage_counts)
        for cls, stage_counts in by_class.items()
    )
    return run_concurrently(samples.sparkSession, *fit_tasks)


def with_single_stage(samples: DataFrame) -> DataFrame:
    """Assign every sample to stage 0, for single-stage models."""
    return samples.withColumn("stage", F.lit(0))


@dataclass(frozen=True)
class FittedModels:
    """Per-market ``parameters`` and the models ``shared`` across all markets.

    A market counts as trained for a model if it has parameters for it. For a shared model, the only
    parameter is the market's sample count.
    """

    parameters: DataFrame
    shared: Sequence[SharedModels]


def _fit_parameters(get_samples: Samples, specs: Sequence[ModelSpec]) -> DataFrame:
    (linear_specs, shared_specs), dfs = split_linear_and_shared(specs), []
    if linear_specs:
        dfs.append(per_market.fit(get_samples(linear_specs), linear_specs))
    if shared_specs:
        counts_df = (
            get_samples(shared_specs)
            .groupBy(MODEL_KEY)
            .count()
            .filter(F.col("count") > TOO_FEW_ROWS)
        )
        dfs.append(
            counts_df.selectExpr(
                *MODEL_KEY, "'samples' AS parameter", "array(double(count)) AS values"
            )
        )
    return union_all(dfs)


class WalkForward:
    """Purged walk-forward validation, where each fold is trained only on earlier outcomes.

    Linear models are refitted lazily for each market and fold. Shared models are fitted eagerly for each cutoff of a
    :class:`FoldCalendar`. If ``final`` is set, they are also fitted on all samples, with no extra Spark jobs.
    """

    def __init__(
        self, get_samples: Samples, specs: Sequence[ModelSpec], final: bool = False
    ):
        self.samples = get_samples
        self.specs = specs
        self.final = final
        self.shared = []
        self.linear, shared_specs = split_linear_and_shared(specs)
        if shared_specs:
            samples = get_samples(shared_specs)
            self.calendar = FoldCalendar.of(samples, shared_specs)
            n_stages = {
                spec: len(dates) + final for spec, dates in self.calendar.dates.items()
            }
            self.shared = fit_shared(self.calendar.with_stages(samples), n_stages)
            self.tested = self.calendar.test_rows(samples)

    def _linear_split(self) -> DataFrame:
        horizons = [spec.horizon for spec in self.linear]
        return walk_forward(self.samples(self.linear), MODEL_KEY, horizons).drop(
            "position"
        )

    def predictions(self) -> DataFrame:
        """Return the test rows with ``prediction``, ``spread`` and, for shared models, ``cutoff_date``."""
        dfs = [models.predict(self.tested).drop("stage") for models in self.shared]
        if self.linear:
            linear_df = per_market.predict_folds(self._linear_split(), self.linear)
            dfs.append(linear_df.selectExpr("*", "date(NULL) AS cutoff_date"))
        return union_all(dfs)

    def shuffle_drops(self, n_repeats: int, seed: int) -> DataFrame:
        """Compute permutation importance. Sum ``drop`` by spec and feature index (``place``) to total all folds."""
        dfs = [
            models.shuffle_drops(self.tested, n_repeats, seed) for models in self.shared
        ]
        if self.linear:
            dfs.append(
                per_market.shuffle_drops(
                    self._linear_split(), self.linear, n_repeats, seed
                )
            )
        return union_all(dfs)

    def fitted(self) -> FittedModels:
        """Return the final models, trained on all samples."""
        if not self.final:
            raise ValueError("Final models were not asked for")
        final_stages = (
            {spec: len(dates) for spec, dates in self.calendar.dates.items()}
            if self.shared
            else {}
        )
        return FittedModels(
            _fit_parameters(self.samples, self.specs),
            [models.at(final_stages) for models in self.shared],
        )


def backtest(tables: FeatureTables, specs: Sequence[ModelSpec]) -> DataFrame:
    """Run :meth:`WalkForward.predictions` on all usable rows. Shared models reread ``tables``, so stage them first."""
    return WalkForward(partial(training_samples, tables), specs).predictions()


def fit(tables: FeatureTables, specs: Sequence[ModelSpec]) -> FittedModels:
    """Fit each model on all usable rows. Shared models also train on short-history markets, but do not serve them."""
    shared_specs = split_linear_and_shared(specs)[1]
    shared = (
        fit_shared(
            with_single_stage(training_samples(tables, shared_specs)),
            dict.fromkeys(shared_specs, 1),
        )
        if shared_specs
        else []
    )
    return FittedModels(
        _fit_parameters(partial(training_samples, tables), specs), shared
    )


def predict(
    fitted: FittedModels, inputs: DataFrame, specs: Sequence[ModelSpec]
) -> DataFrame:
    """Add ``prediction`` and ``spread`` to each input row. Rows for untrained markets are dropped."""
    (linear_specs, shared_specs), dfs = split_linear_and_shared(specs), []
    if shared_specs:
        inputs = staged(
            inputs.join(fitted.parameters, MODEL_KEY, "left_semi"), "inputs"
        )
        dfs += [
            models.predict(with_single_stage(inputs)).drop("stage")
            for models in fitted.shared
        ]
    if linear_specs:
        dfs.append(
            per_market.predict(
                fitted.parameters.filter(matches_specs(*linear_specs)),
                inputs,
                linear_specs,
            )
        )
    return union_all(dfs)
