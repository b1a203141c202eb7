"""User-supplied models: any MLlib estimator or pipeline, trained across all markets like the built-in tree models."""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotcast.keys import SPEC_KEY
from lotcast.models.learners import MIN_STDDEV
from lotcast.models.per_market import SCORE_DROP_SCHEMA, CONSTANT_TARGET_TOLERANCE
from lotcast.models.samples import matches_specs, empty_predictions
from lotcast.models.shared import build_task_table
from lotcast.models.specs import ModelSpec
from lotcast.models.trees.binning import stage_medians
from lotcast.session import run_concurrently
from lotcast.sources import files
from lotcast.sources.tables import create_empty_df

# Each fit runs many short sequential jobs, so several fits must run concurrently to keep the cluster busy.
CONCURRENT_FITS = 8
ROWS_PER_TASK = 100_000

_SHUFFLED_ROWS_PER_TASK = 4000
_SAMPLE_KEY = ("market_id", "row_date")


def least_squares(rows: int) -> Estimator:
    """Build a least-squares estimator. An L2 penalty just above rounding noise selects the minimum-norm solution."""
    return LinearRegression(solver="normal", regParam=1e-13, standardization=False)


def logistic(rows: int, penalty: float = 5.0) -> Estimator:
    """Build a logistic regression with an L2 ``penalty`` on the summed log loss, rescaled for MLlib's mean loss."""
    return LogisticRegression(
        regParam=2 * penalty / rows, standardization=False, tol=1e-8, maxIter=300
    )


def _repartition_by_key(
    rows: DataFrame, row_count: int, key_cols: Sequence[str]
) -> DataFrame:
    return rows.repartition(max(math.ceil(row_count / ROWS_PER_TASK), 1), *key_cols)


def _to_examples(rows: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    sorted_df = rows.sortWithinPartitions(*key_cols)
    return sorted_df.withColumn(
        "features", array_to_vector(F.col("inputs").cast("array<double>"))
    ).drop("inputs", *key_cols)


def prepare_training_examples(
    rows: DataFrame, row_count: int, key_cols: Sequence[str]
) -> DataFrame:
    """Prepare rows for training by converting ``inputs`` to a ``features`` vector and dropping ``key_cols``.

    Rows are partitioned and sorted by those columns, so seeded subsampling is reproducible across runs.
    """
    return _to_examples(_repartition_by_key(rows, row_count, key_cols), key_cols)


def _double_array_sql(values: Sequence[float]) -> str:
    return f"array({', '.join(f'{value!r}D' for value in values)})"


def _standardize(
    medians: list[float], means: list[float], stddevs: list[float]
) -> Column:
    median, mean, stddev = (
        f"{_double_array_sql(values)}[place]" for values in (medians, means, stddevs)
    )
    return F.expr(
        f"transform(x, (value, place) -> (nvl(value, {median}) - {mean}) / {stddev}) AS inputs"
    )


@dataclass(frozen=True)
class CustomModel:
    """A fitted ``model`` and its ``scaling``: the medians, means and standard deviations of the training features."""

    model: PipelineModel
    scaling: Sequence[list[float]]

    @staticmethod
    def fit(
        spec: ModelSpec, samples: DataFrame, medians: list[float]
    ) -> CustomModel | None:
        """Fit the estimator. Return None if there are no samples, or a constant predictor if the target is constant.

        The samples are not shuffled, so they should already be evenly partitioned.
        """
        imputed = array_to_vector(
            _standardize(medians, [0] * len(medians), [1] * len(medians))
        )
        moments = Summarizer.metrics("mean", "variance").summary(imputed)
        row_count, y_min, y_max = samples.select(
            F.count("*"), F.min("y"), F.max("y")
        ).first()
        if not row_count:
            return None
        means, variances = (
            vector.toArray() for vector in samples.select(moments).first()[0]
        )
        stddevs = np.sqrt(variances * (row_count - 1) / row_count)
        scaling = (
            medians,
            means.tolist(),
            np.where(stddevs < MIN_STDDEV, 1, stddevs).tolist(),
        )
        if y_min == y_max:
            model = SQLTransformer(
                statement=f"SELECT *, {y_min!r}D AS prediction FROM __THIS__"
            )
        else:
            labelled_df = samples.select(
                *_SAMPLE_KEY, _standardize(*scaling), F.col("y").alias("label")
            )
            examples = _to_examples(
                labelled_df.coalesce(math.ceil(row_count / ROWS_PER_TASK)), _SAMPLE_KEY
            )
            model = spec.learner.estimator_for(row_count).fit(examples)
        return CustomModel(PipelineModel([model]), scaling)

    def with_output(
        self, rows: DataFrame, inputs: Column, output_col: str
    ) -> DataFrame:
        """Add ``output_col`` with the prediction for ``inputs``, or the positive-class probability for a classifier."""
        features_df = rows.select(
            F.struct("*").alias("row"), array_to_vector(inputs).alias("features")
        )
        scored_df = self.model.transform(features_df)
        output = (
            vector_to_array("probability")[1]
            if "probability" in scored_df.columns
            else F.col("prediction")
        )
        return scored_df.select("row.*", output.alias(output_col))

    def with_prediction(self, samples: DataFrame) -> DataFrame:
        return self.with_output(
            samples.select("*", _standardize(*self.scaling)),
            F.col("inputs"),
            "prediction",
        )


def _permutation_score_drops(
    shuffles: int, seed: int, spec: ModelSpec, fitted: CustomModel, tested: DataFrame
) -> DataFrame:
    """Compute permutation importance by collecting each fixed-size fold and zipping it with its permutations."""
    if spec.target == "bear":
        loss_sql = "double(({} > 0.5) != (y = 1))"
        scale_sql = "1D"
    else:
        loss_sql = "pow({} - y, 2)"
        scale_sql = (
            f"IF(max(y) - min(y) > {CONSTANT_TARGET_TOLERANCE}, var_pop(y), NULL)"
        )
    sort_key_sql = f"xxhash64({seed}, shuffle, market_id, row.row_date)"
    permutation_sql = f"sort_array(transform(rows, row -> struct({sort_key_sql} AS draw, row.inputs AS inputs))).inputs"
    permuted_inputs_sql = "concat(slice(inputs, 1, place), array(donor[place]), slice(inputs, place + 2, size(inputs)))"
    permuted_df = (
        fitted.with_prediction(tested)
        .repartition(tested.count() // _SHUFFLED_ROWS_PER_TASK + 1, "market_id", "fold")
        .groupBy(*SPEC_KEY, "market_id", "fold")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(row_date, y, prediction, inputs))) AS rows"
            ),
            F.expr(f"1 / ({scale_sql} * count(*) * {shuffles}) AS weight"),
        )
        .filter("weight IS NOT NULL")
        .selectExpr("*", f"explode(sequence(1, {shuffles})) AS shuffle")
        .selectExpr(
            *SPEC_KEY,
            "weight",
            f"inline(arrays_zip(rows, {permutation_sql})) AS (row, donor)",
        )
        .selectExpr(
            *SPEC_KEY,
            "weight",
            "row.*",
            "donor",
            f"explode(sequence(0, {len(spec.features) - 1})) AS place",
        )
        .filter("inputs[place] != donor[place]")
    )
    loss_increase = F.expr(
        f"sum(weight * ({loss_sql.format('shuffled')} - {loss_sql.format('prediction')})) AS drop"
    )
    return (
        fitted.with_output(permuted_df, F.expr(permuted_inputs_sql), "shuffled")
        .groupBy(*SPEC_KEY, "place")
        .agg(loss_increase)
    )


def _model_path(folder: str, spec: ModelSpec) -> str:
    return "{}/supplied/{}-{}-{}".format(folder, *spec.key)


@dataclass(frozen=True)
class CustomModels:
    """Fitted ``models`` keyed by spec and stage. Mirrors the :class:`~lotcast.models.shared.TreeModels` interface."""

    models: Mapping[tuple[ModelSpec, int], CustomModel]

    @staticmethod
    def fit(samples: DataFrame, stages: Mapping[ModelSpec, int]) -> CustomModels:
        """Concurrently fit one model per spec and stage on the samples up to and including that stage."""
        spark = samples.sparkSession
        specs = list(stages)
        fit_jobs = {}
        joined_df = samples.join(build_task_table(spark, specs), SPEC_KEY)
        filtered_df = joined_df.filter(
            F.col("stage") < F.get(F.lit(list(stages.values())), F.col("task"))
        )
        # Shuffle once for all fits. A shuffle per fit would leave a copy of the history on disk for every stage.
        partitioned_df = _repartition_by_key(
            filtered_df.select("task", "stage", *_SAMPLE_KEY, "x", "y"),
            filtered_df.count(),
            _SAMPLE_KEY,
        )
        staged_df = files.staged(
            partitioned_df.sortWithinPartitions("task", "stage", *_SAMPLE_KEY),
            "samples",
        )
        stages_to_impute = {
            task_id: stages[spec]
            for task_id, spec in enumerate(specs)
            if spec.learner.accepts_gaps
        }
        medians = stage_medians(staged_df, stages_to_impute)
        for task_id, spec in enumerate(specs):
            for stage in range(stages[spec]):
                fill_values = [
                    medians.get((task_id, stage, idx), 0.0)
                    for idx in range(len(spec.features))
                ]
                train_df = staged_df.filter(f"task = {task_id} AND stage <= {stage}")
                fit_jobs[spec, stage] = partial(
                    CustomModel.fit, spec, train_df, fill_values
                )
        models = run_concurrently(spark, *fit_jobs.values(), at_most=CONCURRENT_FITS)
        return CustomModels(
            {key: model for key, model in zip(fit_jobs, models) if model}
        )

    def at(self, stages: Mapping[ModelSpec, int]) -> CustomModels:
        """Select one stage per spec and renumber it as stage 0."""
        return CustomModels(
            {
                (spec, 0): model
                for (spec, stage), model in self.models.items()
                if stage == stages[spec]
            }
        )

    def _applied(
        self,
        samples: DataFrame,
        apply_fn: Callable[..., DataFrame],
        empty_df: DataFrame,
    ) -> DataFrame:
        """Run ``apply_fn`` on each model's samples, materializing the output to keep the query plan size constant."""
        if not self.models:
            return empty_df
        spark = samples.sparkSession
        scratch_dir = files.create_scratch_dir(spark, "predictions")

        def write_output(
            rows: DataFrame, model_idx: int, spec: ModelSpec, stage: int
        ) -> str:
            output_df = apply_fn(
                spec,
                self.models[spec, stage],
                rows.filter(matches_specs(spec) & (F.col("stage") == stage)),
            )
            output_df.select(empty_df.columns).write.parquet(
                f"{scratch_dir}/{model_idx}"
            )
            return f"{scratch_dir}/{model_idx}"

        with files.staged_briefly(
            samples, "samples"
        ) as staged_df, files.freeing_shuffles(spark):
            write_jobs = (
                partial(write_output, staged_df, model_idx, *key)
                for model_idx, key in enumerate(self.models)
            )
            return spark.read.schema(empty_df.schema).parquet(
                *run_concurrently(spark, *write_jobs, at_most=CONCURRENT_FITS)
            )

    def predict(self, samples: DataFrame) -> DataFrame:
        """Score samples with their stage's model, replacing the features with ``prediction`` and a null ``spread``."""

        def score_samples(
            _: ModelSpec, fitted: CustomModel, df: DataFrame
        ) -> DataFrame:
            return fitted.with_prediction(df).selectExpr("*", "double(NULL) AS spread")

        return self._applied(samples, score_samples, empty_predictions(samples))

    def shuffle_drops(self, tested: DataFrame, shuffles: int, seed: int) -> DataFrame:
        """Return partial permutation importances on the test folds. Sum ``drop`` by feature (``place``) for totals."""
        return self._applied(
            tested,
            partial(_permutation_score_drops, shuffles, seed),
            create_empty_df(tested.sparkSession, SCORE_DROP_SCHEMA),
        )

    def save(self, folder: str) -> None:
        scalings = {
            _model_path("", spec): fitted.scaling
            for (spec, _), fitted in self.models.items()
        }
        for (spec, _), fitted in self.models.items():
            fitted.model.save(_model_path(folder, spec))
        files.write_text(
            SparkSession.active(), f"{folder}/scalings.json", json.dumps(scalings)
        )

    @staticmethod
    def load(
        spark: SparkSession, folder: str, specs: Sequence[ModelSpec]
    ) -> CustomModels:
        scalings = json.loads(files.read_text(spark, f"{folder}/scalings.json"))
        scaling_by_spec = {
            spec: scalings[_model_path("", spec)]
            for spec in specs
            if _model_path("", spec) in scalings
        }
        return CustomModels(
            {
                (spec, 0): CustomModel(
                    PipelineModel.load(_model_path(folder, spec)), scaling
                )
                for spec, scaling in scaling_by_spec.items()
            }
        )
