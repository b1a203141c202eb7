"""Global tree models shared by all markets: training, prediction and feature importance.

Price levels vary widely across markets, so price features and targets are normalized by each row's own price.
Each spec has one model per ``stage``, trained on the samples up to and including that stage.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotcast.features.presets import is_price
from lotcast.keys import MODEL_KEY, SPEC_KEY
from lotcast.models.ensembles import BoostedTrees
from lotcast.models.per_market import (
    CONSTANT_TARGET_TOLERANCE,
    PREDICTION_COLUMNS,
    ResultChunk,
    Result,
)
from lotcast.models.samples import matches_specs, spec_frame
from lotcast.models.specs import ModelSpec
from lotcast.models.trees.binning import BLOCK_ROWS, BinnedDataset, bin_examples, inputs
from lotcast.models.trees.groves import TreeGroup, fit_tree_groups
from lotcast.models.trees.histograms import uniform_draws
from lotcast.sources import files

# Broadcast the models if their total node count (14 bytes per node) is within this limit.
BROADCAST_NODES = 3_000_000

_ROWS_PER_GROUP = 100_000
# Batch size for converting a group's features to float32.
_ROWS_PER_BATCH = 10_000
# Permutation importance scores each row hundreds of times, so it uses smaller groups.
_SHUFFLED_ROWS_PER_GROUP = 5000

# Maps each spec that has no samples of its own to the spec whose binned samples it reuses.
BinSources = Mapping[ModelSpec, ModelSpec]


def price_unit(x: Column, anchor: Column, price_mask: Column) -> Column:
    """Return the price scale: ``anchor`` if positive, else the largest absolute price in ``x``, floored at 1."""
    max_price = F.array_max(
        F.zip_with(x, price_mask, lambda value, flag: F.when(flag, F.abs(value)))
    )
    return F.when(anchor > 0, anchor).otherwise(F.greatest(max_price, F.lit(1.0)))


def tree_inputs(x: Column, unit: Column, price_mask: Column) -> Column:
    """Normalize price features and cast all to float32, so rounding noise in distributed sums cannot change splits."""
    return F.zip_with(
        x,
        price_mask,
        lambda value, flag: F.when(flag, value / unit).otherwise(value).cast("float"),
    )


def build_task_table(spark: SparkSession, specs: Sequence[ModelSpec]) -> DataFrame:
    """Build a lookup table with each spec's index (``task``) and price feature mask (``prices``)."""
    schema = "task int, prices array<boolean>"
    return spec_frame(
        spark,
        specs,
        schema,
        lambda spec: (specs.index(spec), list(map(is_price, spec.features))),
    )


def _price_feature_indices(spec: ModelSpec) -> list[int]:
    return [idx for idx, name in enumerate(spec.features) if is_price(name)]


def _with_units(samples: DataFrame, specs: Sequence[ModelSpec]) -> DataFrame:
    """Return the samples of ``specs`` with ``task``, ``key``, price ``scale`` and target ``unit`` columns added.

    ``x`` is normalized later in the Python workers, since Spark would interpret :func:`tree_inputs` per element.
    """
    joined_df = samples.join(build_task_table(samples.sparkSession, specs), SPEC_KEY)
    scaled_df = joined_df.withColumn(
        "scale", price_unit(*map(F.col, ("x", "anchor", "prices")))
    )
    price_tasks = [
        task_id
        for task_id, spec in enumerate(specs)
        if spec.target in ("price_change", "future_price")
    ]
    unit = (
        F.when(F.col("task").isin(price_tasks), F.col("scale")).otherwise(1.0)
        if price_tasks
        else F.lit(1.0)
    )
    return scaled_df.withColumns(
        {"unit": unit, "key": F.xxhash64("market_id", "row_date")}
    ).drop("prices")


def bin_samples(
    samples: DataFrame,
    stages: Mapping[ModelSpec, int],
    block_rows: int = BLOCK_ROWS,
    lenders: BinSources | None = None,
) -> BinnedDataset:
    """Bin samples that have a ``stage`` column. ``stages`` maps each spec to its number of stages."""
    in_stage_range = F.col("stage") < F.get(F.lit(list(stages.values())), F.col("task"))
    filtered_df = _with_units(samples, list(stages)).filter(in_stage_range)
    examples = filtered_df.selectExpr(
        "task", "stage", "key", "scale", "x", "float(y / unit) AS y"
    )
    learners = dict(enumerate(spec.learner for spec in stages))
    relative = dict(enumerate(map(_price_feature_indices, stages)))
    source_ids = {
        list(stages).index(spec): list(stages).index(source)
        for spec, source in (lenders or {}).items()
    }
    return bin_examples(
        examples,
        learners,
        dict(enumerate(stages.values())),
        block_rows,
        relative,
        source_ids,
    )


class _Model:
    """An executor-side model built from the tree groups at the given row indices of an Arrow table."""

    def __init__(self, groves: pa.Table, indices: Sequence[int]):
        self.groves = [TreeGroup(groves, idx) for idx in indices]
        self.constant = groves["constant"][indices[0]].as_py()
        self.medians = groves["medians"][indices[0]].values.to_numpy()

    def filled(self, x: np.ndarray) -> np.ndarray:
        return np.where(np.isnan(x), self.medians, x) if len(self.medians) else x

    def scores(self, x: np.ndarray) -> np.ndarray:
        return self.constant + np.sort(
            [group.scores(x) for group in self.groves], 0
        ).sum(0)


def _predict_batches(
    specs: Sequence[ModelSpec], groves: Broadcast, result: Result, batches: Iterator
) -> Iterator:
    """Yield predictions for batches of mixed specs and stages, dropping samples with no matching model."""
    model_rows = defaultdict(list)
    price_indices = list(map(_price_feature_indices, specs))
    for idx, model in enumerate(
        zip(*groves.value.select([*SPEC_KEY, "stage"]).to_pydict().values())
    ):
        model_rows[model].append(idx)
    models = {key: _Model(groves.value, indices) for key, indices in model_rows.items()}
    for batch in batches:
        task_ids, stages, units = (
            batch[name].to_numpy(zero_copy_only=False)
            for name in ("task", "stage", "unit")
        )
        outputs = np.zeros(len(batch))
        has_model = np.zeros(len(batch), bool)
        for task_id in np.unique(task_ids):
            spec = specs[task_id]
            rows = np.flatnonzero(task_ids == task_id)
            x = inputs(batch.select(["x", "scale"]).take(rows), price_indices[task_id])
            task_stages = stages[rows]
            for stage in np.unique(task_stages):
                if model := models.get((*spec.key, stage)):
                    stage_rows = np.flatnonzero(task_stages == stage)
                    outputs[rows[stage_rows]], has_model[rows[stage_rows]] = (
                        spec.learner.output(model.scores(model.filled(x[stage_rows]))),
                        True,
                    )
        chunk = np.flatnonzero(has_model), (
            (outputs * units)[has_model],
            np.full(has_model.sum(), np.nan),
        )
        yield from result.assemble(pa.table(batch), [chunk]).to_batches()


class _ModelEvaluator:
    """Evaluates one model on a group of rows on an executor."""

    def __init__(self, spec: ModelSpec, groves: pa.Table, rows: pa.Table):
        order = pc.sort_indices(
            rows, [("market_id", "ascending"), ("row_date", "ascending")]
        ).to_numpy()
        self.spec = spec
        self.rows = rows.drop_columns("x").take(order)
        self.stage = groves["stage"][0].as_py()
        self.model = _Model(groves, range(len(groves)))
        self.x = np.empty((len(rows), len(spec.features)), np.float32)
        inverse_order = np.argsort(order)
        for start in range(0, len(rows), _ROWS_PER_BATCH):
            x = inputs(rows.slice(start, _ROWS_PER_BATCH), _price_feature_indices(spec))
            self.x[inverse_order[start : start + len(x)]] = self.model.filled(x)
        self.scores = self.model.scores(self.x)
        self.unit = self.rows["unit"].to_numpy()
        self.predictions = spec.learner.output(self.scores) * self.unit

    def shuffle_drops(self, shuffles: int, seed: int) -> np.ndarray:
        """Return each feature's permutation importance: the mean drop in accuracy or R-squared, summed over folds."""
        y = self.rows["y"].to_numpy()
        fold_keys = np.stack(
            [self.rows[name].to_numpy() for name in ("market_id", "fold")]
        )
        is_fold_start = np.r_[True, np.diff(fold_keys).any(axis=0)]
        fold_ids = is_fold_start.cumsum() - 1
        y_by_fold = np.split(y, np.flatnonzero(is_fold_start)[1:])
        if is_classifier := self.spec.target == "bear":
            fold_weights = np.array([1 / len(fold_y) for fold_y in y_by_fold])
        else:
            fold_weights = np.array(
                [
                    (
                        1 / (len(fold_y) * fold_y.var())
                        if np.ptp(fold_y) > CONSTANT_TARGET_TOLERANCE
                        else 0
                    )
                    for fold_y in y_by_fold
                ]
            )

        def weighted_loss(predictions: np.ndarray, rows: np.ndarray) -> float:
            errors = (
                (predictions > 0.5) != (y[rows] == 1)
                if is_classifier
                else (predictions - y[rows]) ** 2
            )
            return (fold_weights[fold_ids[rows]] * errors).sum()

        keys = self.rows["key"].to_numpy().view(np.uint64)
        score_drops = np.zeros(self.x.shape[1])
        permutations = np.array(
            [
                np.lexsort((uniform_draws(keys, seed, repeat), fold_ids))
                for repeat in range(shuffles)
            ]
        )
        score_deltas = reduce(
            np.add, (group.changes(self.x, permutations) for group in self.model.groves)
        )
        for feature_idx, deltas in enumerate(
            score_deltas.reshape(len(score_drops), -1)
        ):
            changed = np.flatnonzero(deltas != 0)
            rows = changed % len(y)
            permuted_preds = (
                self.spec.learner.output(self.scores[rows] + deltas[changed])
                * self.unit[rows]
            )
            score_drops[feature_idx] = (
                weighted_loss(permuted_preds, rows)
                - weighted_loss(self.predictions[rows], rows)
            ) / shuffles
        return score_drops


def _count_nodes(groves: DataFrame) -> str:
    """Return the total node count as a string. This scans every file, which also verifies that each is readable."""
    return str(groves.select(F.sum(F.size("value"))).first()[0])


@dataclass(frozen=True)
class TreeModels:
    """Fitted ensembles for ``specs``, stored in ``groves`` as a DataFrame of tree groups by spec and stage."""

    specs: tuple[ModelSpec, ...]
    groves: DataFrame

    @staticmethod
    def of(specs: Sequence[ModelSpec], groves: DataFrame) -> TreeModels:
        """Build the models from tree groups whose ``task`` column is an index into ``specs``."""
        joined_df = groves.join(
            build_task_table(groves.sparkSession, specs), "task"
        ).drop("task")
        return TreeModels(tuple(specs), files.staged(joined_df, "groves"))

    @staticmethod
    def fit(
        samples: DataFrame,
        stages: Mapping[ModelSpec, int],
        block_rows: int = BLOCK_ROWS,
        lenders: BinSources | None = None,
    ) -> TreeModels:
        """Fit all specs and stages together, with no per-market sample minimum. Skip stages with no training data."""
        return TreeModels.of(
            list(stages),
            fit_tree_groups(bin_samples(samples, stages, block_rows, lenders)),
        )

    def at(self, stages: Mapping[ModelSpec, int]) -> TreeModels:
        """Select one stage per spec and renumber it as stage 0."""
        stages_df = spec_frame(
            self.groves.sparkSession,
            self.specs,
            "stage int",
            lambda spec: [stages[spec]],
        )
        return replace(
            self,
            groves=self.groves.join(stages_df, [*SPEC_KEY, "stage"]).withColumn(
                "stage", F.lit(0)
            ),
        )

    @cached_property
    def _small_groves(self) -> Broadcast | None:
        """All tree groups as a broadcast Arrow table, or None unless all are boosted and fit the broadcast limit."""
        if not all(isinstance(spec.learner, BoostedTrees) for spec in self.specs):
            return None
        max_nodes = max(
            spec.learner.trees * 2 << spec.learner.depth for spec in self.specs
        )
        if max_nodes * self.groves.count() > BROADCAST_NODES:
            return None
        return self.groves.sparkSession.sparkContext.broadcast(self.groves.toArrow())

    def _applied(
        self,
        samples: DataFrame,
        task: Callable[[_ModelEvaluator], Iterable[ResultChunk]],
        result: Result,
        rows_per_group: int,
        join_keys: Sequence[str] = (*SPEC_KEY, "stage"),
    ) -> DataFrame:
        """Bucket samples by market, cogroup each bucket with its models on ``join_keys``, and run ``task``."""
        spark = samples.sparkSession
        specs = {spec.key: spec for spec in self.specs}
        max_rows, total_rows = (
            samples.groupBy(*join_keys)
            .count()
            .select(F.max("count"), F.sum("count"))
            .first()
        )
        num_buckets = math.ceil((max_rows or 1) / rows_per_group)
        num_partitions = max(
            spark.sparkContext.defaultParallelism,
            math.ceil(2 * (total_rows or 0) / rows_per_group),
        )
        bucketed_df = _with_units(samples, self.specs).withColumn(
            "part", F.expr(f"int(pmod(xxhash64(market_id), {num_buckets}))")
        )
        replicated_df = self.groves.withColumn(
            "part", F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1)))
        )

        def evaluate_group(key, groves, table):
            if not len(groves) or not len(table):
                return result.assemble(table, [])
            spec = specs[tuple(field.as_py() for field in key[:3])]
            stages = groves["stage"].to_numpy()
            evaluators = (
                _ModelEvaluator(spec, groves.filter(stages == stage), table)
                for stage in np.unique(stages)
            )
            return pa.concat_tables(
                result.assemble(evaluator.rows, task(evaluator))
                for evaluator in evaluators
            )

        left, right = (
            df.repartition(num_partitions, *join_keys, "part").groupBy(
                *join_keys, "part"
            )
            for df in (replicated_df, bucketed_df)
        )
        return left.cogroup(right).applyInArrow(evaluate_group, result.schema)

    def predict(self, samples: DataFrame) -> DataFrame:
        """Score samples with their stage's model, replacing the features with ``prediction`` and a null ``spread``.

        Boosted model size does not depend on the sample count, so these models are broadcast unless there are too many.
        """

        def get_predictions(evaluator):
            yield np.arange(len(evaluator.x)), (
                evaluator.predictions,
                np.full(len(evaluator.x), np.nan),
            )

        result = Result(samples, samples.drop("x").columns, PREDICTION_COLUMNS)
        if self._small_groves is not None:
            predict_partition = partial(
                _predict_batches, self.specs, self._small_groves, result
            )
            return _with_units(samples, self.specs).mapInArrow(
                predict_partition, result.schema
            )
        return self._applied(samples, get_predictions, result, _ROWS_PER_GROUP)

    def misses(self, samples: DataFrame) -> DataFrame:
        """Return the sample count (``n``) and total absolute error (``miss``) per market, spec and ``stage``.

        All stages are evaluated on every sample within its partition, so the samples are shuffled only once.
        """

        def sum_absolute_errors(evaluator):
            errors = np.abs(evaluator.predictions - evaluator.rows["y"].to_numpy())
            market_ids = evaluator.rows["market_id"].to_numpy()
            _, starts, counts = np.unique(
                market_ids, return_index=True, return_counts=True
            )
            yield starts, (
                np.full(len(starts), evaluator.stage),
                counts,
                np.add.reduceat(errors, starts),
            )

        result = Result(samples, MODEL_KEY, "stage int, n bigint, miss double")
        return self._applied(
            samples, sum_absolute_errors, result, _ROWS_PER_GROUP, SPEC_KEY
        )

    def shuffle_drops(self, tested: DataFrame, shuffles: int, seed: int) -> DataFrame:
        """Return partial permutation importances on the test folds. Sum ``drop`` by feature (``place``) for totals."""

        def compute_score_drops(evaluator):
            yield [0], ([evaluator.shuffle_drops(shuffles, seed)],)

        drops_df = self._applied(
            tested,
            compute_score_drops,
            Result(tested, SPEC_KEY, "drops array<double>"),
            _SHUFFLED_ROWS_PER_GROUP,
        )
        return drops_df.select(*SPEC_KEY, F.posexplode("drops").alias("place", "drop"))

    def gains(self) -> DataFrame:
        """Return the total split gain (squared error reduction) as ``weight`` per spec and feature (``place``)."""
        gains_df = self.groves.select(
            *SPEC_KEY, F.posexplode("gains").alias("place", "gain")
        )
        return gains_df.groupBy(*SPEC_KEY, "place").agg(F.sum("gain").alias("weight"))

    def save(self, folder: str) -> None:
        saved_df = files.save(self.groves, f"{folder}/trees")
        files.write_text(
            saved_df.sparkSession, f"{folder}/tree_nodes.txt", _count_nodes(saved_df)
        )

    @staticmethod
    def load(
        spark: SparkSession, folder: str, specs: Sequence[ModelSpec]
    ) -> TreeModels:
        trees_df = spark.read.parquet(f"{folder}/trees")
        if _count_nodes(trees_df) != files.read_text(spark, f"{folder}/tree_nodes.txt"):
            raise FileNotFoundError(f"Some of the trees in {folder} are missing")
        return TreeModels(tuple(specs), trees_df.filter(matches_specs(*specs)))
