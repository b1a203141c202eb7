"""Build model samples and convert predictions back to prices.

There is one sample per market, date and model. It holds the ``MODEL_KEY``, ``row_date``, ``anchor``,
``future_price`` and its ``outcome_date``, the ``target`` type and its value ``y``, and the feature
array ``x``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotcast.data import MarketData
from lotcast.features.latest import latest_inputs
from lotcast.features.presets import build_features, get_required_feeds
from lotcast.functions.numeric import ColumnLike, column, all_not_null
from lotcast.functions.scores import Z_80, price_from_return
from lotcast.keys import MARKET_KEY, MODEL_KEY
from lotcast.models.specs import ModelSpec, split_linear_and_shared
from lotcast.operators.folds import TOO_FEW_ROWS
from lotcast.operators.panels import MONTH, at_grain
from lotcast.operators.targets import target_columns, with_future_prices
from lotcast.operators.versions import union_all
from lotcast.session import run_concurrently
from lotcast.sources.files import staged
from lotcast.sources.tables import literal_frame

# Maps each grain to per-market rows with ``row_date``, ``anchor``, the features and each horizon's future price.
FeatureTables = Mapping[str, DataFrame]
# Returns samples for the requested models only, so that each fit reads only the features it needs.
Samples = Callable[[Sequence[ModelSpec]], DataFrame]


def matches_specs(*specs: ModelSpec) -> Column:
    """Build a predicate that matches rows belonging to any of the specs."""
    conditions = (
        "horizon_days = {} AND variant = '{}' AND model = '{}'".format(*spec.key)
        for spec in specs
    )
    return F.expr(" OR ".join(conditions))


def _group_by_grain(specs: Iterable[ModelSpec]) -> dict[str, list[ModelSpec]]:
    grouped: dict[str, list[ModelSpec]] = {}
    for spec in specs:
        grouped.setdefault(spec.horizon.grain, []).append(spec)
    return grouped


def _distinct_features(specs: Iterable[ModelSpec]) -> list[str]:
    return list(dict.fromkeys(name for spec in specs for name in spec.features))


def features_by_grain(specs: Iterable[ModelSpec]) -> dict[str, list[str]]:
    """Return the distinct features that the models require at each grain."""
    return {
        grain: _distinct_features(group)
        for grain, group in _group_by_grain(specs).items()
    }


def _build_feature_tables(
    panel: DataFrame, specs: Sequence[ModelSpec]
) -> FeatureTables:
    return {
        grain: with_future_prices(
            build_features(at_grain(panel, grain), grain, _distinct_features(group)),
            (spec.horizon for spec in group),
        )
        for grain, group in _group_by_grain(specs).items()
    }


def feature_tables(data: MarketData, specs: Sequence[ModelSpec]) -> FeatureTables:
    """Build lazy feature tables for ``specs``, for jobs that read them once."""
    return _build_feature_tables(
        data.panel(*get_required_feeds(_distinct_features(specs))), specs
    )


def _num_partitions(spark: SparkSession, per_core: int) -> int:
    """Return a fixed partition count, for work that costs far more per byte than Spark assumes when coalescing."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        per_core * spark.sparkContext.defaultParallelism,
    )


def repartition_by_market(df: DataFrame) -> DataFrame:
    """Repartition by market, so that building features and fitting a single linear model need no further shuffle."""
    return df.repartition(_num_partitions(df.sparkSession, 4), *MARKET_KEY)


def _has_inputs(specs: Sequence[ModelSpec]) -> Column:
    """Build a predicate that matches rows with the required inputs for at least one model."""
    if any(spec.learner.accepts_gaps for spec in specs):
        return F.lit(True)
    return reduce(
        or_,
        (
            all_not_null(*names)
            for names in dict.fromkeys(spec.features for spec in specs)
        ),
    )


def staged_feature_tables(
    data: MarketData, specs: Sequence[ModelSpec], usable_only: bool = False
) -> FeatureTables:
    """Like :func:`feature_tables`, but materialize the tables, for jobs that read them several times.

    Jobs that only read :func:`training_samples` can set ``usable_only`` to drop rows that no model can use.
    """
    panel = data.panel(*get_required_feeds(_distinct_features(specs)))
    if len(_group_by_grain(specs)) > 1:
        panel = staged(panel, "panel")
    dfs = _build_feature_tables(
        panel.repartition(_num_partitions(data.spark, 1), "market_id"), specs
    )
    if usable_only:
        dfs = {
            grain: dfs[grain].filter(_has_inputs(group))
            for grain, group in _group_by_grain(specs).items()
        }
    tables = run_concurrently(
        data.spark, *(partial(staged, df, "features") for df in dfs.values())
    )
    return dict(zip(dfs, tables))


def spec_table(spark: SparkSession, specs: Iterable[ModelSpec]) -> DataFrame:
    """Return one row per horizon and variant, with its ``n_features``."""
    rows = dict.fromkeys(
        (spec.horizon.days, spec.variant, len(spec.features)) for spec in specs
    )
    return literal_frame(
        spark, list(rows), "horizon_days int, variant string, n_features int"
    )


def spec_frame(
    spark: SparkSession,
    specs: Iterable[ModelSpec],
    value_schema: str,
    get_values: Callable[[ModelSpec], Sequence],
) -> DataFrame:
    """Return one row per spec: its key, followed by ``get_values(spec)`` in the columns of ``value_schema``."""
    rows = [(*spec.key, *get_values(spec)) for spec in specs]
    return literal_frame(
        spark, rows, f"horizon_days int, variant string, model string, {value_schema}"
    )


def empty_predictions(samples: DataFrame) -> DataFrame:
    """Return an empty DataFrame with the prediction schema for ``samples``."""
    return (
        samples.drop("x")
        .limit(0)
        .selectExpr("*", "double(NULL) AS prediction", "double(NULL) AS spread")
    )


def _explode_by_spec(df: DataFrame, specs: Sequence[ModelSpec]) -> DataFrame:
    """Explode each row into one per model. Each feature array is built once, and only for steps that use it."""
    feature_sets = list(dict.fromkeys(spec.features for spec in specs))
    complete_flags = {
        f"_complete_{idx}": all_not_null(*names)
        for idx, names in enumerate(feature_sets)
    }
    arrays = {
        f"_x_{n}": f"CAST(array({', '.join(names)}) AS array<double>)"
        for n, names in enumerate(feature_sets)
    }
    input_cols = set(df.columns)

    def build_sample_struct(spec: ModelSpec) -> str:
        idx = feature_sets.index(spec.features)
        outcome_cols = (spec.horizon.future_column, spec.horizon.date_column)
        price_expr, date_expr = (
            name if name in input_cols else "NULL" for name in outcome_cols
        )
        return f"""struct(
            {spec.horizon.days} AS horizon_days, '{spec.variant}' AS variant, '{spec.learner.name}' AS model,
            '{spec.target}' AS target, double({spec.weight}) AS weight,
            double({price_expr}) AS future_price, date({date_expr}) AS outcome_date,
            {"true" if spec.learner.accepts_gaps else f"_complete_{idx}"} AS has_inputs, {idx} AS _set)"""

    inline_expr = f"inline(array({', '.join(map(build_sample_struct, specs))}))"
    assembled_df = df.withColumns(
        complete_flags | {name: F.expr(array) for name, array in arrays.items()}
    )
    exploded_df = assembled_df.selectExpr(
        "market_id", "row_date", "anchor", inline_expr, *arrays
    )
    when_clauses = " ".join(
        f"WHEN {idx} THEN {name}" for idx, name in enumerate(arrays)
    )
    return exploded_df.selectExpr(
        f"* EXCEPT (_set, {', '.join(arrays)})", f"CASE _set {when_clauses} END AS x"
    )


def all_samples(tables: FeatureTables, specs: Sequence[ModelSpec]) -> DataFrame:
    """Return one sample per row and model, including those where ``y`` is null or ``has_inputs`` is false."""
    samples = union_all(
        [
            _explode_by_spec(tables[grain], group)
            for grain, group in _group_by_grain(specs).items()
        ]
    )
    exprs = target_columns()
    targets = [
        F.when(F.col("target") == name, exprs[name])
        for name in dict.fromkeys(spec.target for spec in specs)
    ]
    return samples.withColumn("y", F.coalesce(*targets).cast("double"))


def training_samples(
    tables: FeatureTables, specs: Sequence[ModelSpec], only: DataFrame | None = None
) -> DataFrame:
    """Return the samples that have a non-null target and the inputs their learner requires.

    ``only`` restricts the result to the markets and models that it lists.

    If ``specs`` includes a linear model, the result is partitioned by market and model.
    """
    usable_df = (
        all_samples(tables, specs)
        .filter("has_inputs AND y IS NOT NULL")
        .drop("has_inputs")
    )
    if only is not None:
        usable_df = usable_df.join(only, MODEL_KEY, "left_semi")
    if not split_linear_and_shared(specs)[0]:
        return usable_df
    return (
        repartition_by_market(usable_df)
        if len(specs) == 1
        else usable_df.repartition(
            _num_partitions(usable_df.sparkSession, 4), *MODEL_KEY
        )
    )


def feature_values(tables: FeatureTables, spec: ModelSpec) -> DataFrame:
    """Unpivot a model's inputs into ``feature`` and ``value`` columns, for markets with enough ``is_train`` rows."""
    samples = all_samples(tables, [spec]).withColumn(
        "targets", F.count("y").over(Window.partitionBy("market_id"))
    )
    feature_pairs = F.inline(
        F.arrays_zip(
            F.lit(list(spec.features)).alias("feature"), F.col("x").alias("value")
        )
    )
    is_train = F.col("y").isNotNull().alias("is_train")
    return samples.filter(F.col("targets") > TOO_FEW_ROWS).select(
        "market_id", "row_date", feature_pairs, is_train
    )


def latest_samples(tables: FeatureTables, specs: Sequence[ModelSpec]) -> DataFrame:
    """Return each market's latest row as an inference input for every model.

    Daily and weekly features are forward-filled; monthly models impute their own missing values.
    """
    return union_all(
        [
            _explode_by_spec(
                latest_inputs(
                    tables[grain], _distinct_features(group), carry=grain != MONTH
                ),
                group,
            )
            for grain, group in _group_by_grain(specs).items()
        ]
    ).drop("has_inputs", "future_price", "outcome_date")


def as_price(prediction: ColumnLike) -> Column:
    """Convert a prediction to a price according to the row's ``target`` type. Probability targets yield null."""
    target = F.col("target")
    prediction = column(prediction)
    return (
        F.when(target == "log_return", price_from_return("anchor", prediction))
        .when(target == "price_change", F.col("anchor") + prediction)
        .when(target == "future_price", prediction)
    )


def with_prices(predictions: DataFrame) -> DataFrame:
    """Add ``predicted_price``, an 80% prediction interval where ``spread`` is available, and ``bear_probability``."""
    prediction = F.col("prediction")
    margin = Z_80 * F.col("spread")
    return predictions.withColumnRenamed("future_price", "actual_price").withColumns(
        {
            "predicted_price": as_price(prediction),
            "lower_bound": as_price(prediction - margin),
            "upper_bound": as_price(prediction + margin),
            "bear_probability": F.when(F.col("target") == "bear", prediction),
        }
    )


def blend(predictions: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute each row's weighted mean prediction across models with the same horizon and variant."""
    model_cols = ("model", "weight", "cutoff_date", "prediction", "spread")
    weighted_mean = F.sum(F.col("weight") * F.col("prediction")) / F.sum("weight")
    return predictions.groupBy(
        *(name for name in predictions.columns if name not in model_cols)
    ).agg(
        weighted_mean.alias("prediction"),
        F.when(F.count("*") == 1, F.max("spread")).alias("spread"),
        *extra_aggs,
    )
