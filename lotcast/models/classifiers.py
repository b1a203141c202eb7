"""Classifiers pooled across all markets and trained on the cluster with MLlib.

Pooling suits studies where all markets share one cutoff date and each has few rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.ml import Model
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    LogisticRegressionModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotcast.models.ensembles import SEED
from lotcast.models.supplied import prepare_training_examples
from lotcast.operators.versions import union_all
from lotcast.session import run_concurrently
from lotcast.sources.tables import literal_frame

# Inverse L2 regularization strength for logistic regression.
INVERSE_PENALTY = 0.1


def _with_feature_vector(df: DataFrame, features: Sequence[str]) -> DataFrame:
    return df.withColumn("features", array_to_vector(F.array(*features)))


def fit_classifiers(
    training: DataFrame,
    features: Sequence[str],
    label: str,
    key: Sequence[str],
    seed: int = SEED,
) -> dict[str, Model]:
    """Fit logistic regression and a random forest with balanced class weights, plus unweighted gradient-boosted trees.

    The ``key`` columns identify a row. No models are returned unless both classes are present.
    """
    num_rows, num_positives = training.select(
        F.count("*"), F.count_if(F.col(label) == 1)
    ).first()
    if not 0 < num_positives < num_rows:
        return {}
    class_weight = F.when(F.col(label) == 1, num_rows / (2 * num_positives)).otherwise(
        num_rows / (2 * (num_rows - num_positives))
    )
    columns = (
        F.array(*features).alias("inputs"),
        F.col(label).alias("label"),
        class_weight.alias("balance"),
    )
    examples = prepare_training_examples(training.select(*key, *columns), num_rows, key)
    # MLlib regularizes the mean loss rather than the summed loss, and its gradients are doubled.
    reg_param = 1 / (INVERSE_PENALTY * num_rows)
    estimators = {
        "logistic": LogisticRegression(
            weightCol="balance", regParam=reg_param, standardization=False
        ),
        "forest": RandomForestClassifier(
            weightCol="balance", numTrees=200, maxDepth=4, seed=seed
        ),
        "boosted": GBTClassifier(maxIter=100, maxDepth=3, stepSize=0.05 / 2, seed=seed),
    }
    fit_jobs = (partial(estimator.fit, examples) for estimator in estimators.values())
    return dict(zip(estimators, run_concurrently(training.sparkSession, *fit_jobs)))


def classify(
    df: DataFrame, features: Sequence[str], models: Mapping[str, Model]
) -> DataFrame:
    """Return one row per input row and ``model``, with the predicted ``probability`` of the positive class."""
    if not models:
        return df.limit(0).selectExpr(
            "*", "string(NULL) AS model", "double(NULL) AS probability"
        )
    vectors = _with_feature_vector(df, features)
    probability = vector_to_array("probability")[1].alias("probability")
    predictions = [
        model.transform(vectors).select(
            *df.columns, F.lit(name).alias("model"), probability
        )
        for name, model in models.items()
    ]
    return union_all(predictions)


def feature_weights(
    spark: SparkSession, features: Sequence[str], models: Mapping[str, Model]
) -> DataFrame:
    """Return feature coefficients for logistic regression models and feature importances for tree models."""
    rows = []
    for name, model in models.items():
        weights = (
            model.coefficients
            if isinstance(model, LogisticRegressionModel)
            else model.featureImportances
        )
        rows += [
            (name, feature, weight)
            for feature, weight in zip(features, weights.toArray().tolist())
        ]
    return literal_frame(spark, rows, "model string, feature string, weight double")
