"""Versioned storage for sets of fitted models."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotcast.models.fitting import FittedModels, group_shared_specs
from lotcast.models.specs import MODEL_VERSION, SERVED_MODELS, ModelSpec
from lotcast.sources.files import VersionedDirectory, save
from lotcast.sources.tables import literal_frame

log = logging.getLogger(__name__)

MANIFEST_SCHEMA = (
    "horizon_days int, variant string, model string, target string, features array<string>, "
    "learner string, model_version string, stored_values bigint"
)


@dataclass(frozen=True)
class ModelSet:
    """The ``fitted`` models for all markets and the ``specs`` used to train them."""

    specs: tuple[ModelSpec, ...]
    fitted: FittedModels
    version: str


def _manifest_key(spec: ModelSpec) -> tuple[int, str, str, str]:
    """Return the key that matches a saved model to an expected spec: the first four manifest columns."""
    return *spec.key, spec.target


def _count_values(params_df: DataFrame) -> int:
    """Count the stored parameter values. This scans every file, so it also verifies that they are readable."""
    return params_df.select(F.sum(F.array_size("values"))).first()[0] or 0


class ModelRegistry:
    """A directory of versioned model sets. The latest completed version is served."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.editions = VersionedDirectory(spark, path)

    def save(
        self,
        specs: Sequence[ModelSpec],
        fitted: FittedModels,
        version: str = MODEL_VERSION,
    ) -> ModelSet:
        """Write the parameters and shared models, followed by the manifest that describes them."""
        with self.editions.new("models") as folder:
            saved_df = save(fitted.parameters, f"{folder}/parameters")
            for models in fitted.shared:
                models.save(folder)
            n_values = _count_values(saved_df)
            entries = [
                (
                    *_manifest_key(spec),
                    list(spec.features),
                    repr(spec.learner),
                    version,
                    n_values,
                )
                for spec in specs
            ]
            literal_frame(self.spark, entries, MANIFEST_SCHEMA).coalesce(1).write.json(
                f"{folder}/manifest"
            )
        return ModelSet(tuple(specs), FittedModels(saved_df, fitted.shared), version)

    def _read(
        self, folder: str, expected_specs: Sequence[ModelSpec]
    ) -> ModelSet | None:
        manifest = self.spark.read.json(
            f"{folder}/manifest", schema=MANIFEST_SCHEMA, mode="FAILFAST"
        ).collect()
        params_df = self.spark.read.parquet(f"{folder}/parameters")
        n_values = _count_values(params_df)
        entries = {
            entry[:4]: entry for entry in manifest if entry.stored_values == n_values
        }
        if any(_manifest_key(spec) not in entries for spec in expected_specs):
            log.warning(
                "The models in %s are incomplete or were made for other targets.",
                folder,
            )
            return None
        specs = tuple(
            spec.using(entries[_manifest_key(spec)].features) for spec in expected_specs
        )
        shared = [
            cls.load(self.spark, folder, group)
            for cls, group in group_shared_specs(specs).items()
        ]
        return ModelSet(
            specs, FittedModels(params_df, shared), manifest[0].model_version
        )

    def load(
        self, expected_specs: Sequence[ModelSpec] = SERVED_MODELS
    ) -> ModelSet | None:
        """Load the latest model set, with the features it was trained on.

        Return None, so that the caller retrains, if no set exists, if it cannot be read in full, or
        if any of ``expected_specs`` is missing or has a different target type. Serving a price-level
        model as a returns model would publish invalid forecasts.
        """
        folder = self.editions.latest()
        if folder is None:
            return None
        try:
            return self._read(folder, expected_specs)
        except (PySparkException, Py4JJavaError, FileNotFoundError) as error:
            log.warning("The models in %s cannot be read: %s", folder, error)
            return None
