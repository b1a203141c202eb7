"""Tests for candidate models that share training samples."""

import pytest

from lotcast.models import shared
from lotcast.models.ensembles import BoostedTrees, Forest
from lotcast.models.specs import ModelSpec
from lotcast.models.trees.binning import bin_examples
from lotcast.operators.targets import HORIZONS

LEARNERS = Forest(2, 3, 5), BoostedTrees(2, 2, 0.3)


def test_tasks_with_different_stage_counts_cannot_share_examples(spark):
    with pytest.raises(ValueError, match="must agree"):
        bin_examples(
            spark.range(0), dict(enumerate(LEARNERS)), {0: 1, 1: 2}, lenders={1: 0}
        )
