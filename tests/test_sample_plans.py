"""Tests for the physical plan that generates each model's samples."""

from lotcast.models.samples import all_samples
from lotcast.models.specs import DAILY_MODELS
from lotcast.operators.panels import DAY
from tests.compare import get_physical_plan


def test_feature_array_is_built_once_for_models_with_same_features(spark):
    daily_df = spark.range(3).selectExpr(
        "id market_id", "DATE'2020-01-01' row_date", "1d anchor", "id + 1 a", "id + 2 b"
    )
    samples = all_samples(
        {DAY: daily_df}, [spec.using("ab") for spec in DAILY_MODELS.values()]
    )
    per_sample_plan, _, per_row_plan = get_physical_plan(samples).partition("Generate")
    assert "array(" not in per_sample_plan and "AS _x_0" in per_row_plan
    assert "_x_0" not in get_physical_plan(samples.drop("x"))
    assert [row.x for row in samples.filter("market_id = 1").collect()] == [
        [2, 3]
    ] * len(DAILY_MODELS)
