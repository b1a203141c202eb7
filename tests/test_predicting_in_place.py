"""Tests that broadcast prediction matches prediction with samples shuffled by model."""

from dataclasses import replace

from lotcast.models import shared
from lotcast.models.ensembles import BoostedClassifier, BoostedTrees
from lotcast.models.specs import ModelSpec
from lotcast.operators.targets import HORIZONS
from tests.compare import assert_same_rows, get_physical_plan

FEATURES = "lag_1", "signal"
PRICE_CHANGE_SPEC = ModelSpec(
    HORIZONS[1], FEATURES, BoostedTrees(3, 2, 0.3), "price_change"
)
BEAR_SPEC = ModelSpec(
    HORIZONS[2], FEATURES, BoostedClassifier(3, 2, 0.3, accepts_gaps=True), "bear"
)


def test_broadcast_predictions_match_shuffled_predictions(spark, monkeypatch):
    samples = spark.range(900).selectExpr(
        "id % 5 market_id",
        "int(1 + id % 2) horizon_days",
        "'standard' variant",
        "'boosted' model",
        "date_add(DATE'2020-01-01', int(id)) row_date",
        "IF(id < 890, int(id / 300), NULL) stage",
        "9 + cos(id) anchor",
        "array(9 + sin(id), IF(id % 6 = 1, NULL, sin(3 * id))) x",
        "double(sin(3 * id) > sin(id)) y",
    )
    models = shared.TreeModels.fit(samples, {PRICE_CHANGE_SPEC: 2, BEAR_SPEC: 2})
    broadcast_df = models.predict(samples)
    monkeypatch.setattr(shared, "BROADCAST_NODES", 50)
    shuffled_df = replace(models).predict(samples)
    assert [
        "Exchange hashpartitioning" in get_physical_plan(df)
        for df in (broadcast_df, shuffled_df)
    ] == [False, True]
    assert broadcast_df.count() == 600
    assert_same_rows(broadcast_df, shuffled_df, tolerance=0)
