"""Tests for cumulative medians by stage."""

import numpy as np
import pyarrow as pa

from lotcast.operators.medians import exact_medians


def test_cumulative_medians_include_values_from_earlier_stages(spark):
    rng = np.random.default_rng(3)
    stage = rng.choice([1, 2, 4], 3001)
    groups = [
        rng.standard_cauchy(3001) + stage,
        1 + rng.normal(size=3001) / 1e6,
        rng.integers(-1, 2, 3001) * stage,
    ]
    table = pa.table(
        {
            "key": np.repeat(range(3), 3001),
            "stage": np.tile(stage, 3),
            "value": np.concatenate(groups),
        }
    )
    values_df = (
        spark.createDataFrame(table).selectExpr("*", "5L AS last_stage").repartition(3)
    )
    actual = exact_medians(
        values_df, ["key", "stage"], ranges=64, until="last_stage"
    ).collect()
    expected = {
        (key, n): np.median(group[stage <= n])
        for key, group in enumerate(groups)
        for n in range(1, 6)
    }
    assert {(key, n): median for key, n, median in actual} == expected
