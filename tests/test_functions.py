"""Tests for column expressions, using hand-computed expected values."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from lotcast.functions import aggregates, dates, labels, numeric, scores
from lotcast.functions.costs import DEFAULT_COST_MODEL
from lotcast.functions.windows import TimeSeriesWindow
from tests.builders import day

NAN, INF = float("nan"), float("inf")


@pytest.fixture
def apply(frame):
    """Return a helper that evaluates an expression for each given value of column ``x``."""

    def evaluate(expression, values, data_type="double"):
        return [
            row[0]
            for row in frame([(value,) for value in values], f"x {data_type}")
            .select(expression)
            .collect()
        ]

    return evaluate


def test_finite_or_null_replaces_nan_and_infinities(apply):
    assert apply(numeric.finite_or_null("x"), [1.5, -2.0, NAN, INF, -INF, None]) == [
        1.5,
        -2.0,
        None,
        None,
        None,
        None,
    ]


def test_clip_keeps_nulls(apply):
    assert apply(numeric.clip("x", 1.0, 3.0), [0.0, 2.0, 9.0, None]) == [
        1.0,
        2.0,
        3.0,
        None,
    ]


def test_ratios_handle_zero_negative_and_null_divisors(apply):
    divisors = [2.0, 0.0, -0.0, -4.0, None]
    assert apply(numeric.pct_change(F.lit(3.0), "x"), divisors) == [
        50.0,
        None,
        None,
        -175.0,
        None,
    ]
    assert apply(numeric.divide_if_positive(F.lit(3.0), "x"), divisors) == [
        1.5,
        None,
        None,
        None,
        None,
    ]
    assert apply(numeric.divide_clamped(F.lit(3.0), "x"), divisors) == [
        1.5,
        3.0,
        3.0,
        3.0,
        None,
    ]


def test_parse_date_accepts_only_valid_dates(apply):
    parsed = dates.parse_date(
        "x", dates.NAMED_MONTH_DATE, dates.ISO_DATE, dates.MONTH_FIRST_DATE
    )
    assert (
        apply(parsed, ["29-FEB-2024", "2024-02-29", "2/29/2024"], "string")
        == [date(2024, 2, 29)] * 3
    )
    invalid_dates = [
        "29-Feb-2023",
        "01-Foo-2024",
        "2024-13-01",
        "0000-01-01",
        "2024-02-29x",
        "29/2/2024",
        "",
        None,
    ]
    assert apply(parsed, invalid_dates, "string") == [None] * len(invalid_dates)


def test_epoch_seconds_convert_to_utc_date(apply):
    expected = [date(1970, 1, 1), date(1970, 1, 2), date(1969, 12, 31), None]
    assert apply(dates.epoch_date("x"), [86_399.0, 86_400.0, -1.0, 1e300]) == expected


def test_period_month_end_accepts_only_valid_yyyymm_codes(apply):
    codes = [202402, 202413, 202400, 2024, -202402, 20240229]
    assert (
        apply(dates.period_month_end("x"), codes, "int")
        == [date(2024, 2, 29)] + [None] * 5
    )


def test_season_date_uses_middle_month(apply):
    actual = apply(
        dates.season_date(F.lit(2020), "x"), ["DJF", "NDJ", "djf", None], "string"
    )
    assert actual == [date(2020, 1, 15), date(2020, 12, 15), None, None]


def test_week_starts_on_saturday(apply):
    assert apply(dates.week_end("x"), [day(1), day(5), day(6)], "date") == [
        day(5),
        day(5),
        day(12),
    ]


def test_add_weekdays_matches_brute_force(apply):
    starts = [day(number) for number in range(1, 8)]
    actual = apply(
        F.array(*(dates.add_weekdays("x", F.lit(steps)) for steps in range(1, 13))),
        starts,
        "date",
    )
    following_days = [
        [start + timedelta(days) for days in range(1, 30)] for start in starts
    ]
    assert actual == [
        [d for d in days if d.weekday() < 5][:12] for days in following_days
    ]


def test_labels_at_threshold_boundaries(apply):
    assert apply(labels.climate_phase("x"), [0.51, 0.5, -0.5, -0.51, None]) == [
        1,
        0,
        0,
        -1,
        0,
    ]
    assert apply(labels.regime_label("x"), [0.29, 0.3, 0.6, None]) == [
        "LOW",
        "MODERATE",
        "HIGH",
        None,
    ]
    assert apply(labels.classify_level("x", 0.3, 0.5), [0.3, 0.5, 0.51]) == [
        "LOW",
        "MODERATE",
        "HIGH",
    ]


def test_forecast_errors(apply):
    error = scores.relative_error(F.lit(110.0), "x")
    assert apply(error, [100.0, 0.0, None]) == [pytest.approx(0.1), 0.0, None]
    assert apply(scores.accuracy_score(error), [100.0, 10.0, None]) == [
        pytest.approx(90),
        0.0,
        None,
    ]


def test_cost_floor_starts_at_base_wage(apply):
    assert apply(DEFAULT_COST_MODEL.cost_floor("x"), [date(2014, 1, 1)], "date") == [
        pytest.approx(332.166, abs=1e-3)
    ]


def test_mean_of_equal_values_is_exact(apply):
    assert apply(aggregates.steady_mean("x"), [0.1] * 3) == [0.1]


def test_correlation_is_null_for_constant_column(frame):
    values = [(0.1 + 0.2, 1.0, 2.0), (0.3, 2.0, 4.0), (0.3, 3.0, 6.0), (9.0, None, 0.0)]
    df = frame(values, "c double, x double, y double")
    actual = df.select(
        aggregates.correlation("c", "x"), aggregates.correlation("x", "y")
    ).first()
    assert tuple(actual) == (None, pytest.approx(1))


def test_windows_match_pandas(frame):
    rng = np.random.default_rng(1)
    values = pd.Series(rng.gamma(2, 50, 120)).mask(rng.random(120) < 0.3)
    df = frame(
        [(1, t, None if pd.isna(x) else x) for t, x in values.items()],
        "market_id int, t int, x double",
    )
    window = TimeSeriesWindow("t")
    lagged_rolling = values.shift().rolling(20, min_periods=13)
    cases = [
        (window.previous("sum", "x", 20, need=13), lagged_rolling.sum()),
        (window.long_sum("x", 20, need=13), lagged_rolling.sum()),
        (
            window.long_sum("x", 56, need=36),
            values.shift().rolling(56, min_periods=36).sum(),
        ),
        (
            window.long_mean("x", 91, need=13),
            values.shift().rolling(91, min_periods=13).mean(),
        ),
        (window.trailing("stddev_samp", "x", 4), values.rolling(4).std()),
        (window.carried("x"), values.ffill()),
        (window.upcoming("x"), values.bfill()),
    ]
    df = df.withColumns(window.block_sums("x"))
    actual = (
        df.select("t", *(expression for expression, _ in cases))
        .orderBy("t")
        .drop("t")
        .collect()
    )
    np.testing.assert_allclose(
        np.array(actual, float).T, [expected for _, expected in cases]
    )
