"""Tests for temporal joins, fills, upserts, folds and scoring against brute-force or hand-computed results."""

import itertools
import random

import numpy as np
import pandas as pd
import pytest

from lotcast.functions.windows import TimeSeriesWindow
from lotcast.operators import fills, folds, joins, ranking, scoring, targets, versions
from tests.builders import day, rows

MARKET_DATE_SCHEMA = "market_id bigint, d date"
LEFT_ROWS = [(market, day(number)) for market in (1, 2, 3) for number in range(1, 61)]


def random_readings(seed: int) -> list[tuple]:
    """Generate sparse readings for markets 1, 2 and 4, including some null values."""
    rng = random.Random(seed)
    market_days = [
        (market, number)
        for market in (1, 2, 4)
        for number in rng.sample(range(8, 50), 12)
    ]
    return [
        (market, day(number), None if number % 5 == 0 else number)
        for market, number in market_days
    ]


def get_value_as_of(feed, market, as_of):
    candidates = [
        (obs_date, value)
        for feed_market, obs_date, value in feed
        if feed_market == market and obs_date <= as_of
    ]
    return max(candidates)[1] if candidates else None


def test_asof_join_uses_latest_row_and_preserves_nulls(frame):
    feed_a = random_readings(1)
    feed_b = random_readings(2)
    feed_dfs = frame(feed_a, f"{MARKET_DATE_SCHEMA}, a int"), frame(
        feed_b, f"{MARKET_DATE_SCHEMA}, b int"
    )
    joined_df = joins.asof_join(frame(LEFT_ROWS, MARKET_DATE_SCHEMA), *feed_dfs, on="d")
    assert rows(joined_df) == [
        (*row, get_value_as_of(feed_a, *row), get_value_as_of(feed_b, *row))
        for row in LEFT_ROWS
    ]


@pytest.mark.parametrize(
    "feed", [[row for row in random_readings(3) if row[0] == 1], []]
)
def test_shared_asof_join_applies_feed_to_all_markets(frame, feed):
    joined_df = joins.shared_asof_join(
        frame(LEFT_ROWS, MARKET_DATE_SCHEMA),
        frame(feed, f"{MARKET_DATE_SCHEMA}, a int").drop("market_id"),
        "d",
    )
    assert rows(joined_df) == [
        (market, as_of, get_value_as_of(feed, 1, as_of)) for market, as_of in LEFT_ROWS
    ]


def test_nearest_join_prefers_earlier_date_on_tie(frame):
    feed = [(market, obs_date, obs_date) for market, obs_date, _ in random_readings(4)]

    def find_nearest_date(market, row_date):
        candidates = [
            (abs((obs_date - row_date).days), obs_date)
            for feed_market, obs_date, _ in feed
            if feed_market == market
        ]
        return min(candidates)[1] if candidates and min(candidates)[0] <= 2 else None

    joined_df = joins.nearest_join(
        frame(LEFT_ROWS, MARKET_DATE_SCHEMA),
        frame(feed, f"{MARKET_DATE_SCHEMA}, matched date"),
        "d",
        tolerance=2,
    )
    assert rows(joined_df) == [(*row, find_nearest_date(*row)) for row in LEFT_ROWS]


def test_range_join_across_years(frame):
    days = [(1, day(number)) for number in range(-400, 800, 37)]
    ranges = [
        (1, day(-30), day(414)),
        (1, day(7), day(7)),
        (1, day(500), day(40_000)),
        (1, day(90), day(-90)),
    ]
    ranges_df = frame(
        [*ranges, (1, None, day(99)), (2, day(1), day(99))],
        "market_id bigint, a date, b date",
    )
    joined_df = joins.range_join(
        frame(days, MARKET_DATE_SCHEMA), ranges_df, "d", "a", "b"
    )
    assert rows(joined_df) == sorted(
        (1, d, start, end)
        for _, d in days
        for _, start, end in ranges
        if start <= d <= end
    )


def test_interpolation_matches_pandas(frame):
    values = [None, 1.0, None, None, 7.0, 8.0, None]
    df = frame(
        [(1, day(3**i), value) for i, value in enumerate(values)],
        f"{MARKET_DATE_SCHEMA}, x double",
    )
    actual = [row[2] for row in rows(fills.interpolate(df, "x", TimeSeriesWindow("d")))]
    np.testing.assert_allclose(np.array(actual, float), pd.Series(values).interpolate())


def test_upsert_and_insert_use_null_safe_keys(frame):
    current_df = frame([("a", 1), (None, 2)], "k string, v int")
    updates_df = frame([("a", None), (None, 9), ("b", 3)], "k string, v int")
    assert rows(versions.upsert(current_df, updates_df, ["k"])) == [
        (None, 9),
        ("a", None),
        ("b", 3),
    ]
    assert rows(versions.insert_new(current_df, updates_df, ["k"])) == [
        (None, 2),
        ("a", 1),
        ("b", 3),
    ]


def test_last_days_is_relative_to_latest_date_per_series(frame):
    df = frame(
        [(1, day(1)), (1, day(8)), (1, day(10)), (2, day(1))], MARKET_DATE_SCHEMA
    )
    assert rows(ranking.last_days(df, 2, "d")) == [
        (1, day(8)),
        (1, day(10)),
        (2, day(1)),
    ]


def test_folds_are_complete_and_purged(frame):
    records = [
        (market, 7, day(number))
        for market, length in ((1, 740), (2, 619))
        for number in range(length)
    ]
    df = frame(records, "market_id int, horizon_days int, row_date date")
    assert rows(folds.fold_table(df, ["market_id"], [targets.HORIZONS[7]])) == [
        (1, 1, 493, 120, day(492), day(500), day(619)),
        (1, 2, 613, 120, day(612), day(620), day(739)),
    ]


def test_unknown_outcomes_have_null_labels(frame):
    prices = [100.0, 100.0, 0.0, 100.0, 100.0, 100.0, 79.0, 90.0, 50.0]
    records = [(1, day(30 * n), price) for n, price in enumerate(prices)]
    monthly_df = frame(records, "market_id int, period_end date, avg_price double")
    labelled = rows(
        targets.forward_targets(monthly_df, [targets.HORIZONS[180]]),
        "row_date",
        "bear",
        "crash",
    )
    assert [row[1:] for row in labelled] == [(1, 1), (0, 0)] + [(None, None)] * 7


def test_auc_matches_pairwise_calculation(frame):
    rng = random.Random(5)
    score_values = [-0.2, 0.0, 0.25, 0.2500001, 0.2500002, 0.7, 1.0, 1.3]
    predictions = [(1, rng.choice(score_values), rng.randrange(2)) for _ in range(80)]
    df = frame(
        [*predictions, (2, 0.9, 1), (2, 0.2, 1)],
        "market_id int, bear_probability double, bear int",
    )
    positives, negatives = (
        [p for _, p, bear in predictions if bear == outcome] for outcome in (1, 0)
    )
    auc = np.mean(
        [(a > b) + (a == b) / 2 for a, b in itertools.product(positives, negatives)]
    )
    brier = np.mean([(p - bear) ** 2 for _, p, bear in predictions])
    scores = rows(
        scoring.classifier_scores(df, ["market_id"]), "market_id", "auc", "brier"
    )
    assert scores == [(1, pytest.approx(auc), pytest.approx(brier)), (2, None, None)]
