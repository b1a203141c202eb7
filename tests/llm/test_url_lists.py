"""Test point-in-time URL blocklist and allowlist lookups as of fetch time. All hosts and entries are synthetic."""

import random
from collections import Counter

from pyspark.sql import functions as F

from lotcast.llm.url_lists import (
    ACTIONS,
    _covering_patterns,
    flag_blocked_captures,
    validity_intervals,
)


def classify_captures(frame, captures, entries):
    """Count captures by URL, day, and effective action and pattern. Input times are days since the epoch."""
    timestamp = F.timestamp_seconds(F.col("day") * 86_400)
    colliding_columns = {
        name: F.lit("clash") for name in ("pattern", "period", "labels")
    }
    captures_df = frame(captures, "url string, day bigint").withColumns(
        {"fetched_at": timestamp, **colliding_columns}
    )
    entries_df = frame(
        entries, "list_name string, pattern string, action string, day bigint"
    )
    rows = flag_blocked_captures(
        captures_df, entries_df.withColumn("effective_at", timestamp)
    ).collect()
    assert all(
        row.blocked == (row.action == "block") and row.period == "clash" for row in rows
    )
    return Counter((row.url, row.day, row.action, row.pattern) for row in rows)


def test_classification_matches_hand_computed_cases(frame):
    entries = [
        *[("spam", "*.Bad.example", "block", 10)] * 2,
        ("spam", "bad.example", "remove", 100),
        ("spam", "bad.example", " Block", 200),
        ("spam", "bad.example", "remove", 200),
        (None, "https://bad.example/news/", "allow", 20),
        ("spam", None, "block", 0),
        ("spam", "good.example", None, 0),
        ("spam", "good.example", "block", None),
    ]
    blocked = ("block", "bad.example")
    allowed = ("allow", "bad.example/news")
    unlisted = (None, None)
    cases = [
        ("http://bad.example/", 9, *unlisted),
        *[("http://bad.example/", 10, *blocked)] * 2,
        ("HTTPS://user@WWW.Bad.Example.:8080?q=/news", 99, *blocked),
        ("bad.example", 100, *unlisted),
        ("bad.example/" + "long/" * 5000, 9000, *blocked),
        ("http://bad.example//news/today#top", 50, *allowed),
        ("http://bad.example/news", 15, *blocked),
        ("http://bad.example/newsletter", 50, *blocked),
        ("http://notbad.example/", 50, *unlisted),
        ("http://bad.example@good.example/bad.example", 50, *unlisted),
        ("http://bad.example/", None, *unlisted),
        *((url, 50, *unlisted) for url in (None, "", "http://", "http://[::1]:80/")),
    ]
    assert classify_captures(frame, [case[:2] for case in cases], entries) == Counter(
        cases
    )


def test_random_histories_match_changelog_replay(frame):
    rng = random.Random(0)
    patterns = [
        host + path
        for host in ("example", "a.example", "b.a.example")
        for path in ("", "/x", "/x/y")
    ]
    entries = [
        (*map(rng.choice, ("PQ", patterns, ACTIONS)), rng.randint(-20, 60))
        for _ in range(90)
    ]
    captures = [(rng.choice(patterns), rng.randint(-30, 90)) for _ in range(300)]

    def replay_entries(url, day):
        sorted_entries = sorted(
            entries, key=lambda entry: (entry[3], ACTIONS.index(entry[2]))
        )
        state = {
            (name, pattern): action
            for name, pattern, action, effective_day in sorted_entries
            if effective_day <= day
        }
        active_matches = [
            (p.count("."), p.count("/"), a, p)
            for (_, p), a in state.items()
            if a != "remove" and p in url
        ]
        return url, day, *max(active_matches, default=[None] * 4)[2:]

    assert classify_captures(frame, captures, entries) == Counter(
        replay_entries(*capture) for capture in captures
    )


def test_deeply_nested_pattern_adds_one_candidate_row_only_for_its_host(frame):
    deep_path = "/x" * 2000
    subdomain_prefix = "w." * 2000
    patterns = [
        "deep.example" + deep_path,
        "deep.example",
        "flat.example",
        subdomain_prefix + "far.example",
    ]
    urls = [
        "deep.example" + deep_path + "/y",
        "flat.example" + deep_path,
        subdomain_prefix + "flat.example",
        "other.example" + deep_path,
    ]
    entries = [("spam", pattern, "block", 0) for pattern in patterns]
    entries_df = frame(
        entries, "list_name string, pattern string, action string, effective_at bigint"
    )
    candidates_df = _covering_patterns(
        frame([(url,) for url in urls], "url string"), validity_intervals(entries_df)
    )
    assert Counter(row.url for row in candidates_df.collect()) == dict(
        zip(urls, (2, 1, 1))
    )
    matched_patterns = {
        url: pattern
        for url, _, _, pattern in classify_captures(
            frame, [(url, 1) for url in urls], entries
        )
    }
    assert matched_patterns == dict(
        zip(urls, (patterns[0], "flat.example", "flat.example", None))
    )


def test_skewed_pattern_does_not_cause_join_explosion(spark):
    # All timestamps fall within one week, so a pairwise join would take ten billion comparisons.
    num_rows = 100_000
    entries_df = spark.range(num_rows).selectExpr(
        "'spam' AS list_name",
        "'busy.example' AS pattern",
        "if(id % 3 = 0, 'block', 'remove') AS action",
        "timestamp_seconds(2 * id) AS effective_at",
    )
    captures_df = spark.range(num_rows).selectExpr(
        "id",
        "concat('busy.example/', id) AS url",
        "timestamp_seconds(2 * id + id % 2) AS fetched_at",
    )
    assert (
        flag_blocked_captures(captures_df, entries_df)
        .filter("blocked = (id % 3 = 0)")
        .count()
        == num_rows
    )


def test_empty_tables(frame):
    assert classify_captures(frame, [("a.example", 1)], []) == {
        ("a.example", 1, None, None): 1
    }
    assert not classify_captures(frame, [], [("spam", "a.example", "block", 1)])
