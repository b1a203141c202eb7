"""Evaluate web captures against blocklists and allowlists as of each page's fetch time.

Each list is stored as a change log: timestamped entries that block, allow or remove a pattern. A pattern is
a host, which also matches its subdomains, and an optional path, which also matches its subpaths.
Entries are converted to validity intervals, and captures are joined to the intervals active at their fetch time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotcast.llm.frames import join_results, salted_left_join, materialized

# In ascending precedence, to break ties between entries with the same pattern and timestamp.
ACTIONS = ("remove", "allow", "block")
# Matches an optional scheme and user, the host or a bracketed address, an optional port, and the path.
_URL_PARTS = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//)?(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:\s]*)[^/?#]*([^?#]*)"
_HISTORY_KEY = ["list_name", "pattern"]


def _host_labels(url: Column) -> Column:
    return F.array_remove(
        F.split(F.lower(F.regexp_extract(url, _URL_PARTS, 1)), r"\."), ""
    )


def _path_segments(url: Column) -> Column:
    return F.array_remove(
        F.split(F.rtrim(F.regexp_extract(url, _URL_PARTS, 2)), "/"), ""
    )


def _build_pattern(labels: Column, segments: Column) -> Column:
    return F.concat_ws("/", F.array_join(labels, "."), segments)


def _period(time_col: str, days: int) -> Column:
    return F.floor(F.unix_seconds(time_col) / (days * 86_400))


def validity_intervals(entries: DataFrame, period_days: int = 7) -> DataFrame:
    """Convert ``(list_name, pattern, action, effective_at)`` entries to ``[valid_from, valid_to)`` intervals.

    An entry is valid until the next entry for the same list and pattern; the latest has a null ``valid_to``. A
    ``remove`` only closes the previous interval. Pattern comparison ignores the scheme, port, query, a leading
    ``*.``, redundant slashes and host case. For equal timestamps, precedence is ``block``, then ``allow``, then
    ``remove``. Entries without a host, timestamp or known action are dropped; a null list name is its own list.

    Windows are partitioned by period, so a pattern with a very long history is not sorted in a single task.
    """
    labels = F.array_remove(_host_labels(F.col("pattern")), "*")
    segments = _path_segments(F.col("pattern"))
    parsed = entries.select(
        "list_name",
        _build_pattern(labels, segments).alias("pattern"),
        F.struct(
            F.size(labels).alias("labels"), F.size(segments).alias("segments")
        ).alias("depth"),
        F.col("effective_at").cast("timestamp").alias("valid_from"),
        F.array_position(F.lit(list(ACTIONS)), F.lower(F.trim("action")))
        .cast("int")
        .alias("precedence"),
    ).filter("depth.labels > 0 AND valid_from IS NOT NULL AND precedence > 0")
    changes = parsed.groupBy(*_HISTORY_KEY, "depth", "valid_from").agg(
        F.max("precedence").alias("precedence")
    )
    changes = changes.withColumn("period", _period("valid_from", period_days))

    first_changes = changes.groupBy(*_HISTORY_KEY, "period").agg(
        F.min("valid_from").alias("opening")
    )
    next_period_change = (
        F.lead("opening")
        .over(Window.partitionBy(_HISTORY_KEY).orderBy("period"))
        .alias("next_opening")
    )
    period_keys = {name: F.col(name) for name in (*_HISTORY_KEY, "period")}
    next_change_in_period = F.lead("valid_from").over(
        Window.partitionBy(*period_keys).orderBy("valid_from")
    )
    intervals = join_results(
        changes, first_changes.select(*period_keys, next_period_change), period_keys
    ).select(
        *_HISTORY_KEY,
        "depth",
        F.element_at(F.lit(list(ACTIONS)), F.col("precedence")).alias("action"),
        "valid_from",
        F.coalesce(next_change_in_period, "next_opening").alias("valid_to"),
    )
    return intervals.filter("action != 'remove'")


def _covering_patterns(fetches: DataFrame, intervals: DataFrame) -> DataFrame:
    """Expand each fetch into candidate ``history`` keys, one per list and depth listed for any of its host suffixes."""
    host = F.substring_index("pattern", "/", 1).alias("host")
    listed_hosts = materialized(
        intervals.select(host, "list_name", "depth").distinct(), "listed-hosts"
    )
    suffix_lengths = F.lit(
        listed_hosts.select(F.collect_set("depth.labels")).first()[0]
    ).cast("array<int>")
    with_labels = fetches.withColumn("labels", _host_labels(F.col("url")))
    suffixes = with_labels.withColumn(
        "kept",
        F.explode(F.filter(suffix_lengths, lambda length: length <= F.size("labels"))),
    )
    host = F.array_join(F.slice("labels", -F.col("kept"), F.col("kept")), ".").alias(
        "host"
    )
    hosts = suffixes.select(
        *fetches.columns, host, F.xxhash64(*fetches.columns).alias("fetch")
    )
    paths = salted_left_join(hosts, listed_hosts, ["host"], "fetch").withColumn(
        "segments", _path_segments(F.col("url"))
    )
    pattern = F.concat_ws(
        "/", "host", F.slice("segments", 1, F.col("depth.segments"))
    ).alias("pattern")
    candidates = paths.filter("depth.segments <= size(segments)")
    return candidates.select(
        *fetches.columns, F.struct("list_name", pattern).alias("history")
    )


def _asof_join_entries(
    lookups: DataFrame, entries: DataFrame, join_keys: list[str], time_col: str
) -> DataFrame:
    """As-of join each lookup to its key's latest ``entry`` in one sorted pass. Unmatched lookups are dropped."""
    asof_window = (
        Window.partitionBy(join_keys)
        .orderBy(time_col, F.isnull("entry"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    merged = lookups.unionByName(
        entries.select(*join_keys, time_col, "entry"), allowMissingColumns=True
    )
    merged = merged.withColumn(
        "latest", F.last("entry", ignorenulls=True).over(asof_window)
    )
    return merged.filter("entry IS NULL AND latest IS NOT NULL").select(
        *lookups.columns, F.col("latest").alias("entry")
    )


def _active_entries(
    candidates: DataFrame, intervals: DataFrame, period_days: int
) -> DataFrame:
    """Find each candidate's ``entry`` at fetch time. A history's intervals never overlap, so only the latest can match."""
    num_salts = int(candidates.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket_keys = ["history", "period", "salt"]
    bucket_columns = {
        "period": _period("fetched_at", period_days),
        "salt": F.pmod(F.hash("url", "fetched_at"), F.lit(num_salts)),
    }
    candidates = materialized(candidates.withColumns(bucket_columns), "wanted-patterns")
    buckets = candidates.select(bucket_keys).distinct()
    period_entries = intervals.select(
        F.struct(*_HISTORY_KEY).alias("history"),
        _period("valid_from", period_days).alias("period"),
        F.struct("valid_from", "valid_to", "depth", "action").alias("entry"),
    )
    carried_forward = period_entries.groupBy(
        "history", (F.col("period") + 1).alias("period")
    ).agg(F.max("entry").alias("entry"))
    prior_entries = _asof_join_entries(buckets, carried_forward, ["history"], "period")
    bucket_entries = buckets.join(period_entries, ["history", "period"]).unionByName(
        prior_entries
    )
    timestamped_entries = bucket_entries.withColumn(
        "fetched_at", F.col("entry.valid_from")
    )
    latest = _asof_join_entries(
        candidates, timestamped_entries, bucket_keys, "fetched_at"
    )
    return latest.filter("entry.valid_to IS NULL OR fetched_at < entry.valid_to")


def flag_blocked_captures(
    captures: DataFrame,
    entries: DataFrame,
    url_col: str = "url",
    time_col: str = "fetched_at",
    period_days: int = 7,
) -> DataFrame:
    """Add a ``blocked`` flag and the matching entry's ``list_name``, ``pattern``, ``action`` and ``valid_from``.

    Of the :func:`validity_intervals` matching the URL at fetch time, the most specific applies: longest host
    first, then longest path. Ties prefer ``block``, then the latest entry. Captures with no matching entry,
    host or timestamp are not blocked and have nulls in the other added columns. Duplicate captures are
    preserved. If ``entries`` is empty nothing is blocked, and if ``captures`` is empty no rows are returned.

    Regardless of its length, a URL is only looked up at the depths listed for its host suffixes. Captures and
    intervals are merged in time order by pattern, period and salt, so a capture joins at most one interval per
    history, even for long histories or skewed hosts. ``period_days`` does not affect the result.
    """
    intervals = materialized(validity_intervals(entries, period_days), "list-intervals")
    fetch_keys = {
        "url": F.col(url_col).cast("string"),
        "fetched_at": F.col(time_col).cast("timestamp"),
    }
    fetches = (
        captures.select(*fetch_keys.values()).toDF(*fetch_keys).dropna().distinct()
    )
    active = _active_entries(
        _covering_patterns(fetches, intervals), intervals, period_days
    )
    best_match = F.max(
        F.struct("entry.depth", "entry.action", "entry.valid_from", "history.*")
    ).alias("entry")
    matches = active.groupBy(*fetch_keys).agg(best_match)
    matches = matches.select(
        *fetch_keys,
        *(f"entry.{name}" for name in (*_HISTORY_KEY, "action", "valid_from")),
    )
    return join_results(captures, matches, fetch_keys).withColumn(
        "blocked", F.col("action").eqNullSafe("block")
    )
