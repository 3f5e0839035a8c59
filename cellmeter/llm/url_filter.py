"""Point-in-time URL filtering against the blocklists and allowlists in effect at fetch time.

A pattern is a host with an optional path. It also matches subdomains and subpaths, so
`example.com/a` matches `https://www.example.com/a/b`, but not `example.com/ab`.
"""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellmeter.llm.columns import with_struct_fields, let
from cellmeter.llm.stages import stage_table
from cellmeter.operators.ordered import (
    assign_time_slices,
    as_of_join,
    with_previous_row,
)
from cellmeter.operators.skew import skew_aware_join

# Optional scheme and user, then the host (group 1), an optional port, and the path (group 2).
_URL_PATTERN = (
    r"^\s*+(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?//)?+(?:[^/?#]*@)?+"
    r"(\[[^\]]*+\]|[^/?#:\s]*+)[^/?#]*+([^?#\s]*+)"
)
_ENTRY_KEY_COLUMNS = ["list_name", "pattern"]
_DECISION_COLUMNS = [*_ENTRY_KEY_COLUMNS, "action", "valid_from", "valid_to"]


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert entries (list_name, pattern, action, listed_at, expires_at) to validity intervals.

    `action` is `block`, `allow` or `remove`. An entry is valid from `listed_at` until it expires or
    is superseded by a later entry for the same list and pattern. Returns list_name, the normalized
    pattern, action, `valid_from` (inclusive) and `valid_to` (exclusive; null if open-ended).

    Timestamp ties are broken by action (`remove` > `block` > `allow`), then by latest expiry.
    Entries missing `listed_at`, a host or a known action are dropped. A null list name is treated
    as its own list.
    """
    labels, segments = _parse_url(F.col("pattern"))
    pattern = F.concat_ws("/", F.array_join(F.array_remove(labels, "*"), "."), segments)
    precedence = F.struct(
        "action", F.col("expires_at").isNull().alias("for_ever"), "expires_at"
    )
    changes = stage_table(
        entries.filter(
            F.col("action").isin("block", "allow", "remove") & (F.size(labels) > 0)
        )
        .dropna(subset="listed_at")
        .groupBy("list_name", pattern.alias("pattern"), _as_timestamp("listed_at"))
        .agg(F.max(precedence).alias("entry")),
        "changes",
    )
    # In descending timestamp order, the previous row is the entry that supersedes this one.
    sliced_changes = assign_time_slices(changes, _ENTRY_KEY_COLUMNS)
    is_listed = F.col("entry.action") != "remove"
    valid_to = F.least("previous.timestamp", "entry.expires_at").alias("valid_to")
    return (
        with_previous_row(
            sliced_changes, _ENTRY_KEY_COLUMNS, [F.desc("timestamp")], where=is_listed
        )
        .select(
            *_ENTRY_KEY_COLUMNS,
            "entry.action",
            F.col("timestamp").alias("valid_from"),
            valid_to,
        )
        .filter(F.col("valid_to").isNull() | (F.col("valid_from") < F.col("valid_to")))
    )


def filter_urls(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Flag each capture (url, fetched_at) using the list entries active at its fetch time.

    See `build_validity_intervals` for when an entry is active. All rows, including duplicates, are
    returned with `blocked` and the matched entry's list_name, pattern, action, valid_from and
    valid_to. Existing columns with those names are overwritten.

    Precedence is longest host, then longest path, then `allow` over `block`, then the list name
    that sorts last. If no active entry matches, or the URL or fetch time is null, the entry columns
    are null and the capture is not blocked. The cost per URL is linear in its length.
    """
    intervals = stage_table(build_validity_intervals(entries), "intervals")
    distinct_captures = stage_table(
        captures.select(_capture_key()).distinct(), "captures"
    )
    depths = [F.size(part) for part in _parse_url(F.col("pattern"))]
    patterns = _candidate_patterns(
        F.col("capture.url"), *intervals.agg(*map(F.max, depths)).first()
    )
    active_matches = _join_active_entries(
        distinct_captures.withColumn("pattern", F.explode(patterns)), intervals
    )
    precedence = F.struct(*depths, F.col("action") == "allow", "list_name")
    best_matches = active_matches.groupBy("capture").agg(
        F.max_by(F.struct(*_DECISION_COLUMNS), precedence)
    )

    join_key, decision_col = (
        f"{name}_{uuid.uuid4().hex}" for name in ("capture", "verdict")
    )
    decisions = stage_table(best_matches.toDF(join_key, decision_col), "verdicts")
    joined = skew_aware_join(
        captures.withColumn(join_key, _capture_key()), decisions, join_key, "left"
    )
    is_blocked = F.col(decision_col)["action"].eqNullSafe("block").alias("blocked")
    fields = F.struct(
        is_blocked,
        *(F.col(decision_col)[name].alias(name) for name in _DECISION_COLUMNS),
    )
    return with_struct_fields(joined, fields).drop(join_key, decision_col)


def _join_active_entries(candidates: DataFrame, intervals: DataFrame) -> DataFrame:
    """As-of join each (capture, pattern) to the active interval of every list with that pattern.

    Lookups are deduplicated, so a list's history is searched once per distinct timestamp regardless
    of how many captures share it. Each capture joins to at most one interval per list and pattern.
    """
    entry_key = F.struct(*_ENTRY_KEY_COLUMNS).alias("entry")
    listed_patterns = stage_table(
        intervals.select(*_ENTRY_KEY_COLUMNS).distinct(), "listed"
    )
    lookups = stage_table(
        skew_aware_join(candidates, listed_patterns, "pattern").select(
            "capture", entry_key, "capture.timestamp"
        ),
        "lookups",
    )
    distinct_lookups = lookups.select("entry", "timestamp").dropna().distinct()
    interval_starts = intervals.select(
        entry_key, _as_timestamp("valid_from"), "action", "valid_to"
    )
    is_expired = F.coalesce(
        F.col("timestamp") >= F.col("change.valid_to"), F.lit(False)
    )
    lookup_key = F.struct("entry", "timestamp").alias("moment")
    active_intervals = (
        as_of_join(distinct_lookups, interval_starts, "entry", sums=[])
        .filter(F.col("change").isNotNull() & ~is_expired)
        .select(lookup_key, "entry.*", "change.*")
        .withColumnRenamed("timestamp", "valid_from")
    )
    staged_intervals = stage_table(active_intervals, "active")
    return skew_aware_join(
        lookups.select("capture", lookup_key), staged_intervals, "moment"
    )


def _capture_key() -> Column:
    return F.struct("url", _as_timestamp("fetched_at")).alias("capture")


def _as_timestamp(col_name: str) -> Column:
    return F.col(col_name).cast("timestamp").alias("timestamp")


def _parse_url(url: Column) -> tuple[Column, Column]:
    """Parse a URL into its lowercased host labels and its path segments."""
    host, path = (F.regexp_extract(url, _URL_PATTERN, group) for group in (1, 2))
    return F.array_remove(F.split(F.lower(host), r"\."), ""), F.array_remove(
        F.split(path, "/"), ""
    )


def _candidate_patterns(
    url: Column, max_labels: int | None, max_segments: int | None
) -> Column:
    """Return all patterns that match the URL, up to the maximum listed host and path depths."""

    def build_patterns(labels: Column, segments: Column) -> Column:
        def build_patterns_for_host(num_labels: Column) -> Column:
            host = F.array_join(F.slice(labels, -num_labels, num_labels), ".")
            path_depths = F.sequence(
                F.lit(0), F.least(F.size(segments), F.lit(max_segments or 0))
            )
            return F.transform(
                path_depths, lambda n: F.concat_ws("/", host, F.slice(segments, 1, n))
            )

        host_depths = F.transform(
            F.slice(labels, 1, max_labels or 0), lambda _, index: index + 1
        )
        return F.flatten(F.transform(host_depths, build_patterns_for_host))

    return let(
        F.array(*_parse_url(url)), lambda parts: build_patterns(parts[0], parts[1])
    )
