"""Joins between events and the user table.

An event matches every user row with its id: events from unknown devices are dropped, and an id with
two user rows is billed twice. Aggregations achieve this by multiplying bytes, not duplicating rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmeter.functions.clock import hour_start
from cellmeter.operators.skew import adaptive_join, fits_broadcast, lookup_join
from cellmeter.schemas import ACCOUNT_KEY

_MAX_JOIN_FANOUT = 8


def enrich_with_users(events: DataFrame, users: DataFrame) -> DataFrame:
    """Add the user's name, email and quota, returning one row per event and matching user row.

    Uses a lookup join so that no task has to hold all events for a hot key such as a gateway.
    """
    return lookup_join(events, users, "id").select(
        *events.columns, "name", *ACCOUNT_KEY
    )


def count_user_rows(users: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count user rows (`listings`), grouped by id and the user columns in `by`."""
    return (
        users.dropna(subset="id").groupBy("id", *by).agg(F.count("*").alias("listings"))
    )


def scale_bytes_by_user_rows(df: DataFrame) -> DataFrame:
    """Multiply each row's `bytes` by its user row count (`listings`)."""
    return df.withColumn("bytes", F.col("bytes") * F.col("listings")).drop("listings")


def join_user_counts_hourly(
    events: DataFrame, users: DataFrame, by: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join timestamped events to the user row count (`listings`) of their `id`.

    Rows may be partially aggregated. Each has the hour as `timestamp`, the event columns in `by`,
    `bytes` and an `events` count. If the user counts are too large to broadcast, events are
    pre-aggregated per device, leaving only a few rows per hour to join even for a gateway. With
    multiple `by` columns, cardinality is too high to justify the extra shuffle, so events are
    joined without pre-aggregation.
    """
    user_counts = count_user_rows(users)
    hourly = _truncate_to_hour(events, by).withColumn("events", F.lit(1))
    if fits_broadcast(user_counts):
        return hourly.join(F.broadcast(user_counts), "id", how)
    if len(by) > 1:
        # Sorted events compress far better in the shuffle. Spark would eliminate a sort directly
        # before the join, so the event count comes from a generator acting as an optimizer barrier.
        sorted_events = hourly.sortWithinPartitions("id", *by, "timestamp")
        counted_events = sorted_events.withColumn("events", F.explode(F.lit([1])))
        return adaptive_join(counted_events, user_counts, "id", how)
    return _sum_by_other_columns(hourly, "bytes", "events").join(user_counts, "id", how)


def attribute_hourly_bytes(
    events: DataFrame, users: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Attribute the `bytes` of each `id` to each of its accounts, as rows for the caller to sum.

    Rows have the hour as `timestamp` and the event columns in `by`. Unless the join is cheap,
    events are pre-aggregated so that even a gateway has only a few rows per hour to shuffle and
    fan out to its accounts.
    """
    user_counts = count_user_rows(users, ACCOUNT_KEY)
    hourly = _truncate_to_hour(events, by)
    high_fanout_ids = count_user_rows(users).filter(
        F.col("listings") > _MAX_JOIN_FANOUT
    )
    if fits_broadcast(user_counts) and high_fanout_ids.isEmpty():
        return scale_bytes_by_user_rows(hourly.join(F.broadcast(user_counts), "id"))
    return scale_bytes_by_user_rows(
        _sum_by_other_columns(hourly, "bytes").join(user_counts, "id")
    )


def attribute_event_bytes(events: DataFrame, users: DataFrame) -> DataFrame:
    """Attribute each event's `bytes` to each of its accounts, keeping the exact `timestamp`.

    Events with a null timestamp or byte count are dropped.
    """
    valid_events = events.select("id", "timestamp", "bytes").dropna()
    joined = adaptive_join(valid_events, count_user_rows(users, ACCOUNT_KEY), "id")
    return scale_bytes_by_user_rows(joined).select(*ACCOUNT_KEY, "timestamp", "bytes")


def _truncate_to_hour(events: DataFrame, by: Sequence[str]) -> DataFrame:
    hour = hour_start("timestamp").alias("timestamp")
    return events.dropna(subset="timestamp").select("id", hour, *by, "bytes")


def _sum_by_other_columns(df: DataFrame, *sum_cols: str) -> DataFrame:
    return df.groupBy(*df.drop(*sum_cols).columns).agg(
        *(F.sum(name).alias(name) for name in sum_cols)
    )
