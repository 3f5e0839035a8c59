"""Data quality checks, change log processing and history for the user table."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmeter.functions.clock import in_period
from cellmeter.operators.graph import label_components
from cellmeter.operators.ordered import assign_time_slices, with_previous_row
from cellmeter.operators.skew import skew_aware_join
from cellmeter.schemas import ACCOUNT_KEY, USER_SCHEMA


def find_duplicate_ids(users: DataFrame) -> DataFrame:
    """Return ids with multiple user rows, flagging those with conflicting accounts."""
    return (
        users.dropna(subset="id")
        .groupBy("id")
        .agg(
            F.count("*").alias("copies"),
            F.count_distinct(F.struct("name", *ACCOUNT_KEY)).alias("variants"),
            (F.count_distinct(F.struct(*ACCOUNT_KEY)) > 1).alias("conflicting"),
        )
        .filter(F.col("copies") > 1)
    )


def find_unknown_devices(events: DataFrame, users: DataFrame) -> DataFrame:
    """Aggregate the unbilled traffic of each id that is missing from the user table."""
    devices = events.groupBy("id").agg(
        F.count("*").alias("events"),
        F.sum("bytes").alias("total_bytes"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )
    return devices.join(users.select("id").distinct(), "id", "left_anti")


def find_idle_devices(
    events: DataFrame, users: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Return registered devices with no events in [start, end), and when they were last seen."""
    last_seen = (
        events.filter(in_period("timestamp", None, end))
        .groupBy("id")
        .agg(F.max("timestamp").alias("last_seen"))
    )
    registered = users.dropna(subset="id").select("id", *ACCOUNT_KEY).distinct()
    is_idle = F.col("last_seen").isNull() | in_period("last_seen", None, start)
    return skew_aware_join(registered, last_seen, "id", "left", typical=users).filter(
        is_idle
    )


def get_updated_ids(updates: DataFrame) -> DataFrame:
    """Return the distinct non-null ids in a change log."""
    return updates.select("id").dropna().distinct()


def get_updated_users(updates: DataFrame) -> DataFrame:
    """Return the latest user row for each id in a change log, unless it is a deletion."""
    return (
        _get_latest_updates(updates)
        .filter(~F.col("deleted"))
        .select(*USER_SCHEMA.names)
    )


def get_deleted_ids(updates: DataFrame) -> DataFrame:
    """Return the ids whose latest update in a change log is a deletion."""
    return _get_latest_updates(updates).filter("deleted").select("id")


def build_account_history(users: DataFrame, updates: DataFrame) -> DataFrame:
    """Build each device's SCD Type 2 account history over [valid_from, valid_to); null is unbounded."""
    valid_updates = updates.dropna(subset="id").withColumnRenamed(
        "changed_at", "timestamp"
    )
    changes = (
        valid_updates.groupBy("id", "timestamp")
        .agg(F.max(F.struct("update_id", "deleted", *ACCOUNT_KEY)).alias("last"))
        .select("id", "timestamp", "last.*")
    )
    # In descending timestamp order, the previous row is the change that closes this interval.
    sliced = assign_time_slices(changes, ["id"], typical=valid_updates)
    versions = with_previous_row(
        sliced, ["id"], [F.desc("timestamp")], where=~F.col("deleted")
    ).select(
        "id",
        *ACCOUNT_KEY,
        F.col("timestamp").alias("valid_from"),
        F.col("previous.timestamp").alias("valid_to"),
    )
    first_changes = updates.groupBy("id").agg(F.min("changed_at").alias("valid_to"))
    registered = users.dropna(subset="id").select("id", *ACCOUNT_KEY).distinct()
    initial_versions = skew_aware_join(registered, first_changes, "id", "left")
    return versions.unionByName(initial_versions, allowMissingColumns=True)


def group_linked_devices(users: DataFrame, events: DataFrame) -> DataFrame:
    """Label each registered id with its connected component by shared email, and its total bytes.

    Each id is linked only to the smallest id with the same email, which yields the same
    components as linking every pair.
    """
    device_emails = users.filter(F.trim("email") != "").select("id", "email").dropna()
    min_ids = device_emails.groupBy("email").agg(F.min("id").alias("first_id"))
    edges = skew_aware_join(device_emails, min_ids, "email").select("id", "first_id")

    traffic = events.groupBy("id").agg(F.sum("bytes").alias("bytes"))
    devices = users.select("id").dropna().distinct().join(traffic, "id", "left")
    return label_components(
        devices,
        "id",
        edges,
        F.min("id").alias("group_id"),
        F.count("*").alias("group_size"),
        F.coalesce(F.sum("bytes"), F.lit(0)).alias("group_bytes"),
    )


def _get_latest_updates(updates: DataFrame) -> DataFrame:
    latest = F.max(F.struct("changed_at", "update_id", "deleted", "name", *ACCOUNT_KEY))
    return (
        updates.dropna(subset="id")
        .groupBy("id")
        .agg(latest.alias("last"))
        .select("id", "last.*")
    )
