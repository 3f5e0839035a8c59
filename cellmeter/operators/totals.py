"""Byte totals per antenna, device and app in tumbling windows, for batch and streaming."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmeter.functions.clock import HOUR
from cellmeter.operators.accounts import (
    join_user_counts_hourly,
    scale_bytes_by_user_rows,
)

# Maps each grouping column to the `type` label of its totals.
TOTAL_TYPES = {
    "antenna_id": "antenna_bytes_total",
    "id": "user_bytes_total",
    "app": "app_bytes_total",
}
LIVE_DIMENSIONS = ("antenna_id", "id", "app")
HOURLY_DIMENSIONS = ("antenna_id", "app")

# Window duration and watermark delay of the live job, in seconds.
LIVE_WINDOW = 30
LIVE_DELAY = 10


def sum_bytes_by_window(
    events: DataFrame, dimensions: Sequence[str], seconds: int
) -> DataFrame:
    """Sum bytes into `value` per `window`, `type` and `id`.

    Each event is unpivoted to one row per dimension, so all dimensions share one scan, one
    shuffle and, on a stream, one state store.
    """
    return (
        _unpivot_dimensions(events, dimensions, "timestamp", "bytes")
        .groupBy(F.window("timestamp", f"{seconds} seconds"), "type", "id")
        .agg(F.sum("bytes").alias("value"))
    )


def compute_traffic_totals(
    events: DataFrame,
    dimensions: Sequence[str] = LIVE_DIMENSIONS,
    seconds: int = LIVE_WINDOW,
) -> DataFrame:
    """Return (timestamp, id, value, type) totals of timestamped events, including unknown users."""
    totals = sum_bytes_by_window(events, dimensions, seconds)
    return totals.select(
        F.col("window.start").alias("timestamp"), "id", "value", "type"
    )


def compute_hourly_totals(
    events: DataFrame, users: DataFrame, dimensions: Sequence[str] = HOURLY_DIMENSIONS
) -> DataFrame:
    """Return hourly traffic totals for known users as (timestamp, id, value, type)."""
    billable_traffic = scale_bytes_by_user_rows(
        join_user_counts_hourly(events, users, dimensions)
    )
    return compute_traffic_totals(billable_traffic, dimensions, HOUR)


def compute_all_hourly_totals(events: DataFrame, users: DataFrame) -> DataFrame:
    """Compute hourly totals per antenna, app and device with one scan and one aggregation.

    As in `compute_hourly_totals`, `value` counts an event once per matching user row. `bytes`
    counts it only once, so the per-device rows can replace raw events when billing accounts.
    `events` includes events from unknown devices; `known` is false if a row has only those.
    """
    joined = join_user_counts_hourly(events, users, HOURLY_DIMENSIONS, how="left")
    return (
        _unpivot_dimensions(
            joined, LIVE_DIMENSIONS, "timestamp", "bytes", "events", "listings"
        )
        .groupBy("timestamp", "id", "type")
        .agg(
            F.sum(F.col("bytes") * F.col("listings")).alias("value"),
            F.sum(F.when(F.col("listings").isNotNull(), F.col("bytes"))).alias("bytes"),
            F.sum("events").alias("events"),
            (F.count("listings") > 0).alias("known"),
        )
    )


def merge_totals(
    existing: DataFrame, incoming: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Sum `value_col` per key across both tables.

    `before` holds the existing total, and `touched` flags keys that appear in `incoming`.
    """
    return (
        incoming.withColumn("touched", F.lit(True))
        .unionByName(existing.withColumn("touched", F.lit(False)))
        .groupBy(*keys)
        .agg(
            F.sum(value_col).alias(value_col),
            F.sum(F.when(~F.col("touched"), F.col(value_col))).alias("before"),
            F.bool_or("touched").alias("touched"),
        )
    )


def reconcile_totals(events: DataFrame, users: DataFrame) -> DataFrame:
    """Reconcile live and hourly totals per antenna and hour, breaking down the difference.

    hourly_bytes = live_bytes - unknown_bytes + multiplied_bytes, where unknown bytes come from
    devices without a user and multiplied bytes from duplicate ids in the user table.
    """
    match_count = F.col("listings")
    weights = {
        "live_bytes": F.lit(1),
        "hourly_bytes": match_count,
        "unknown_bytes": (match_count == 0).cast("int"),
        "multiplied_bytes": F.greatest(match_count - 1, F.lit(0)),
    }
    return (
        join_user_counts_hourly(events, users, ["antenna_id"], how="left")
        .fillna(0, ["bytes", "listings"])
        .groupBy("antenna_id", "timestamp")
        .agg(
            *(
                F.sum(F.col("bytes") * weight).alias(name)
                for name, weight in weights.items()
            )
        )
    )


def _unpivot_dimensions(
    events: DataFrame, dimensions: Sequence[str], *keep_cols: str
) -> DataFrame:
    """Unpivot `dimensions` into `type` and `id` columns, retaining `keep_cols`."""
    dimension_cols = [F.col(name).alias(TOTAL_TYPES[name]) for name in dimensions]
    return events.select(*keep_cols, *dimension_cols).unpivot(
        keep_cols, None, "type", "id"
    )
