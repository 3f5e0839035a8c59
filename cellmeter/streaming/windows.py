"""Additional windowed streaming aggregations that append each window once, when it closes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmeter import tables
from cellmeter.functions.clock import MINUTE
from cellmeter.operators.accounts import count_user_rows, scale_bytes_by_user_rows
from cellmeter.operators.activity import SESSION_GAP
from cellmeter.operators.sketches import device_sketch
from cellmeter.operators.totals import (
    LIVE_DIMENSIONS,
    LIVE_WINDOW,
    compute_traffic_totals,
    sum_bytes_by_window,
)
from cellmeter.sinks.tables import StreamTarget
from cellmeter.streaming.runner import Outputs
from cellmeter.streaming.state import WatermarkPolicy, restore_event_time


def write_known_app_totals(
    events: DataFrame,
    target: StreamTarget,
    users: DataFrame,
    clock: WatermarkPolicy = WatermarkPolicy(),
) -> Outputs:
    """Append 30-second totals per app, joining events to users as the hourly job does.

    Bytes are pre-aggregated per device, and only closed windows are joined to users. A gateway thus
    adds just one row per app and window to the join, and unknown devices advance the watermark.
    """
    device_totals = (
        clock.watch(events.dropna(subset="id"))
        .groupBy("id", "app", F.window("timestamp", f"{LIVE_WINDOW} seconds"))
        .agg(F.sum("bytes").alias("bytes"))
    )

    def compute_known_app_totals(batch: DataFrame) -> DataFrame:
        return compute_traffic_totals(
            scale_bytes_by_user_rows(batch.join(count_user_rows(users), "id")), ["app"]
        )

    return [
        target.appending(
            _window_to_timestamp(device_totals),
            tables.KNOWN_APP_TOTALS,
            compute_known_app_totals,
        )
    ]


def write_sliding_antenna_load(
    events: DataFrame,
    target: StreamTarget,
    seconds: int = 5 * MINUTE,
    slide: int = MINUTE,
    clock: WatermarkPolicy = WatermarkPolicy(),
) -> Outputs:
    """Append event and byte totals per antenna over windows of `seconds`, sliding by `slide`."""
    antenna_load = (
        clock.watch(events)
        .groupBy(
            "antenna_id",
            F.window("timestamp", f"{seconds} seconds", f"{slide} seconds"),
        )
        .agg(F.count("*").alias("events"), F.sum("bytes").alias("value"))
    )
    return [target.appending(_window_to_timestamp(antenna_load), tables.SLIDING_LOAD)]


def write_hourly_rollup(
    events: DataFrame, target: StreamTarget, clock: WatermarkPolicy = WatermarkPolicy()
) -> Outputs:
    """Roll up 30-second totals into hourly totals, with the peak value and window count."""
    events = clock.watch(events)
    hourly_totals = (
        sum_bytes_by_window(events, LIVE_DIMENSIONS, LIVE_WINDOW)
        .groupBy(F.window("window", "1 hour"), "type", "id")
        .agg(
            F.sum("value").alias("value"),
            F.max("value").alias("peak_value"),
            F.count("*").alias("windows"),
        )
    )
    return [target.appending(_window_to_timestamp(hourly_totals), tables.HOURLY_ROLLUP)]


def write_active_devices(
    events: DataFrame, target: StreamTarget, clock: WatermarkPolicy = WatermarkPolicy()
) -> Outputs:
    """Append exact event and approximate distinct device counts per app and 30-second window."""
    active_devices = (
        clock.watch(events.dropna(subset="id"))
        .groupBy("app", F.window("timestamp", f"{LIVE_WINDOW} seconds"))
        .agg(
            F.count("*").alias("events"),
            F.hll_sketch_estimate(device_sketch()).alias("devices"),
        )
    )
    return [
        target.appending(
            _window_to_timestamp(active_devices), tables.APP_ACTIVE_DEVICES
        )
    ]


def write_closed_sessions(
    events: DataFrame,
    target: StreamTarget,
    gap: int = SESSION_GAP,
    clock: WatermarkPolicy = WatermarkPolicy(),
) -> Outputs:
    """Append each device session once the watermark is `gap` seconds past its last event."""
    sessions = (
        clock.watch(events.dropna(subset=["id", "timestamp"]))
        .groupBy("id", F.session_window("timestamp", f"{gap} seconds"))
        .agg(
            F.min("timestamp").alias("started_at"),
            F.max("timestamp").alias("ended_at"),
            F.count("*").alias("events"),
            F.sum("bytes").alias("total_bytes"),
        )
        .drop("session_window")
    )
    return [target.appending(restore_event_time(sessions), tables.SESSIONS)]


def _window_to_timestamp(windowed: DataFrame) -> DataFrame:
    """Replace the `window` column with a `timestamp` column holding its start in event time."""
    return restore_event_time(
        windowed.withColumn("timestamp", F.col("window.start")).drop("window")
    )
