"""Streaming outputs based on antenna readings."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmeter import tables
from cellmeter.functions.clock import MINUTE, add_seconds, time_bucket_index
from cellmeter.operators.antenna_health import (
    filter_device_count_readings,
    aggregate_device_counts_by_antenna,
    aggregate_device_counts_by_location,
    is_error,
)
from cellmeter.operators.totals import LIVE_DELAY
from cellmeter.schemas import MESSAGE_POSITION_COLUMNS
from cellmeter.sinks.tables import StreamTarget
from cellmeter.streaming.runner import Outputs, get_state_partitions
from cellmeter.streaming.state import WatermarkPolicy, restore_event_time

# Fraction of all events that a single antenna can account for without causing task skew.
_HOT_ANTENNA_SHARE = 1 / 3

# Time bucket size as a multiple of the join interval, so that most errors need only one bucket.
_JOIN_INTERVALS_PER_SLOT = 6


def write_location_devices(
    readings: DataFrame,
    target: StreamTarget,
    antennas: DataFrame,
    window_seconds: int = 5 * MINUTE,
    delay: int = LIVE_DELAY,
) -> Outputs:
    """Append the average, maximum and minimum device count per location and closed window."""
    device_counts = WatermarkPolicy(delay).watch(filter_device_count_readings(readings))
    return [
        target.appending(
            restore_event_time(
                aggregate_device_counts_by_antenna(device_counts, window_seconds)
            ),
            tables.LIVE_LOCATION_DEVICES,
            lambda batch: aggregate_device_counts_by_location(batch, antennas),
        )
    ]


def write_traffic_after_errors(
    events: DataFrame,
    target: StreamTarget,
    readings: DataFrame,
    interval_seconds: int = 5 * MINUTE,
    clock: WatermarkPolicy = WatermarkPolicy(),
) -> Outputs:
    """Join each event to the errors its antenna reported in the preceding `interval_seconds`.

    The stream-stream join key is (antenna, time bucket, salt). This spreads a hot antenna across
    tasks and compares each event only with errors close in time, at the cost of replicating the
    much smaller error stream per salt. The salt count is fixed by the cluster size at first start.
    """
    initial_num_salts = math.ceil(
        get_state_partitions(events.sparkSession) * _HOT_ANTENNA_SHARE
    )
    num_salts = target.fixed_at_first_start(
        tables.TRAFFIC_AFTER_ERRORS, "salts", initial_num_salts
    )
    bucket_seconds = _JOIN_INTERVALS_PER_SLOT * interval_seconds
    traffic = clock.watch(
        events.dropna(subset=["timestamp", "antenna_id"])
    ).withColumns(
        {
            "slot": time_bucket_index("timestamp", bucket_seconds),
            "salt": F.pmod(F.hash(*MESSAGE_POSITION_COLUMNS), F.lit(num_salts)),
        }
    )
    bucket_bounds = (
        time_bucket_index(add_seconds("error_at", offset), bucket_seconds)
        for offset in (0, interval_seconds)
    )
    errors = (
        _deduplicate_errors(readings, clock.delay)
        .select(
            F.col("id").alias("error_antenna"), F.col("timestamp").alias("error_at")
        )
        .withColumn("error_slot", F.explode(F.sequence(*bucket_bounds)))
        .withColumn("error_salt", F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1))))
    )
    join_condition = F.expr(
        "antenna_id = error_antenna AND slot = error_slot AND salt = error_salt"
        f" AND timestamp >= error_at AND timestamp < error_at + INTERVAL {interval_seconds} SECONDS"
    )
    joined = traffic.join(errors, join_condition).select(
        *tables.TRAFFIC_AFTER_ERRORS.schema.names
    )
    return [target.appending(restore_event_time(joined), tables.TRAFFIC_AFTER_ERRORS)]


def _deduplicate_errors(readings: DataFrame, delay: int) -> DataFrame:
    """Return the distinct (id, timestamp) pairs of error readings.

    All readings advance the watermark, so state is evicted even when no antenna reports errors.
    """
    watermarked = WatermarkPolicy(delay).watch(
        readings.dropna(subset=["id", "timestamp"])
    )
    # Reference the event-time column to prevent predicate pushdown below the watermark.
    errors = watermarked.filter(
        F.when(is_error(), F.col("timestamp")) == F.col("timestamp")
    )
    # Deduplicate per source partition first, so a burst of duplicates cannot overload one task.
    with_partition_id = errors.select(
        "id", "timestamp", F.spark_partition_id().alias("task")
    )
    return with_partition_id.dropDuplicates().drop("task").dropDuplicates()
