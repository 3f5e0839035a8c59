"""Antenna load metrics for capacity planning."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellmeter.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    utc_date,
    add_seconds,
    time_bucket_index,
    time_bucket_start,
)
from cellmeter.operators.ordered import compute_peak_running_total


def find_busy_hours(events: DataFrame) -> DataFrame:
    """Find the hour with the most bytes per antenna and UTC day, breaking ties by earliest hour."""
    sort_key = F.struct("value", -F.unix_seconds("timestamp"))
    return (
        _sum_bytes_per_slot(events, HOUR)
        .groupBy("antenna_id", utc_date("timestamp").alias("day"))
        .agg(
            F.max_by("timestamp", sort_key).alias("busy_hour"),
            F.max("value").alias("busy_bytes"),
            F.sum("value").alias("day_bytes"),
            F.count("*").alias("active_hours"),
        )
    )


def compute_p95_loads(events: DataFrame, slot_seconds: int = 5 * MINUTE) -> DataFrame:
    """Compute the 95th percentile of slot load per antenna and UTC day, including idle slots.

    As in burstable billing for backhaul links, this is the highest load after discarding the
    busiest 5% of the day's slots. Only positive byte counts contribute. The sorted array is
    bounded by the number of slots in a day, regardless of traffic volume.
    """
    num_discarded_slots = DAY // slot_seconds * 5 // 100
    loads_desc = F.sort_array(F.collect_list("value"), asc=False)
    return (
        _sum_bytes_per_slot(events.filter(F.col("bytes") > 0), slot_seconds)
        .groupBy("antenna_id", utc_date("timestamp").alias("day"))
        .agg(
            F.coalesce(F.get(loads_desc, num_discarded_slots), F.lit(0)).alias(
                "p95_bytes"
            ),
            F.max("value").alias("peak_bytes"),
            F.count("*").alias("active_slots"),
        )
    )


def find_traffic_spikes(
    events: DataFrame, factor: int = 5, min_baseline_hours: int = 3
) -> DataFrame:
    """Find hours in which an antenna's traffic exceeds `factor` times its baseline.

    The baseline is the mean over the antenna's active hours in the preceding 24 hours.
    """
    baseline_window = (
        Window.partitionBy("antenna_id")
        .orderBy(time_bucket_index("timestamp", HOUR))
        .rangeBetween(-24, -1)
    )
    scaled_value = F.col("value").cast("decimal(20, 0)") * F.col("baseline_hours")
    scaled_threshold = F.col("baseline_bytes").cast("decimal(20, 0)") * factor
    return (
        _sum_bytes_per_slot(events.filter(F.col("bytes") > 0), HOUR)
        .select(
            "*",
            F.count("*").over(baseline_window).alias("baseline_hours"),
            F.sum("value").over(baseline_window).alias("baseline_bytes"),
        )
        .filter(
            (F.col("baseline_hours") >= min_baseline_hours)
            & (scaled_value > scaled_threshold)
        )
    )


def find_top_devices(events: DataFrame, top_n: int = 3) -> DataFrame:
    """Find the `top_n` devices by bytes per antenna and UTC day, breaking ties by smallest id."""
    group_keys = ["antenna_id", "day"]
    device_totals = (
        events.dropna(subset=["timestamp", "id", "antenna_id", "bytes"])
        .groupBy("antenna_id", utc_date("timestamp").alias("day"), "id")
        .agg(F.sum("bytes").alias("total_bytes"))
    )
    # With row_number as the only window function, Spark keeps each task's top N before shuffling.
    rank_window = Window.partitionBy(*group_keys).orderBy(F.desc("total_bytes"), "id")
    ranked = device_totals.withColumn("place", F.row_number().over(rank_window))
    antenna_totals = device_totals.groupBy(*group_keys).agg(
        F.sum("total_bytes").alias("antenna_bytes")
    )
    return (
        ranked.filter(F.col("place") <= top_n)
        .join(antenna_totals, group_keys)
        .select(*group_keys, "place", "id", "total_bytes", "antenna_bytes")
    )


def compute_peak_attached_devices(
    events: DataFrame, timeout_seconds: int = 30
) -> DataFrame:
    """Compute each antenna's peak number of concurrently attached devices and when it first occurred.

    An event keeps its device attached for `timeout_seconds`, so a device cannot detach between
    events in the same time bucket of that length. Attach and detach times can therefore be derived
    from one aggregate per device and bucket.
    """
    device_window = Window.partitionBy("antenna_id", "id").orderBy("first")
    valid_events = events.dropna(subset=["timestamp", "id", "antenna_id"])
    intervals = (
        valid_events.groupBy(
            "antenna_id", "id", time_bucket_index("timestamp", timeout_seconds)
        )
        .agg(
            F.min("timestamp").alias("first"),
            add_seconds(F.max("timestamp"), timeout_seconds).alias("until"),
        )
        .select(
            "*",
            (F.lag("until").over(device_window) >= F.col("first")).alias(
                "was_attached"
            ),
            (F.lead("first").over(device_window) <= F.col("until")).alias(
                "stays_attached"
            ),
        )
    )

    def build_delta(time_col: str, increment: int, overlap_col: str) -> Column:
        delta = F.when(F.col(overlap_col), 0).otherwise(increment)
        return F.struct(F.col(time_col).alias("timestamp"), delta.alias("step"))

    boundary_deltas = F.array(
        build_delta("first", 1, "was_attached"),
        build_delta("until", -1, "stays_attached"),
    )
    deltas = (
        intervals.select("antenna_id", F.inline(boundary_deltas))
        .filter(F.col("step") != 0)
        .withColumn("measured", F.col("step") > 0)
    )
    peaks = compute_peak_running_total(deltas, ["antenna_id"], typical=valid_events)
    return peaks.withColumnRenamed("peak", "peak_devices")


def _sum_bytes_per_slot(events: DataFrame, slot_seconds: int) -> DataFrame:
    """Sum bytes (`value`) per antenna and non-empty time slot. `timestamp` is the slot start."""
    return (
        events.dropna(subset=["timestamp", "antenna_id", "bytes"])
        .groupBy(
            "antenna_id",
            time_bucket_start("timestamp", slot_seconds).alias("timestamp"),
        )
        .agg(F.sum("bytes").alias("value"))
    )
