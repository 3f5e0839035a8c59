"""Approximate aggregations using fixed-size mergeable sketches to avoid shuffling raw ids or values."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellmeter.functions.clock import utc_date

# HyperLogLog with 2^12 buckets: at most 4 KB per sketch and a standard error of 1.6%.
_SKETCH_BITS = 12

# A KLL sketch of this size takes at most 400 KB and has a rank error below 0.02%.
_QUANTILE_SKETCH_SIZE = 16_384

_SKETCHES_PER_MERGE = 1000


def device_sketch() -> Column:
    """Aggregate the `id` column into a HyperLogLog sketch."""
    # Hash the id first, because the sketch would otherwise ignore empty strings.
    return F.hll_sketch_agg(F.xxhash64("id"), _SKETCH_BITS)


def estimate_devices_per_antenna(events: DataFrame) -> DataFrame:
    """Return the exact event count and approximate distinct device count per antenna and UTC day."""
    return (
        events.dropna(subset=["timestamp", "id", "antenna_id"])
        .groupBy("antenna_id", utc_date("timestamp").alias("day"))
        .agg(
            F.count("*").alias("events"),
            F.hll_sketch_estimate(device_sketch()).alias("devices"),
        )
    )


def build_app_sketches(events: DataFrame) -> DataFrame:
    """Build a HyperLogLog `sketch` of device ids per app and UTC day."""
    return (
        events.dropna(subset=["timestamp", "id", "app"])
        .groupBy("app", utc_date("timestamp").alias("day"))
        .agg(device_sketch().alias("sketch"))
    )


def estimate_app_reach(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing 7-day distinct devices per app from `build_app_sketches` output."""
    daily_estimate = F.when(F.col("days_later") == 0, F.hll_sketch_estimate("sketch"))
    return (
        sketches.withColumn("days_later", F.explode(F.sequence(F.lit(0), F.lit(6))))
        .groupBy("app", F.date_add("day", "days_later").alias("day"))
        .agg(
            F.max(daily_estimate).alias("devices_day"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("devices_week"),
        )
        .dropna(subset="devices_day")
        .withColumn("devices_week", F.greatest("devices_day", "devices_week"))
    )


def estimate_event_size_quantiles(
    events: DataFrame, percents: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Return each app's exact event count and approximate `bytes` percentiles, such as `p50`."""
    size_sketches = _aggregate_sketches(
        events.dropna(subset="bytes"),
        "app",
        sketch=F.kll_sketch_agg_bigint("bytes", _QUANTILE_SKETCH_SIZE),
        merge=F.kll_merge_agg_bigint("sketch", _QUANTILE_SKETCH_SIZE),
    )
    quantiles = [
        F.kll_sketch_get_quantile_bigint("sketch", F.lit(percent / 100)).alias(
            f"p{percent}"
        )
        for percent in percents
    ]
    return size_sketches.select("app", "events", *quantiles)


def find_heavy_hitters(events: DataFrame, share: float = 0.002) -> DataFrame:
    """Find every device with at least `share` of a UTC day's events, and none with under half that.

    A frequent-items sketch that tracks k items has a count error below 3/k of the events, which
    here is under a quarter of `share`. The reporting threshold is three quarters of `share`.
    """
    max_items_tracked = math.ceil(16 / share)
    top_k = math.ceil(2 / share)
    daily_sketches = _aggregate_sketches(
        events.dropna(subset=["timestamp", "id"]).withColumn(
            "day", utc_date("timestamp")
        ),
        "day",
        sketch=F.expr(f"approx_top_k_accumulate(id, {max_items_tracked})"),
        merge=F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})"),
    )
    top_items = F.inline(F.expr(f"approx_top_k_estimate(sketch, {top_k})"))
    return (
        daily_sketches.select(
            "day",
            F.col("events").alias("day_events"),
            top_items.alias("id", "estimate"),
        )
        .filter(F.col("estimate") >= 0.75 * share * F.col("day_events"))
        .select("day", "id", "day_events", F.col("estimate").alias("events"))
    )


def _aggregate_sketches(
    rows: DataFrame, key: str, sketch: Column, merge: Column
) -> DataFrame:
    """Return the row count (`events`) and one merged `sketch` per key.

    Each scan task produces a large partial sketch. These are merged in a two-level tree
    aggregation, so that no single task receives them all.
    """
    return (
        rows.groupBy(key, F.floor(F.spark_partition_id() / _SKETCHES_PER_MERGE))
        .agg(F.count("*").alias("events"), sketch.alias("sketch"))
        .groupBy(key)
        .agg(F.sum("events").alias("events"), merge.alias("sketch"))
    )
