"""Device and app activity over time."""

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from cellmeter.functions.clock import (
    HOUR,
    MINUTE,
    utc_date,
    hour_start,
    add_seconds,
    time_bucket_index,
)
from cellmeter.session import estimate_task_count

# A device that is inactive for more than this many seconds starts a new session.
SESSION_GAP = 5 * MINUTE


def build_usage_cube(events: DataFrame) -> DataFrame:
    """Aggregate events, exact distinct devices and bytes for every subset of day, antenna and app.

    `level` is a bitmask of the rolled-up dimensions: 4 for day, 2 for antenna and 1 for app. Events
    are pre-aggregated per device before the cube expands each row eightfold. Each task then builds
    the cube for one small bucket of devices. Buckets are disjoint, so their counts are additive.
    """
    dimensions = {"day": 4, "antenna_id": 2, "app": 1}
    cube_keys = ["level", *dimensions]
    num_partitions = estimate_task_count(events)
    dated_events = events.dropna(subset="timestamp").withColumn(
        "day", utc_date("timestamp")
    )
    # Events with a null id do not count towards devices, so they need not be co-located.
    bucket = F.pmod(F.hash(F.coalesce("id", "antenna_id")), F.lit(num_partitions))
    masked_dimensions = {
        name: F.when(F.col("level").bitwiseAND(bit) == 0, F.col(name))
        for name, bit in dimensions.items()
    }
    sum_exprs = [F.sum(name).alias(name) for name in ("events", "total_bytes")]
    partial_cubes = (
        _repartition_and_group(dated_events, *dimensions, "id")
        .agg(F.count("*").alias("events"), F.sum("bytes").alias("total_bytes"))
        .withColumn("share", bucket)
        .repartitionById(num_partitions, "share")
        .withColumn("level", F.explode(F.lit(list(range(2 ** len(dimensions))))))
        .withColumns(masked_dimensions)
        .groupBy("share", *cube_keys, "id")
        .agg(*sum_exprs)
        .groupBy("share", *cube_keys)
        .agg(*sum_exprs, F.count("id").alias("devices"))
    )
    return (
        _repartition_and_group(partial_cubes, *cube_keys)
        .agg(*sum_exprs, F.sum("devices").alias("devices"))
        .select(*cube_keys, "events", "devices", "total_bytes")
    )


def compute_app_shares(events: DataFrame) -> DataFrame:
    """Compute each app's hourly share of positive bytes and its day-over-day traffic growth."""
    app_totals = (
        events.filter(F.col("timestamp").isNotNull() & (F.col("bytes") > 0))
        .groupBy("app", hour_start("timestamp").alias("timestamp"))
        .agg(F.sum("bytes").alias("value"))
    )
    hourly_totals = app_totals.groupBy("timestamp").agg(
        F.sum("value").alias("hour_value")
    )
    previous_day_window = (
        Window.partitionBy("app")
        .orderBy(time_bucket_index("timestamp", HOUR))
        .rangeBetween(-24, -24)
    )
    value = F.col("value")
    previous = F.col("previous_value")
    return (
        app_totals.join(hourly_totals, "timestamp")
        .withColumn("previous_value", F.max("value").over(previous_day_window))
        .select(
            "app",
            "timestamp",
            value,
            (value / F.col("hour_value")).alias("share"),
            previous,
            ((value - previous) / previous).alias("growth"),
        )
    )


def count_daily_devices(events: DataFrame) -> DataFrame:
    """Count active, new and retained (also active the previous day) devices per UTC day."""
    previous_active_day = F.lag("day").over(Window.partitionBy("id").orderBy("day"))
    return (
        events.dropna(subset=["id", "timestamp"])
        .select("id", utc_date("timestamp").alias("day"))
        .distinct()
        .withColumn("days_away", F.datediff("day", previous_active_day))
        .groupBy("day")
        .agg(
            F.count("*").alias("active_devices"),
            F.count_if(F.col("days_away").isNull()).alias("new_devices"),
            F.count_if(F.col("days_away") == 1).alias("retained_devices"),
        )
    )


def sessionize(events: DataFrame, gap_seconds: int = SESSION_GAP) -> DataFrame:
    """Group each device's events into sessions, splitting on gaps longer than `gap_seconds`.

    A device's events within a time bucket of `gap_seconds` always share a session, so they are
    pre-aggregated per device and bucket. Even a gateway then has only a few hundred rows a day.
    Each aggregate includes its antennas and apps, so events and aggregates are each shuffled once.
    """
    bucketed = events.dropna(subset=["id", "timestamp"]).withColumn(
        "slot", time_bucket_index("timestamp", gap_seconds)
    )
    bucket_stats = _repartition_and_group(bucketed, "id", "slot").agg(
        F.min("timestamp").alias("first"),
        F.max("timestamp").alias("last"),
        F.count("*").alias("events"),
        F.sum("bytes").alias("bytes"),
        F.collect_set("antenna_id").alias("antennas"),
        F.collect_set("app").alias("apps"),
    )
    device_window = Window.partitionBy("id").orderBy("slot")
    is_new_session = F.col("first") > add_seconds(
        F.lag("last").over(device_window), gap_seconds
    )
    # Each bucket explodes into a row per antenna or app. Sum only the first to avoid double counting.
    is_first_row = F.coalesce("place", F.lit(0)) == 0
    return (
        bucket_stats.repartition(estimate_task_count(events), "id")
        .withColumn("after_gap", is_new_session)
        .withColumn("session", F.count_if("after_gap").over(device_window))
        .select(
            "*",
            F.posexplode_outer(F.arrays_zip("antennas", "apps")).alias("place", "used"),
        )
        .groupBy("id", "session")
        .agg(
            F.min("first").alias("started_at"),
            F.max("last").alias("ended_at"),
            F.sum(F.when(is_first_row, F.col("events"))).alias("events"),
            F.sum(F.when(is_first_row, F.col("bytes"))).alias("total_bytes"),
            F.size(F.collect_set("used.antennas")).cast("bigint").alias("antennas"),
            F.size(F.collect_set("used.apps")).cast("bigint").alias("apps"),
        )
        .drop("session")
    )


def _repartition_and_group(df: DataFrame, *keys: str) -> GroupedData:
    """Group by high-cardinality `keys`, scaling the partition count to the input size."""
    return df.repartition(estimate_task_count(df), *keys).groupBy(*keys)
