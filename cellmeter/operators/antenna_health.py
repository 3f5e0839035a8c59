"""Antenna health metrics from telemetry: status, outages and connected devices."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellmeter.functions.clock import (
    HOUR,
    MINUTE,
    hour_start,
    add_seconds,
    time_literal,
)
from cellmeter.operators.ordered import (
    assign_time_slices,
    as_of_join,
    with_previous_row,
    with_running_total,
)
from cellmeter.workspace import materialize

# Values of the `status` metric. When readings conflict, the higher value takes precedence.
DISABLED, ENABLED, ERROR = 0, 1, 2
STATUS_NAMES = {DISABLED: "disabled", ENABLED: "enabled", ERROR: "error"}


def filter_status_readings(readings: DataFrame) -> DataFrame:
    """Return complete readings with a known status, as (timestamp, id, value)."""
    return _filter_by_metric(readings, "status").filter(
        F.col("value").isin(*STATUS_NAMES)
    )


def is_error() -> Column:
    """Return a predicate matching readings that report an error."""
    return (F.col("metric") == "status") & (F.col("value") == ERROR)


def filter_error_readings(readings: DataFrame) -> DataFrame:
    """Return complete error readings, as (timestamp, id)."""
    return readings.filter(is_error()).select("timestamp", "id").dropna()


def filter_device_count_readings(readings: DataFrame) -> DataFrame:
    """Return complete readings of the connected device count, as (timestamp, id, value)."""
    return _filter_by_metric(readings, "devices_count")


def aggregate_device_counts_by_antenna(
    device_counts: DataFrame, window_seconds: int
) -> DataFrame:
    """Compute mergeable statistics per antenna and time window.

    Takes the output of `filter_device_count_readings`, in batch or streaming mode.
    """
    return (
        device_counts.groupBy("id", F.window("timestamp", f"{window_seconds} seconds"))
        .agg(
            F.sum(F.col("value").cast("decimal(28, 0)")).alias("total"),
            F.count("*").alias("readings"),
            F.max("value").alias("highest"),
            F.min("value").alias("lowest"),
        )
        .withColumn("date", F.col("window.start"))
        .drop("window")
    )


def aggregate_device_counts_by_location(
    antenna_stats: DataFrame, antennas: DataFrame
) -> DataFrame:
    """Roll up `aggregate_device_counts_by_antenna` to the mean, max and min count per location.

    A reading counts once per matching row in `antennas`. The mean is rounded down to an integer.
    """
    location_counts = antennas.groupBy("id", "location").agg(
        F.count("*").alias("listings")
    )
    total = F.sum(F.col("total") * F.col("listings"))
    num_readings = F.sum(F.col("readings") * F.col("listings"))
    mean = F.call_function("div", total - F.pmod(total, num_readings), num_readings)
    return (
        antenna_stats.join(location_counts, "id")
        .groupBy("location", "date")
        .agg(
            mean.alias("avg_devices_count"),
            F.max("highest").alias("max_devices_count"),
            F.min("lowest").alias("min_devices_count"),
        )
    )


def aggregate_hourly_location_devices(
    readings: DataFrame, antennas: DataFrame
) -> DataFrame:
    """Compute the mean, max and min number of connected devices per location and hour."""
    antenna_stats = aggregate_device_counts_by_antenna(
        filter_device_count_readings(readings), HOUR
    )
    return aggregate_device_counts_by_location(antenna_stats, antennas)


def count_errors_by_model(readings: DataFrame, antennas: DataFrame) -> DataFrame:
    """Count the antennas that reported an error, per model, firmware version and hour."""
    errors = filter_error_readings(readings).select(
        "id", hour_start("timestamp").alias("date")
    )
    antenna_models = antennas.select("id", "model", "version").distinct()
    return (
        errors.distinct()
        .join(antenna_models, "id")
        .groupBy("model", "version", "date")
        .agg(F.count("*").alias("antennas_num"))
        .select("model", "version", "antennas_num", "date")
    )


def compute_status_percentages(readings: DataFrame) -> DataFrame:
    """Compute the percentage of readings with each status, per antenna and hour."""

    def percent(status: int) -> Column:
        return 100.0 * F.count_if(F.col("value") == status) / F.count("*")

    return (
        filter_status_readings(readings)
        .groupBy(hour_start("timestamp").alias("date"), "id")
        .agg(
            percent(ENABLED).alias("enable"),
            percent(DISABLED).alias("disable"),
            percent(ERROR).alias("error"),
        )
    )


def find_outages(readings: DataFrame) -> DataFrame:
    """Find each antenna's runs of non-enabled readings. `ended_at` is null for ongoing outages."""
    statuses = filter_status_readings(readings)
    deduplicated = (
        statuses.groupBy("id", "timestamp")
        .agg(F.max("value").alias("value"))
        .withColumn("up", (F.col("value") == ENABLED).cast("bigint"))
    )
    sliced = assign_time_slices(deduplicated, ["id"], typical=statuses)
    running_totals = with_running_total(sliced, ["id"], ["timestamp"], "up")
    # Gaps and islands: an outage and the reading that ends it share a count of prior enabled readings.
    outage_id = (F.col("running_total") - F.col("up")).alias("spell")
    is_down = F.col("up") == 0
    return (
        running_totals.groupBy("id", outage_id)
        .agg(
            F.min("timestamp").alias("started_at"),
            F.max(F.when(~is_down, F.col("timestamp"))).alias("ended_at"),
            F.count_if(is_down).alias("readings"),
            F.bool_or(F.col("value") == ERROR).alias("had_error"),
        )
        .filter(F.col("readings") > 0)
        .drop("spell")
    )


def find_reporting_gaps(
    readings: DataFrame, max_gap: int = 15 * MINUTE, as_of: datetime | None = None
) -> DataFrame:
    """Find gaps longer than `max_gap` seconds in which an antenna sent no reading of any metric.

    An antenna that loses power reports no error, so `find_outages` cannot detect it. A gap still
    open at `as_of` (by default, the latest reading's timestamp) has a null `heard_again_at`, and
    its `silent_seconds` are measured up to that time.
    """
    heartbeats = readings.select("id", "timestamp").dropna()
    if as_of is not None:
        heartbeats = heartbeats.filter(F.col("timestamp") <= time_literal(as_of))
    last_seen = materialize(
        heartbeats.groupBy("id").agg(F.max("timestamp").alias("last_heard_at")), "heard"
    )
    if as_of is None:
        latest_micros = last_seen.agg(F.max(F.unix_micros("last_heard_at"))).first()[0]
        cutoff = F.timestamp_micros(F.lit(latest_micros or 0))
    else:
        cutoff = time_literal(as_of)

    is_gap = F.col("timestamp") > add_seconds("previous.timestamp", max_gap)
    closed_gaps = with_previous_row(
        assign_time_slices(heartbeats, ["id"]), ["id"], ["timestamp"], is_gap
    ).select(
        "id",
        F.col("previous.timestamp").alias("last_heard_at"),
        F.col("timestamp").alias("heard_again_at"),
    )
    open_gaps = last_seen.filter(cutoff > add_seconds("last_heard_at", max_gap))
    gap_seconds = F.unix_seconds(F.coalesce("heard_again_at", cutoff)) - F.unix_seconds(
        "last_heard_at"
    )
    gaps = closed_gaps.unionByName(open_gaps, allowMissingColumns=True)
    return gaps.withColumn("silent_seconds", gap_seconds)


def aggregate_traffic_by_status(
    events: DataFrame, readings: DataFrame, max_age: int = 15 * MINUTE
) -> DataFrame:
    """Aggregate traffic by antenna and its status at event time.

    A status older than `max_age` seconds is treated as unknown.
    """
    traffic = events.dropna(subset=["antenna_id", "timestamp"]).select(
        "antenna_id", "timestamp", "id", "bytes", F.lit(1).alias("events")
    )
    status_updates = materialize(
        filter_status_readings(readings).withColumnRenamed("id", "antenna_id"), "status"
    )
    status_names = F.create_map(
        *(F.lit(item) for entry in STATUS_NAMES.items() for item in entry)
    )
    status = F.coalesce(status_names[F.col("change.value")], F.lit("unknown"))
    return (
        as_of_join(traffic, status_updates, "antenna_id", ["events", "bytes"], max_age)
        .groupBy("antenna_id", status.alias("status"))
        .agg(
            F.sum("events").alias("events"),
            F.count_distinct("id").alias("devices"),
            F.sum("bytes").alias("total_bytes"),
        )
    )


def _filter_by_metric(readings: DataFrame, metric: str) -> DataFrame:
    return (
        readings.filter(F.col("metric") == metric)
        .select("timestamp", "id", "value")
        .dropna()
    )
