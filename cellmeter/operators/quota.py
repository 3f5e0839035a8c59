"""Account usage measured against hourly quotas.

An account is identified by an (email, quota) pair; null is a valid key value in both columns.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellmeter.functions.clock import (
    HOUR,
    utc_date,
    hour_start,
    add_seconds,
    time_bucket_index,
)
from cellmeter.operators.accounts import (
    attribute_hourly_bytes,
    attribute_event_bytes,
    count_user_rows,
    scale_bytes_by_user_rows,
)
from cellmeter.operators.ordered import (
    assign_time_slices,
    compute_peak_running_total,
    as_of_join,
    with_previous_row,
    with_running_total,
)
from cellmeter.operators.skew import adaptive_join, skew_aware_join
from cellmeter.schemas import ACCOUNT_KEY
from cellmeter.workspace import materialize

# Value of the `exceeded` column in the exceeded quotas table.
HAS_EXCEEDED = "has_exceeded"

ACCOUNT_HOUR_KEY = (*ACCOUNT_KEY, "timestamp")
USAGE_COLUMNS = ("email", "usage", "quota", "timestamp")


def is_over_quota(usage_col: str = "usage") -> Column:
    """Return whether usage is strictly above the quota; null if either is null."""
    return F.col(usage_col) > F.col("quota")


def overage_bytes() -> Column:
    """Return the number of bytes by which usage exceeds the quota, or 0."""
    return F.when(is_over_quota(), F.col("usage") - F.col("quota")).otherwise(0)


def compute_hourly_usage(events: DataFrame, users: DataFrame) -> DataFrame:
    """Sum bytes per account and UTC hour, returning (email, usage, quota, timestamp)."""
    return _sum_usage(attribute_hourly_bytes(events, users))


def filter_exceeded_quotas(usage: DataFrame) -> DataFrame:
    """Return the over-quota rows of `compute_hourly_usage`, flagged in the `exceeded` column."""
    return usage.filter(is_over_quota()).withColumn("exceeded", F.lit(HAS_EXCEEDED))


def compute_hourly_usage_as_of(
    events: DataFrame, users: DataFrame, updates: DataFrame
) -> DataFrame:
    """Like `compute_hourly_usage`, but attribute each event to its account as of the event time.

    The account comes from the device's latest update at that time. Events after a deletion are not
    billed, and events before the first update fall back to the device's accounts in `users`.
    """
    device_usage = materialize(
        _pre_aggregate_unchanged_hours(events, updates), "device-hours"
    )
    changes = updates.dropna(subset="id").select(
        "id",
        F.col("changed_at").alias("timestamp"),
        "update_id",
        "deleted",
        *ACCOUNT_KEY,
    )
    usage_by_version = (
        as_of_join(device_usage, changes, "id", sums=["bytes"])
        .groupBy("id", hour_start("timestamp").alias("timestamp"), "change")
        .agg(F.sum("bytes").alias("bytes"))
        .withColumn("original", F.col("change").isNull())
    )
    initial_accounts = count_user_rows(users, ACCOUNT_KEY).withColumn(
        "original", F.lit(True)
    )
    attributed = (
        usage_by_version.join(initial_accounts, ["id", "original"], "left")
        .filter(F.col("listings").isNotNull() | ~F.col("change.deleted"))
        .select(
            *(F.coalesce(f"change.{name}", name).alias(name) for name in ACCOUNT_KEY),
            "timestamp",
            (F.col("bytes") * F.coalesce("listings", F.lit(1))).alias("bytes"),
        )
    )
    return _sum_usage(attributed)


def find_quota_crossing_times(events: DataFrame, users: DataFrame) -> DataFrame:
    """For each over-quota hour, find the first timestamp when cumulative usage exceeded the quota.

    A first pass identifies those hours, so only their events need to be sorted.
    """
    attributed = materialize(
        _attribute_bytes_in_exceeded_hours(events, users), "exceeding-events"
    )
    sliced = assign_time_slices(attributed, ACCOUNT_KEY, ["bytes"]).withColumn(
        "hour", hour_start("timestamp")
    )
    over_quota_time = F.when(is_over_quota("running_total"), F.col("timestamp"))
    return (
        with_running_total(sliced, [*ACCOUNT_KEY, "hour"], ["timestamp"], "bytes")
        .groupBy(*ACCOUNT_KEY, "hour")
        .agg(
            F.sum("bytes").alias("usage"),
            F.min(over_quota_time).alias("crossed_at"),
            F.min_by("running_total", over_quota_time).alias("usage_at_crossing"),
        )
        .filter(is_over_quota())
        .withColumnRenamed("hour", "timestamp")
        .select(*USAGE_COLUMNS, "crossed_at", "usage_at_crossing")
    )


def find_exceeded_streaks(usage: DataFrame) -> DataFrame:
    """Find the maximal runs of consecutive clock hours in which an account was over quota."""
    # Gaps and islands: the hour index minus the row number is constant within a consecutive run.
    row_number = F.row_number().over(
        Window.partitionBy(*ACCOUNT_KEY).orderBy("timestamp")
    )
    return (
        usage.filter(is_over_quota())
        .withColumn("streak", time_bucket_index("timestamp", HOUR) - row_number)
        .groupBy(*ACCOUNT_KEY, "streak")
        .agg(
            F.min("timestamp").alias("first_hour"),
            F.max("timestamp").alias("last_hour"),
            F.count("*").alias("hours"),
            F.sum(overage_bytes()).alias("overage_bytes"),
        )
        .drop("streak")
    )


def compute_monthly_statements(events: DataFrame, users: DataFrame) -> DataFrame:
    """Summarize total and peak hourly usage, devices and overage per account and UTC month."""
    # Grouping sets produce both per-hour and per-device totals, so events are scanned only once.
    hours_and_devices = (
        attribute_hourly_bytes(events, users)
        .withColumn("month", F.trunc(utc_date("timestamp"), "month"))
        .groupingSets(
            [[*ACCOUNT_KEY, "month", "timestamp"], [*ACCOUNT_KEY, "month", "id"]],
            *ACCOUNT_KEY,
            "month",
            "timestamp",
            "id",
        )
        .agg(F.sum("bytes").alias("bytes"))
        .withColumn("usage", F.when(F.col("timestamp").isNotNull(), F.col("bytes")))
    )
    return hours_and_devices.groupBy(*ACCOUNT_KEY, "month").agg(
        F.sum("usage").alias("usage"),
        F.max("usage").alias("peak_usage"),
        F.count("id").alias("devices"),
        F.count("timestamp").alias("active_hours"),
        F.count_if(is_over_quota()).alias("exceeded_hours"),
        F.sum(overage_bytes()).alias("overage_bytes"),
    )


def compute_tier_utilization(usage: DataFrame) -> DataFrame:
    """Compute the account count, over-quota rate, and exact median and p95 usage per quota tier.

    There are only a few tiers, so percentiles are derived from a cumulative usage histogram
    instead of from one sorted list per tier.
    """
    usage = materialize(
        usage.dropna(subset=["quota", "usage"]).drop("timestamp"), "tier-usage"
    )
    tier_stats = usage.groupBy("quota").agg(
        F.count_distinct(F.struct("email")).alias("accounts"),
        F.count("*").alias("account_hours"),
        F.avg(is_over_quota().cast("int")).alias("exceeded_share"),
    )
    histogram = usage.groupBy("quota", "usage").agg(F.count("*").alias("hours"))
    sliced = histogram.withColumn("slice", _log_bucket("usage"))
    cumulative_counts = with_running_total(sliced, ["quota"], ["usage"], "hours")

    def percentile(percent: int) -> Column:
        meets_threshold = (
            F.col("running_total") * 100 >= F.col("account_hours") * percent
        )
        return F.min(F.when(meets_threshold, F.col("usage")))

    return (
        skew_aware_join(cumulative_counts, tier_stats, "quota", typical=usage)
        .groupBy(*tier_stats.columns)
        .agg(percentile(50).alias("median_usage"), percentile(95).alias("p95_usage"))
    )


def recommend_quotas(
    usage: DataFrame, tiers: DataFrame, percent: int = 95
) -> DataFrame:
    """Recommend the smallest tier that covers `percent` of each account's active hours.

    `tiers` must be distinct. The recommendation is null if no tier is large enough.
    `exceeded_hours` counts the hours over the current quota, and `hours_left_over` counts those
    that would still exceed the recommended one.
    """
    percentile_rank = F.expr(f"int(({percent} * active_hours + 99) div 100)")
    accounts = (
        usage.dropna(subset="usage")
        .groupBy(*ACCOUNT_KEY)
        .agg(
            F.count("*").alias("active_hours"),
            F.count_if(is_over_quota()).alias("exceeded_hours"),
            # The list is bounded: one value per hour, regardless of the account's traffic.
            F.sort_array(F.collect_list("usage")).alias("hours"),
        )
        .withColumn("needed", F.element_at("hours", percentile_rank))
        .withColumn("band", _log_bucket("needed"))
    )
    best_tier = F.array_min(F.filter("tiers", lambda tier: tier >= F.col("needed")))
    overage_hours = F.size(
        F.filter("hours", lambda bytes_used: bytes_used > F.col("recommended_quota"))
    )
    return (
        adaptive_join(accounts, _group_tiers_by_bucket(tiers), "band", "left")
        .withColumn("recommended_quota", best_tier)
        .withColumn(
            "hours_left_over",
            F.when(best_tier.isNotNull(), overage_hours.cast("bigint")),
        )
        .drop("band", "hours", "needed", "tiers")
    )


def find_top_overage_apps(events: DataFrame, users: DataFrame) -> DataFrame:
    """Find the app with the most bytes in each over-quota hour, breaking ties by ascending name."""
    sort_key = F.struct(-F.col("bytes"), F.col("app").isNull(), "app")
    return (
        attribute_hourly_bytes(events.dropna(subset="bytes"), users, ["app"])
        .groupBy(*ACCOUNT_HOUR_KEY, "app")
        .agg(F.sum("bytes").alias("bytes"))
        .groupBy(*ACCOUNT_HOUR_KEY)
        .agg(
            F.sum("bytes").alias("usage"),
            F.min(sort_key)["app"].alias("top_app"),
            F.max("bytes").alias("top_app_bytes"),
            F.count("*").alias("apps"),
        )
        .filter(is_over_quota())
        .select(*USAGE_COLUMNS, "top_app", "top_app_bytes", "apps")
    )


def compute_rolling_peaks(
    events: DataFrame, users: DataFrame, window_seconds: int = HOUR
) -> DataFrame:
    """Compute each account's peak usage over the `window_seconds` ending at any of its events.

    Each event emits a positive delta at its timestamp and a negative one `window_seconds` later,
    which turns the sliding-window sum into a running total.
    """
    entry_delta = F.struct(
        "timestamp", F.col("bytes").alias("step"), F.lit(True).alias("measured")
    )
    exit_delta = F.struct(
        add_seconds("timestamp", window_seconds).alias("timestamp"),
        (-F.col("bytes")).alias("step"),
        F.lit(False).alias("measured"),
    )
    attributed = attribute_event_bytes(events, users)
    deltas = attributed.select(*ACCOUNT_KEY, F.inline(F.array(entry_delta, exit_delta)))
    return compute_peak_running_total(deltas, ACCOUNT_KEY, typical=attributed).select(
        *ACCOUNT_KEY,
        F.col("peak").alias("peak_usage"),
        "peak_at",
        F.coalesce(is_over_quota("peak"), F.lit(False)).alias("over_quota"),
    )


def _attribute_bytes_in_exceeded_hours(
    events: DataFrame, users: DataFrame
) -> DataFrame:
    """Like `attribute_event_bytes`, but only for hours whose total exceeds the account's quota."""
    account = F.struct(*ACCOUNT_KEY).alias("account")
    device_hour = F.struct("id", hour_start("timestamp").alias("hour")).alias(
        "device_hour"
    )
    exceeded = (
        compute_hourly_usage(events, users)
        .filter(is_over_quota())
        .select(account, "timestamp")
    )
    device_accounts = adaptive_join(
        count_user_rows(users, ACCOUNT_KEY).select("*", account), exceeded, "account"
    )
    valid_events = events.dropna(subset=["id", "timestamp", "bytes"])
    joined = adaptive_join(
        valid_events.select(device_hour, "timestamp", "bytes"),
        device_accounts.select(device_hour, *ACCOUNT_KEY, "listings"),
        "device_hour",
    )
    return scale_bytes_by_user_rows(joined).drop("device_hour")


def _group_tiers_by_bucket(tiers: DataFrame) -> DataFrame:
    """For each `_log_bucket`, collect the `tiers` that are the smallest fit for some usage in it."""
    sliced = tiers.toDF("tier").withColumn("slice", _log_bucket("tier"))
    tier_ranges = with_previous_row(sliced, [], ["tier"], where=F.lit(True))
    return (
        tier_ranges.withColumn("above", F.coalesce("previous.tier", F.lit(-(2**63))))
        .withColumn(
            "band", F.explode(F.sequence(_log_bucket("above"), _log_bucket("tier")))
        )
        .groupBy("band")
        .agg(F.collect_list("tier").alias("tiers"))
    )


def _pre_aggregate_unchanged_hours(events: DataFrame, updates: DataFrame) -> DataFrame:
    """Sum bytes per device and hour, keeping exact timestamps in hours when the device is updated."""

    def hash_device_hour(time_col: str) -> Column:
        # Hash collisions are harmless: the hour is just kept at a finer granularity than needed.
        return F.xxhash64("id", hour_start(time_col)).alias("device_hour")

    valid_events = events.dropna(subset=["id", "timestamp"]).select(
        "id", "timestamp", "bytes"
    )
    updated_hours = updates.select(
        hash_device_hour("changed_at"), F.lit(True).alias("updated")
    ).distinct()
    time_key = F.when(F.col("updated"), F.col("timestamp")).otherwise(
        hour_start("timestamp")
    )
    return (
        skew_aware_join(
            valid_events.select("*", hash_device_hour("timestamp")),
            updated_hours,
            "device_hour",
            "left",
        )
        .groupBy("id", time_key.alias("timestamp"))
        .agg(F.sum("bytes").alias("bytes"))
    )


def _sum_usage(attributed: DataFrame) -> DataFrame:
    return (
        attributed.groupBy(*ACCOUNT_HOUR_KEY)
        .agg(F.sum("bytes").alias("usage"))
        .select(*USAGE_COLUMNS)
    )


def _log_bucket(value_col: str) -> Column:
    """Map a value of any magnitude or sign to the index of a log-scale bucket about 1% wide."""
    return F.floor(
        F.signum(value_col) * F.log1p(F.abs(F.col(value_col).cast("double"))) * 100
    )
