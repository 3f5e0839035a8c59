"""Streaming outputs that maintain running totals and emit results as soon as a total changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmeter import tables
from cellmeter.operators.quota import (
    ACCOUNT_HOUR_KEY,
    filter_exceeded_quotas,
    compute_hourly_usage,
    is_over_quota,
)
from cellmeter.operators.totals import merge_totals, compute_traffic_totals
from cellmeter.schemas import MESSAGE_POSITION_COLUMNS
from cellmeter.sinks.tables import StreamTarget
from cellmeter.store import Append, ReplacePeriods
from cellmeter.streaming.late import write_totals_and_late_events
from cellmeter.streaming.runner import Outputs
from cellmeter.streaming.state import WatermarkPolicy
from cellmeter.workspace import cached


def upsert_device_totals(
    events: DataFrame, target: StreamTarget, clock: WatermarkPolicy | None = None
) -> Outputs:
    """Upsert the 30-second per-device totals that change in each micro-batch.

    Without a watermark policy (`clock`), no event is late and all windows stay in the on-disk
    state. With one, closed windows are evicted and their late events go to a side table.
    """
    table = tables.RUNNING_DEVICE_TOTALS
    if clock is None:
        return [
            target.upserting(
                compute_traffic_totals(events, ["id"]), table, by=["timestamp", "id"]
            )
        ]
    output_tables = (table, tables.RUNNING_LATE_EVENTS)
    return [
        write_totals_and_late_events(
            events, target, output_tables, clock, ["id"], "update"
        )
    ]


def upsert_device_state(events: DataFrame, target: StreamTarget) -> Outputs:
    """Upsert one row per device: its latest event by event time, event count and total bytes."""
    device_state = (
        events.dropna(subset=["id", "timestamp"])
        .groupBy("id")
        .agg(
            F.max(
                F.struct("timestamp", *MESSAGE_POSITION_COLUMNS, "antenna_id", "app")
            ).alias("last"),
            F.count("*").alias("events"),
            F.sum("bytes").alias("total_bytes"),
        )
        .select(
            "id",
            F.col("last.timestamp").alias("last_seen"),
            "last.antenna_id",
            "last.app",
            "events",
            "total_bytes",
        )
    )
    return [target.upserting(device_state, tables.DEVICE_STATE, by=["id"])]


def write_quota_alerts(
    events: DataFrame, target: StreamTarget, users: DataFrame
) -> Outputs:
    """Append one alert per account and hour, in the micro-batch where it first exceeds its quota.

    Each batch is aggregated per device before the join with users, then merged into the stored
    usage for the affected hours. The query is therefore stateless and accepts arbitrarily late
    events. Only positive byte counts add to usage, so an alert never has to be retracted.
    `delivery` is the 1-based micro-batch number.
    """
    usage_table = tables.RUNNING_USAGE

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(
            compute_hourly_usage(batch, users.dropna(subset="quota"))
        ) as batch_usage:
            hours = usage_table.hours_of(batch_usage)
            existing_usage = target.store.read_hours(usage_table, hours)
            with cached(
                merge_totals(existing_usage, batch_usage, ACCOUNT_HOUR_KEY, "usage")
            ) as usage:
                not_yet_alerted = usage.filter(
                    ~is_over_quota("before").eqNullSafe(True)
                )
                alerts = filter_exceeded_quotas(
                    not_yet_alerted.select(*batch_usage.columns)
                )
                target.commit_batch(
                    batch_usage,
                    batch_id,
                    ReplacePeriods(
                        usage_table, usage.select(*batch_usage.columns), hours
                    ),
                    Append(
                        tables.QUOTA_ALERTS,
                        alerts.withColumn("delivery", F.lit(batch_id + 1)),
                    ),
                )

    target.store.create(usage_table)
    metered_events = events.filter(F.col("bytes") > 0).select(
        "id", "timestamp", "bytes"
    )
    return [target.writer(metered_events, tables.QUOTA_ALERTS, "append", write_batch)]
