"""Limit archive growth by rolling up old events into hourly aggregates without device ids."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmeter import tables
from cellmeter.functions.clock import hour_start, in_period
from cellmeter.session import limit_task_size
from cellmeter.store import Append, ReplacePeriods, TableStore


def retain_events(store: TableStore, events: DataFrame, label: str) -> None:
    """Append events to the raw tier, unless a batch with this `label` was already committed."""
    df = events.withColumn("hour", hour_start("timestamp"))
    store.create(tables.SUMMARY_TIER)
    store.commit(Append(tables.RAW_TIER, df), label=label)


def apply_retention(store: TableStore, cutoff: datetime) -> None:
    """Replace raw events before `cutoff` with aggregates per UTC hour, antenna and app.

    Only hours with expired events are rewritten. Both tiers are updated atomically, so interrupted
    or repeated runs never lose or duplicate data. Events with a null timestamp stay in the raw tier.
    """
    raw = tables.RAW_TIER
    summary = tables.SUMMARY_TIER
    is_expired = in_period("timestamp", None, cutoff)
    if not (hours := raw.hours_of(store.read(raw).filter(is_expired))):
        return
    affected = store.read_hours(raw, hours)
    rollup = (
        affected.filter(is_expired)
        .select("hour", "antenna_id", "app", "bytes", F.lit(1).alias("events"))
        .unionByName(store.read_hours(summary, hours))
        .groupBy("hour", "antenna_id", "app")
        .agg(F.sum("bytes").alias("bytes"), F.sum("events").alias("events"))
    )
    retained = affected.filter(~is_expired)
    with limit_task_size(rollup):
        store.commit(
            ReplacePeriods(raw, retained, hours), ReplacePeriods(summary, rollup, hours)
        )


def read_all_tiers(store: TableStore) -> DataFrame:
    """Union both tiers, labeled by a `tier` column, preserving the `events` and `bytes` totals."""
    raw = store.read(tables.RAW_TIER).withColumns(
        {"tier": F.lit("raw"), "events": F.lit(1)}
    )
    summary = store.read(tables.SUMMARY_TIER).withColumnRenamed("hour", "timestamp")
    combined = raw.unionByName(
        summary.withColumn("tier", F.lit("summary")), allowMissingColumns=True
    )
    return combined.select(
        "tier", "timestamp", "id", "antenna_id", "app", "bytes", "events"
    )
