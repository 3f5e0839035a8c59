"""Hourly batch job that computes totals, usage and exceeded quotas from archived events."""

import logging
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmeter import tables
from cellmeter.functions.clock import (
    DAY,
    HOUR,
    epoch_hour,
    hour_start,
    in_period,
    time_bucket_index,
)
from cellmeter.operators.ordered import with_running_total
from cellmeter.operators.quota import filter_exceeded_quotas, compute_hourly_usage
from cellmeter.operators.totals import TOTAL_TYPES, compute_all_hourly_totals
from cellmeter.session import limit_task_size
from cellmeter.sources.archive import read_archive, read_hour
from cellmeter.store import Overwrite, ReplacePeriods, Table, TableStore, Upsert
from cellmeter.workspace import cached, materialize

_log = logging.getLogger(__name__)

# Limits the work lost when a backfill is interrupted to a few terabytes of archive data.
EVENTS_PER_COMMIT = 50_000_000_000


@dataclass(frozen=True)
class HourlyJob:
    """Aggregates the archive at `archive_path` by hour and writes the results to `store`.

    Each hour is overwritten in all tables in one atomic commit, so reruns are idempotent and
    readers never see a mix of two runs. Events from previously merged messages are still counted,
    but are deduplicated against the archive.
    """

    store: TableStore
    archive_path: str
    totals: Table = tables.HOURLY_TOTALS
    usage: Table = tables.HOURLY_USAGE
    exceeded: Table = tables.EXCEEDED_QUOTAS
    completed: Table = tables.COMPLETED_HOURS

    def run(self, timestamp: datetime | str, users: DataFrame) -> None:
        """Compute and store the results for the UTC hour containing `timestamp`."""
        events = read_hour(self.store.spark, self.archive_path, timestamp)
        self._replace(events, users, [epoch_hour(timestamp)])

    def backfill(
        self, users: DataFrame, events_per_commit: int = EVENTS_PER_COMMIT
    ) -> int:
        """Process all incomplete hours in the archive and return the number of commits.

        An hour is complete when its recorded event count matches the archive's current count.
        Pending hours are found in a single scan of the timestamps and processed in batches of about
        `events_per_commit` events, so an interruption loses only the batch in progress.
        """
        spark = self.store.spark
        self._create_tables()
        pending = materialize(
            _count_events_per_hour(read_archive(spark, self.archive_path)).join(
                self.store.read(self.completed), ["timestamp", "events"], "left_anti"
            ),
            "pending-hours",
        )
        periods = _plan_batches(pending, events_per_commit)
        for batch_num, (start, end) in enumerate(periods, 1):
            _log.info(
                "backfilling %s to %s, batch %d of %d",
                start,
                end,
                batch_num,
                len(periods),
            )
            hours = self.totals.hours_of(
                pending.filter(in_period("timestamp", start, end))
            )
            events = read_archive(spark, self.archive_path, start, end)
            self._replace(events.filter(self.totals.hour().isin(hours)), users, hours)
        return len(periods)

    def rebuild(self, users: DataFrame) -> None:
        """Recompute all results from the full archive, e.g. after correcting user data."""
        self._replace(
            read_archive(self.store.spark, self.archive_path), users, hours=None
        )

    def summary(self) -> DataFrame:
        """Return the event count, output row counts and total bytes for each completed hour."""
        read = self.store.read
        is_antenna = F.col("type") == TOTAL_TYPES["antenna_id"]
        combined = read(self.completed)
        for df in (
            read(self.totals),
            read(self.usage).select("timestamp", F.lit("usage").alias("type")),
            read(self.exceeded).select("timestamp", F.lit("exceeded").alias("type")),
        ):
            combined = combined.unionByName(df, allowMissingColumns=True)
        return (
            combined.groupBy("timestamp")
            .agg(
                F.sum("events").alias("events"),
                F.count_if(is_antenna).alias("antenna_rows"),
                F.count_if(F.col("type") == TOTAL_TYPES["app"]).alias("app_rows"),
                F.count_if(F.col("type") == "usage").alias("usage_rows"),
                F.count_if(F.col("type") == "exceeded").alias("exceed_rows"),
                F.sum(F.when(is_antenna, F.col("value"))).alias("total_bytes"),
            )
            .dropna(subset="events")
        )

    def _create_tables(self) -> None:
        for table in (self.totals, self.usage, self.exceeded, self.completed):
            self.store.create(table)

    def _replace(
        self, archived: DataFrame, users: DataFrame, hours: list[int] | None
    ) -> None:
        """Recompute and overwrite the results for `hours`, or for all hours if None."""
        result_op = completion_op = Overwrite
        hour_starts = self.completed.empty(self.store.spark)
        if hours is not None:
            hour_starts = self.totals.starts_of(self.store.spark, hours)
            result_op = partial(ReplacePeriods, hours=hours)
            completion_op = partial(Upsert, by=["timestamp"], scope=hour_starts)

        is_device = F.col("type") == TOTAL_TYPES["id"]
        merged = self._merged_but_not_archived(archived, hours)
        with (
            limit_task_size(archived),
            cached(
                compute_all_hourly_totals(archived.unionByName(merged), users)
            ) as all_totals,
            # Repartition by device so the aggregation and the account join share one shuffle.
            cached(
                compute_hourly_usage(
                    all_totals.filter(is_device).repartition("id"), users
                )
            ) as usage,
        ):
            totals = all_totals.filter(F.col("known") & ~is_device).select(
                *self.totals.schema.names
            )
            self.store.commit(
                result_op(self.totals, totals),
                result_op(self.usage, usage),
                result_op(self.exceeded, filter_exceeded_quotas(usage)),
                completion_op(
                    self.completed,
                    _count_archived_events(all_totals, merged, hour_starts),
                ),
            )

    def _merged_but_not_archived(
        self, archived: DataFrame, hours: list[int] | None
    ) -> DataFrame:
        """Return the merged events minus those already in the archive (multiset difference)."""
        table = tables.MERGED_EVENTS
        self.store.create(table)
        merged = (
            self.store.read(table)
            if hours is None
            else self.store.read_hours(table, hours)
        )
        if merged.isEmpty():
            return merged
        join_cond = [archived[name].eqNullSafe(merged[name]) for name in merged.columns]
        return materialize(
            merged.exceptAll(archived.join(merged, join_cond, "semi")), "merged-events"
        )


def _count_archived_events(
    totals: DataFrame, merged: DataFrame, hour_starts: DataFrame
) -> DataFrame:
    """Count events per hour in `totals`, excluding `merged`; `hour_starts` default to 0."""
    return (
        totals.filter(F.col("type") == TOTAL_TYPES["app"])
        .select("timestamp", "events")
        .union(merged.select(hour_start("timestamp"), F.lit(-1)))
        .union(hour_starts.select("timestamp", F.lit(0)))
        .groupBy("timestamp")
        .agg(F.sum("events").alias("events"))
    )


def _count_events_per_hour(events: DataFrame) -> DataFrame:
    hour = hour_start("timestamp").alias("timestamp")
    return (
        events.dropna(subset="timestamp")
        .groupBy(hour)
        .agg(F.count("*").alias("events"))
    )


def _plan_batches(
    hours: DataFrame, events_per_batch: int
) -> list[tuple[datetime | None, ...]]:
    """Group `hours` into [start, end) periods of about `events_per_batch` events each."""
    bucketed = hours.withColumn("slice", time_bucket_index("timestamp", DAY))
    running_totals = with_running_total(bucketed, [], ["timestamp"], "events")
    batch_id = F.floor((F.col("running_total") - F.col("events")) / events_per_batch)
    seconds = F.unix_seconds("timestamp")
    bounds = sorted(
        running_totals.groupBy(batch_id)
        .agg(F.min(seconds), F.max(seconds) + HOUR)
        .collect()
    )
    return [
        (_to_period_bound(start), _to_period_bound(end)) for _, start, end in bounds
    ]


def _to_period_bound(epoch_second: int) -> datetime | None:
    """Convert to a UTC datetime, or None (unbounded) if a bad clock put it out of range."""
    try:
        return datetime.fromtimestamp(epoch_second, UTC)
    except (OverflowError, ValueError):
        return None
