"""Completeness and timeliness checks for topic messages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellmeter.functions.clock import MICROS_PER_SECOND, MINUTE, time_bucket_index
from cellmeter.operators.decode import decode_messages
from cellmeter.operators.ordered import with_previous_row
from cellmeter.operators.totals import LIVE_WINDOW
from cellmeter.schemas import MESSAGE_POSITION_COLUMNS
from cellmeter.workspace import materialize

_OFFSET_BITS_PER_SLICE = 16


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Return the missing offset ranges between the stored messages of each partition."""
    offset = F.col("msg_offset")
    prev_offset = F.col("previous.msg_offset")
    sliced = messages.select(
        *MESSAGE_POSITION_COLUMNS,
        "arrived_at",
        F.shiftright(offset, _OFFSET_BITS_PER_SLICE).alias("slice")
    )
    gaps = with_previous_row(
        sliced, ["msg_partition"], ["msg_offset"], where=offset - prev_offset > 1
    )
    return gaps.select(
        "msg_partition",
        (prev_offset + 1).alias("first_missing"),
        (offset - 1).alias("last_missing"),
        (offset - prev_offset - 1).alias("missing"),
        F.col("previous.arrived_at").alias("before_at"),
        F.col("arrived_at").alias("after_at"),
    )


def detect_clock_skew(
    events: DataFrame, max_lead: int = 2, max_lag: int = MINUTE, min_events: int = 3
) -> DataFrame:
    """Find devices with clock skew by comparing event time to arrival time in decoded events.

    `offset_seconds` is the median of event time minus arrival time, rounded up to whole seconds.
    A clock is `ahead` if that exceeds `max_lead`. Network latency can also cause lag, so a clock is
    `behind` only if it lags by over `max_lag` and at least `min_events` events are within `max_lag`
    of the offset. `late_deliveries` counts events that lag the offset by more than `max_lag`.
    """
    lead = (
        F.unix_micros("timestamp") - F.unix_micros("arrived_at")
    ) / MICROS_PER_SECOND
    by_device = Window.partitionBy("id")
    past_half = 2 * F.sum("count").over(by_device.orderBy("lead")) > F.sum(
        "count"
    ).over(by_device)
    offset = F.col("offset_seconds")
    deviation = F.col("lead") - F.col("offset_seconds")

    def count_events_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    is_consistent = count_events_where(F.abs(deviation) <= max_lag) >= min_events
    clock_status = F.when(offset > max_lead, "ahead").when(
        (offset < -max_lag) & is_consistent, "behind"
    )
    return (
        events.dropna(subset=["id", "timestamp"])
        .groupBy("id", F.ceil(lead).alias("lead"))
        .count()
        .withColumn("past_half", past_half)
        .withColumn(
            "offset_seconds",
            F.min(F.when(F.col("past_half"), F.col("lead"))).over(by_device),
        )
        .groupBy("id", "offset_seconds")
        .agg(
            clock_status.alias("clock"),
            F.sum("count").alias("events"),
            count_events_where(deviation < -max_lag).alias("late_deliveries"),
        )
        .dropna(subset="clock")
    )


def simulate_late_event_loss(
    messages: DataFrame, delays: Sequence[int] = (0, 10, 60, 600, 3600)
) -> DataFrame:
    """Return the events and bytes the live totals would drop for each watermark delay in seconds.

    Assumes one micro-batch per minute of arrivals. An event is dropped if the watermark (the
    maximum event time of earlier batches minus the delay) has reached the end of its window.
    """
    window_end = (time_bucket_index("timestamp", LIVE_WINDOW) + 1) * LIVE_WINDOW
    arrivals = materialize(
        decode_messages(messages)
        .dropna(subset="timestamp")
        .groupBy(
            time_bucket_index("arrived_at", MINUTE).alias("minute"),
            window_end.alias("window_end"),
        )
        .agg(
            F.count("*").alias("events"),
            F.sum("bytes").alias("bytes"),
            F.max(F.unix_seconds("timestamp")).alias("newest"),
        ),
        "arrivals",
    )
    # This unpartitioned window processes only one row per minute, regardless of message volume.
    earlier_minutes = Window.orderBy("minute").rowsBetween(
        Window.unboundedPreceding, -1
    )
    max_event_times = (
        arrivals.groupBy("minute")
        .agg(F.max("newest").alias("newest"))
        .select("minute", F.max("newest").over(earlier_minutes).alias("horizon"))
    )

    def sum_or_zero(value: Column) -> Column:
        return F.coalesce(F.sum(value), F.lit(0))

    def build_loss_metrics(delay: int) -> Column:
        is_dropped = F.col("window_end") <= F.col("horizon") - delay
        return F.struct(
            F.lit(delay).alias("delay_seconds"),
            sum_or_zero(F.col("events")).alias("events"),
            sum_or_zero(F.when(is_dropped, F.col("events"))).alias("lost_events"),
            sum_or_zero(F.when(is_dropped, F.col("bytes"))).alias("lost_bytes"),
        )

    return (
        arrivals.join(max_event_times, "minute")
        .agg(F.array(*map(build_loss_metrics, delays)).alias("losses"))
        .select(F.inline("losses"))
    )
