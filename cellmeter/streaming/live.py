"""The live job: archive every event and write 30-second totals.

Each function takes an event stream, as returned by `decode_messages`, and returns unstarted stream
writers that can be combined and passed to `run_outputs`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmeter import tables
from cellmeter.operators.decode import decode_complete_events, find_rejected_messages
from cellmeter.operators.totals import LIVE_DIMENSIONS, compute_traffic_totals
from cellmeter.schemas import EVENT_COLUMNS
from cellmeter.sinks.archive import archive_sink
from cellmeter.sinks.tables import StreamTarget
from cellmeter.store import Table
from cellmeter.streaming.late import write_totals_and_late_events
from cellmeter.streaming.runner import Outputs
from cellmeter.streaming.state import WatermarkPolicy, restore_event_time
from cellmeter.workspace import cached, make_scratch_path


def build_live_outputs(
    events: DataFrame, target: StreamTarget, table: Table = tables.LIVE_TOTALS
) -> Outputs:
    """Build the two standard outputs: the archive and the totals per antenna, device and app."""
    return archive_all(events, target) + write_closed_totals(events, target, table)


def archive_all(events: DataFrame, target: StreamTarget) -> Outputs:
    """Archive all events, including empty, late and duplicate ones."""
    return [archive_sink(events, target.root)]


def archive_or_quarantine(messages: DataFrame, target: StreamTarget) -> Outputs:
    """Archive complete events from raw messages, and quarantine the rest with their payloads."""
    quarantine = target.appending(find_rejected_messages(messages), tables.QUARANTINE)
    return [*archive_all(decode_complete_events(messages), target), quarantine]


def archive_deduplicated(events: DataFrame, target: StreamTarget) -> Outputs:
    """Deduplicate and archive events that have a non-null timestamp and id.

    There is no watermark, so all events stay in the on-disk state. Unlike `dropDuplicates`, an
    aggregation merges duplicates before the shuffle, so a device in a retry loop causes no skew.
    """
    first_seen = (
        events.dropna(subset=["timestamp", "id"])
        .withColumn("batch_time", F.current_timestamp())
        .groupBy(*EVENT_COLUMNS)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("in_this_batch_only"))
        .filter("in_this_batch_only")
    )
    return [archive_sink(first_seen, target.root, mode="update")]


def write_closed_totals(
    events: DataFrame,
    target: StreamTarget,
    table: Table = tables.LIVE_TOTALS,
    clock: WatermarkPolicy = WatermarkPolicy(),
) -> Outputs:
    """Append each window's totals once, when the watermark closes the window."""
    return [
        target.appending(
            restore_event_time(compute_traffic_totals(clock.watch(events))), table
        )
    ]


def write_closed_totals_and_late_events(
    events: DataFrame,
    target: StreamTarget,
    table: Table = tables.LIVE_TOTALS,
    clock: WatermarkPolicy = WatermarkPolicy(),
    dimensions: Sequence[str] = LIVE_DIMENSIONS,
) -> Outputs:
    """Like `write_closed_totals`, but also write late events to a side table."""
    output_tables = (table, tables.LATE_EVENTS)
    return [
        write_totals_and_late_events(
            events, target, output_tables, clock, dimensions, "append"
        )
    ]


def write_totals_to_console(
    events: DataFrame, clock: WatermarkPolicy = WatermarkPolicy()
) -> Outputs:
    """Print the first few per-device totals of each micro-batch for debugging."""
    totals = restore_event_time(compute_traffic_totals(clock.watch(events), ["id"]))
    checkpoint_path = make_scratch_path(events.sparkSession, "console")

    def show_batch(batch: DataFrame, _batch_id: int) -> None:
        # Unlike the console sink, this collects only the rows that it prints.
        with cached(batch):
            print(f"{batch.count()} totals")
            batch.show(truncate=False)

    return [
        totals.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(
            show_batch
        )
    ]
