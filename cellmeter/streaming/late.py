"""Write 30-second totals and route late events to a side table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from cellmeter.functions.clock import add_seconds, time_bucket_start
from cellmeter.operators.totals import LIVE_WINDOW, compute_traffic_totals
from cellmeter.schemas import EVENT_COLUMNS
from cellmeter.sinks.tables import StreamTarget
from cellmeter.store import Append, Table, Upsert
from cellmeter.streaming.state import WatermarkPolicy, to_event_time, restore_event_time
from cellmeter.tables import TOTALS_KEY
from cellmeter.workspace import cached


def write_totals_and_late_events(
    events: DataFrame,
    target: StreamTarget,
    output_tables: tuple[Table, Table],
    clock: WatermarkPolicy,
    dimensions: Sequence[str],
    mode: str,
) -> DataStreamWriter:
    """Append or upsert totals (per `mode`) to the first table, and append late events to the second.

    Totals and events share one query and watermark, so every event with a timestamp is either
    aggregated or recorded as late, regardless of micro-batch boundaries.
    """
    totals_table, late_table = output_tables
    totals = restore_event_time(compute_traffic_totals(clock.watch(events), dimensions))
    totals_and_events = totals.select(F.struct("*").alias("total")).unionByName(
        events.select(F.struct(*EVENT_COLUMNS).alias("event")), allowMissingColumns=True
    )
    window_end = add_seconds(
        time_bucket_start("event.timestamp", LIVE_WINDOW), LIVE_WINDOW
    )
    is_total = F.col("total").isNotNull()

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        is_late = window_end <= to_event_time(target.late_limit(totals_table, batch_id))
        with cached(batch.filter(is_total | is_late)) as output_rows:
            batch_totals = output_rows.filter(is_total).select("total.*")
            totals_change = (
                Append(totals_table, batch_totals)
                if mode == "append"
                else Upsert(totals_table, batch_totals, TOTALS_KEY)
            )
            late_change = Append(
                late_table, output_rows.filter(~is_total).select("event.*")
            )
            target.commit_batch(output_rows, batch_id, totals_change, late_change)

    target.store.create(late_table)
    return target.writer(totals_and_events, totals_table, mode, write_batch)
