"""Jobs that correct stored totals for late-arriving events."""

from collections.abc import Sequence
from contextlib import ExitStack
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmeter import tables
from cellmeter.functions.clock import in_period
from cellmeter.operators.decode import decode_messages
from cellmeter.operators.quota import (
    ACCOUNT_HOUR_KEY,
    USAGE_COLUMNS,
    filter_exceeded_quotas,
    compute_hourly_usage,
)
from cellmeter.operators.totals import (
    merge_totals,
    compute_hourly_totals,
    compute_traffic_totals,
)
from cellmeter.schemas import EVENT_COLUMNS
from cellmeter.session import limit_task_size
from cellmeter.store import Append, Overwrite, ReplacePeriods, Table, TableStore
from cellmeter.workspace import cached, materialize


def rebuild_totals(
    store: TableStore, events: DataFrame, table: Table = tables.LIVE_TOTALS
) -> None:
    """Recompute and overwrite the live job's 30-second totals, including late events."""
    with limit_task_size(events):
        store.commit(Overwrite(table, compute_traffic_totals(events)))


def merge_messages(
    store: TableStore,
    messages: DataFrame,
    users: DataFrame,
    finished_before: datetime,
    table: Table = tables.HOURLY_TOTALS,
    quota_tables: tuple[Table, Table] | None = (
        tables.HOURLY_USAGE,
        tables.EXCEEDED_QUOTAS,
    ),
) -> None:
    """Incrementally merge new messages into the hourly results without rereading the archive.

    Updates the totals, as well as usage and exceeded quotas unless `quota_tables` is None. Changes
    to totals for hours before `finished_before` are also logged in the corrections table, since
    downstream consumers may already have used them. The same commit stores the message offsets, so
    no message is merged twice, and the decoded events, so reprocessing an hour does not lose them.
    """
    store.create(tables.MERGED_OFFSETS)
    unmerged_messages = _filter_unmerged_messages(
        messages, store.read(tables.MERGED_OFFSETS)
    )
    decoded_messages = materialize(decode_messages(unmerged_messages), "fresh-messages")
    events = decoded_messages.dropna(subset="timestamp").select(*EVENT_COLUMNS)
    hours = table.hours_of(events)

    with ExitStack() as cache_stack:

        def merge_with_stored(
            target: Table, increments: DataFrame, keys: Sequence[str], value_col: str
        ):
            store.create(target)
            merged_totals = merge_totals(
                store.read_hours(target, hours), increments, keys, value_col
            )
            return cache_stack.enter_context(cached(merged_totals))

        totals = merge_with_stored(
            table, compute_hourly_totals(events, users), tables.TOTALS_KEY, "value"
        )
        changed_totals = totals.filter(
            F.col("touched") & in_period("timestamp", None, finished_before)
        )
        corrections = changed_totals.drop("touched").withColumnRenamed(
            "before", "old_value"
        )
        changes = [
            ReplacePeriods(table, totals.select(*table.schema.names), hours),
            Append(tables.CORRECTIONS, corrections),
            Append(tables.MERGED_OFFSETS, _build_offset_bitmaps(decoded_messages)),
            Append(tables.MERGED_EVENTS, events),
        ]
        if quota_tables:
            usage_table, exceeded_table = quota_tables
            usage = merge_with_stored(
                usage_table,
                compute_hourly_usage(events, users),
                ACCOUNT_HOUR_KEY,
                "usage",
            )
            usage = usage.select(*USAGE_COLUMNS)
            changes.append(ReplacePeriods(usage_table, usage, hours))
            changes.append(
                ReplacePeriods(exceeded_table, filter_exceeded_quotas(usage), hours)
            )
        store.commit(*changes)


def _filter_unmerged_messages(
    messages: DataFrame, merged_offsets: DataFrame
) -> DataFrame:
    """Return the messages whose offsets are not recorded in `merged_offsets`.

    Each `block` tracks 64 consecutive offsets in its `bits` bitmap.
    """
    indexed_messages = messages.withColumns(
        {
            "block": F.shiftright("msg_offset", 6),
            "bits": F.expr("shiftleft(1L, int(msg_offset & 63))"),
        }
    )
    merged_bitmaps = _build_offset_bitmaps(merged_offsets).withColumnRenamed(
        "bits", "merged_bits"
    )
    is_merged = F.col("bits").bitwiseAND(F.coalesce("merged_bits", F.lit(0))) != 0
    return indexed_messages.join(
        merged_bitmaps, ["msg_partition", "block"], "left"
    ).filter(~is_merged)


def _build_offset_bitmaps(offsets: DataFrame) -> DataFrame:
    return offsets.groupBy("msg_partition", "block").agg(F.bit_or("bits").alias("bits"))
