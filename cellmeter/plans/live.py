"""Plans that run the streaming job and its archiving modes over the stored topic."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cellmeter import tables
from cellmeter.jobs.hourly import HourlyJob
from cellmeter.operators.decode import decode_messages
from cellmeter.operators.quota import USAGE_COLUMNS
from cellmeter.plans.common_sql import (
    DECODED_CTE,
    DECODED_CLOCK_SKEW_CTE,
    build_deliveries_cte,
    build_live_totals_cte,
    build_watermark_sql,
)
from cellmeter.plans.scratch import create_scratch_target
from cellmeter.sinks.archive import archive_path
from cellmeter.sources.archive import read_archive
from cellmeter.sources.dataset import Dataset
from cellmeter.sources.streams import subscribe
from cellmeter.streaming import live
from cellmeter.streaming.replay import replay_in_deliveries
from cellmeter.streaming.runner import run_outputs, running_queries
from cellmeter.streaming.state import WatermarkPolicy

# Arrival-time cutoffs (UTC) that split the sample topic into four hourly delivery batches.
HOURLY_CUTS = ("2022-12-08T19:00:00", "2022-12-08T20:00:00", "2022-12-08T21:00:00")


def streaming_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming job over all messages and return the stored 30-second totals.

    Dashboards read these totals, and the hourly job reads the archive written alongside them.
    """
    target = create_scratch_target(spark)
    run_outputs(
        spark, live.build_live_outputs(Dataset(spark, data_dir).event_stream(), target)
    )
    return target.store.read(tables.LIVE_TOTALS)


STREAMING_JOB_SQL = f"""
WITH {DECODED_CTE}, {build_live_totals_cte("decoded")}
SELECT * FROM totals WHERE timestamp + INTERVAL 30 SECOND <= {build_watermark_sql("decoded")}
"""


def live_topic_subscription(
    spark: SparkSession,
    data_dir: str,
    servers: str | None = None,
    topic: str = "devices",
) -> DataFrame:
    """Start the long-running streaming job, stop it once it has caught up, and return its totals.

    If `servers` is set, the job consumes that broker's topic from the latest offset; otherwise it
    reads the stored topic. `cellmeter live --servers ...` runs the same job indefinitely.
    """
    if servers:
        messages_df = subscribe(spark, servers, topic)
    else:
        messages_df = Dataset(spark, data_dir).message_stream()
    target = create_scratch_target(spark)
    outputs = live.build_live_outputs(decode_messages(messages_df), target)
    with running_queries(spark, outputs, every="0 seconds") as queries:
        for query in queries:
            query.processAllAvailable()
    return target.store.read(tables.LIVE_TOTALS)


LIVE_TOPIC_SUBSCRIPTION_SQL = STREAMING_JOB_SQL


def streaming_job_restart(
    spark: SparkSession, data_dir: str, stop_at: str = "2022-12-08T20:00:00"
) -> DataFrame:
    """Stop the streaming job at `stop_at`, restart it and return the stored totals.

    A deployment or crash must not lose open windows or write duplicates.
    """
    target = create_scratch_target(spark)
    messages_df = Dataset(spark, data_dir).messages()
    replay_in_deliveries(
        messages_df, [stop_at], partial(live.build_live_outputs, target=target)
    )
    return target.store.read(tables.LIVE_TOTALS)


STREAMING_JOB_RESTART_SQL = f"""
WITH {build_deliveries_cte(["2022-12-08T20:00:00"])}, {build_live_totals_cte("punctual")}
SELECT * FROM totals WHERE timestamp + INTERVAL 30 SECOND <= {build_watermark_sql("decoded")}
"""


def stream_antenna_bytes_late_drop(
    spark: SparkSession, data_dir: str, cuts: Sequence[str] = HOURLY_CUTS
) -> DataFrame:
    """Replay the topic in batches and return totals per antenna, excluding late events.

    Stored totals are final; the late events they exclude are written to a separate table.
    """
    target = create_scratch_target(spark)
    job = partial(
        live.write_closed_totals_and_late_events,
        target=target,
        dimensions=["antenna_id"],
    )
    replay_in_deliveries(Dataset(spark, data_dir).messages(), cuts, job)
    return target.store.read(tables.LIVE_TOTALS)


STREAM_ANTENNA_BYTES_LATE_DROP_SQL = f"""
WITH {build_deliveries_cte(HOURLY_CUTS)}, {build_live_totals_cte("punctual")}
SELECT * FROM totals
WHERE type = 'antenna_bytes_total' AND timestamp + INTERVAL 30 SECOND <= {build_watermark_sql("decoded")}
"""


def stream_totals_clock_guard(
    spark: SparkSession,
    data_dir: str,
    topic: str = "wrong_clock_messages",
    max_lead: int = 2,
) -> DataFrame:
    """Compute live totals without letting future-dated events advance the watermark.

    Without this guard, one skewed clock makes all other devices' events late. Events timestamped
    more than `max_lead` seconds after their arrival still count in their event-time windows, once
    other events have advanced the watermark past those windows.
    """
    target = create_scratch_target(spark)
    events_df = Dataset(spark, data_dir, topic).event_stream()
    run_outputs(
        spark,
        live.write_closed_totals(
            events_df, target, clock=WatermarkPolicy(max_lead=max_lead)
        ),
    )
    return target.store.read(tables.LIVE_TOTALS)


STREAM_TOTALS_CLOCK_GUARD_SQL = f"""
WITH {DECODED_CLOCK_SKEW_CTE}, {build_live_totals_cte("decoded")},
plausible AS (SELECT * FROM decoded WHERE timestamp <= arrived_at + INTERVAL 2 SECOND)
SELECT * FROM totals WHERE timestamp + INTERVAL 30 SECOND <= {build_watermark_sql("plausible")}
"""


def stream_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream every message into the archive and read the archive back as a batch DataFrame.

    The archive is retained longer than the topic, and all other outputs can be recomputed from it.
    """
    target = create_scratch_target(spark)
    run_outputs(
        spark, live.archive_all(Dataset(spark, data_dir).event_stream(), target)
    )
    return read_archive(spark, archive_path(target.root))


STREAM_ARCHIVE_SQL = (
    f"WITH {DECODED_CTE} SELECT timestamp, id, antenna_id, bytes, app FROM decoded"
)


def stream_dedupe_events(
    spark: SparkSession, data_dir: str, cuts: Sequence[str] = HOURLY_CUTS
) -> DataFrame:
    """Replay the topic in batches, deduplicate the events and return the resulting archive.

    A device that misses an acknowledgement resends the event, and would otherwise be billed twice.
    """
    target = create_scratch_target(spark)
    job = partial(live.archive_deduplicated, target=target)
    replay_in_deliveries(Dataset(spark, data_dir).messages(), cuts, job)
    return read_archive(spark, archive_path(target.root))


STREAM_DEDUPE_EVENTS_SQL = f"""
WITH {DECODED_CTE}
SELECT DISTINCT timestamp, id, antenna_id, bytes, app
FROM decoded WHERE timestamp IS NOT NULL AND id IS NOT NULL
"""


def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive only complete events and return quarantined messages with their rejection reasons.

    Raw payloads are kept for tracing faulty firmware and repairing the messages.
    """
    target = create_scratch_target(spark)
    messages_df = Dataset(spark, data_dir).message_stream()
    run_outputs(spark, live.archive_or_quarantine(messages_df, target))
    return target.store.read(tables.QUARANTINE)


QUARANTINE_BAD_MESSAGES_SQL = f"""
WITH {DECODED_CTE}
SELECT msg_partition, msg_offset, arrived_at, payload AS value,
    if(readable, 'incomplete', 'unreadable') AS reason,
    concat_ws(',', if(timestamp IS NULL, 'timestamp', NULL), if(id IS NULL, 'id', NULL),
        if(antenna_id IS NULL, 'antenna_id', NULL), if(bytes IS NULL, 'bytes', NULL),
        if(app IS NULL, 'app', NULL)) AS bad_fields
FROM decoded WHERE bad_fields <> ''
"""


def stream_to_hourly_handover(
    spark: SparkSession, data_dir: str, hour: str = "2022-12-08T19:00Z"
) -> DataFrame:
    """Archive the topic, run the hourly job on the archive and return usage with over-quota flags.

    Covers the pipeline end to end, from a raw message to an exceeded quota.
    """
    dataset = Dataset(spark, data_dir)
    target = create_scratch_target(spark)
    run_outputs(spark, live.archive_all(dataset.event_stream(), target))
    job = HourlyJob(target.store, archive_path(target.root))
    job.run(hour, dataset.users())
    usage_df = job.store.read(job.usage)
    exceeded_df = job.store.read(job.exceeded)
    join_conditions = [
        usage_df[column].eqNullSafe(exceeded_df[column]) for column in USAGE_COLUMNS
    ]
    return usage_df.join(exceeded_df, join_conditions, "left").select(
        usage_df["*"], "exceeded"
    )


STREAM_TO_HOURLY_HANDOVER_SQL = f"""
WITH {DECODED_CTE}
SELECT email, sum(bytes)::BIGINT AS usage, quota, date_trunc('hour', timestamp) AS timestamp,
    if(quota < sum(bytes), 'has_exceeded', NULL) AS exceeded
FROM decoded JOIN user_metadata USING (id)
WHERE date_trunc('hour', timestamp) = TIMESTAMP '2022-12-08 19:00:00' GROUP BY 1, 3, 4
"""
