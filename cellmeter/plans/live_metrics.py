"""Additional streaming metrics, each computed over the stored topic or antenna readings."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cellmeter import tables
from cellmeter.plans.common_sql import (
    DECODED_CTE,
    READINGS_CTE,
    STATUSES_CTE,
    build_deliveries_cte,
    build_live_totals_cte,
    build_sessions_cte,
    build_watermark_sql,
)
from cellmeter.plans.live import HOURLY_CUTS
from cellmeter.plans.scratch import create_scratch_target
from cellmeter.sources.dataset import Dataset
from cellmeter.streaming import antennas, running_totals, windows
from cellmeter.streaming.replay import replay_in_deliveries
from cellmeter.streaming.runner import run_outputs


def stream_enriched_app_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute live 30-second totals per app, for known users only.

    Unlike the unenriched live totals, these add up to the hourly totals.
    """
    dataset = Dataset(spark, data_dir)
    target = create_scratch_target(spark)
    run_outputs(
        spark,
        windows.write_known_app_totals(dataset.event_stream(), target, dataset.users()),
    )
    return target.store.read(tables.KNOWN_APP_TOTALS)


STREAM_ENRICHED_APP_BYTES_SQL = f"""
WITH {DECODED_CTE}, {build_live_totals_cte("decoded JOIN user_metadata USING (id)")}
SELECT * FROM totals
WHERE type = 'app_bytes_total'
    AND timestamp + INTERVAL 30 SECOND <= {build_watermark_sql("decoded WHERE id IS NOT NULL")}
"""


def stream_sliding_antenna_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each antenna's load over five-minute sliding windows with a one-minute slide.

    Gives a smoother congestion signal than the 30-second totals.
    """
    target = create_scratch_target(spark)
    events_df = Dataset(spark, data_dir).event_stream()
    run_outputs(spark, windows.write_sliding_antenna_load(events_df, target))
    return target.store.read(tables.SLIDING_LOAD)


STREAM_SLIDING_ANTENNA_LOAD_SQL = f"""
WITH {DECODED_CTE},
placed AS (
    SELECT antenna_id, bytes,
        date_trunc('minute', timestamp) - to_minutes(unnest(range(5))) AS window_start
    FROM decoded
)
SELECT antenna_id, window_start AS timestamp, count(*) AS events, sum(bytes)::BIGINT AS value
FROM placed WHERE window_start + INTERVAL 5 MINUTE <= {build_watermark_sql("decoded")} GROUP BY 1, 2
"""


def stream_hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the 30-second totals into hourly totals within the stream.

    Results are available seconds after the hour ends, before the hourly job has started.
    """
    target = create_scratch_target(spark)
    run_outputs(
        spark,
        windows.write_hourly_rollup(Dataset(spark, data_dir).event_stream(), target),
    )
    return target.store.read(tables.HOURLY_ROLLUP)


STREAM_HOURLY_ROLLUP_SQL = f"""
WITH {DECODED_CTE}, {build_live_totals_cte("decoded")}
SELECT date_trunc('hour', timestamp) AS timestamp, id, sum(value)::BIGINT AS value, type,
    max(value) AS peak_value, count(*) AS windows
FROM totals WHERE date_trunc('hour', timestamp) + INTERVAL 1 HOUR <= {build_watermark_sql("decoded")}
GROUP BY 1, 2, 4
"""


def stream_approx_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct device count per app in 30-second streaming windows.

    A sudden drop indicates an app outage. The state per window has a fixed size.
    """
    target = create_scratch_target(spark)
    run_outputs(
        spark,
        windows.write_active_devices(Dataset(spark, data_dir).event_stream(), target),
    )
    return target.store.read(tables.APP_ACTIVE_DEVICES)


def stream_device_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the event stream by device and return the sessions closed by inactivity.

    Each session is emitted about five minutes after its last event.
    """
    target = create_scratch_target(spark)
    run_outputs(
        spark,
        windows.write_closed_sessions(Dataset(spark, data_dir).event_stream(), target),
    )
    return target.store.read(tables.SESSIONS)


STREAM_DEVICE_SESSIONS_SQL = f"""
WITH {DECODED_CTE}, {build_sessions_cte("decoded")}
SELECT id, started_at, ended_at, events, total_bytes
FROM sessions WHERE ended_at + INTERVAL 5 MINUTE <= {build_watermark_sql("gaps")}
"""


def stream_user_bytes_upsert(
    spark: SparkSession, data_dir: str, cuts: Sequence[str] = HOURLY_CUTS
) -> DataFrame:
    """Upsert each device's 30-second totals after every batch, including all late events.

    Intended for consumers that need complete totals and can tolerate updates.
    """
    target = create_scratch_target(spark)
    job = partial(running_totals.upsert_device_totals, target=target)
    replay_in_deliveries(Dataset(spark, data_dir).messages(), cuts, job)
    return target.store.read(tables.RUNNING_DEVICE_TOTALS)


STREAM_USER_BYTES_UPSERT_SQL = f"""
WITH {DECODED_CTE}, {build_live_totals_cte("decoded")} SELECT * FROM totals WHERE type = 'user_bytes_total'
"""


def stream_device_state(
    spark: SparkSession, data_dir: str, cuts: Sequence[str] = HOURLY_CUTS
) -> DataFrame:
    """Maintain a state table with each device's latest antenna and cumulative traffic.

    Lets support look up a device without scanning the archive.
    """
    target = create_scratch_target(spark)
    job = partial(running_totals.upsert_device_state, target=target)
    replay_in_deliveries(Dataset(spark, data_dir).messages(), cuts, job)
    return target.store.read(tables.DEVICE_STATE)


STREAM_DEVICE_STATE_SQL = f"""
WITH {DECODED_CTE}
SELECT id, timestamp AS last_seen, antenna_id, app, count(*) OVER device AS events,
    (sum(bytes) OVER device)::BIGINT AS total_bytes
FROM decoded WHERE id IS NOT NULL AND timestamp IS NOT NULL
WINDOW device AS (PARTITION BY id)
QUALIFY row_number() OVER (device ORDER BY timestamp DESC, msg_partition DESC, msg_offset DESC) = 1
"""


def stream_quota_alerts(
    spark: SparkSession, data_dir: str, cuts: Sequence[str] = HOURLY_CUTS
) -> DataFrame:
    """Emit one alert per account and hour, in the batch where usage first exceeds the quota.

    Warns the customer before the hour ends.
    """
    dataset = Dataset(spark, data_dir)
    target = create_scratch_target(spark)
    job = partial(
        running_totals.write_quota_alerts, target=target, users=dataset.users()
    )
    replay_in_deliveries(dataset.messages(), cuts, job)
    return target.store.read(tables.QUOTA_ALERTS)


STREAM_QUOTA_ALERTS_SQL = f"""
WITH {build_deliveries_cte(HOURLY_CUTS)},
added AS (
    SELECT email, quota, date_trunc('hour', timestamp) AS hour_start, delivery, sum(bytes) AS bytes
    FROM delivered JOIN user_metadata USING (id) WHERE bytes > 0 GROUP BY ALL
),
accumulated AS (
    SELECT *, sum(bytes) OVER (PARTITION BY email, quota, hour_start ORDER BY delivery) AS so_far
    FROM added
)
SELECT email, min(so_far)::BIGINT AS usage, quota, hour_start AS timestamp,
    'has_exceeded' AS exceeded, min(delivery) AS delivery
FROM accumulated WHERE quota < so_far GROUP BY email, quota, hour_start
"""


def stream_devices_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the live average, maximum and minimum connected device count per location.

    Uses five-minute tumbling windows to show crowds gathering at a cell site.
    """
    dataset = Dataset(spark, data_dir)
    target = create_scratch_target(spark)
    run_outputs(
        spark,
        antennas.write_location_devices(
            dataset.reading_stream(), target, dataset.antennas()
        ),
    )
    return target.store.read(tables.LIVE_LOCATION_DEVICES)


STREAM_DEVICES_BY_LOCATION_SQL = f"""
WITH {READINGS_CTE}, counts AS (SELECT * FROM readings WHERE metric = 'devices_count')
SELECT location, time_bucket(INTERVAL 5 MINUTE, timestamp) AS date,
    floor(avg(value))::BIGINT AS avg_devices_count, max(value) AS max_devices_count,
    min(value) AS min_devices_count
FROM counts JOIN antenna_metadata USING (id)
WHERE date + INTERVAL 5 MINUTE <= {build_watermark_sql("counts")} GROUP BY 1, 2
"""


def stream_traffic_after_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events sent within five minutes after their antenna reported an error.

    Identifies the devices that a fault may have affected.
    """
    dataset = Dataset(spark, data_dir)
    target = create_scratch_target(spark)
    outputs = antennas.write_traffic_after_errors(
        dataset.event_stream(), target, dataset.reading_stream()
    )
    run_outputs(spark, outputs)
    return target.store.read(tables.TRAFFIC_AFTER_ERRORS)


STREAM_TRAFFIC_AFTER_ERRORS_SQL = f"""
WITH {DECODED_CTE}, {STATUSES_CTE},
errors AS (SELECT DISTINCT id AS antenna_id, timestamp AS error_at FROM statuses WHERE value = 2)
SELECT msg_partition, msg_offset, error_at, timestamp, id, antenna_id, bytes
FROM decoded JOIN errors USING (antenna_id)
WHERE timestamp >= error_at AND timestamp < error_at + INTERVAL 5 MINUTE
"""
