"""Data quality checks on the stored message topic."""

from pyspark.sql import DataFrame, SparkSession

from cellmeter.operators.decode import decode_messages
from cellmeter.operators.topic_health import (
    detect_clock_skew,
    simulate_late_event_loss,
    find_offset_gaps,
)
from cellmeter.plans.common_sql import DECODED_CTE, DECODED_CLOCK_SKEW_CTE, MESSAGES_CTE
from cellmeter.sources.dataset import Dataset


def parse_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every stored message into an event, keeping its partition and offset.

    The partition and offset trace a suspicious event back to its raw message.
    """
    return decode_messages(Dataset(spark, data_dir).messages()).drop("arrived_at")


PARSE_MESSAGES_SQL = f"""
WITH {DECODED_CTE} SELECT msg_partition, msg_offset, timestamp, id, antenna_id, bytes, app FROM decoded
"""


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing offset ranges in the stored topic, a sign of lost messages."""
    return find_offset_gaps(Dataset(spark, data_dir).messages())


TOPIC_OFFSET_GAPS_SQL = f"""
WITH {MESSAGES_CTE}
SELECT msg_partition, msg_offset + 1 AS first_missing,
    lead(msg_offset) OVER in_order - 1 AS last_missing,
    lead(msg_offset) OVER in_order - 1 - msg_offset AS missing,
    arrived_at AS before_at, lead(arrived_at) OVER in_order AS after_at
FROM messages
WINDOW in_order AS (PARTITION BY msg_partition ORDER BY msg_offset)
QUALIFY missing > 0
"""


def device_clock_errors(
    spark: SparkSession, data_dir: str, topic: str = "wrong_clock_messages"
) -> DataFrame:
    """Find devices with clock skew and report their median clock offset.

    Skew assigns traffic to the wrong windows and hours. Late deliveries are counted separately.
    """
    return detect_clock_skew(
        decode_messages(Dataset(spark, data_dir, topic).messages())
    )


DEVICE_CLOCK_ERRORS_SQL = f"""
WITH {DECODED_CLOCK_SKEW_CTE},
devices AS (
    SELECT id, count(*) AS events,
        list_sort(list(ceil(date_diff('us', arrived_at, timestamp) / 1e6)::BIGINT)) AS leads
    FROM decoded WHERE id IS NOT NULL AND timestamp IS NOT NULL GROUP BY id
),
medians AS (SELECT *, leads[events // 2 + 1] AS typical FROM devices)
SELECT id, typical AS offset_seconds, if(typical > 0, 'ahead', 'behind') AS clock, events,
    len([x FOR x IN leads IF x < typical - 60]) AS late_deliveries
FROM medians
WHERE typical > 2 OR typical < -60 AND len([x FOR x IN leads IF abs(x - typical) <= 60]) >= 3
"""


def late_loss_by_allowed_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate late-event loss in the live totals for five watermark delays, to help choose one."""
    return simulate_late_event_loss(Dataset(spark, data_dir).messages())


LATE_LOSS_BY_ALLOWED_DELAY_SQL = f"""
WITH {DECODED_CTE},
timed AS (
    SELECT *, date_trunc('minute', arrived_at) AS arrival FROM decoded WHERE timestamp IS NOT NULL
),
horizons AS (
    SELECT arrival, max(max(timestamp)) OVER (
        ORDER BY arrival ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS horizon
    FROM timed GROUP BY arrival
)
SELECT delay_seconds, (SELECT count(*) FROM timed) AS events, count(timestamp) AS lost_events,
    coalesce(sum(bytes), 0)::BIGINT AS lost_bytes
FROM (VALUES (0), (10), (60), (600), (3600)) AS delays (delay_seconds)
LEFT JOIN (timed JOIN horizons USING (arrival))
    ON time_bucket(INTERVAL 30 SECOND, timestamp) + to_seconds(30 + delay_seconds) <= horizon
GROUP BY delay_seconds
"""
