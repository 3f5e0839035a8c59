"""Common table expressions shared by the plans' DuckDB queries. All timestamps are UTC."""

from collections.abc import Sequence


def _select_in_utc(table: str, column: str) -> str:
    return f"SELECT * REPLACE (make_timestamp(epoch_us({column})) AS {column}) FROM {table}"


ARCHIVED_CTE = f"archived AS ({_select_in_utc('traffic_archive', 'timestamp')})"
MESSAGES_CTE = f"messages AS ({_select_in_utc('device_messages', 'arrived_at')})"
UPDATES_CTE = (
    f"updates AS ({_select_in_utc('user_updates', 'changed_at')} WHERE id IS NOT NULL)"
)
READINGS_CTE = f"""readings AS (
    {_select_in_utc("antenna_metrics", "timestamp")}
    WHERE id IS NOT NULL AND timestamp IS NOT NULL AND value IS NOT NULL
)"""
REVISIONS_CTE = f"revisions AS ({_select_in_utc('tariffs', 'valid_from')} WHERE COLUMNS(*) IS NOT NULL)"

STATUSES_CTE = f"""{READINGS_CTE},
statuses AS (SELECT * FROM readings WHERE metric = 'status' AND value IN (0, 1, 2))"""

# Join timestamped archive events to users. Duplicate user ids produce one row per match.
EVENT_USER_JOIN_CTE = f"""{ARCHIVED_CTE},
paired AS (
    SELECT *, date_trunc('hour', timestamp) AS hour_start
    FROM archived JOIN user_metadata USING (id)
    WHERE timestamp IS NOT NULL
)"""

USAGES_CTE = f"""{EVENT_USER_JOIN_CTE},
usages AS (
    SELECT email, sum(bytes)::BIGINT AS usage, quota, hour_start AS timestamp
    FROM paired GROUP BY email, quota, hour_start
)"""

UPDATED_USERS_CTE = f"""{UPDATES_CTE},
updated_users AS (
    SELECT id, name, email, quota FROM user_metadata ANTI JOIN updates USING (id)
    UNION ALL
    SELECT id, name, email, quota FROM updates
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, update_id DESC) = 1
        AND NOT deleted
)"""

POSITIONS_CTE = r"""locations AS (
    SELECT id AS antenna_id, location,
        try_cast(trim(split_part(location, ',', 1)) AS DECIMAL(36, 30)) AS lat,
        try_cast(trim(split_part(location, ',', 2)) AS DECIMAL(36, 30)) AS lon
    FROM antenna_metadata
    WHERE regexp_full_match(location, ' *-?\d+(\.\d+)? *, *-?\d+(\.\d+)? *')
),
positions AS (
    SELECT antenna_id, lat, lon FROM locations
    WHERE abs(lat) <= 90 AND abs(lon) <= 180
    QUALIFY row_number() OVER (PARTITION BY antenna_id ORDER BY location) = 1
)"""

DECODED_CTE = rf"""{MESSAGES_CTE},
texts AS (SELECT *, try(decode(value)) AS text FROM messages),
documents AS (SELECT *, CASE WHEN json_valid(text) THEN text END AS doc FROM texts),
decoded AS (
    SELECT msg_partition, msg_offset, arrived_at, value AS payload,
        coalesce(json_type(doc) = 'OBJECT', false) AS readable,
        CASE
            WHEN json_type(doc, '$.timestamp') IN ('BIGINT', 'UBIGINT')
                THEN make_timestamp(try_cast(doc ->> '$.timestamp' AS BIGINT) * 1000000)
            WHEN regexp_matches(doc ->> '$.timestamp', '^\d{{4}}-\d\d-\d\dT\d\d:\d\d')
                THEN make_timestamp(epoch_us(try_cast(
                    regexp_replace(doc ->> '$.timestamp', '(T[\d:.]+)$', '\1Z') AS TIMESTAMPTZ)))
        END AS timestamp,
        doc ->> '$.id' AS id,
        doc ->> '$.antenna_id' AS antenna_id,
        CASE WHEN json_type(doc, '$.bytes') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(doc ->> '$.bytes' AS BIGINT) END AS bytes,
        doc ->> '$.app' AS app
    FROM documents
)"""
DECODED_CLOCK_SKEW_CTE = DECODED_CTE.replace("device_messages", "wrong_clock_messages")


def build_live_totals_cte(relation: str) -> str:
    """Build the `totals` CTE: 30-second byte totals per antenna, device and app in `relation`."""
    return f"""totals AS (
    SELECT time_bucket(INTERVAL 30 SECOND, timestamp) AS timestamp, id,
        sum(bytes)::BIGINT AS value, type
    FROM (
        SELECT timestamp, antenna_id AS id, bytes, 'antenna_bytes_total' AS type FROM {relation}
        UNION ALL SELECT timestamp, id, bytes, 'user_bytes_total' FROM {relation}
        UNION ALL SELECT timestamp, app, bytes, 'app_bytes_total' FROM {relation}
    )
    WHERE timestamp IS NOT NULL GROUP BY 1, 2, 4
)"""


def build_watermark_sql(relation: str) -> str:
    """Build a scalar subquery for the event-time watermark after reading all of `relation`."""
    return f"(SELECT date_trunc('millisecond', max(timestamp)) - INTERVAL 10 SECOND FROM {relation})"


def build_deliveries_cte(cuts: Sequence[str]) -> str:
    """Build CTEs that split events into delivery batches at the arrival times in `cuts`.

    `delivered` holds timestamped events with their batch number; `punctual` excludes late events.
    """
    batch_index_sql = " + ".join(
        f"(arrived_at >= TIMESTAMP '{cutoff}')::INT" for cutoff in cuts
    )
    return f"""{DECODED_CTE},
delivered AS (SELECT *, 1 + {batch_index_sql} AS delivery FROM decoded WHERE timestamp IS NOT NULL),
punctual AS (
    SELECT * FROM delivered AS event
    WHERE (time_bucket(INTERVAL 30 SECOND, timestamp) + INTERVAL 30 SECOND
        <= {build_watermark_sql("delivered WHERE delivery < event.delivery")}) IS NOT TRUE
)"""


def build_sessions_cte(relation: str) -> str:
    """Build the `sessions` CTE: device sessions in `relation`, split on gaps over five minutes."""
    return f"""gaps AS (
    SELECT *, timestamp - lag(timestamp) OVER (PARTITION BY id ORDER BY timestamp) AS gap
    FROM {relation} WHERE id IS NOT NULL AND timestamp IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 5 MINUTE) OVER (PARTITION BY id ORDER BY timestamp)
        AS number
    FROM gaps
),
sessions AS (
    SELECT id, min(timestamp) AS started_at, max(timestamp) AS ended_at, count(*) AS events,
        sum(bytes)::BIGINT AS total_bytes, count(DISTINCT antenna_id) AS antennas,
        count(DISTINCT app) AS apps
    FROM numbered GROUP BY id, number
)"""
