"""Health reports based on antenna telemetry."""

from pyspark.sql import DataFrame, SparkSession

from cellmeter import tables
from cellmeter.functions.clock import as_utc
from cellmeter.jobs import summaries
from cellmeter.operators.antenna_health import (
    find_outages,
    find_reporting_gaps,
    aggregate_traffic_by_status,
)
from cellmeter.operators.resilience import (
    find_affected_devices,
    find_fallback_neighbours,
)
from cellmeter.plans.common_sql import (
    ARCHIVED_CTE,
    POSITIONS_CTE,
    READINGS_CTE,
    STATUSES_CTE,
)
from cellmeter.plans.scratch import create_scratch_store
from cellmeter.sources.dataset import Dataset


def devices_by_location_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average, maximum and minimum connected device count per location and hour.

    Shows which masts need more antennas.
    """
    data = Dataset(spark, data_dir)
    store = create_scratch_store(spark)
    summaries.store_location_devices(store, data.readings(), data.antennas())
    return store.read(tables.HOURLY_LOCATION_DEVICES)


DEVICES_BY_LOCATION_HOURLY_SQL = f"""
WITH {READINGS_CTE}
SELECT location, date_trunc('hour', timestamp) AS date,
    floor(avg(value))::BIGINT AS avg_devices_count, max(value) AS max_devices_count,
    min(value) AS min_devices_count
FROM readings JOIN antenna_metadata USING (id) WHERE metric = 'devices_count' GROUP BY 1, 2
"""


def antenna_errors_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the antennas that reported an error per model, firmware version and hour.

    Helps identify faulty hardware models and bad firmware releases.
    """
    data = Dataset(spark, data_dir)
    store = create_scratch_store(spark)
    summaries.store_model_errors(store, data.readings(), data.antennas())
    return store.read(tables.MODEL_ERRORS)


ANTENNA_ERRORS_BY_MODEL_SQL = f"""
WITH {STATUSES_CTE}
SELECT model, version, count(DISTINCT id) AS antennas_num, date_trunc('hour', timestamp) AS date
FROM statuses JOIN antenna_metadata USING (id) WHERE value = 2 GROUP BY 1, 2, 4
"""


def antenna_status_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of enabled, disabled and error readings per antenna and hour.

    Measures antenna availability.
    """
    store = create_scratch_store(spark)
    summaries.store_status_percentages(store, Dataset(spark, data_dir).readings())
    return store.read(tables.STATUS_PERCENT)


ANTENNA_STATUS_PERCENT_SQL = f"""
WITH {STATUSES_CTE}
SELECT date_trunc('hour', timestamp) AS date, id,
    100 * count(*) FILTER (value = 1) / count(*) AS enable,
    100 * count(*) FILTER (value = 0) / count(*) AS disable,
    100 * count(*) FILTER (value = 2) / count(*) AS error
FROM statuses GROUP BY 1, 2
"""


def antenna_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the intervals in which an antenna was not enabled.

    Collapses consecutive readings into a single incident for field service.
    """
    return find_outages(Dataset(spark, data_dir).readings())


ANTENNA_OUTAGES_SQL = f"""
WITH {STATUSES_CTE},
kept AS (SELECT id, timestamp, max(value) AS value FROM statuses GROUP BY ALL),
down AS (
    SELECT *, min(if(value = 1, timestamp, NULL)) OVER (PARTITION BY id ORDER BY timestamp DESC)
        AS ended_at
    FROM kept QUALIFY value <> 1
)
SELECT id, min(timestamp) AS started_at, ended_at, count(*) AS readings,
    bool_or(value = 2) AS had_error
FROM down GROUP BY id, ended_at
"""


def outage_affected_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the devices attached to an antenna when its outage began, and whether they had service.

    A `silent` outcome identifies the customers who actually lost service.
    """
    data = Dataset(spark, data_dir)
    return find_affected_devices(data.events(), data.readings())


OUTAGE_AFFECTED_DEVICES_SQL = f"""
WITH {ARCHIVED_CTE},
outages AS (SELECT id AS antenna_id, started_at, ended_at FROM ({ANTENNA_OUTAGES_SQL})),
sightings AS (
    SELECT id, timestamp, antenna_id, lead(timestamp) OVER in_order AS next_seen_at,
        lead(antenna_id) OVER in_order AS next_antenna_id
    FROM archived WHERE id IS NOT NULL AND timestamp IS NOT NULL AND antenna_id IS NOT NULL
    WINDOW in_order AS (PARTITION BY id ORDER BY timestamp, antenna_id)
)
SELECT antenna_id, started_at, ended_at, id, next_seen_at, next_antenna_id,
    CASE WHEN next_seen_at IS NULL OR next_seen_at >= ended_at THEN 'silent'
        WHEN next_antenna_id = antenna_id THEN 'stayed' ELSE 'moved' END AS outcome
FROM outages JOIN sightings USING (antenna_id)
WHERE timestamp < started_at AND started_at <= timestamp + INTERVAL 15 MINUTE
    AND (next_seen_at < started_at) IS NOT TRUE
"""


def antenna_fallback_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each antenna's three nearest neighbours on other masts within 5 km.

    An antenna with no neighbours leaves a coverage gap when it fails.
    """
    return find_fallback_neighbours(Dataset(spark, data_dir).antennas())


ANTENNA_FALLBACK_NEIGHBOURS_SQL = f"""
WITH {POSITIONS_CTE},
points AS (
    SELECT antenna_id AS id, radians(lat::DOUBLE) AS lat, radians(lon::DOUBLE) AS lon
    FROM positions WHERE antenna_id IS NOT NULL
),
near AS (
    SELECT a.id, b.id AS neighbour_id, round(2 * 6371000 * asin(least(1, sqrt(
        sin((b.lat - a.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ** 2
    ))))::BIGINT AS metres
    FROM points AS a JOIN points AS b ON b.lat BETWEEN a.lat - 0.001 AND a.lat + 0.001
    WHERE metres BETWEEN 1 AND 5000
)
SELECT * FROM (
    SELECT id, (row_number() OVER (PARTITION BY id ORDER BY metres, neighbour_id))::INT AS rank,
        neighbour_id, metres, count(*) OVER (PARTITION BY id) AS candidates
    FROM near
) WHERE rank <= 3
UNION ALL SELECT id, 0, NULL, NULL, 0 FROM points ANTI JOIN near USING (id)
"""


def antenna_silences(
    spark: SparkSession, data_dir: str, as_of: str | None = None
) -> DataFrame:
    """Find gaps of over 15 minutes in each antenna's readings, including ongoing gaps.

    Catches antennas that cannot report an error because they have lost power or backhaul.
    """
    return find_reporting_gaps(
        Dataset(spark, data_dir).readings(), as_of=as_of and as_utc(as_of)
    )


ANTENNA_SILENCES_SQL = """
WITH heard AS (
    SELECT id, make_timestamp(epoch_us(timestamp)) AS last_heard_at
    FROM antenna_metrics WHERE id IS NOT NULL AND timestamp IS NOT NULL
),
spells AS (
    SELECT *, lead(last_heard_at) OVER (PARTITION BY id ORDER BY last_heard_at) AS heard_again_at,
        coalesce(heard_again_at, max(last_heard_at) OVER ()) AS counted_to
    FROM heard
)
SELECT id, last_heard_at, heard_again_at,
    (floor(epoch(counted_to)) - floor(epoch(last_heard_at)))::BIGINT AS silent_seconds
FROM spells WHERE counted_to > last_heard_at + INTERVAL 15 MINUTE
"""


def traffic_by_antenna_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each antenna's traffic by status: enabled, disabled, error or unknown.

    Traffic on a disabled antenna indicates that its status readings are unreliable.
    """
    data = Dataset(spark, data_dir)
    return aggregate_traffic_by_status(data.events(), data.readings())


TRAFFIC_BY_ANTENNA_STATUS_SQL = f"""
WITH {ARCHIVED_CTE}, {STATUSES_CTE},
kept AS (
    SELECT id AS reporter, timestamp AS read_at, max(value) AS value FROM statuses GROUP BY ALL
)
SELECT antenna_id,
    if(timestamp <= read_at + INTERVAL 15 MINUTE, ['disabled', 'enabled', 'error'][value + 1],
        'unknown') AS status,
    count(*) AS events, count(DISTINCT id) AS devices, sum(bytes)::BIGINT AS total_bytes
FROM (SELECT * FROM archived WHERE timestamp IS NOT NULL AND antenna_id IS NOT NULL)
ASOF LEFT JOIN kept ON antenna_id = reporter AND timestamp >= read_at
GROUP BY 1, 2
"""
