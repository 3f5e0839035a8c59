"""Capacity planning reports for antennas and their backhaul links."""

from pyspark.sql import DataFrame, SparkSession

from cellmeter.operators import antenna_load
from cellmeter.operators.geography import aggregate_map_cell_traffic
from cellmeter.plans.common_sql import ARCHIVED_CTE, POSITIONS_CTE
from cellmeter.sources.dataset import Dataset

_CARRIED = f"""{ARCHIVED_CTE},
carried AS (SELECT * FROM archived WHERE timestamp IS NOT NULL AND antenna_id IS NOT NULL)"""


def traffic_by_map_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily traffic per 0.1-degree grid cell.

    Provides the input for a demand heat map.
    """
    data = Dataset(spark, data_dir)
    return aggregate_map_cell_traffic(data.events(), data.antennas())


TRAFFIC_BY_MAP_CELL_SQL = f"""
WITH {ARCHIVED_CTE}, {POSITIONS_CTE}
SELECT timestamp::DATE AS day, floor(lat * 10)::INT AS lat_cell, floor(lon * 10)::INT AS lon_cell,
    count(*) AS events, count(DISTINCT antenna_id) AS antennas, sum(bytes)::BIGINT AS total_bytes
FROM archived LEFT JOIN positions USING (antenna_id) WHERE timestamp IS NOT NULL GROUP BY 1, 2, 3
"""


def antenna_busy_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the busiest hour per antenna and day.

    Antennas must be sized for busy-hour load rather than average load.
    """
    return antenna_load.find_busy_hours(Dataset(spark, data_dir).events())


ANTENNA_BUSY_HOUR_SQL = f"""
WITH {_CARRIED},
loads AS (
    SELECT antenna_id, date_trunc('hour', timestamp) AS hour_start, sum(bytes) AS value
    FROM carried WHERE bytes IS NOT NULL GROUP BY ALL
)
SELECT antenna_id, hour_start::DATE AS day,
    first(hour_start ORDER BY value DESC, hour_start) AS busy_hour,
    max(value)::BIGINT AS busy_bytes, sum(value)::BIGINT AS day_bytes, count(*) AS active_hours
FROM loads GROUP BY 1, 2
"""


def antenna_p95_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 95th percentile of five-minute load per antenna and day.

    Backhaul links are commonly billed on this metric, which excludes short peaks.
    """
    return antenna_load.compute_p95_loads(Dataset(spark, data_dir).events())


ANTENNA_P95_LOAD_SQL = f"""
WITH {_CARRIED},
loads AS (
    SELECT antenna_id, time_bucket(INTERVAL 5 MINUTE, timestamp) AS slot,
        sum(bytes)::BIGINT AS value
    FROM carried WHERE bytes > 0 GROUP BY ALL
)
SELECT antenna_id, slot::DATE AS day,
    list_sort(list_resize(list(value), 288, 0))[274] AS p95_bytes, max(value) AS peak_bytes,
    count(*) AS active_slots
FROM loads GROUP BY 1, 2
"""


def antenna_traffic_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hours in which an antenna's traffic exceeded five times its trailing 24-hour mean.

    A spike suggests a crowd, abuse, or the failure of a neighbouring antenna.
    """
    return antenna_load.find_traffic_spikes(Dataset(spark, data_dir).events())


ANTENNA_TRAFFIC_SPIKES_SQL = f"""
WITH {_CARRIED},
loads AS (
    SELECT antenna_id, date_trunc('hour', timestamp) AS timestamp, sum(bytes) AS value
    FROM carried WHERE bytes > 0 GROUP BY 1, 2
)
SELECT antenna_id, spike.timestamp, spike.value::BIGINT AS value, count(*) AS baseline_hours,
    sum(earlier.value)::BIGINT AS baseline_bytes
FROM loads AS spike JOIN loads AS earlier USING (antenna_id)
WHERE date_diff('hour', earlier.timestamp, spike.timestamp) BETWEEN 1 AND 24
GROUP BY antenna_id, spike.timestamp, spike.value
HAVING count(*) >= 3 AND spike.value * count(*) > 5 * sum(earlier.value)
"""


def top_devices_per_antenna(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top three devices by bytes per antenna and day.

    Shows whether an antenna's load comes from a few devices or from many.
    """
    return antenna_load.find_top_devices(Dataset(spark, data_dir).events())


TOP_DEVICES_PER_ANTENNA_SQL = f"""
WITH {_CARRIED},
devices AS (
    SELECT antenna_id, timestamp::DATE AS day, id, sum(bytes)::BIGINT AS total_bytes
    FROM carried WHERE id IS NOT NULL AND bytes IS NOT NULL GROUP BY ALL
)
SELECT antenna_id, day,
    (row_number() OVER (antenna_day ORDER BY total_bytes DESC, id))::INT AS place, id, total_bytes,
    (sum(total_bytes) OVER antenna_day)::BIGINT AS antenna_bytes
FROM devices
WINDOW antenna_day AS (PARTITION BY antenna_id, day)
QUALIFY place <= 3
"""


def antenna_peak_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrently attached devices per antenna.

    An antenna can run out of connections long before it runs out of bandwidth.
    """
    return antenna_load.compute_peak_attached_devices(Dataset(spark, data_dir).events())


ANTENNA_PEAK_DEVICES_SQL = f"""
WITH {_CARRIED},
attached AS (
    SELECT antenna_id, timestamp, count(DISTINCT id) OVER (
        PARTITION BY antenna_id ORDER BY epoch_us(timestamp)
        RANGE BETWEEN 29999999 PRECEDING AND CURRENT ROW) AS devices
    FROM carried WHERE id IS NOT NULL
)
SELECT antenna_id, devices AS peak_devices, timestamp AS peak_at
FROM attached
QUALIFY row_number() OVER (PARTITION BY antenna_id ORDER BY devices DESC, timestamp) = 1
"""
