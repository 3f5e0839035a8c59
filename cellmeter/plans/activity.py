"""Device and app usage reports."""

from pyspark.sql import DataFrame, SparkSession

from cellmeter.operators import activity
from cellmeter.plans.common_sql import ARCHIVED_CTE, build_sessions_cte
from cellmeter.sources.dataset import Dataset


def traffic_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate events, devices and bytes by day, antenna and app, with all subtotals.

    Lets dashboards drill down without scanning the archive, as distinct counts are not additive.
    """
    return activity.build_usage_cube(Dataset(spark, data_dir).events())


TRAFFIC_CUBE_SQL = f"""
WITH {ARCHIVED_CTE}
SELECT grouping(day, antenna_id, app)::INT AS level, day, antenna_id, app, count(*) AS events,
    count(DISTINCT id) AS devices, sum(bytes)::BIGINT AS total_bytes
FROM (SELECT *, timestamp::DATE AS day FROM archived WHERE timestamp IS NOT NULL)
GROUP BY CUBE (day, antenna_id, app) HAVING events > 0
"""


def app_share_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each app's share of hourly traffic and its growth over the same hour a day earlier.

    Shows which apps are growing or declining, controlling for daily seasonality.
    """
    return activity.compute_app_shares(Dataset(spark, data_dir).events())


APP_SHARE_TREND_SQL = f"""
WITH {ARCHIVED_CTE},
loads AS (
    SELECT app, date_trunc('hour', timestamp) AS timestamp, sum(bytes)::BIGINT AS value
    FROM archived WHERE timestamp IS NOT NULL AND bytes > 0 GROUP BY 1, 2
)
SELECT today.*, today.value / sum(today.value) OVER (PARTITION BY today.timestamp) AS share,
    earlier.value AS previous_value, (today.value - earlier.value) / earlier.value AS growth
FROM loads AS today LEFT JOIN loads AS earlier
    ON today.app IS NOT DISTINCT FROM earlier.app
    AND today.timestamp = earlier.timestamp + INTERVAL 24 HOUR
"""


def daily_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active, new and retained devices per day.

    Tracks user growth and retention on the network.
    """
    return activity.count_daily_devices(Dataset(spark, data_dir).events())


DAILY_ACTIVE_DEVICES_SQL = f"""
WITH {ARCHIVED_CTE},
devices AS (
    SELECT id, list(DISTINCT timestamp::DATE) AS dates
    FROM archived WHERE id IS NOT NULL AND timestamp IS NOT NULL GROUP BY id
)
SELECT day, count(*) AS active_devices, count(*) FILTER (day = list_min(dates)) AS new_devices,
    count(*) FILTER (list_contains(dates, day - 1)) AS retained_devices
FROM (SELECT unnest(dates) AS day, dates FROM devices) GROUP BY day
"""


def device_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each device's events with a five-minute inactivity gap.

    Describes usage in terms of sessions rather than individual events.
    """
    return activity.sessionize(Dataset(spark, data_dir).events())


DEVICE_SESSIONS_SQL = f"""
WITH {ARCHIVED_CTE}, {build_sessions_cte("archived")} SELECT * FROM sessions
"""
