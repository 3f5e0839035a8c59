"""Reports on the movement of devices between antennas."""

from pyspark.sql import DataFrame, SparkSession

from cellmeter.operators import mobility
from cellmeter.operators.areas import assign_tracking_areas
from cellmeter.plans.common_sql import ARCHIVED_CTE, POSITIONS_CTE
from cellmeter.sources.dataset import Dataset

_HANDOVERS = f"""{ARCHIVED_CTE},
moves AS (
    SELECT id, lag(antenna_id) OVER in_order AS from_antenna, antenna_id AS to_antenna
    FROM archived WHERE id IS NOT NULL AND timestamp IS NOT NULL AND antenna_id IS NOT NULL
    WINDOW in_order AS (PARTITION BY id ORDER BY timestamp, antenna_id)
    QUALIFY from_antenna <> to_antenna
        AND timestamp - lag(timestamp) OVER in_order <= INTERVAL 5 MINUTE
)"""


def antenna_handovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count handovers and distinct devices for each pair of source and target antennas.

    Frequent targets belong on the source antenna's neighbour list.
    """
    return mobility.count_handovers(Dataset(spark, data_dir).events())


ANTENNA_HANDOVERS_SQL = f"""
WITH {_HANDOVERS}
SELECT from_antenna, to_antenna, count(*) AS handovers, count(DISTINCT id) AS devices
FROM moves GROUP BY ALL
"""


def commuter_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count devices for each pair of home and work antennas.

    Shows where demand shifts between night and day.
    """
    return mobility.count_commuters(Dataset(spark, data_dir).events())


COMMUTER_FLOWS_SQL = f"""
WITH {ARCHIVED_CTE},
sightings AS (
    SELECT DISTINCT id, antenna_id, date_trunc('hour', timestamp) AS seen
    FROM archived WHERE id IS NOT NULL AND timestamp IS NOT NULL AND antenna_id IS NOT NULL
),
visits AS (
    SELECT id, antenna_id, count(*) FILTER (hour(seen) >= 19 OR hour(seen) < 7) AS nights,
        count(*) FILTER (hour(seen) >= 9 AND hour(seen) < 17 AND isodow(seen) <= 5) AS shifts
    FROM sightings GROUP BY ALL
),
places AS (
    SELECT first(antenna_id ORDER BY nights DESC, antenna_id) FILTER (nights > 0) AS home_antenna,
        first(antenna_id ORDER BY shifts DESC, antenna_id) FILTER (shifts > 0) AS work_antenna
    FROM visits GROUP BY id
)
SELECT home_antenna, work_antenna, count(*) AS devices FROM places GROUP BY ALL
"""


def impossible_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find device ids seen over 50 km apart within five minutes, a sign of cloning."""
    dataset = Dataset(spark, data_dir)
    return mobility.detect_impossible_travel(dataset.events(), dataset.antennas())


IMPOSSIBLE_TRAVEL_SQL = f"""
WITH {ARCHIVED_CTE}, {POSITIONS_CTE},
sightings AS (
    SELECT id, timestamp, antenna_id, radians(lat::DOUBLE) AS lat, radians(lon::DOUBLE) AS lon
    FROM archived JOIN positions USING (antenna_id) WHERE id IS NOT NULL AND timestamp IS NOT NULL
),
moves AS (
    SELECT id, timestamp, 2 * 6371 * asin(sqrt(least(1,
        sin((lat - lag(lat) OVER in_order) / 2) ** 2
        + cos(lat) * cos(lag(lat) OVER in_order) * sin((lon - lag(lon) OVER in_order) / 2) ** 2
    ))) AS km
    FROM sightings
    WINDOW in_order AS (PARTITION BY id ORDER BY timestamp, antenna_id)
    QUALIFY timestamp - lag(timestamp) OVER in_order <= INTERVAL 5 MINUTE
)
SELECT id, count(*) AS jumps, max(km) AS max_km, min(timestamp) AS first_jump_at
FROM moves WHERE km > 50 GROUP BY id
"""


def antenna_handover_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each antenna's PageRank centrality in the handover graph.

    The highest-ranked antennas are those whose failure would disrupt the most journeys.
    """
    return mobility.compute_handover_pagerank(Dataset(spark, data_dir).events())


ANTENNA_HANDOVER_RANK_SQL = f"""
WITH RECURSIVE {_HANDOVERS},
shares AS (
    SELECT from_antenna, to_antenna, count(*) / sum(count(*)) OVER (PARTITION BY from_antenna)
        AS share
    FROM moves GROUP BY from_antenna, to_antenna
),
nodes AS (
    SELECT antenna_id, count(*) OVER () AS n
    FROM (SELECT from_antenna AS antenna_id FROM moves UNION SELECT to_antenna FROM moves)
),
scores AS (
    SELECT 0 AS iteration, antenna_id, n, 1 / n AS score FROM nodes
    UNION ALL
    SELECT iteration + 1, antenna_id, n, 0.15 / n + 0.85 * (coalesce(received, 0) + (
        SELECT coalesce(sum(score), 0) FROM scores
        WHERE antenna_id NOT IN (SELECT from_antenna FROM shares)
    ) / n)
    FROM scores LEFT JOIN (
        SELECT to_antenna, sum(score * share) AS received
        FROM scores JOIN shares ON antenna_id = from_antenna GROUP BY to_antenna
    ) ON antenna_id = to_antenna
    WHERE iteration < 20
)
SELECT antenna_id, score FROM scores WHERE iteration = 20
"""


def antenna_coverage_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find zones of continuous coverage as connected components of the handover graph.

    Small zones indicate isolated coverage; gaps between zones are candidates for new cell sites.
    """
    return mobility.find_coverage_zones(Dataset(spark, data_dir).events())


ANTENNA_COVERAGE_ZONES_SQL = f"""
WITH RECURSIVE {_HANDOVERS},
neighbours AS (
    SELECT one, other
    FROM (
        SELECT id, from_antenna AS one, to_antenna AS other FROM moves
        UNION SELECT id, to_antenna, from_antenna FROM moves
    )
    GROUP BY ALL HAVING count(*) >= 2
),
reachable AS (
    SELECT antenna_id, antenna_id AS reached FROM archived WHERE antenna_id IS NOT NULL
    UNION SELECT antenna_id, other FROM reachable JOIN neighbours ON reached = one
)
SELECT antenna_id, min(reached) AS zone_id, count(*) AS zone_size FROM reachable GROUP BY antenna_id
"""


def antenna_tracking_areas(
    spark: SparkSession, data_dir: str, areas: int = 8
) -> DataFrame:
    """Assign antennas to load-balanced tracking areas with few handovers between areas.

    Each inter-area handover adds signalling overhead, while too busy an area overloads paging.
    """
    return assign_tracking_areas(Dataset(spark, data_dir).events(), areas)
