"""Analysis of device movement between antennas."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellmeter.functions.clock import (
    MINUTE,
    utc_date,
    hour_of_day,
    hour_start,
    add_seconds,
)
from cellmeter.functions.geo import great_circle_km
from cellmeter.operators.geography import parse_antenna_positions
from cellmeter.operators.graph import label_components, pagerank
from cellmeter.operators.ordered import assign_time_slices, with_previous_row
from cellmeter.operators.skew import adaptive_join

# Observations more than this many seconds apart are not evidence of movement.
MAX_MOVE_SECONDS = 5 * MINUTE


def find_handovers(events: DataFrame) -> DataFrame:
    """Return one row (id, timestamp, from_antenna, to_antenna) per device move between antennas."""
    return _find_antenna_changes(_select_observations(events)).select(
        "id",
        "timestamp",
        F.col("previous.antenna_id").alias("from_antenna"),
        F.col("antenna_id").alias("to_antenna"),
    )


def count_handovers(events: DataFrame) -> DataFrame:
    """Count handovers and distinct devices per ordered pair of antennas."""
    return (
        find_handovers(events)
        .groupBy("from_antenna", "to_antenna")
        .agg(F.count("*").alias("handovers"), F.count_distinct("id").alias("devices"))
    )


def detect_impossible_travel(
    events: DataFrame, antennas: DataFrame, min_km: float = 50.0
) -> DataFrame:
    """Find device ids that moved more than `min_km` within minutes, which may indicate cloning.

    Events at antennas without a position are ignored.
    """
    positions = parse_antenna_positions(antennas).select("antenna_id", "lat", "lon")
    observations = _select_observations(events)
    geolocated = adaptive_join(observations, positions, "antenna_id")
    distance_km = great_circle_km(
        *map(F.col, ("previous.lat", "previous.lon", "lat", "lon"))
    )
    return (
        _find_antenna_changes(geolocated, typical=observations)
        .withColumn("km", distance_km)
        .filter(F.col("km") > min_km)
        .groupBy("id")
        .agg(
            F.count("*").alias("jumps"),
            F.max("km").alias("max_km"),
            F.min("timestamp").alias("first_jump_at"),
        )
    )


def compute_handover_pagerank(events: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute the PageRank `score` of each antenna in the handover graph."""
    edges = count_handovers(events).drop("devices")
    return pagerank(edges, iterations).withColumnRenamed("node", "antenna_id")


def find_coverage_zones(events: DataFrame, min_devices: int = 2) -> DataFrame:
    """Assign each antenna to a zone: its connected component in the handover graph.

    Two antennas are connected if at least `min_devices` distinct devices moved between them.
    """
    endpoints = ("from_antenna", "to_antenna")
    edges = (
        find_handovers(events)
        .groupBy(F.least(*endpoints), F.greatest(*endpoints))
        .agg(F.count_distinct("id").alias("devices"))
        .filter(F.col("devices") >= min_devices)
        .drop("devices")
    )
    return label_components(
        events.select("antenna_id").dropna().distinct(),
        "antenna_id",
        edges,
        F.min("antenna_id").alias("zone_id"),
        F.count("*").alias("zone_size"),
    )


def count_commuters(events: DataFrame) -> DataFrame:
    """Count `devices` per (`home_antenna`, `work_antenna`) pair.

    The home antenna is the one where a device was seen in the most distinct hours from 19:00 to
    07:00 UTC. The work antenna uses 09:00 to 17:00 UTC, Monday to Friday. Ties are broken by the
    smaller antenna id; null means unknown.
    """
    hour = hour_of_day("hour")
    is_home_hour = ~hour.between(7, 18)
    is_work_hour = hour.between(9, 16) & (F.weekday(utc_date("hour")) < 5)

    def get_top_antenna(count_col: str) -> Column:
        return F.min(
            F.when(F.col(count_col) > 0, F.struct(-F.col(count_col), "antenna_id"))
        )["antenna_id"]

    return (
        _select_observations(events)
        .select("id", "antenna_id", hour_start("timestamp").alias("hour"))
        .distinct()
        .groupBy("id", "antenna_id")
        .agg(
            F.count_if(is_home_hour).alias("home"),
            F.count_if(is_work_hour).alias("work"),
        )
        .groupBy("id")
        .agg(
            get_top_antenna("home").alias("home_antenna"),
            get_top_antenna("work").alias("work_antenna"),
        )
        .groupBy("home_antenna", "work_antenna")
        .agg(F.count("*").alias("devices"))
    )


def _select_observations(events: DataFrame) -> DataFrame:
    return events.select("id", "timestamp", "antenna_id").dropna()


def _find_antenna_changes(
    observations: DataFrame, typical: DataFrame | None = None
) -> DataFrame:
    """Find rows where a device changed antenna within `MAX_MOVE_SECONDS` of its `previous` row."""
    antenna_changed = F.col("antenna_id") != F.col("previous.antenna_id")
    within_gap = F.col("timestamp") <= add_seconds(
        "previous.timestamp", MAX_MOVE_SECONDS
    )
    sliced = assign_time_slices(observations, ["id"], typical=typical)
    return with_previous_row(
        sliced, ["id"], ["timestamp", "antenna_id"], where=antenna_changed & within_gap
    )
