"""Antenna outage impact analysis: affected devices and fallback antennas."""

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellmeter.functions.clock import MINUTE, add_seconds, time_bucket_index
from cellmeter.functions.geo import EARTH_RADIUS_KM, great_circle_km
from cellmeter.operators.antenna_health import find_outages
from cellmeter.operators.geography import parse_antenna_positions
from cellmeter.operators.ordered import assign_time_slices, with_previous_row
from cellmeter.operators.skew import adaptive_join, skew_aware_join
from cellmeter.workspace import materialize


def find_affected_devices(
    events: DataFrame, readings: DataFrame, lookback_seconds: int = 15 * MINUTE
) -> DataFrame:
    """Find devices last seen on a failed antenna at most `lookback_seconds` before each outage.

    The `outcome` is `silent` if the device was not seen again during the outage. Otherwise it is
    `stayed` or `moved`, depending on the antenna of its next event.
    """
    observations = assign_time_slices(
        events.select("id", "timestamp", "antenna_id").dropna(), ["id"]
    )
    # In descending time order, `previous` holds the device's next observation.
    desc_order = [F.desc("timestamp"), F.desc("antenna_id")]
    next_seen = F.col("previous.timestamp")
    outage_start = F.col("started_at")
    intervals = with_previous_row(
        observations, ["id"], desc_order, ~next_seen.eqNullSafe(F.col("timestamp"))
    )

    def make_join_key(bucket: Column) -> Column:
        return F.struct("antenna_id", bucket.alias("slot"))

    bucket = time_bucket_index("started_at", lookback_seconds)
    outages = find_outages(readings).withColumnRenamed("id", "antenna_id")
    outage_keys = F.explode(
        F.array(make_join_key(bucket - 1), make_join_key(bucket))
    ).alias("place")
    keyed_intervals = intervals.withColumn(
        "place", make_join_key(time_bucket_index("timestamp", lookback_seconds))
    )
    outcome = (
        F.when(next_seen.isNull() | (next_seen >= F.col("ended_at")), "silent")
        .when(F.col("previous.antenna_id") == F.col("antenna_id"), "stayed")
        .otherwise("moved")
    )
    return (
        adaptive_join(
            keyed_intervals,
            outages.select(outage_keys, "started_at", "ended_at"),
            "place",
        )
        .filter(
            (F.col("timestamp") < outage_start)
            & (outage_start <= add_seconds("timestamp", lookback_seconds))
        )
        .filter(next_seen.isNull() | (next_seen >= outage_start))
        .select(
            "antenna_id",
            "started_at",
            "ended_at",
            "id",
            next_seen.alias("next_seen_at"),
            F.col("previous.antenna_id").alias("next_antenna_id"),
            outcome.alias("outcome"),
        )
    )


def find_fallback_neighbours(
    antennas: DataFrame, max_metres: int = 5000, top_k: int = 3
) -> DataFrame:
    """Find each geolocated antenna's `top_k` nearest neighbours on other masts within `max_metres`.

    `candidates` counts all neighbours within that distance, and ties are broken by the smaller id.
    An antenna with no neighbours gets one row with rank 0. The search runs once per mast,
    regardless of how many antennas share it.
    """
    positions = parse_antenna_positions(antennas).select(
        F.col("antenna_id").alias("id"), F.struct("lat", "lon").alias("mast")
    )
    positions = materialize(positions, "positions")
    mast_pairs = _find_nearby_masts(_group_by_mast(positions, top_k), max_metres)
    counts = mast_pairs.groupBy("mast").agg(F.sum("antennas").alias("candidates"))
    distance_window = Window.partitionBy("mast").orderBy("metres", "neighbour_id")
    nearest = (
        mast_pairs.select(
            "mast", "metres", F.explode("first_ids").alias("neighbour_id")
        )
        .withColumn("rank", F.row_number().over(distance_window))
        .filter(F.col("rank") <= top_k)
    )
    return (
        skew_aware_join(
            positions,
            materialize(nearest.join(counts, "mast"), "nearest"),
            "mast",
            "left",
        )
        .select("id", "rank", "neighbour_id", "metres", "candidates")
        .fillna(0, ["rank", "candidates"])
    )


def _group_by_mast(positions: DataFrame, top_k: int) -> DataFrame:
    """Return each mast's antenna count (`antennas`) and its `top_k` smallest ids (`first_ids`).

    No other id on the mast can rank among the `top_k` nearest neighbours.
    """
    smallest_ids = (
        positions.withColumn(
            "place", F.row_number().over(Window.partitionBy("mast").orderBy("id"))
        )
        .filter(F.col("place") <= top_k)
        .groupBy("mast")
        .agg(F.collect_list("id").alias("first_ids"))
    )
    antenna_counts = positions.groupBy("mast").agg(F.count("*").alias("antennas"))
    return materialize(antenna_counts.join(smallest_ids, "mast"), "masts")


def _find_nearby_masts(masts: DataFrame, max_metres: int) -> DataFrame:
    """Pair masts within `max_metres` using a spatial join on the 27 surrounding 3D grid cells.

    Unlike a lat/lon grid, a 3D grid has no discontinuity at the poles or the antimeridian.
    """
    lat = F.radians("mast.lat")
    lon = F.radians("mast.lon")
    unit_vector = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    grid_cell = F.array(
        *(
            F.floor(coord * EARTH_RADIUS_KM * 1000 / (max_metres + 1))
            for coord in unit_vector
        )
    )
    offsets = F.explode(
        F.lit([list(offset) for offset in product((-1, 0, 1), repeat=3)])
    )
    candidates = (
        masts.withColumn("step", offsets)
        .withColumn(
            "cube", F.zip_with(grid_cell, "step", lambda index, offset: index + offset)
        )
        .select("cube", F.col("mast").alias("other"), "antennas", "first_ids")
    )
    distance_km = great_circle_km(
        *map(F.col, ("mast.lat", "mast.lon", "other.lat", "other.lon"))
    )
    return (
        skew_aware_join(
            masts.select("mast", grid_cell.alias("cube")), candidates, "cube"
        )
        .withColumn("metres", F.floor(distance_km * 1000 + 0.5))
        .filter(F.col("metres").between(1, max_metres))
    )
