"""Antenna positions and spatial aggregation of traffic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmeter.functions.clock import utc_date
from cellmeter.functions.geo import (
    parse_coordinates,
    is_valid_location,
    tenth_degree_cell,
)


def parse_antenna_positions(antennas: DataFrame) -> DataFrame:
    """Parse one position per antenna from its lexicographically smallest valid location.

    Antennas without a valid location are dropped. `lat` and `lon` are in degrees; `lat_cell` and
    `lon_cell` are indices into a 0.1-degree grid.
    """
    latitude, longitude = parse_coordinates("location")
    return (
        antennas.filter(F.col("id").isNotNull() & is_valid_location("location"))
        .groupBy(F.col("id").alias("antenna_id"))
        .agg(F.min("location").alias("location"))
        .select(
            "antenna_id",
            latitude.cast("double").alias("lat"),
            longitude.cast("double").alias("lon"),
            tenth_degree_cell(latitude).alias("lat_cell"),
            tenth_degree_cell(longitude).alias("lon_cell"),
        )
    )


def aggregate_map_cell_traffic(events: DataFrame, antennas: DataFrame) -> DataFrame:
    """Aggregate traffic per UTC day and grid cell. Antennas with no position share the null cell."""
    return (
        events.dropna(subset="timestamp")
        .groupBy(utc_date("timestamp").alias("day"), "antenna_id")
        .agg(F.count("*").alias("events"), F.sum("bytes").alias("bytes"))
        .join(parse_antenna_positions(antennas), "antenna_id", "left")
        .groupBy("day", "lat_cell", "lon_cell")
        .agg(
            F.sum("events").alias("events"),
            F.count("antenna_id").alias("antennas"),
            F.sum("bytes").alias("total_bytes"),
        )
    )
