"""Tests for datetime and geospatial column expressions."""

import math
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from cellmeter.functions import clock, geo
from cellmeter.operators.geography import parse_antenna_positions
from cellmeter.schemas import ANTENNA_SCHEMA
from tests.support import at, create_df, collect_sorted_rows


def test_hours_and_dates_use_utc_including_before_epoch(spark, configure):
    configure("spark.sql.session.timeZone", "Asia/Kathmandu")
    pre_epoch = datetime(1969, 12, 31, 23, 59, 59, 999_999, tzinfo=UTC)
    timestamps_df = create_df(
        spark, [(pre_epoch,), (at("23:00"),), (None,)], "t timestamp"
    )
    result_df = timestamps_df.select(
        clock.hour_start("t"), clock.utc_date("t"), clock.hour_of_day("t")
    )
    assert collect_sorted_rows(result_df) == [
        (None, None, None),
        (datetime(1969, 12, 31, 23, tzinfo=UTC), date(1969, 12, 31), 23),
        (at("23:00"), date(2022, 12, 8), 23),
    ]


@pytest.mark.parametrize(
    "moment", ["2022-12-08T14:25Z", "2022-12-08T14:00", "2022-12-08T20:29:59+05:30"]
)
def test_truncate_to_hour_converts_to_utc_first(moment):
    assert clock.truncate_to_hour(moment) == at("14:00")


def test_grid_cells_are_exact_at_boundaries(spark):
    expected = {
        "40.3, -3.7": (403, -37),
        " 40.29999999999999999999 ,-3.70000000000000000001": (402, -38),
        "-0.0, -0.01": (0, -1),
        "90, -180.000": (900, -1800),
    }
    invalid_locations = [
        "90.0001, 0",
        "0, 180.1",
        "40,5, 3,1",
        "1e1, 2",
        "+1, 2",
        "1., 2",
        "1, 2\n",
        "",
    ]
    antennas_df = create_df(
        spark,
        [
            (location, None, None, location)
            for location in [*expected, *invalid_locations]
        ],
        ANTENNA_SCHEMA,
    )
    cells_df = parse_antenna_positions(antennas_df).select(
        "antenna_id", "lat_cell", "lon_cell"
    )
    assert {
        location: (lat, lon) for location, lat, lon in collect_sorted_rows(cells_df)
    } == expected


def test_antenna_position_uses_lexicographically_smallest_valid_location(spark):
    antennas = [
        ("a1", None, None, location) for location in ("9, 9", "10, 10", "0 0", None)
    ]
    assert collect_sorted_rows(
        parse_antenna_positions(create_df(spark, antennas, ANTENNA_SCHEMA)).select(
            "lat"
        )
    ) == [(10.0,)]


@pytest.mark.parametrize(
    ("positions", "degrees"),
    [((0, 0, 90, 0), 90), ((10, 20, -10, -160), 180), ((0, 179.5, 0, -179.5), 1)],
)
def test_great_circle_distances(spark, positions, degrees):
    distance_km = (
        spark.range(1).select(geo.great_circle_km(*map(F.lit, positions))).first()[0]
    )
    assert distance_km == pytest.approx(math.radians(degrees) * 6371)
