"""Column expressions for parsing "latitude, longitude" strings and computing distances."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0

_DECIMAL = r"-?[0-9]+(?:\.[0-9]+)?"
_LOCATION = rf"^ *({_DECIMAL}) *, *({_DECIMAL}) *\z"


def parse_coordinates(location: Column | str) -> tuple[Column, Column]:
    """Extract latitude and longitude strings; both are empty unless given two plain decimals."""
    return F.regexp_extract(location, _LOCATION, 1), F.regexp_extract(
        location, _LOCATION, 2
    )


def is_valid_location(location: Column | str) -> Column:
    """Return whether `location` has a latitude in [-90, 90] and a longitude in [-180, 180]."""
    latitude, longitude = parse_coordinates(location)
    return (_ceil_abs_tenths(latitude) <= 900) & (_ceil_abs_tenths(longitude) <= 1800)


def tenth_degree_cell(degrees: Column) -> Column:
    """Return the grid cell index, `floor(degrees * 10)`, for a decimal string.

    Parses the digits directly, since floating-point rounding could cross a cell boundary.
    """
    cell = F.when(degrees.startswith("-"), -_ceil_abs_tenths(degrees))
    return cell.otherwise(_floor_abs_tenths(degrees)).cast("int")


def great_circle_km(
    lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column
) -> Column:
    """Return the haversine distance in kilometers between two points given in degrees."""

    def haversine(degrees: Column) -> Column:
        return F.pow(F.sin(F.radians(degrees) / 2), 2)

    cos_lat_product = F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b))
    hav_angle = haversine(lat_b - lat_a) + cos_lat_product * haversine(lon_b - lon_a)
    return (
        2 * EARTH_RADIUS_KM * F.atan2(F.sqrt(hav_angle), F.sqrt(F.abs(1 - hav_angle)))
    )


def _floor_abs_tenths(degrees: Column) -> Column:
    """Return `floor(abs(degrees) * 10)` for a decimal string; null on empty input or overflow."""
    integer_part = (
        F.regexp_extract(degrees, r"([0-9]+)", 1).try_cast("int").cast("bigint")
    )
    first_decimal = F.regexp_extract(degrees, r"\.([0-9])", 1).try_cast("int")
    return integer_part * 10 + F.coalesce(first_decimal, F.lit(0))


def _ceil_abs_tenths(degrees: Column) -> Column:
    """Return `ceil(abs(degrees) * 10)` for a decimal string."""
    return _floor_abs_tenths(degrees) + degrees.rlike(r"\.[0-9]0*[1-9]").cast("int")
