"""Geometry on a spherical earth. Coordinates are in degrees and distances in miles."""

import math
from typing import Literal, NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, cos, least, lit, radians, rint, sin, sqrt, when

from wardlens.functions.columns import ColumnOrName, as_column
from wardlens.functions.numbers import is_finite, round_half_away

# The mean radius of the earth, and the approximate length of a degree of latitude used for drawing outlines.
EARTH_RADIUS_MILES = 3958.7613
MILES_PER_DEGREE = 69.0

# Margin added to coarse prefilters so that rounding error never drops a match.
TOLERANCE_MILES = 1e-6

Rounding = Literal["half_away", "half_even"]
_ROUNDING_FUNCTIONS = {"half_away": round_half_away, "half_even": rint}


class Point(NamedTuple):
    """A latitude/longitude pair."""

    lat: float
    lon: float


def has_finite_coordinates(
    lat: ColumnOrName = "latitude", lon: ColumnOrName = "longitude"
) -> Column:
    """Return whether both coordinates are finite. The result is never null."""
    return is_finite(lat) & is_finite(lon)


def cell_index(
    coordinate: ColumnOrName, decimals: int = 3, rounding: Rounding = "half_away"
) -> Column:
    """Return a coordinate's grid cell index along its axis, as a double. Adding zero normalises -0.0 to 0.0."""
    return _ROUNDING_FUNCTIONS[rounding](as_column(coordinate) * 10.0**decimals) + 0.0


def cell_centre(
    coordinate: ColumnOrName, decimals: int = 3, rounding: Rounding = "half_away"
) -> Column:
    """Snap a coordinate to the centre of its grid cell."""
    return cell_index(coordinate, decimals, rounding) / 10.0**decimals


def haversine(degrees: Column) -> Column:
    """Return the squared sine of half the angle."""
    return F.pow(sin(radians(degrees / 2)), 2)


def distance_miles(
    lat: ColumnOrName,
    lon: ColumnOrName,
    other_lat: ColumnOrName | float,
    other_lon: ColumnOrName | float,
) -> Column:
    """Return the great-circle distance between two points, or null if any coordinate is null."""
    lat, lon, other_lat, other_lon = map(as_column, (lat, lon, other_lat, other_lon))
    delta_lat = lat - other_lat
    delta_lon = lon - other_lon
    hav_angle = haversine(delta_lat) + cos(radians(other_lat)) * cos(
        radians(lat)
    ) * haversine(delta_lon)
    half_angle = asin(sqrt(least(F.abs(hav_angle), lit(1.0))))
    return when(
        (delta_lat + delta_lon).isNotNull(), half_angle * (2 * EARTH_RADIUS_MILES)
    )


def to_cartesian(lat: ColumnOrName, lon: ColumnOrName) -> list[Column]:
    """Convert a point to earth-centred x, y and z in miles, avoiding edge cases at the poles and the antimeridian."""
    lat, lon = radians(lat), radians(lon)
    axis_distance = cos(lat) * EARTH_RADIUS_MILES
    return [
        axis_distance * cos(lon),
        axis_distance * sin(lon),
        sin(lat) * EARTH_RADIUS_MILES,
    ]


def in_bounding_box(
    lat: ColumnOrName, lon: ColumnOrName, centre: Point, radius_miles: float
) -> Column:
    """Build a bounding-box predicate that supports Parquet pushdown and keeps every point within ``radius_miles``.

    Out-of-range coordinates wrap around the globe, so they always pass.
    """
    lat, lon = as_column(lat), as_column(lon)
    angular_radius = (max(radius_miles, 0.0) + TOLERANCE_MILES) / EARTH_RADIUS_MILES
    half_height = math.degrees(angular_radius)
    if abs(centre.lat) + half_height >= 90:
        return lit(True)
    in_bounds = lat.between(centre.lat - half_height, centre.lat + half_height)
    half_width = math.degrees(
        math.asin(math.sin(angular_radius) / math.cos(math.radians(centre.lat)))
    )
    if abs(centre.lon) + half_width < 180:
        in_bounds &= lon.between(
            centre.lon - half_width, centre.lon + half_width
        ) | ~lon.between(-180.0, 180.0)
    return in_bounds | ~lat.between(-90.0, 90.0)
