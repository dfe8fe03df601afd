"""Distance and bearing calculations on a spherical Earth."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wayfold.functions.columns import ColumnOrName, as_column

EARTH_RADIUS_KM = 6371.0
EARTH_RADIUS_M = EARTH_RADIUS_KM * 1000
METRES_PER_FOOT = 0.3048

Position = tuple[ColumnOrName, ColumnOrName]
"""The latitude and longitude columns of a position, in degrees."""


def position(prefix: str = "") -> Position:
    """Return the column names ``<prefix>latitude`` and ``<prefix>longitude``."""
    return f"{prefix}latitude", f"{prefix}longitude"


CURRENT_POSITION = position()
PREVIOUS_POSITION = position("prev_")


def is_valid_position(coords: Position = CURRENT_POSITION) -> Column:
    """Check that latitude and longitude are in range. Never true if either is null or NaN."""
    latitude, longitude = map(as_column, coords)
    return latitude.between(-90, 90) & longitude.between(-180, 180)


def haversine_km(
    start: Position, end: Position, radius_km: float = EARTH_RADIUS_KM
) -> Column:
    """Return the great-circle distance in km between two finite positions. Nulls propagate."""
    lat1, lon1, lat2, lon2 = map(F.radians, (*start, *end))
    sin_half_dlat = F.sin((lat2 - lat1) / 2)
    sin_half_dlon = F.sin((lon2 - lon1) / 2)
    haversine = sin_half_dlat**2 + F.cos(lat1) * F.cos(lat2) * sin_half_dlon**2
    # Floating-point error can push the haversine just outside [0, 1], notably at antipodes.
    half_angle = F.nanvl(F.asin(F.sqrt(F.abs(haversine))), F.pi() / 2)
    return half_angle * (2 * radius_km)


def haversine_m(start: Position, end: Position) -> Column:
    """Return the great-circle distance in metres."""
    return haversine_km(start, end) * 1000


def bearing_deg(start: Position, end: Position) -> Column:
    """Return the initial great-circle bearing, in [-180, 180] degrees clockwise from north."""
    lat1, lon1, lat2, lon2 = map(F.radians, (*start, *end))
    east = F.sin(lon2 - lon1) * F.cos(lat2)
    north = F.cos(lat1) * F.sin(lat2) - F.sin(lat1) * F.cos(lat2) * F.cos(lon2 - lon1)
    return F.degrees(F.atan2(east, north))


def wrap_degrees(angle: Column) -> Column:
    """Wrap an angle in [-540, 540] degrees to [-180, 180]."""
    return (
        F.when(angle > 180, angle - 360)
        .when(angle < -180, angle + 360)
        .otherwise(angle)
    )


def interpolate_position(
    fraction: Column,
    start: Position = PREVIOUS_POSITION,
    end: Position = CURRENT_POSITION,
) -> tuple[Column, Column]:
    """Interpolate linearly in degrees from start to end, along the shorter longitude arc."""
    lat1, lon1, lat2, lon2 = map(as_column, (*start, *end))
    return lat1 + (lat2 - lat1) * fraction, wrap_degrees(
        lon1 + wrap_degrees(lon2 - lon1) * fraction
    )


def to_unit_vector(coords: Position = CURRENT_POSITION) -> dict[str, Column]:
    """Convert a position to a unit vector with ``x``, ``y`` and ``z`` components.

    This representation has no discontinuity at the antimeridian or the poles.
    """
    latitude, longitude = map(F.radians, coords)
    return {
        "x": F.cos(latitude) * F.cos(longitude),
        "y": F.cos(latitude) * F.sin(longitude),
        "z": F.sin(latitude),
    }


def vector_to_position(x: Column, y: Column, z: Column) -> tuple[Column, Column]:
    """Convert a Cartesian vector of any magnitude to latitude and longitude."""
    return F.degrees(F.atan2(z, F.hypot(x, y))), F.degrees(F.atan2(y, x))
