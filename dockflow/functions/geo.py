"""Distance and coordinate helpers for spatial search, assuming a spherical Earth."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from dockflow.functions.columns import ColumnOrName

EARTH_RADIUS_METRES = 6_371_000.0


def haversine_metres(
    lat: ColumnOrName,
    lng: ColumnOrName,
    other_lat: ColumnOrName,
    other_lng: ColumnOrName,
) -> Column:
    """Return the haversine distance in metres between two points given in degrees."""
    lat, lng, other_lat, other_lng = map(F.radians, (lat, lng, other_lat, other_lng))
    lat_term = F.sin((other_lat - lat) / 2) ** 2
    lng_term = F.sin((other_lng - lng) / 2) ** 2
    haversine = F.least(lat_term + F.cos(lat) * F.cos(other_lat) * lng_term, F.lit(1.0))
    return 2 * EARTH_RADIUS_METRES * F.asin(F.sqrt(haversine))


def to_cartesian_metres(
    lat: ColumnOrName, lng: ColumnOrName
) -> tuple[Column, Column, Column]:
    """Convert to Earth-centred x, y and z, which are continuous at the poles and antimeridian."""
    lat, lng = F.radians(lat), F.radians(lng)
    xy_radius = EARTH_RADIUS_METRES * F.cos(lat)
    return (
        xy_radius * F.cos(lng),
        xy_radius * F.sin(lng),
        EARTH_RADIUS_METRES * F.sin(lat),
    )
