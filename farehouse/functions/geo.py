"""Great-circle distance and spatial grid indexing for coordinates in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
EARTH_RADIUS_MILES = 3958.8


def haversine_distance(
    point1: tuple[str, str], point2: tuple[str, str], radius: float
) -> Column:
    """Return the haversine distance between two (latitude, longitude) points, in the unit of ``radius``."""
    (lat1, lon1), (lat2, lon2) = point1, point2
    haversine = (
        f"pow(sin(radians({lat2} - {lat1}) / 2), 2) "
        f"+ cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2)"
    )
    clamped = f"CASE WHEN {haversine} < 0 THEN 0 WHEN {haversine} > 1 THEN 1 ELSE {haversine} END"
    return F.expr(f"2 * {radius}D * asin(sqrt({clamped}))")


def grid_cell_index(latitude: str, longitude: str, cell_size_km: float) -> list[Column]:
    """Return the ``x``, ``y`` and ``z`` index of the 3D Cartesian grid cell that contains a point.

    Points within ``cell_size_km`` of each other fall in the same or adjacent cells. Unlike a
    latitude/longitude grid, this needs no special handling for the poles or the antimeridian.
    """
    lat = f"radians({latitude})"
    lon = f"radians({longitude})"
    unit_vector = {
        "x": f"cos({lat}) * cos({lon})",
        "y": f"cos({lat}) * sin({lon})",
        "z": f"sin({lat})",
    }
    scale = EARTH_RADIUS_KM / cell_size_km
    return [
        F.expr(f"floor({component} * {scale}D) AS {axis}")
        for axis, component in unit_vector.items()
    ]
