"""Geospatial expressions for coordinates and map grids."""

from pyspark.sql import Column
from pyspark.sql.functions import col, cos, expr, hypot, radians

# Bounding box of the service area in degrees, inclusive.
SERVICE_LATITUDES = (40.0, 41.5)
SERVICE_LONGITUDES = (-75.0, -73.0)

MILES_PER_DEGREE = 69.1


def is_valid_location(latitude: str, longitude: str) -> Column:
    """Return whether a point is in range and not (0, 0), which meters send without a GPS fix."""
    in_range = f"{latitude} BETWEEN -90 AND 90 AND {longitude} BETWEEN -180 AND 180"
    return expr(f"{in_range} AND ({latitude} != 0 OR {longitude} != 0)")


def in_service_area(latitude: str, longitude: str) -> Column:
    """Return whether a point is within the service area."""
    lat, lon = col(latitude), col(longitude)
    return lat.between(*SERVICE_LATITUDES) & lon.between(*SERVICE_LONGITUDES)


def grid_cell(coordinate: str, cells_per_degree: int) -> Column:
    """Return the grid row or column index of a coordinate."""
    return expr(f"try_cast(floor({coordinate} * {cells_per_degree}) AS INT)")


def straight_line_miles(start: tuple[str, str], end: tuple[str, str]) -> Column:
    """Return the straight-line miles between two (latitude, longitude) points in the same city."""
    delta_y = col(end[0]) - col(start[0])
    delta_x = (col(end[1]) - col(start[1])) * cos(radians(start[0]))
    return hypot(delta_y, delta_x) * MILES_PER_DEGREE
