"""Geospatial expressions over the ``latitude`` and ``longitude`` columns, in degrees."""

EARTH_RADIUS_M = 6_371_000

# Treat (0, 0) as missing, since geocoders return it for failed lookups.
HAS_COORDINATES = "coalesce(abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude != 0 OR longitude != 0), false)"
IN_WEB_MERCATOR_BOUNDS = (
    f"{HAS_COORDINATES} AND abs(latitude) < 85 AND abs(longitude) < 180"
)

# Earth-centred coordinates in metres. Distances need no special handling at the poles or the antimeridian.
CARTESIAN_COORDS = {
    "x": f"{EARTH_RADIUS_M} * cos(radians(latitude)) * cos(radians(longitude))",
    "y": f"{EARTH_RADIUS_M} * cos(radians(latitude)) * sin(radians(longitude))",
    "z": f"{EARTH_RADIUS_M} * sin(radians(latitude))",
}

# Planar coordinates in integer microdegrees, so geometric calculations are exact.
PLANAR_COORDS = {
    "x": "floor(longitude * 1e6 + 0.5D)",
    "y": "floor(latitude * 1e6 + 0.5D)",
}


def grid_cell(cells_per_degree: int) -> dict[str, str]:
    """Return ``cell_y`` and ``cell_x`` expressions for a square latitude/longitude grid."""
    return {
        "cell_y": f"floor(latitude * {cells_per_degree})",
        "cell_x": f"floor(longitude * {cells_per_degree})",
    }


def web_mercator_tile(zoom: str) -> dict[str, str]:
    """Return ``tile_x`` and ``tile_y`` expressions for the Web Mercator tile at the given zoom level."""
    return {
        "tile_x": f"floor((longitude + 180) / 360 * pow(2, {zoom}))",
        "tile_y": f"floor((1 - asinh(tan(radians(latitude))) / pi()) / 2 * pow(2, {zoom}))",
    }
