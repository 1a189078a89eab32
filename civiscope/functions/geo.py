"""Distance and spatial grid expressions using a spherical Earth model."""

import math
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    col,
    cos,
    floor,
    lit,
    nanvl,
    pmod,
    radians,
    shiftleft,
    shiftright,
    sin,
    sqrt,
    try_divide,
)

from civiscope.functions.columns import ColumnOrName, as_column

EARTH_RADIUS_M = 6_371_000
METRES_PER_DEGREE = 111_195
CELLS_PER_TILE = 256


class GeoPoint(NamedTuple):
    """Latitude and longitude columns, in degrees."""

    lat: Column
    lon: Column


def place(struct_col: str | None = None) -> GeoPoint:
    """Build a point from the ``lat`` and ``lon`` columns, top-level or nested in ``struct_col``."""
    prefix = f"{struct_col}." if struct_col else ""
    return GeoPoint(col(f"{prefix}lat"), col(f"{prefix}lon"))


def distance_m(start: GeoPoint, end: GeoPoint) -> Column:
    """Return the haversine great-circle distance in metres, or null if any coordinate is null."""
    hav_lat = F.pow(sin(radians(end.lat - start.lat) / 2), 2)
    hav_lon = F.pow(sin(radians(end.lon - start.lon) / 2), 2)
    cos_lat_product = cos(radians(start.lat)) * cos(radians(end.lat))
    half_angle = asin(sqrt(hav_lat + cos_lat_product * hav_lon))
    # For antipodal points, floating-point error can push the sine above 1, so asin returns NaN.
    return nanvl(half_angle, lit(math.pi / 2)) * (2 * EARTH_RADIUS_M)


def speed_kmh(metres: ColumnOrName, elapsed_ms: ColumnOrName) -> Column:
    return try_divide(as_column(metres) * 3600, elapsed_ms)


def to_ecef(point: GeoPoint) -> tuple[Column, Column, Column]:
    """Convert a point to Earth-centred, Earth-fixed (ECEF) coordinates in metres.

    Two points never differ on any axis by more than their great-circle distance, so a grid over
    these axes supports neighbour search without special cases at the poles or the antimeridian.
    """
    lat = radians(point.lat)
    lon = radians(point.lon)
    xy_radius = cos(lat) * EARTH_RADIUS_M
    return xy_radius * cos(lon), xy_radius * sin(lon), sin(lat) * EARTH_RADIUS_M


def cube_id(x: ColumnOrName, y: ColumnOrName, z: ColumnOrName) -> Column:
    """Pack :func:`to_ecef` grid indices into an ID, unique for cube sides of at least 10 metres."""
    return shiftleft(x, 42) + shiftleft(y, 21) + as_column(z)


def grid_cell(
    cells_per_degree: int, struct_col: str | None = None
) -> dict[str, Column]:
    """Return the ``cell_y`` and ``cell_x`` indices of a :func:`place` on a lat/lon grid."""
    row, column = (
        floor(degrees * cells_per_degree).cast("int") for degrees in place(struct_col)
    )
    return {"cell_y": row, "cell_x": column}


def cell_id(cell_y: ColumnOrName = "cell_y", cell_x: ColumnOrName = "cell_x") -> Column:
    """Pack grid indices into a unique cell ID that sorts by ``cell_y``, then ``cell_x``."""
    return shiftleft(as_column(cell_y).cast("bigint"), 32) + as_column(cell_x) + 2**31


def cell_offset(cells_north: int, cells_east: int) -> int:
    """Return the offset that shifts a :func:`cell_id` by the given number of cells."""
    return cells_north * 2**32 + cells_east


def cell_row(number: ColumnOrName) -> Column:
    """Extract ``cell_y`` from a :func:`cell_id`."""
    return shiftright(number, 32).cast("int")


def cell_column(number: ColumnOrName) -> Column:
    """Extract ``cell_x`` from a :func:`cell_id`."""
    return (pmod(number, lit(2**32)) - 2**31).cast("int")


def cell_tile(number: ColumnOrName, centre: ColumnOrName) -> Column:
    """Return the ID of the square tile containing a cell, with one tile centred on ``centre``.

    Both arguments are :func:`cell_id` values.
    """
    tile_row, tile_column = (
        floor((get_index(number) - get_index(centre)) / CELLS_PER_TILE + 0.5)
        for get_index in (cell_row, cell_column)
    )
    return cell_id(tile_row, tile_column)
