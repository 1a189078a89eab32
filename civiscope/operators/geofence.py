"""Test bus positions against their route's polygons using the even-odd rule, boundary included."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    exists,
    explode,
    floor,
    forall,
    get,
    greatest,
    isnotnull,
    least,
    sequence,
    size,
    sort_array,
    struct,
    transform,
)

from civiscope.functions.columns import ColumnOrName, clamp, is_finite, is_true
from civiscope.functions.geo import GeoPoint, place
from civiscope.operators.frames import join_aggregate

CORRIDOR = "CORRIDOR"
TERMINAL = "TERMINAL"

_BANDS_PER_DEGREE = 200


def filter_valid_fences(fences: DataFrame, kind: str) -> DataFrame:
    """Return fences of the given kind that have a route and at least three vertices, all finite."""
    return fences.where(
        (col("fence_kind") == kind)
        & isnotnull("route_id")
        & (size("ring") >= 3)
        & forall(
            "ring", lambda vertex: is_finite(vertex["lat"]) & is_finite(vertex["lon"])
        )
    )


def _latitude_band(lat: ColumnOrName) -> Column:
    return floor(clamp(lat, -90, 90) * _BANDS_PER_DEGREE)


def _index_edges_by_band(fences: DataFrame) -> DataFrame:
    """Index each fence's edges by route and by the latitude bands they intersect.

    Edges are oriented south to north, so results do not depend on a ring's winding order.
    """

    def get_edge_endpoints(vertex: Column, index: Column) -> Column:
        return sort_array(array(vertex, get("ring", (index + 1) % size("ring"))))

    south, north = get("ends", 0), get("ends", 1)
    edge = struct(
        south["lat"].alias("lat1"),
        south["lon"].alias("lon1"),
        north["lat"].alias("lat2"),
        north["lon"].alias("lon2"),
    )
    return (
        fences.withColumn("ends", explode(transform("ring", get_edge_endpoints)))
        .select("route_id", "fence_id", edge.alias("edge"))
        .withColumn(
            "_band",
            explode(sequence(_latitude_band("edge.lat1"), _latitude_band("edge.lat2"))),
        )
        .repartition("route_id", "_band")
        .groupBy("route_id", "_band", "fence_id")
        .agg(
            F.min(least("edge.lon1", "edge.lon2")).alias("west"),
            F.max(greatest("edge.lon1", "edge.lon2")).alias("east"),
            collect_list("edge").alias("edges"),
        )
        .groupBy("route_id", "_band")
        .agg(collect_set(struct("west", "east", "edges")).alias("_fences"))
    )


def _contains_point(fence: Column, point: GeoPoint) -> Column:
    lat, lon = point

    def cross_product(edge: Column) -> Column:
        """Return a positive value if the point is west of the edge's line, and 0 if collinear."""
        delta_lat = edge["lat2"] - edge["lat1"]
        delta_lon = edge["lon2"] - edge["lon1"]
        return delta_lon * (lat - edge["lat1"]) - delta_lat * (lon - edge["lon1"])

    def crosses_eastward_ray(edge: Column) -> Column:
        return (lat >= edge["lat1"]) & (lat < edge["lat2"]) & (cross_product(edge) > 0)

    def intersects_point(edge: Column) -> Column:
        lons = edge["lon1"], edge["lon2"]
        in_lat_range = lat.between(edge["lat1"], edge["lat2"])
        return (
            in_lat_range
            & (cross_product(edge) == 0)
            & lon.between(least(*lons), greatest(*lons))
        )

    has_odd_crossings = size(F.filter(fence["edges"], crosses_eastward_ray)) % 2 == 1
    is_on_edge = exists(fence["edges"], intersects_point)
    return lon.between(fence["west"], fence["east"]) & (has_odd_crossings | is_on_edge)


def mark_inside(positions: DataFrame, fences: DataFrame, name: str) -> DataFrame:
    """Add boolean column ``name`` flagging positions inside any of their route's valid ``fences``.

    Each position is tested only against the edges in its latitude band, with no join fan-out.
    """
    banded = positions.withColumn("_band", _latitude_band("lat"))
    joined = join_aggregate(
        banded, _index_edges_by_band(fences), ["route_id", "_band"], "left"
    )
    is_inside = exists("_fences", lambda fence: _contains_point(fence, place()))
    return joined.select(*positions.columns, is_true(is_inside).alias(name))
