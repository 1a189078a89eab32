"""Per-minute bus proximity: cross-route encounters and same-route platoons."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, desc, floor, struct

from civiscope.feeds import BUSES
from civiscope.functions.columns import row_count
from civiscope.functions.geo import cube_id, distance_m, to_ecef, place
from civiscope.functions.times import MINUTE_MS, floor_to, ms_to_timestamp
from civiscope.operators.components import connected_components
from civiscope.operators.frames import join_aggregate
from civiscope.operators.proximity import proximity_join
from civiscope.operators.ranking import first_per_key
from civiscope.rules import NEAR_M
from civiscope.sources.history import read_valid
from civiscope.storage.workspace import materialize

MIN_PLATOON_SIZE = 3

# Grid cube edge length, chosen so that any two positions in a cube are within NEAR_M.
_CUBE_M = NEAR_M // 2
_CUBE_DIAGONAL_M = math.ceil(_CUBE_M * math.sqrt(3))
_ROUTE_MINUTE_KEY = ["minute_ms", "route_id"]
_CUBE_KEY = [*_ROUTE_MINUTE_KEY, "cube_no"]


def get_last_fix_per_minute(fixes: DataFrame) -> DataFrame:
    """Return the latest GPS fix for each bus and minute."""
    bucketed = fixes.withColumn("minute_ms", floor_to("event_ms", MINUTE_MS))
    latest = first_per_key(
        bucketed, ["minute_ms", "bus_id"], desc("event_ms"), desc("msg_id")
    )
    return latest.select(*_ROUTE_MINUTE_KEY, "bus_id", "lat", "lon")


def cross_route_proximity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find route pairs whose buses come within 200 metres, indicating transfers or bottlenecks.

    Buses on the same route with identical coordinates are pre-aggregated into a count, so the
    spatial join does not pair them individually.
    """
    positions = materialize(
        get_last_fix_per_minute(read_valid(spark, data_dir, BUSES))
        .groupBy(*_ROUTE_MINUTE_KEY, "lat", "lon")
        .agg(row_count().alias("buses"))
    )
    route_a = col("a.route_id")
    route_b = col("b.route_id")
    return (
        proximity_join(
            positions,
            positions,
            ["minute_ms"],
            NEAR_M,
            route_a < route_b,
            may_be_dense=True,
        )
        .groupBy(route_a.alias("route_a"), route_b.alias("route_b"))
        .agg(
            F.sum(col("a.buses") * col("b.buses")).alias("encounters"),
            count_distinct("minute_ms").alias("minutes"),
            F.min("distance_m").alias("min_distance_m"),
            ms_to_timestamp(F.min("minute_ms")).alias("first_minute"),
            ms_to_timestamp(F.max("minute_ms")).alias("last_minute"),
        )
    )


def _find_linked_cubes(positions: DataFrame) -> DataFrame:
    """Find cube pairs where a bus in cube ``a`` is within ``NEAR_M`` of a bus in cube ``b``.

    A proximity join finds candidate cubes for each bus, then a semi-join confirms each candidate,
    stopping at the first bus in range.
    """
    points = positions.drop("bus_id")
    cube_representatives = first_per_key(points, _CUBE_KEY, "lat", "lon")
    is_ordered_pair = col("a.cube_no") < col("b.cube_no")
    candidates = proximity_join(
        points,
        cube_representatives,
        _ROUTE_MINUTE_KEY,
        NEAR_M + _CUBE_DIAGONAL_M,
        is_ordered_pair,
    ).select(*_ROUTE_MINUTE_KEY, "a", "b.cube_no")
    members = points.select(struct("*").alias("member"))
    join_conditions = [
        *(col(name) == col(f"member.{name}") for name in _CUBE_KEY),
        distance_m(place("a"), place("member")) < NEAR_M,
    ]
    return (
        candidates.join(members, join_conditions, "left_semi")
        .select(
            *_ROUTE_MINUTE_KEY, col("a.cube_no").alias("a"), col("cube_no").alias("b")
        )
        .distinct()
    )


def bus_platoons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find chains of three or more buses on a route, each within 200 metres of the next.

    Connected components are computed over grid cubes rather than individual buses, so a crowded
    depot produces a few nodes instead of an edge for every pair of buses.
    """
    cube = cube_id(*(floor(coord_m / _CUBE_M) for coord_m in to_ecef(place())))
    fixes = read_valid(spark, data_dir, BUSES)
    positions = materialize(get_last_fix_per_minute(fixes).withColumn("cube_no", cube))
    components = connected_components(
        materialize(_find_linked_cubes(positions)), _ROUTE_MINUTE_KEY
    )
    members = positions.join(
        components.withColumnRenamed("node", "cube_no"), _CUBE_KEY, "left"
    ).select(
        *_ROUTE_MINUTE_KEY, "bus_id", coalesce("component", "cube_no").alias("chain")
    )
    platoons = (
        members.groupBy(*_ROUTE_MINUTE_KEY, "chain")
        .agg(
            F.min("bus_id").alias("platoon_id"),
            row_count().cast("int").alias("platoon_size"),
        )
        .where(col("platoon_size") >= MIN_PLATOON_SIZE)
    )
    return join_aggregate(members, platoons, [*_ROUTE_MINUTE_KEY, "chain"]).select(
        ms_to_timestamp("minute_ms").alias("minute_start"),
        "bus_id",
        "route_id",
        "platoon_id",
        "platoon_size",
    )
