"""Infer each route's path and stops from bus GPS fixes.

Fixes are first aggregated into transitions between grid cells, so downstream work is bounded by
the routes' geographic extent. Buses lay over at the ends of a route, so the location with the most
stationary fixes is used as its origin. Routes with no stops start at the first observed movement.
Cells are ordered by shortest-path distance from the origin over observed transitions, and the
busiest cell in each distance bucket becomes a waypoint. Transitions that span a reporting gap are
used only when no other path exists.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    every,
    explode,
    floor,
    inline,
    isnotnull,
    lit,
    row_number,
    struct,
    try_divide,
    when,
)

from civiscope.feeds import BUSES
from civiscope.functions.columns import is_true, int_divide, row_count
from civiscope.functions.geo import cell_id, cell_tile, distance_m, grid_cell, place
from civiscope.operators.frames import join_aggregate, union_by_name
from civiscope.operators.geofence import CORRIDOR, TERMINAL, mark_inside
from civiscope.operators.proximity import proximity_join
from civiscope.operators.ranking import first_per_key
from civiscope.operators.shortest_paths import shortest_paths
from civiscope.plans.transit.fences import read_fences
from civiscope.plans.transit.schedule import route_schedule_load
from civiscope.plans.transit.tracks import (
    MAX_FIX_DURATION_MS,
    is_stationary,
    compute_steps,
)
from civiscope.rules import STALE_POSITION_MS
from civiscope.sources.history import read_valid
from civiscope.storage.workspace import materialize

CELLS_PER_DEGREE = 1_000
STOP_RADIUS_M = 60
# A single fix may be GPS noise, so it is not enough for a stop or a waypoint.
MIN_FIXES = 2
# Candidate stops with less than this fraction of the origin's stationary fixes count as incidental.
MIN_STATIONARY_RATIO = 0.1
WAYPOINT_SPACING_M = 250
# The ratio of directed to undirected mean distance is about 2 on a loop route and close to 1 on
# an out-and-back route.
MIN_LOOP_DETOUR = 1.5

_CELL_KEY = ["route_id", "node"]
# Added to edges that span a gap. It exceeds any path length, so cost % penalty is the distance.
_GAP_PENALTY = 2**32


def _node_id(struct_name: str | None = None) -> Column:
    return cell_id(**grid_cell(CELLS_PER_DEGREE, struct_name))


def _build_cell_transitions(fixes: DataFrame) -> DataFrame:
    """Aggregate fixes by cell (``node``) and, for plausible steps, previous cell (``source``)."""
    is_same_run = col("same_route") & (col("step_ms") <= STALE_POSITION_MS)
    is_valid_step = is_same_run & ~col("too_fast")
    return (
        compute_steps(fixes)
        .rows.groupBy(
            "route_id",
            _node_id().alias("node"),
            when(is_valid_step, _node_id("before")).alias("source"),
            is_stationary().alias("is_standing"),
        )
        .agg(
            F.sum("lat").alias("lats"),
            F.sum("lon").alias("lons"),
            row_count().alias("fixes"),
            F.min("event_ms").alias("first_ms"),
            (F.min("step_ms") > MAX_FIX_DURATION_MS).alias("spans_gap"),
        )
    )


def _compute_cell_centroids(transitions: DataFrame) -> DataFrame:
    fix_count = F.sum("fixes")
    lat = F.sum("lats") / fix_count
    lon = F.sum("lons") / fix_count
    return transitions.groupBy(*_CELL_KEY).agg(
        lat.alias("lat"), lon.alias("lon"), fix_count.alias("fixes")
    )


def _detect_stops(transitions: DataFrame) -> DataFrame:
    """Find candidate stops per route, merging any that span several cells into the busiest cell."""
    cells = materialize(_compute_cell_centroids(transitions.where("is_standing")))
    cell_priority, neighbour_priority = (
        struct(f"{side}.fixes", f"{side}.node") for side in "ab"
    )
    return (
        proximity_join(cells, cells, ["route_id"], STOP_RADIUS_M, lit(True))
        .groupBy("route_id", "a.node", "a.lat", "a.lon")
        .agg(
            F.sum("b.fixes").alias("fixes"),
            every(cell_priority >= neighbour_priority).alias("is_busiest"),
        )
        .where(col("is_busiest") & (col("fixes") >= MIN_FIXES))
        .drop("is_busiest")
    )


def _build_edges(transitions: DataFrame, cells: DataFrame) -> DataFrame:
    """Build weighted edges for each route's directed (``one_way``) and undirected graphs."""
    sources = cells.select(
        "route_id", col("node").alias("source"), struct("*").alias("start")
    )
    penalty = when(every("spans_gap"), _GAP_PENALTY).otherwise(0)
    edges = (
        transitions.groupBy(*_CELL_KEY, "source")
        .agg(penalty.alias("penalty"))
        .join(cells, _CELL_KEY)
        .join(sources, ["route_id", "source"])
        .withColumn("cost", ceil(distance_m(place("start"), place())) + col("penalty"))
    )

    def make_edge(one_way: bool, source_col: str, target_col: str) -> Column:
        endpoints = col(source_col).alias("source"), col(target_col).alias("node")
        return struct(lit(one_way).alias("one_way"), *endpoints)

    forward_edges = [make_edge(one_way, "source", "node") for one_way in (True, False)]
    edge_variants = array(*forward_edges, make_edge(False, "node", "source"))
    return edges.select("route_id", "origin", "cost", inline(edge_variants))


def _with_distance_along(cells: DataFrame, transitions: DataFrame) -> DataFrame:
    """Add ``along_m``, each cell's distance from ``origin``. Loop routes use directed distances."""
    # Centre tiles on the origin so that a typical route converges in a single iteration.
    origins = cells.where(col("node") == col("origin"))
    costs = shortest_paths(
        _build_edges(transitions, cells),
        origins.withColumn("one_way", explode(lit([True, False]))),
        partial(cell_tile, centre="origin"),
        keys=["route_id", "origin", "one_way"],
    )
    undirected_cost = F.min("cost")
    directed_cost = F.max("cost")
    has_same_gap_count = int_divide(directed_cost, _GAP_PENALTY) == int_divide(
        undirected_cost, _GAP_PENALTY
    )
    distances = costs.groupBy(*_CELL_KEY).agg(
        (undirected_cost % _GAP_PENALTY).alias("shortest_m"),
        (
            when(has_same_gap_count, directed_cost).otherwise(undirected_cost)
            % _GAP_PENALTY
        ).alias("as_driven_m"),
    )
    detour_ratio = try_divide(F.sum("as_driven_m"), F.sum("shortest_m"))
    loop_flags = distances.groupBy("route_id").agg(
        is_true(detour_ratio >= MIN_LOOP_DETOUR).alias("is_loop")
    )
    along_m = when(col("is_loop"), col("as_driven_m")).otherwise(col("shortest_m"))
    return (
        join_aggregate(distances, loop_flags, ["route_id"])
        .select(*_CELL_KEY, along_m.alias("along_m"))
        .join(cells, _CELL_KEY)
    )


def _select_shape_points(cells: DataFrame, stops: DataFrame) -> DataFrame:
    """Select all stops, plus the busiest cell in each distance bucket that has no stop.

    On sparse routes averaging fewer than ``MIN_FIXES`` per cell, one fix is enough for a waypoint.
    """
    route_window = Window.partitionBy("route_id")
    has_enough_fixes = (col("fixes") >= MIN_FIXES) | (
        avg("fixes").over(route_window) < MIN_FIXES
    )
    coverage = F.sum("fixes").over(route_window) / col("route_fixes")
    point = struct("lat", "lon", "fixes")
    is_stop = is_true(col("halt.fixes") >= col("layover_fixes") * MIN_STATIONARY_RATIO)
    bucket_window = Window.partitionBy(
        "route_id", floor(col("along_m") / WAYPOINT_SPACING_M)
    )
    rank = row_number().over(
        bucket_window.orderBy(desc("is_stop"), desc("fixes"), "node")
    )
    return (
        cells.join(stops.select(*_CELL_KEY, point.alias("halt")), _CELL_KEY, "left")
        .withColumns(
            {
                "is_stop": is_stop,
                "is_backed": has_enough_fixes,
                "covered_share": coverage,
            }
        )
        .withColumn("rank", rank)
        .where(is_stop | ((col("rank") == 1) & col("is_backed")))
        .withColumn("point", when(is_stop, col("halt")).otherwise(point))
        .select("route_id", "along_m", "is_stop", "point.*", "covered_share")
    )


def _find_origins(transitions: DataFrame, stops: DataFrame) -> DataFrame:
    """Find each route's ``origin``, its stationary ``layover_fixes`` and total ``route_fixes``."""
    layovers = first_per_key(
        stops, ["route_id"], "at_terminal", desc("fixes"), "node"
    ).select(
        "route_id", col("node").alias("origin"), col("fixes").alias("layover_fixes")
    )
    departure = when(col("source") != col("node"), struct("first_ms", "source"))
    return (
        transitions.groupBy("route_id")
        .agg(
            F.min(departure)["source"].alias("departure"),
            F.sum("fixes").alias("route_fixes"),
        )
        .join(layovers, "route_id", "left")
        .withColumn("origin", coalesce("origin", "departure"))
        .where(isnotnull("origin"))
        .drop("departure")
    )


def infer_shapes(fixes: DataFrame, terminals: DataFrame) -> DataFrame:
    """Return each route's ordered shape points.

    Stops at a known terminal rank last when choosing the origin, so paths lead to the terminal.
    """
    transitions = materialize(_build_cell_transitions(fixes))
    stops = materialize(
        mark_inside(_detect_stops(transitions), terminals, "at_terminal")
    )
    cells = materialize(
        join_aggregate(
            _compute_cell_centroids(transitions),
            _find_origins(transitions, stops),
            ["route_id"],
        )
    )
    points = _select_shape_points(_with_distance_along(cells, transitions), stops)
    path_window = Window.partitionBy("route_id").orderBy("along_m", "lat", "lon")
    running_stop_count = count_if("is_stop").over(path_window).cast("int")
    return points.select(
        "route_id",
        row_number().over(path_window).alias("point_no"),
        "lat",
        "lon",
        "along_m",
        when(col("is_stop"), running_stop_count).alias("stop_no"),
        "fixes",
        "covered_share",
    )


def route_shape_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the path and ordered stops of each route from its buses' positions.

    Returns one row per shape point, with its distance from the origin (``along_m``) and number of
    supporting positions (``fixes``). Stops have a ``stop_no``. ``covered_share`` is the fraction of
    the route's fixes in cells reachable from the origin. ``is_scheduled`` and ``has_corridor`` are
    false for routes missing from the manually maintained tables, which have only an inferred shape.
    """
    terminals = read_fences(spark, data_dir, TERMINAL)
    shapes = infer_shapes(read_valid(spark, data_dir, BUSES), terminals)
    scheduled_routes = route_schedule_load(spark, data_dir).select(
        "route_id", "line_no"
    )
    corridors = read_fences(spark, data_dir, CORRIDOR).select("route_id", "fence_id")
    route_flags = (
        union_by_name([scheduled_routes, corridors])
        .groupBy("route_id")
        .agg(
            (count("line_no") > 0).alias("is_scheduled"),
            (count("fence_id") > 0).alias("has_corridor"),
        )
    )
    return shapes.join(route_flags, "route_id", "left").fillna(False)
