"""Grid-based bus traffic maps: speed heatmap, congestion hotspots and travel times."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_distinct,
    count_if,
    desc,
    explode,
    lit,
)

from civiscope.feeds import BUSES
from civiscope.functions.columns import int_divide, row_count, fraction_where
from civiscope.functions.geo import (
    cell_column,
    cell_id,
    cell_offset,
    cell_row,
    cell_tile,
    grid_cell,
)
from civiscope.functions.times import MINUTE_MS, hour_of_day
from civiscope.operators.components import connected_components
from civiscope.operators.frames import join_aggregate
from civiscope.operators.medians import aggregate_with_medians
from civiscope.operators.scans import Lag
from civiscope.operators.shortest_paths import shortest_paths
from civiscope.operators.timeline import Timeline
from civiscope.plans.transit.tracks import is_stationary
from civiscope.sources.history import read_valid
from civiscope.storage.workspace import materialize

HEATMAP_CELLS_PER_DEGREE = 200

HOTSPOT_CELLS_PER_DEGREE = 1_000
SLOW_SPEED_KMH = 20
MIN_HOTSPOT_FIXES = 3

NETWORK_CELLS_PER_DEGREE = 100
MAX_CROSSING_MS = 15 * MINUTE_MS

# Offsets to four of a cell's eight neighbours. Negating them gives the other four.
_FORWARD_NEIGHBOUR_OFFSETS = [
    cell_offset(0, 1),
    cell_offset(1, -1),
    cell_offset(1, 0),
    cell_offset(1, 1),
]


def _read_fixes_with_grid_cells(
    spark: SparkSession, data_dir: str, cells_per_degree: int
) -> DataFrame:
    return read_valid(spark, data_dir, BUSES).withColumns(grid_cell(cells_per_degree))


def speed_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate bus speeds by grid cell (about 500 m) and hour of day, with exact medians."""
    group_keys = ["cell_y", "cell_x", "hour_of_day"]
    fixes = _read_fixes_with_grid_cells(spark, data_dir, HEATMAP_CELLS_PER_DEGREE)
    fixes = fixes.withColumn("hour_of_day", hour_of_day("event_ms"))
    speed_stats = aggregate_with_medians(
        fixes,
        group_keys,
        medians={"median_speed_kmh": "speed_kmh"},
        aggregates=[
            row_count().alias("fixes"),
            avg("speed_kmh").alias("avg_speed_kmh"),
            fraction_where(is_stationary()).alias("standing_share"),
        ],
    )
    traffic_counts = (
        fixes.select(*group_keys, "bus_id", "route_id")
        .distinct()
        .groupBy(*group_keys)
        .agg(
            count_distinct("bus_id").alias("buses"),
            count_distinct("route_id").alias("routes"),
        )
    )
    return speed_stats.join(traffic_counts, group_keys).select(
        *group_keys,
        "fixes",
        "buses",
        "routes",
        "avg_speed_kmh",
        "median_speed_kmh",
        "standing_share",
    )


def slow_traffic_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster adjacent grid cells (about 100 m) with mostly low-speed fixes into hotspots."""
    fix_count, node = col("fixes"), col("node")
    slow_cells = materialize(
        _read_fixes_with_grid_cells(spark, data_dir, HOTSPOT_CELLS_PER_DEGREE)
        .groupBy("cell_y", "cell_x")
        .agg(
            row_count().alias("fixes"),
            count_if(col("speed_kmh") < SLOW_SPEED_KMH).alias("crawling"),
        )
        .where((fix_count >= MIN_HOTSPOT_FIXES) & (col("crawling") * 2 > fix_count))
        .withColumn("node", cell_id())
    )
    neighbour = explode(
        array(*(node + offset for offset in _FORWARD_NEIGHBOUR_OFFSETS))
    )
    edges = slow_cells.select(node.alias("a"), neighbour.alias("b")).join(
        slow_cells.select(node.alias("b")), "b", "left_semi"
    )
    cells = slow_cells.join(connected_components(edges), "node", "left").select(
        "cell_y", "cell_x", "fixes", coalesce("component", node).alias("hotspot")
    )
    hotspots = cells.groupBy("hotspot").agg(
        cell_row("hotspot").alias("hotspot_y"),
        cell_column("hotspot").alias("hotspot_x"),
        row_count().alias("hotspot_cells"),
        F.sum(fix_count).alias("hotspot_fixes"),
    )
    return join_aggregate(cells, hotspots, ["hotspot"]).drop("hotspot")


def network_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest travel time from the busiest grid cell (about 1 km) to every cell.

    Edges between adjacent cells are weighted by the mean time from a bus entering one cell to
    entering the next. ``travel_ms`` is null for cells unreachable through observed transitions.
    """
    fixes = _read_fixes_with_grid_cells(spark, data_dir, NETWORK_CELLS_PER_DEGREE)
    fixes = fixes.withColumn("node", cell_id())
    node, source = col("node"), col("source")
    crossing_ms = col("event_ms") - col("entered_ms")
    edges = (
        Timeline.of(fixes, ["bus_id"], ["event_ms", "msg_id"])
        .scan(source=Lag(node))
        .where(~node.eqNullSafe(source))
        .scan(entered_ms=Lag("event_ms"))
        .where(
            F.abs(node - source).isin(_FORWARD_NEIGHBOUR_OFFSETS)
            & crossing_ms.between(1, MAX_CROSSING_MS)
        )
        .rows.groupBy("source", "node")
        .agg(int_divide(F.sum(crossing_ms), row_count()).alias("cost"))
    )
    cell_counts = materialize(fixes.groupBy("node").count())
    busiest_cell = cell_counts.orderBy(desc("count"), "node").limit(1)
    centre = lit(next((row.node for row in busiest_cell.collect()), 0)).cast("bigint")
    travel_times = shortest_paths(
        edges, busiest_cell, partial(cell_tile, centre=centre)
    )
    return cell_counts.join(travel_times, "node", "left").select(
        cell_row(node).alias("cell_y"),
        cell_column(node).alias("cell_x"),
        col("cost").alias("travel_ms"),
    )
