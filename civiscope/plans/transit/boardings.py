"""Passenger boarding locations, inferred from changes in bus occupancy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, greatest, lit

from civiscope.feeds import BUSES
from civiscope.functions.geo import grid_cell
from civiscope.operators.ranking import top_n_per_key
from civiscope.plans.transit.tracks import MAX_FIX_DURATION_MS, occupancy, compute_steps
from civiscope.sources.history import read_valid

CELLS_PER_DEGREE = 500
HOTSPOTS_PER_ROUTE = 5


def boarding_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each route's top five grid cells by boardings, to support stop planning.

    An occupancy change between two GPS fixes at most two minutes apart is attributed to the later
    fix's cell (about 200 metres wide). ``boarded`` and ``alighted`` are measured in full busloads.
    """
    change_pct = occupancy() - occupancy("before.occupancy_pct")
    is_comparable = col("same_route") & (col("step_ms") <= MAX_FIX_DURATION_MS)
    cells = (
        compute_steps(read_valid(spark, data_dir, BUSES))
        .rows.where(is_comparable & ~col("too_fast") & (change_pct != 0))
        .withColumns(grid_cell(CELLS_PER_DEGREE))
        .groupBy("route_id", "cell_y", "cell_x")
        .agg(
            avg("lat").alias("lat"),
            avg("lon").alias("lon"),
            (F.sum(greatest(change_pct, lit(0))) / 100).alias("boarded"),
            (F.sum(greatest(-change_pct, lit(0))) / 100).alias("alighted"),
        )
        .where(col("boarded") > 0)
    )
    order_by = [desc("boarded"), "cell_y", "cell_x"]
    return top_n_per_key(cells, ["route_id"], order_by, HOTSPOTS_PER_ROUTE, "position")
