"""Multi-source shortest paths on graphs partitioned into tiles of bounded size.

Each iteration solves whole tiles in parallel and propagates improved costs across tile boundaries,
so the number of Spark jobs scales with the tiles on a path rather than its edges.
"""

import heapq
from collections import defaultdict
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from civiscope.operators.tasks import register_pickle_by_value
from civiscope.storage.workspace import materialize

register_pickle_by_value(__name__)

_EDGE_COLUMNS = ["source", "node", "cost"]


def shortest_paths(
    edges: DataFrame,
    origins: DataFrame,
    get_tile: Callable[[str], Column],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Return the minimum total ``cost`` to reach each ``node`` from any node in ``origins``.

    ``edges`` has BIGINT ``source``, ``node`` and a non-negative ``cost``; each value of ``keys``
    is a separate graph. ``get_tile`` maps a node column to its tile, and each tile's edges must
    fit in one task. Unreachable nodes are omitted.
    """
    tile_keys = [*keys, "tile"]
    node_keys = [*keys, "node"]
    tiled_edges = materialize(
        edges.where(col("source") != col("node"))
        .withColumn("tile", get_tile("source"))
        .select(*tile_keys, *_EDGE_COLUMNS)
    )
    node_tile = get_tile("node")
    zero_cost = lit(0).cast("bigint").alias("cost")
    best_costs = materialize(
        origins.select(*node_keys, zero_cost, lit(True).alias("unexplored"))
    )
    while not (frontier := best_costs.where("unexplored")).isEmpty():
        seeds = frontier.withColumns({"tile": node_tile, "source": col("node")}).drop(
            "unexplored"
        )
        candidate_costs = (
            tiled_edges.join(seeds.select(*tile_keys), tile_keys, "left_semi")
            .unionByName(seeds)
            .groupBy(*tile_keys)
            .applyInArrow(_run_dijkstra_on_tile, tiled_edges.drop("source").schema)
            .select(*node_keys, "cost", (node_tile != col("tile")).alias("unexplored"))
        )
        best_costs = materialize(
            best_costs.withColumn("unexplored", lit(False))
            .unionByName(candidate_costs)
            .groupBy(*node_keys)
            .agg(F.min(struct("cost", "unexplored")).alias("cheapest"))
            .select(*node_keys, "cheapest.*")
        )
    return best_costs.drop("unexplored")


def _run_dijkstra_on_tile(rows: pa.Table) -> pa.Table:
    """Run Dijkstra's algorithm on one tile. Self-loops encode seed nodes and their initial cost."""
    queue, adjacency = [], defaultdict(list)
    for source, node, cost in zip(*(rows[name].to_pylist() for name in _EDGE_COLUMNS)):
        if source == node:
            heapq.heappush(queue, (cost, node))
        else:
            adjacency[source].append((cost, node))
    best_costs = {}
    while queue:
        path_cost, node = heapq.heappop(queue)
        if node not in best_costs:
            best_costs[node] = path_cost
            for cost, neighbour in adjacency[node]:
                heapq.heappush(queue, (path_cost + cost, neighbour))
    key_columns = {
        name: pa.repeat(rows[name][0], len(best_costs))
        for name in rows.drop(_EDGE_COLUMNS).column_names
    }
    return pa.table(
        {**key_columns, "node": list(best_costs), "cost": list(best_costs.values())}
    )
