"""Connected components by repeated local contraction.

Each task contracts a bounded block of edges into local components. Nodes shared between blocks
connect those components, forming a much smaller graph that is contracted recursively.
"""

from collections.abc import Iterator, Sequence
from itertools import batched

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_min, coalesce, col, collect_set, explode, size

from civiscope.operators.tasks import register_pickle_by_value
from civiscope.storage.workspace import materialize

register_pickle_by_value(__name__)

_ARROW_BATCHES_PER_BLOCK = 50


def connected_components(edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Label each ``node`` with the smallest node id in its ``component``.

    ``edges`` is undirected, with BIGINT endpoints ``a`` and ``b``; each value of ``keys`` is a
    separate graph. Fewer passes are needed when neighbouring nodes have similar ids.
    """
    endpoints = edges.select(*keys, "a", "b")
    schema = endpoints.toDF(*keys, "node", "root").schema
    nodes = materialize(
        endpoints.repartitionByRange(*endpoints.columns)
        .sortWithinPartitions(*endpoints.columns)
        .mapInPandas(_contract_blocks, schema)
        .groupBy(*keys, "node")
        .agg(collect_set("root").alias("roots"))
        .withColumn("component", array_min("roots"))
    )
    labels = nodes.drop("roots")
    boundary_nodes = nodes.where(size("roots") > 1)
    if boundary_nodes.isEmpty():
        return labels
    component_edges = (
        boundary_nodes.select(
            *keys, col("component").alias("a"), explode("roots").alias("b")
        )
        .where(col("a") != col("b"))
        .distinct()
    )
    merged = connected_components(component_edges, keys).toDF(
        *keys, "component", "merged"
    )
    relabelled = labels.join(merged, [*keys, "component"], "left")
    return relabelled.select(
        *keys, "node", coalesce("merged", "component").alias("component")
    )


def _contract_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for block_batches in batched(batches, _ARROW_BATCHES_PER_BLOCK):
        block = pd.concat(block_batches)
        keys = list(block.columns.drop(["a", "b"]))
        endpoints = block.melt(keys, ["a", "b"], value_name="node")[[*keys, "node"]]
        node_indices = endpoints.groupby([*keys, "node"], sort=True).ngroup().to_numpy()
        nodes = endpoints.iloc[np.unique(node_indices, return_index=True)[1]]
        roots = label_components(*node_indices.reshape(2, -1), len(nodes))
        yield nodes.assign(root=nodes["node"].to_numpy()[roots])


def label_components(a: np.ndarray, b: np.ndarray, num_nodes: int) -> np.ndarray:
    """Label nodes ``0 .. num_nodes - 1`` with the smallest node reachable via edges ``a``-``b``."""
    roots = np.arange(num_nodes)
    while (roots[a] != roots[b]).any():
        np.minimum.at(
            roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
