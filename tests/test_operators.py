"""Compare the generic operators with plain Python references, focusing on hot-key handling."""

import random
import statistics
from dataclasses import replace
from itertools import combinations
from operator import itemgetter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from civiscope.functions.columns import int_divide, row_count
from civiscope.operators.arrival_order import arrival_block, with_running_max
from civiscope.operators.components import connected_components
from civiscope.operators.geofence import mark_inside
from civiscope.operators.medians import aggregate_with_medians
from civiscope.operators.proximity import proximity_join
from civiscope.operators.scans import (
    Lead,
    LastNonNull,
    Lag,
    RowNumber,
    RunningMax,
    RunningMin,
    RunningSum,
    RunNumber,
)
from civiscope.operators.shortest_paths import shortest_paths
from civiscope.operators.skew import MIN_HOT_ROWS_SETTING
from civiscope.operators.spacing import throttle_rows
from civiscope.operators.timeline import Timeline
from civiscope.sources.history import ROUTE_FENCES, SCHEMAS
from tests import brute_force
from tests.support import assert_same_rows, column, make_fix, settings

SKEWED_SCHEMA = "key STRING, msg_id BIGINT, event_ms BIGINT, value BIGINT"


def make_skewed_rows(seed: int) -> list[dict]:
    rng = random.Random(seed)
    return [
        {
            "key": rng.choice(["hot", "hot", "warm", f"cold-{rng.randrange(30)}"]),
            "msg_id": msg_id,
            "event_ms": rng.choice(
                [msg_id, msg_id, 150, rng.randrange(-50, msg_id + 1)]
            ),
            "value": None if 100 < msg_id < 220 else rng.choice([None, *range(-3, 4)]),
        }
        for msg_id in range(400)
    ]


def apply_all_scans(timeline: Timeline):
    value = F.col("value")
    return (
        timeline.scan(before=Lag(value), after=Lead(value), most=RunningMax(value))
        .scan(known=LastNonNull(value), least=RunningMin(value))
        .scan(run=RunNumber(value == F.col("before")))
        .where(value.isNotNull())
        .scan(total=RunningSum(value), number=RowNumber(), kept_before=Lag("msg_id"))
        .rows
    )


def test_hot_key_slicing_preserves_window_function_results(spark, sliced):
    df = spark.createDataFrame(make_skewed_rows(1), SKEWED_SCHEMA)
    order_cols = ["event_ms", "msg_id"]
    timeline = Timeline.of(df, ["key"], order_cols)
    assert len(timeline.hot.hashes) == 2
    unsliced_timeline = Timeline.of(
        df, ["key"], order_cols, replace(timeline.hot, hashes=())
    )
    assert_same_rows(apply_all_scans(timeline), apply_all_scans(unsliced_timeline))


def test_event_deduplication_keeps_latest_arrival(spark, sliced):
    rows = make_skewed_rows(2)
    timeline = Timeline.of_events(spark.createDataFrame(rows, SKEWED_SCHEMA), "key")
    assert_same_rows(timeline.rows, brute_force.deduplicate(rows, "key"))


@pytest.mark.parametrize(
    "event_ms", ["id", "0"], ids=["one busy device", "a storm of copies"]
)
def test_hot_key_is_distributed_across_tasks(spark, event_ms):
    conf = {
        MIN_HOT_ROWS_SETTING: "1000",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    df = spark.range(90_000).selectExpr(
        "IF(id % 3 = 0, -1, id % 5000) AS key",
        "id AS msg_id",
        f"{event_ms} AS event_ms",
    )
    with settings(spark, conf):
        timeline = Timeline.of(df.repartition("key"), ["key"], ["event_ms", "msg_id"])
        numbered = timeline.scan(number=RowNumber()).rows
        stats = (
            numbered.groupBy(spark_partition_id())
            .agg(row_count(), F.max("number"))
            .collect()
        )
    assert max(size for _, size, _ in stats) < 9_000
    assert max(row_number for _, _, row_number in stats) == 30_000


def test_medians_are_exact_for_hot_keys(spark, sliced):
    rows = make_skewed_rows(3)
    medians = {"middle_id": "msg_id", "middle_ms": "event_ms"}
    result = aggregate_with_medians(
        spark.createDataFrame(rows, SKEWED_SCHEMA),
        ["key"],
        medians,
        [row_count().alias("size")],
    )
    expected = [
        {"key": key, "size": len(group)}
        | {
            name: statistics.median(map(itemgetter(col), group))
            for name, col in medians.items()
        }
        for key, group in brute_force.group_by(rows, itemgetter("key")).items()
    ]
    assert_same_rows(result, expected)


def test_throttling_is_greedy_for_hot_and_regular_keys(spark, sliced):
    rows = make_skewed_rows(4)
    last_emitted_ms = {}
    expected = []
    for row in rows:
        previous_ms = last_emitted_ms.get(row["key"])
        if previous_ms is None or row["event_ms"] - previous_ms >= 25:
            expected.append(row | {"since_ms": previous_ms})
            last_emitted_ms[row["key"]] = row["event_ms"]
    df = spark.createDataFrame(rows, SKEWED_SCHEMA)
    assert_same_rows(throttle_rows(df, ["key"], "msg_id", 25), expected)


def test_proximity_join_matches_across_pole_antimeridian_and_equator(spark):
    rng = random.Random(5)
    coords = [
        coord
        for _ in range(60)
        for coord in [
            (90 - rng.uniform(0, 0.003), rng.uniform(-180, 180)),
            (
                rng.uniform(-0.002, 0.002),
                rng.choice([1, -1]) * (180 - rng.uniform(0, 0.003)),
            ),
            (rng.uniform(-0.003, 0.003), rng.uniform(-0.003, 0.003)),
        ]
    ]
    points = [
        {"id": index, "lat": lat, "lon": lon} for index, (lat, lon) in enumerate(coords)
    ]
    df = spark.createDataFrame(points)
    pairs = proximity_join(df, df, [], 200, F.col("a.id") < F.col("b.id"))
    assert sorted(pairs.select("a.id", "b.id").collect()) == [
        (a["id"], b["id"])
        for a, b in combinations(points, 2)
        if brute_force.great_circle_distance_m(a, b) < 200
    ]


def test_geofence_includes_boundary_and_excludes_concavity(spark):
    vertices = [(0.0, 0.0), (0.0, 4.0), (2.0, 4.0), (1.0, 2.0), (2.0, 0.0)]
    rings = {
        "as drawn": vertices,
        "reversed and closed": [*vertices, vertices[0]][::-1],
    }
    inside = [
        (0.5, 2.0),
        (1.0, 1.0),
        (1.0, 2.0),
        (0.0, 1.0),
        (2.0, 4.0),
        (1.5, 3.0),
        (1.0, 0.0),
    ]
    outside = [(1.5, 2.0), (2.0, 2.0), (1.0, -1.0), (0.0, 5.0), (-0.001, 1.0)]
    geofences = spark.createDataFrame(
        [(1, route, "CORRIDOR", ring) for route, ring in rings.items()],
        SCHEMAS[ROUTE_FENCES],
    )
    fixes = spark.createDataFrame(
        [
            (route, *point)
            for route in [*rings, "unfenced"]
            for point in inside + outside
        ],
        "route_id STRING, lat DOUBLE, lon DOUBLE",
    )
    result = mark_inside(fixes, geofences, "inside").where("inside")
    expected = sorted((route, *point) for route in rings for point in inside)
    assert column(result, "route_id", "lat", "lon") == expected


def test_connected_components_labels_long_chains_across_partitions(spark):
    nodes = random.Random(6).sample(range(1_000), 300)
    chains = [nodes[:200], nodes[200:298], nodes[298:]]
    edges = [edge for chain in chains for edge in zip(chain, chain[1:])]
    conf = {"spark.sql.shuffle.partitions": "4", "spark.sql.adaptive.enabled": "false"}
    with settings(spark, conf):
        labels = connected_components(
            spark.createDataFrame(edges, "a BIGINT, b BIGINT")
        ).collect()
    assert sorted(labels) == sorted(
        (node, min(chain)) for chain in chains for node in chain
    )


def test_shortest_paths_cross_tiles_in_both_directions(spark):
    rng = random.Random(7)
    edges = {
        (rng.randrange(40), rng.randrange(40)): rng.randrange(50) for _ in range(110)
    }
    origin = next(iter(edges))[0]
    edges_df = spark.createDataFrame(
        [(*edge, cost) for edge, cost in edges.items()],
        "source BIGINT, node BIGINT, cost BIGINT",
    )
    origins_df = spark.createDataFrame([(origin,)], "node BIGINT")
    costs = shortest_paths(edges_df, origins_df, lambda node: int_divide(node, 14))
    assert dict(costs.collect()) == brute_force.compute_shortest_path_costs(
        edges, origin
    )


def test_running_max_propagates_across_all_null_blocks(spark):
    rows = make_skewed_rows(8)
    max_by_key = {}
    expected = []
    for row in rows:
        non_null = [
            x for x in (max_by_key.get(row["key"]), row["value"]) if x is not None
        ]
        max_by_key[row["key"]] = max(non_null, default=None)
        expected.append(row | {"most": max_by_key[row["key"]]})
    df = spark.createDataFrame(rows, SKEWED_SCHEMA)
    assert_same_rows(with_running_max(df, "most", F.col("value"), ["key"], 8), expected)


@pytest.mark.parametrize("msg_id", ["id", "id * 20000000", "IF(id = 0, -4e18, id)"])
def test_arrival_blocks_adapt_to_id_density(spark, msg_id):
    df = spark.range(20_000).selectExpr(f"bigint({msg_id}) AS msg_id")
    block_sizes = column(df.groupBy(arrival_block(df, 1_000)).count(), "count")
    assert len(block_sizes) < 50 and max(block_sizes) <= 1_000


def test_dense_proximity_join_is_distributed_across_tasks_without_losing_pairs(spark):
    rng = random.Random(9)
    offsets_m = sorted(rng.uniform(0, 300) for _ in range(3_000))
    fixes = [make_fix("B", index, north_m) for index, north_m in enumerate(offsets_m)]
    dense_df = spark.createDataFrame(fixes).select("event_ms", "lat", "lon")
    join_condition = F.col("a.event_ms") < F.col("b.event_ms")
    with settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        pairs = proximity_join(
            dense_df, dense_df, [], 200, join_condition, may_be_dense=True
        )
        task_sizes = [
            size for _, size in pairs.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(task_sizes) == sum(b - a < 200 for a, b in combinations(offsets_m, 2))
    assert max(task_sizes) < sum(task_sizes) / 4
