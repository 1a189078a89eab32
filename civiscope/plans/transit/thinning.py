"""Downsample bus tracks for long-term storage using Douglas-Peucker simplification."""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_max,
    coalesce,
    col,
    cos,
    hypot,
    isnotnull,
    lit,
    percentile_approx,
    radians,
    sort_array,
    struct,
    try_divide,
    when,
)

from civiscope.feeds import BUSES
from civiscope.functions.columns import clamp
from civiscope.functions.geo import METRES_PER_DEGREE
from civiscope.operators.frames import join_aggregate, union_by_name
from civiscope.operators.scans import LastNonNull, Lag
from civiscope.operators.skew import split_off_large_groups
from civiscope.operators.tasks import register_pickle_by_value
from civiscope.operators.timeline import Timeline
from civiscope.rules import STALE_POSITION_MS
from civiscope.sources.history import read_valid
from civiscope.storage.workspace import materialize

register_pickle_by_value(__name__)

TOLERANCE_M = 50

_COLUMNS = ["msg_id", "bus_id", "event_ms", "lat", "lon"]
_SEGMENT_KEY = ["bus_id", "piece"]
_PLAIN_SPLITS = 12


def simplify_tracks(fixes: DataFrame) -> DataFrame:
    """Keep the fixes needed to approximate each track to within ``TOLERANCE_M``.

    Each task simplifies whole tracks. Tracks too large for a task's memory are first split with
    distributed aggregations, at the fixes Douglas-Peucker would choose, until the segments fit.
    """
    is_continuous = col("event_ms") - col("previous_ms") <= STALE_POSITION_MS
    timeline = (
        Timeline.of_events(fixes.select(*_COLUMNS), "bus_id")
        .scan(previous_ms=Lag("event_ms"))
        .scan(
            opening=LastNonNull(
                when(is_continuous, None).otherwise(struct("event_ms", "lat"))
            )
        )
    )
    points = timeline.rows.select(
        *_COLUMNS,
        col("opening.event_ms").alias("piece"),
        lit(False).alias("is_copy"),
        (col("lon") * METRES_PER_DEGREE * cos(radians("opening.lat"))).alias("x"),
        (col("lat") * METRES_PER_DEGREE).alias("y"),
    )
    if not timeline.hot.all_fit_in_memory:
        points = _split_oversized_segments(points).repartition(*_SEGMENT_KEY)
    elif timeline.hot:
        points = points.repartition(*_SEGMENT_KEY)
    return (
        points.sortWithinPartitions("bus_id", "event_ms", "piece")
        .withColumn("opens", col("event_ms") == col("piece"))
        .mapInArrow(_simplify_batches, points.select(*_COLUMNS).schema)
    )


def _split_oversized_segments(points: DataFrame) -> DataFrame:
    """Split segments until all fit in memory. ``piece`` is the time of a segment's first fix.

    On tracks such as spirals, splits are highly unbalanced. Segments still oversized after
    ``_PLAIN_SPLITS`` iterations are therefore also halved, which retains one extra fix per split.
    """
    completed = []
    for iteration in count():
        small_segments, oversized_segments = split_off_large_groups(
            materialize(points), _SEGMENT_KEY
        )
        completed.append(small_segments)
        if oversized_segments is None:
            return union_by_name(completed)
        points = _split_once(oversized_segments, also_halve=iteration >= _PLAIN_SPLITS)


def _split_once(points: DataFrame, also_halve: bool) -> DataFrame:
    """Split each segment at its farthest fix, including that fix on both sides.

    Segments already within tolerance are reduced to their two endpoints.
    """
    event_ms = col("event_ms")
    point = struct("event_ms", "x", "y")
    endpoints = points.groupBy(*_SEGMENT_KEY).agg(
        F.min(point).alias("a"), F.max(point).alias("b")
    )
    farthest = F.max(
        struct(
            _distance_to_segment_m().alias("offset_m"), (-event_ms).alias("backwards")
        )
    )
    median_split = [percentile_approx(event_ms, 0.5, 100)] if also_halve else []
    split_times = sort_array(
        array_distinct(array(-farthest["backwards"], *median_split))
    )
    segment_splits = (
        join_aggregate(points, endpoints, _SEGMENT_KEY)
        .groupBy(*_SEGMENT_KEY)
        .agg(
            when(farthest["offset_m"] > TOLERANCE_M, split_times).alias("cuts"),
            F.max(event_ms).alias("end_ms"),
        )
    )
    retained_points = join_aggregate(
        points, materialize(segment_splits), _SEGMENT_KEY
    ).where(isnotnull("cuts") | event_ms.isin(col("piece"), col("end_ms")))
    previous_split_ms = array_max(
        F.filter("cuts", lambda split_ms: split_ms < event_ms)
    )
    originals = retained_points.withColumn(
        "piece", coalesce(previous_split_ms, "piece")
    )
    boundary_copies = retained_points.where(
        array_contains("cuts", event_ms) & (event_ms > col("piece"))
    )
    boundary_copies = boundary_copies.withColumns(
        {"piece": event_ms, "is_copy": lit(True)}
    )
    return originals.unionByName(boundary_copies).select(*points.columns)


def _distance_to_segment_m() -> Column:
    """Return a point's distance in metres to the line segment between structs ``a`` and ``b``."""
    point_dx, point_dy = (col(axis) - col(f"a.{axis}") for axis in "xy")
    chord_dx, chord_dy = (col(f"b.{axis}") - col(f"a.{axis}") for axis in "xy")
    projection = try_divide(
        point_dx * chord_dx + point_dy * chord_dy,
        chord_dx * chord_dx + chord_dy * chord_dy,
    )
    fraction = clamp(projection, 0, 1)
    return hypot(point_dx - fraction * chord_dx, point_dy - fraction * chord_dy)


def _simplify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Simplify the segments in each Arrow batch, buffering the last one until it is complete."""
    buffered_batches = []
    for batch in batches:
        table = pa.Table.from_batches([*buffered_batches, batch])
        last_segment_start = np.flatnonzero(table["opens"].to_numpy())[-1]
        yield from _simplify(table[:last_segment_start])
        buffered_batches = table[last_segment_start:].to_batches()
    if buffered_batches:
        yield from _simplify(pa.Table.from_batches(buffered_batches))


def _simplify(segments: pa.Table) -> list[pa.RecordBatch]:
    is_start = segments["opens"].to_numpy()
    points = segments["x"].to_numpy() + 1j * segments["y"].to_numpy()
    keep_mask = (
        _douglas_peucker_mask(points, is_start | np.roll(is_start, -1))
        & ~segments["is_copy"].to_numpy()
    )
    return segments.select(_COLUMNS).filter(keep_mask).to_batches()


def _douglas_peucker_mask(points: np.ndarray, is_endpoint: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the points to keep, for polylines encoded as complex numbers.

    Each iteration splits every segment that exceeds the tolerance.
    """
    keep_mask = is_endpoint.copy()
    pending_idx = np.flatnonzero(~is_endpoint)
    while pending_idx.size:
        kept_idx = np.flatnonzero(keep_mask)
        segment_idx = np.searchsorted(kept_idx, pending_idx)
        start = points[kept_idx[segment_idx - 1]]
        offset = points[pending_idx] - start
        chord = points[kept_idx[segment_idx]] - start
        fraction = np.clip((offset / np.where(chord == 0, 1, chord)).real, 0, 1)
        distance = np.abs(offset - fraction * chord)
        max_distance = np.zeros(len(kept_idx))
        np.maximum.at(max_distance, segment_idx, distance)
        exceeds_tolerance = max_distance[segment_idx] > TOLERANCE_M
        farthest = np.flatnonzero(
            exceeds_tolerance & (distance == max_distance[segment_idx])
        )
        keep_mask[
            pending_idx[
                farthest[np.unique(segment_idx[farthest], return_index=True)[1]]
            ]
        ] = True
        pending_idx = pending_idx[exceeds_tolerance & ~keep_mask[pending_idx]]
    return keep_mask


def bus_track_thinning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep only the fixes needed to approximate every bus track to within 50 metres."""
    return simplify_tracks(read_valid(spark, data_dir, BUSES))
