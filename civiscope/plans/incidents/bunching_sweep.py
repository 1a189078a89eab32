"""Bunching timers for routes with few buses: one shuffle, then one pass over the sorted GPS fixes.

A task holds one Arrow batch at a time, along with the current route's last positions and timers.
"""

from collections.abc import Iterator, Sequence
from itertools import batched, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, least, lit, when
from pyspark.sql.pandas.types import from_arrow_schema

from civiscope.functions.geo import EARTH_RADIUS_M
from civiscope.operators.frames import union_by_name
from civiscope.operators.ranking import deduplicate_by_arrival
from civiscope.operators.tasks import register_pickle_by_value
from civiscope.rules import BUNCHING_MS, NEAR_M, STALE_POSITION_MS

register_pickle_by_value(__name__)

# Input row kinds, in the order they must be processed within a route.
_TIMER, _KNOWN_POSITION, _NEW_FIX = range(3)

_INPUT_COLUMNS = [
    "route_id",
    "kind",
    "bus_id",
    "other_bus_id",
    "msg_id",
    "event_ms",
    "lat",
    "lon",
]
_OUTPUT_SCHEMA = pa.schema(
    {
        "route_id": pa.string(),
        "bus_id": pa.string(),
        "other_bus_id": pa.string(),
        "msg_id": pa.int64(),
        "event_ms": pa.int64(),
        "distance_m": pa.float64(),
        "since_ms": pa.int64(),
        "is_ongoing": pa.bool_(),
    }
)
_OUTPUT_BATCH_ROWS = 10_000
_HISTORY_SCHEMA = pa.schema(
    {
        "route_id": pa.string(),
        "bus_id": pa.string(),
        "other_bus_id": pa.string(),
        "seq": pa.int64(),
        "msg_id": pa.int64(),
        "event_ms": pa.int64(),
        "distance_m": pa.float64(),
        "parts": pa.bool_(),
    }
)
_SEQS_PER_SLICE = 2**40


def in_arrival_order(
    fixes: DataFrame, known_positions: DataFrame, active_timers: DataFrame
) -> DataFrame:
    timers = active_timers.withColumnsRenamed(
        {"bus_a": "bus_id", "bus_b": "other_bus_id"}
    )
    dfs_by_kind = {_TIMER: timers, _KNOWN_POSITION: known_positions, _NEW_FIX: fixes}
    rows = union_by_name(
        df.withColumn("kind", lit(kind)) for kind, df in dfs_by_kind.items()
    )
    return _sweep_routes(
        rows.fillna(0, ["msg_id"]).repartition("route_id"), ["kind", "msg_id"]
    )


def in_event_order(fixes: DataFrame) -> DataFrame:
    deduplicated = deduplicate_by_arrival(
        fixes.repartition("route_id"), ["route_id", "event_ms", "bus_id"]
    )
    rows = deduplicated.withColumns({"kind": lit(_NEW_FIX), "other_bus_id": lit("")})
    return _sweep_routes(rows, ["event_ms", "msg_id"])


def build_pair_history(
    fixes: DataFrame, known_positions: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Return each bus pair's close sightings and separations. Both inputs need a ``slice`` column."""
    dfs_by_kind = {_KNOWN_POSITION: known_positions, _NEW_FIX: fixes}
    rows = union_by_name(
        df.withColumn("kind", lit(kind)) for kind, df in dfs_by_kind.items()
    )
    sorted_rows = rows.repartition("slice").sortWithinPartitions(
        "slice", "route_id", "kind", *order_by
    )
    bus_id = col("bus_id")
    other_bus_id = col("other_bus_id")
    return sorted_rows.mapInArrow(
        _sweep_slices, from_arrow_schema(_HISTORY_SCHEMA)
    ).select(
        "route_id",
        least(bus_id, other_bus_id).alias("bus_a"),
        greatest(bus_id, other_bus_id).alias("bus_b"),
        "seq",
        "msg_id",
        when(~col("parts"), col("event_ms")).alias("event_ms"),
        (bus_id < other_bus_id).alias("is_by_a"),
        "distance_m",
        "parts",
    )


def _sweep_routes(
    partitioned_by_route: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    sorted_rows = partitioned_by_route.select(*_INPUT_COLUMNS).sortWithinPartitions(
        "route_id", *order_by
    )
    return sorted_rows.mapInArrow(_sweep_batches, from_arrow_schema(_OUTPUT_SCHEMA))


def _sweep_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    routes = groupby(
        _iter_route_chunks(batches), key=lambda chunk: chunk["route_id"][0]
    )
    timer_starts = (
        start
        for route_id, chunks in routes
        for start in _iter_timer_starts(route_id, chunks)
    )
    for rows in batched(timer_starts, _OUTPUT_BATCH_ROWS):
        yield pa.record_batch(list(zip(*rows)), schema=_OUTPUT_SCHEMA)


def _sweep_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunks = (
        rows[run]
        for rows in _iter_route_chunks(batches)
        for run in _iter_label_runs(rows["slice"])
    )
    slices = groupby(
        chunks, key=lambda chunk: (int(chunk["slice"][0]), chunk["route_id"][0])
    )
    for (slice_id, _), slice_chunks in slices:
        yield from _iter_history_batches(
            slice_chunks, first_seq=slice_id * _SEQS_PER_SLICE + 1
        )


def _iter_label_runs(labels: np.ndarray) -> Iterator[slice]:
    """Yield an index slice for each run of equal labels. Labels must be non-negative."""
    boundaries = np.flatnonzero(np.diff(labels, prepend=-1, append=-1))
    return (slice(start, stop) for start, stop in pairwise(boundaries.tolist()))


def _iter_route_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        columns = [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        rows = np.asarray(np.rec.fromarrays(columns, names=batch.schema.names))
        for route_run in _iter_label_runs(
            batch["route_id"].dictionary_encode().indices.to_numpy()
        ):
            yield rows[route_run]


def _iter_timer_starts(route_id: str, chunks: Iterator[np.ndarray]) -> Iterator[tuple]:
    """Yield one route's alerts, followed by the timers that are still active."""
    timers, known_positions = {}, None
    for chunk in chunks:
        is_timer = chunk["kind"] == _TIMER
        for timer in chunk[is_timer]:
            timers[frozenset([timer["bus_id"], timer["other_bus_id"]])] = timer[
                "event_ms"
            ]
        if is_timer.all():
            continue
        fixes = (
            chunk[~is_timer]
            if known_positions is None
            else np.concatenate([known_positions, chunk])
        )
        latest_idx = _latest_fix_indexes(fixes)
        yield from (
            (route_id, *alert, False)
            for alert in _iter_alerts(fixes, latest_idx, timers)
        )
        known_positions = _last_positions(fixes, latest_idx)
    for pair, started_ms in timers.items():
        yield route_id, *sorted(pair), None, started_ms, None, None, True


def _iter_history_batches(
    chunks: Iterator[np.ndarray], first_seq: int
) -> Iterator[pa.RecordBatch]:
    """Yield one slice's close sightings and, per pair, the first of each run of distant ones."""
    known_positions = None
    for chunk in chunks:
        fixes = (
            chunk
            if known_positions is None
            else np.concatenate([known_positions, chunk])
        )
        latest_idx = _latest_fix_indexes(fixes)
        observer_idx, other_idx, pair_ids = _sightings_by_pair(fixes, latest_idx)
        distances = _distances_m(fixes, observer_idx, other_idx)
        is_close = distances < NEAR_M
        output_idx = np.flatnonzero(
            is_close | (np.diff(pair_ids * 2 + is_close, prepend=-1) != 0)
        )
        observer_fixes = fixes[observer_idx[output_idx]]
        sightings = {
            **{
                name: observer_fixes[name]
                for name in ("route_id", "bus_id", "msg_id", "event_ms")
            },
            "other_bus_id": fixes["bus_id"][other_idx[output_idx]],
            "seq": first_seq + output_idx,
            "distance_m": distances[output_idx],
            "parts": ~is_close[output_idx],
        }
        yield from pa.table(sightings, schema=_HISTORY_SCHEMA).to_batches(
            _OUTPUT_BATCH_ROWS
        )
        known_positions = _last_positions(fixes, latest_idx)
        first_seq = first_seq + len(observer_idx)


def _last_positions(fixes: np.ndarray, latest_idx: np.ndarray) -> np.ndarray:
    known_positions = fixes[latest_idx[-1]]
    known_positions["kind"] = _KNOWN_POSITION
    return known_positions


def _latest_fix_indexes(fixes: np.ndarray) -> np.ndarray:
    """Return a (fix, bus) matrix with the index of each bus's latest fix so far, or -1 if none."""
    bus_codes = (
        pa.array(fixes["bus_id"].tolist()).dictionary_encode().indices.to_numpy()
    )
    is_same_bus = bus_codes[:, None] == np.arange(bus_codes.max() + 1)
    return np.maximum.accumulate(
        np.where(is_same_bus, np.arange(len(fixes))[:, None], -1)
    )


def _iter_alerts(
    fixes: np.ndarray, latest_idx: np.ndarray, timers: dict
) -> Iterator[tuple]:
    """Yield alerts from each pair's runs of sightings, updating ``timers`` in place."""
    bus_ids = fixes["bus_id"]
    event_times = fixes["event_ms"]
    observer_idx, other_idx, pair_ids = _sightings_by_pair(fixes, latest_idx)
    distances = _distances_m(fixes, observer_idx, other_idx)
    is_close = distances < NEAR_M
    for run in _iter_label_runs(pair_ids * 2 + is_close):
        pair = frozenset(
            [bus_ids[observer_idx[run.start]], bus_ids[other_idx[run.start]]]
        )
        if not is_close[run.start]:
            timers.pop(pair, None)
            continue
        running_max_ms = np.maximum.accumulate(event_times[observer_idx[run]])
        while (
            since_ms := timers.setdefault(pair, running_max_ms[0])
        ) + BUNCHING_MS <= running_max_ms[-1]:
            alert_idx = run.start + running_max_ms.searchsorted(since_ms + BUNCHING_MS)
            fix = fixes[observer_idx[alert_idx]]
            other_bus_id = bus_ids[other_idx[alert_idx]]
            yield fix["bus_id"], other_bus_id, fix["msg_id"], fix[
                "event_ms"
            ], distances[alert_idx], since_ms
            timers[pair] = fix["event_ms"]


def _sightings_by_pair(fixes: np.ndarray, latest_idx: np.ndarray) -> list[np.ndarray]:
    """Return both fix indexes and the bus pair ID of each fresh sighting, sorted by pair."""
    event_times = fixes["event_ms"]
    is_other_bus = (latest_idx >= 0) & (latest_idx < np.arange(len(fixes))[:, None])
    is_fresh = (
        np.abs(event_times[latest_idx] - event_times[:, None]) <= STALE_POSITION_MS
    )
    observer_idx, other_bus = np.nonzero(
        is_other_bus & is_fresh & (fixes["kind"] == _NEW_FIX)[:, None]
    )
    observer_bus = latest_idx.argmax(axis=1)[observer_idx]
    pair_ids = np.minimum(observer_bus, other_bus) * latest_idx.shape[1] + np.maximum(
        observer_bus, other_bus
    )
    sort_idx = np.argsort(pair_ids, kind="stable")
    return [
        values[sort_idx]
        for values in (observer_idx, latest_idx[observer_idx, other_bus], pair_ids)
    ]


def _distances_m(
    fixes: np.ndarray, observer_idx: np.ndarray, other_idx: np.ndarray
) -> np.ndarray:
    lat = fixes["lat"]
    lon = fixes["lon"]
    cos_lat = np.cos(np.radians(fixes["lat"]))
    hav_lat, hav_lon = (
        np.sin(np.radians(axis[other_idx] - axis[observer_idx]) / 2) ** 2
        for axis in (lat, lon)
    )
    half_chords = np.sqrt(
        hav_lat + cos_lat[observer_idx] * cos_lat[other_idx] * hav_lon
    )
    return 2 * EARTH_RADIUS_M * np.arcsin(np.minimum(half_chords, 1))
