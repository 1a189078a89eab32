"""Row-by-row reference implementations for jobs that are hard to express in SQL."""

import heapq
import json
import math
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

from civiscope.feeds import Feed
from tests.support import MINUTE, query

in_event_order = itemgetter("event_ms", "msg_id")


def group_by(rows: Iterable[dict], key: Callable) -> dict[object, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def read_valid_fixes(data_dir: str) -> list[dict]:
    return query(data_dir, "SELECT * FROM _valid_fixes ORDER BY msg_id")


def deduplicate(rows: list[dict], *key_cols: str) -> list[dict]:
    """Return the last row received for each key and event time, in event order."""
    latest = {
        itemgetter(*key_cols, "event_ms")(row): row
        for row in sorted(rows, key=in_event_order)
    }
    return sorted(latest.values(), key=in_event_order)


def great_circle_distance_m(first: dict, second: dict) -> float:
    """Return the great-circle distance in metres, computed from the chord length."""

    def to_unit_vector(row: dict) -> tuple[float, float, float]:
        lat = math.radians(row["lat"])
        lon = math.radians(row["lon"])
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return 12_742_000 * math.asin(
        min(1, math.dist(to_unit_vector(first), to_unit_vector(second)) / 2)
    )


def _iter_pair_observations(fixes: list[dict]) -> Iterator[dict]:
    for route_fixes in group_by(fixes, itemgetter("route_id")).values():
        latest_by_bus = {}
        for fix in route_fixes:
            latest_by_bus.pop(fix["bus_id"], None)
            yield from (
                fix
                | {
                    "other_bus_id": bus_id,
                    "distance_m": great_circle_distance_m(fix, other),
                }
                for bus_id, other in latest_by_bus.items()
                if abs(fix["event_ms"] - other["event_ms"]) <= 10 * MINUTE
            )
            latest_by_bus[fix["bus_id"]] = fix


def detect_bunching(fixes: list[dict]) -> Iterator[dict]:
    """Yield the bus pair observations that trigger an alert, processing fixes in input order."""

    def pair_key(obs: dict) -> tuple:
        return obs["route_id"], frozenset([obs["bus_id"], obs["other_bus_id"]])

    for history in group_by(_iter_pair_observations(fixes), pair_key).values():
        for is_close, run in groupby(history, lambda obs: obs["distance_m"] < 200):
            since_ms = next(run)["event_ms"]
            for obs in run:
                if is_close and obs["event_ms"] >= since_ms + 5 * MINUTE:
                    yield obs | {"since_ms": since_ms}
                    since_ms = obs["event_ms"]


def build_bunching_alerts(data_dir: str) -> list[dict]:
    template = (
        "Bus bunching detected on route {route_id} between {bus_id} and {other_bus_id} "
        "with no more than {distance_m:.1f}m separation."
    )
    return [
        {name: obs[name] for name in ("msg_id", "other_bus_id", "event_ms")}
        | {
            "alert_type": "BUS_BUNCHING",
            "severity": "WARNING",
            "message": template.format(**obs),
        }
        | {"location": f"Route {obs['route_id']}"}
        for obs in detect_bunching(read_valid_fixes(data_dir))
    ]


def parse_json_object(payload: str | None) -> dict | None:
    try:
        value = json.loads(payload or "")
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def decoded(data_dir: str, feed: Feed) -> Iterator[dict]:
    """Decode a feed's raw messages into rows of its history table."""
    python_types = {
        "STRING": [str],
        "DOUBLE": [int, float],
        "INT": [int],
        "BIGINT": [int],
    }
    for message in query(
        data_dir, f"SELECT * FROM raw_messages WHERE topic = '{feed.topic}'"
    ):
        body = parse_json_object(message["payload"]) or {}
        yield {"msg_id": message["msg_id"]} | {
            column: body[field]
            for column, (field, sql_type) in feed.fields.items()
            if type(body.get(field)) in python_types[sql_type]
            and (sql_type != "INT" or abs(body[field]) < 2**31)
        }


def smooth_aqi(readings: list[dict]) -> Iterator[dict]:
    for series in group_by(
        deduplicate(readings, "sensor_id"), itemgetter("sensor_id")
    ).values():
        ewma = series[0]["aqi"]
        prev_ms = series[0]["event_ms"]
        for row in series:
            decay = 0.5 ** ((row["event_ms"] - prev_ms) / (10 * MINUTE))
            ewma = decay * ewma + (1 - decay) * row["aqi"]
            prev_ms = row["event_ms"]
            reading = {name: row[name] for name in ("sensor_id", "event_ms", "aqi")}
            yield reading | {"smoothed_aqi": ewma}


def compute_shortest_path_costs(edges: dict[tuple, int], origin) -> dict:
    costs, queue = {}, [(0, origin)]
    while queue:
        cost, node = heapq.heappop(queue)
        if costs.setdefault(node, cost) == cost:
            for (source, target), weight in edges.items():
                if source == node and target not in costs:
                    heapq.heappush(queue, (cost + weight, target))
    return costs


def compute_travel_times(fixes: list[dict]) -> list[dict]:
    def to_cell(fix: dict) -> tuple[int, int]:
        return math.floor(fix["lat"] * 100), math.floor(fix["lon"] * 100)

    samples = defaultdict(list)
    for track in group_by(
        sorted(fixes, key=in_event_order), itemgetter("bus_id")
    ).values():
        visits = [
            (cell, next(run)["event_ms"]) for cell, run in groupby(track, to_cell)
        ]
        for (source, source_ms), (target, target_ms) in pairwise(visits):
            if (
                math.dist(source, target) < 2
                and 1 <= target_ms - source_ms <= 15 * MINUTE
            ):
                samples[source, target].append(target_ms - source_ms)
    counts = Counter(map(to_cell, fixes))
    busiest_cell = min(counts, key=lambda cell: (-counts[cell], cell))
    costs = compute_shortest_path_costs(
        {edge: sum(ms) // len(ms) for edge, ms in samples.items()}, busiest_cell
    )
    return [
        {"cell_y": y, "cell_x": x, "travel_ms": costs.get((y, x))} for y, x in counts
    ]


def project_tracks(fixes: list[dict]) -> Iterator[dict[int, complex]]:
    """Yield each track's points in a local equirectangular projection, keyed by ``msg_id``."""
    for history in group_by(
        deduplicate(fixes, "bus_id"), itemgetter("bus_id")
    ).values():
        gaps = (
            later["event_ms"] - earlier["event_ms"]
            for earlier, later in pairwise(history)
        )
        split_indices = [
            index for index, gap_ms in enumerate(gaps, 1) if gap_ms > 10 * MINUTE
        ]
        for start, end in pairwise([0, *split_indices, len(history)]):
            lon_scale = math.cos(math.radians(history[start]["lat"]))
            yield {
                fix["msg_id"]: 111_195 * complex(fix["lon"] * lon_scale, fix["lat"])
                for fix in history[start:end]
            }


def distance_to_segment(point: complex, start: complex, end: complex) -> float:
    fraction = (
        0 if start == end else min(1, max(0, ((point - start) / (end - start)).real))
    )
    return abs(point - start - fraction * (end - start))


def douglas_peucker_size(points: list[complex], tolerance: float) -> int:
    distances = [distance_to_segment(point, points[0], points[-1]) for point in points]
    farthest_index = distances.index(max(distances))
    if distances[farthest_index] <= tolerance:
        return min(len(points), 2)
    halves = points[: farthest_index + 1], points[farthest_index:]
    return sum(douglas_peucker_size(half, tolerance) for half in halves) - 1
