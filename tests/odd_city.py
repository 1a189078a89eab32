"""Generate a small, fully synthetic city dataset covering as many edge cases as possible.

Each feed is skewed towards one device and has one row duplicated by a retry storm. Routes cross
the equator, the date line and the pole, and IDs contain characters that are unsafe in paths.
"""

import json
import math
import random
from collections.abc import Iterator

from civiscope.feeds import AIR, BUSES, FEEDS, METERS, TRAFFIC, Feed
from tests.support import (
    DAY,
    DEGREES_PER_M,
    HOUR,
    MAY_1_MS,
    MINUTE,
    SECOND,
    make_air_reading,
    make_fix,
    make_message,
    make_meter_reading,
    make_signal_report,
)

ROUTE_STARTS = {
    "R-1": (19.0, 72.9),
    "R/2 ü": (-16.8, 179.992),
    "R-0": (-0.004, -0.008),
    "R-\U0001f68c": (89.99, 10.0),
}
WARDS = ["W-1", "W/2=%", "007", " w-1", "__HIVE_DEFAULT_PARTITION__", "W–" + "3" * 300]
ZONES = ["Z-1", 'Z "2"\\']

_ROUTE_LENGTH_M = 2_000
_MALFORMED_PAYLOADS = [
    None,
    "",
    "null",
    "42",
    "oops",
    " ",
    '"a"',
    "[]",
    '[{"aqi":1}]',
    "{}",
    "{'a':1}",
]
_MALFORMED_VALUES = [None, "", "ERR", "230.5", "300", "-7", 500.9, -0.5, 7, 2**40]


def _get_route_position(route: str, distance_m: float, offset_m: float = 0) -> dict:
    lat, lon = ROUTE_STARTS[route]
    lat += (distance_m * 0.4 + offset_m) * DEGREES_PER_M
    lon += (
        distance_m
        * 0.9
        * DEGREES_PER_M
        / math.cos(math.radians(ROUTE_STARTS[route][0]))
    )
    return {"lat": round(lat, 5), "lon": round((lon + 180) % 360 - 180, 5)}


def _generate_fixes(draw: random.Random) -> Iterator[dict]:
    routes = list(ROUTE_STARTS)
    for bus in range(14):
        step_ms = 5 * SECOND if bus == 0 else 40 * SECOND
        for day in range(2):
            route = routes[max(0, (bus - 2 + day) // 3) % len(routes)]
            distance_m, occupancy = 70.0 * (bus % 5), 30
            for elapsed_ms in range(0, 50 * MINUTE, step_ms):
                if bus == 1 and 15 * MINUTE < elapsed_ms < 28 * MINUTE:
                    continue
                speed = (
                    0 if elapsed_ms // (4 * MINUTE) % 3 == 1 else draw.randint(6, 34)
                )
                distance_m += speed * step_ms / 3600
                occupancy = min(100, max(0, occupancy + draw.choice([0, 0, 0, -9, 12])))
                at_ms = day * DAY - 10 * MINUTE + elapsed_ms + draw.choice([0, 0, 700])
                position = _get_route_position(
                    route,
                    abs(
                        (distance_m + _ROUTE_LENGTH_M) % (2 * _ROUTE_LENGTH_M)
                        - _ROUTE_LENGTH_M
                    ),
                )
                row = make_fix(
                    f"B-{bus}",
                    at_ms,
                    speed_kmh=float(speed),
                    occupancy_pct=occupancy,
                    **position,
                )
                yield row | {"route_id": "R-1x" if bus == 3 else route}


def _generate_meter_readings(draw: random.Random) -> Iterator[dict]:
    for meter_index in range(9):
        step_ms = 10 * MINUTE if meter_index == 0 else HOUR
        total_kwh = 100.0 * meter_index
        for at_ms in range(-4 * DAY, 2 * DAY, step_ms):
            ward = WARDS[
                max(0, meter_index - 3 + (meter_index == 4 and -DAY < at_ms < 0))
            ]
            surge_factor = 4 if meter_index == 5 and at_ms > DAY else 1
            total_kwh += (
                draw.random()
                * surge_factor
                * (1 + (at_ms // HOUR + 6 * meter_index) % 24 // 12)
            )
            total_kwh = 0 if draw.random() < 0.004 else round(total_kwh, 3)
            if ward != "W-1" or not 2 * HOUR < at_ms < 6 * HOUR:
                yield make_meter_reading(
                    at_ms + draw.choice([0, draw.randrange(5 * MINUTE)]),
                    total_kwh,
                    meter_id=f"M-{meter_index}",
                    ward_id=ward,
                    voltage=draw.choice(
                        [180.0, 200.0, 207.0, 230.0, 253.0, 255.5, 260.0]
                    ),
                    power_factor=draw.choice([0.0, 0.7, 0.93, 0.97, 1.0]),
                )


def _generate_reporting_times(
    draw: random.Random, device_index: int
) -> Iterator[tuple[int, bool]]:
    """Yield (at_ms, in_burst) pairs: infrequent routine reports with bursts during incidents."""
    at_ms = -2 * DAY
    while at_ms < DAY:
        at_ms += draw.choice([40 * MINUTE] * 30 + [2 * HOUR, 2 * HOUR + 1, 5 * HOUR])
        yield at_ms, False
        if draw.random() < (0.7 if device_index == 0 else 0.15):
            for _ in range(draw.randint(1, 14)):
                at_ms += draw.choice(
                    [45 * SECOND, 90 * SECOND, 130 * SECOND, 10 * MINUTE]
                )
                yield at_ms, True


def _generate_air_readings(draw: random.Random) -> Iterator[dict]:
    for sensor_index in range(7):
        for at_ms, in_plume in _generate_reporting_times(draw, sensor_index):
            is_stuck = sensor_index == 2 and at_ms > 12 * HOUR
            pm25 = 40.0 if is_stuck else round(draw.uniform(20, 90) * (1 + in_plume), 2)
            aqi = draw.choice(
                [300, 301, 420, 500] if in_plume else [0, 90, 150, 151, 200]
            )
            pollutants = {
                "pm25": pm25,
                "pm10": round(pm25 * 1.75, 2),
                "no2": round(pm25 % 37, 2),
            }
            yield make_air_reading(
                at_ms,
                aqi,
                sensor_id=f"S-{sensor_index}",
                zone_id=ZONES[sensor_index // 5],
                **pollutants,
            )


def _generate_signal_reports(draw: random.Random) -> Iterator[dict]:
    for junction_index in range(7):
        for at_ms, is_congested in _generate_reporting_times(draw, junction_index):
            yield make_signal_report(
                at_ms,
                draw.choice(
                    [180, 181, 181, 240, 300, 65535]
                    if is_congested
                    else [0, 30, 90, 180]
                ),
                junction_id=f"J-{junction_index}",
                zone_id=ZONES[junction_index // 5],
                vehicle_count=draw.choice([-1, 0, 5, 40, 2**31 - 1]),
                signal_phase=draw.choice(
                    ["RED", "green", "Yellow", "RED\n", "\x01é\t"]
                ),
            )


def _corrupt_row(draw: random.Random, feed: Feed, row: dict) -> dict:
    column = draw.choice(list(feed.fields))
    value = row[column]
    if value is None:
        return row
    if isinstance(value, str):
        choices = [None, "", value.lower(), f" {value}"]
    elif column == "event_ms":
        choices = [None, value // 1000, -value // 1000, value + 20 * MINUTE]
    elif feed.measures[column] == "INT":
        choices = [None, -1, 255, 501]
    else:
        choices = [None, math.nan, math.inf, -math.inf, -1.0, 0.0, 300.0]
    return row | {column: draw.choice(choices)}


def _simulate_delivery(
    draw: random.Random, feed: Feed, rows: list[dict], retry_storm_row: dict
) -> list[dict]:
    """Return rows in arrival order, with injected corruption, delays, duplicates and corrections."""
    delivered = []
    for row in rows:
        versions = [_corrupt_row(draw, feed, row) if draw.random() < 0.06 else row]
        if draw.random() < 0.04:
            versions.append(draw.choice([row, _corrupt_row(draw, feed, row)]))
        if row is retry_storm_row:
            versions += [row] * (len(rows) // 8)
        for version in versions:
            delay_ms = draw.choice(
                [0] * 20 + [900] * 20 + [MINUTE, 15 * MINUTE, 2 * HOUR, DAY]
            )
            delivered.append(version | {"arrived_at": row["event_ms"] + delay_ms})
    return sorted(delivered, key=lambda row: row["arrived_at"])


def _corrupt_payload(draw: random.Random, feed: Feed, payload: str) -> str | None:
    """Return a payload deliberately corrupted with bad values, schema drift or malformed JSON."""
    body = json.loads(payload)
    field = draw.choice([*feed.measures, "timestamp"])
    extra_fields = {
        "terminal": None,
        "radio": {field: 1.25, "tags": ["a", None]},
        "é\n": True,
    }
    variants = [
        body | {field: draw.choice(_MALFORMED_VALUES)},
        body | {field: draw.choice(_MALFORMED_VALUES)},
        {name: value for name, value in reversed(body.items()) if name != field},
        extra_fields | body,
        body | {"route_name": "stale", "fw": 1e-7},
    ]
    json_variants = [
        json.dumps(variant, indent=draw.choice([None, 1])) for variant in variants
    ]
    raw_variants = [
        payload[:-1],
        payload[:25],
        payload + payload,
        payload + " x",
        f" {payload}\n",
    ]
    return draw.choice(
        [
            *json_variants,
            *json_variants,
            *raw_variants,
            draw.choice(_MALFORMED_PAYLOADS),
        ]
    )


def _generate_log(draw: random.Random, histories: dict[str, list[dict]]) -> list[dict]:
    messages = [
        {"topic": "street/lights", "payload": payload, "arrived_at": MAY_1_MS}
        for payload in _MALFORMED_PAYLOADS
    ]
    for feed in FEEDS:
        for row in histories[feed.table][: 1_500 if feed is BUSES else 400]:
            message = make_message(feed, row) | {"arrived_at": row["arrived_at"]}
            if "NaN" in message["payload"] or "Infinity" in message["payload"]:
                continue
            if draw.random() < 0.15:
                message["payload"] = _corrupt_payload(draw, feed, message["payload"])
            messages.append(message)
    messages.sort(key=lambda message: message["arrived_at"])
    offsets = {}
    for message in messages:
        topic_partition = message["topic"], draw.choice([0, 0, 0, 1])
        offsets[topic_partition] = offsets.get(topic_partition, 65_300) + draw.choice(
            [1] * 20 + [2, 40]
        )
        message |= {
            "log_partition": topic_partition[1],
            "log_offset": offsets[topic_partition],
        }
    return messages


def _generate_dead_letters(draw: random.Random, log: list[dict]) -> Iterator[dict]:
    reasons = [
        None,
        "",
        "Missing zone",
        "LATITUDE 95",
        "Speed; voltage",
        "kWh -1",
        "Voltage",
        "?",
    ]
    for msg_id, message in enumerate(draw.sample(log, 400)):
        try:
            original = json.loads(message["payload"])
        except (TypeError, ValueError):
            original = message["payload"]
        if message["topic"] == AIR.topic and isinstance(original, dict) and msg_id % 2:
            original["aqi"] = None
        body = {
            "original_message": original,
            "error_reason": draw.choice(reasons),
            "source_topic": draw.choice([message["topic"]] * 9 + [None]),
        }
        dead_letter = {
            "msg_id": msg_id,
            "arrived_at": MAY_1_MS
            + draw.choice([0, 30 * HOUR, draw.randrange(-20 * DAY, DAY)]),
            "msg_key": message.get("msg_key"),
            "payload": draw.choice(
                [json.dumps(body)] * 15 + [json.dumps(body)[:-1], None, "[]"]
            ),
        }
        yield from [dead_letter] * (100 if msg_id == 7 else draw.choice([1, 1, 1, 2]))


def _generate_commits(draw: random.Random) -> Iterator[dict]:
    for _ in range(80):
        yield {
            "group_id": draw.choice(["fast", "slow"]),
            "topic": draw.choice([BUSES.topic, TRAFFIC.topic, "gone"]),
            "log_partition": draw.randrange(3),
            "handled_offset": draw.choice(
                [None, -1, 10**9, *range(65_300, 66_500, 118)]
            ),
            "committed_at": MAY_1_MS + draw.randrange(4) * MINUTE,
        }


def _generate_geofences() -> Iterator[dict]:
    def make_geofence(
        route: str | None, kind: str, vertices: list[tuple[int, int]]
    ) -> dict:
        ring = [_get_route_position(route or "R-1", *vertex) for vertex in vertices]
        return {"route_id": route, "fence_kind": kind, "ring": ring}

    concave_corridor = [
        (-50, -60),
        (2_100, -60),
        (2_100, 60),
        (1_100, 60),
        (1_000, -40),
        (900, 60),
        (0, 60),
    ]
    terminal = [(1_750, -90), (2_100, -90), (2_100, 90), (1_750, 90)]
    for route in ("R-1", "R-0", None):
        yield make_geofence(route, "CORRIDOR", concave_corridor)
        yield make_geofence(
            route, "CORRIDOR", [*concave_corridor, concave_corridor[0]][::-1]
        )
        yield make_geofence(route, "TERMINAL", terminal)
    yield make_geofence("R/2 ü", "CORRIDOR", concave_corridor[:2])
    yield make_geofence("R/2 ü", "corridor", concave_corridor)
    yield {"route_id": "R-1x", "fence_kind": "CORRIDOR", "ring": None}
    yield {
        "route_id": "R-1x",
        "fence_kind": "CORRIDOR",
        "ring": [{"lat": None, "lon": 1.0}] * 3,
    }


def _make_rows(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row)) for row in rows]


def generate_tables(seed: int = 1) -> dict[str, list[dict]]:
    draw = random.Random(seed)
    sources = [
        (BUSES, _generate_fixes, lambda row: row["speed_kmh"] == 0),
        (METERS, _generate_meter_readings, lambda row: row["event_ms"] > MAY_1_MS),
        (
            AIR,
            _generate_air_readings,
            lambda row: row["aqi"] > 300 and row["event_ms"] > MAY_1_MS,
        ),
        (TRAFFIC, _generate_signal_reports, lambda row: row["avg_wait_sec"] > 180),
    ]
    histories = {}
    for feed, generate_rows, is_retry_candidate in sources:
        rows = list(generate_rows(draw))
        histories[feed.table] = _simulate_delivery(
            draw, feed, rows, next(filter(is_retry_candidate, rows))
        )
    log = _generate_log(draw, histories)
    return histories | {
        "raw_messages": log,
        "dead_letters": list(_generate_dead_letters(draw, log)),
        "consumer_commits": list(_generate_commits(draw)),
        "route_fences": list(_generate_geofences()),
        "route_schedule": _make_rows(
            "route_id route_name terminal scheduled_arrival_time",
            ("R-1", "Old name", "Old stop", "09:00"),
            (" R-1\t", " Harbour,  Line ", None, " 00:05 "),
            ("R-0", None, " ", "23:59"),
            ("R/2 ü", 'The "Ferry"', "Pier", "7:05"),
            ("R-9", "Unused", "Yard", "25:10"),
            (None, "No id", "Yard", "10:00"),
            ("\t", "Blank id", "Yard", "10:00"),
        ),
        "zone_profile": _make_rows(
            "zone_id zone_name population number_schools",
            ("Z-1", "Old Town", 2**31 - 1, 12),
            ("Z-1", None, 2**31 - 1, None),
            (" Z-1", "Padded", None, 1),
            (None, "No id", 5, 1),
            ("Z-9", "Unused", 10, 0),
        ),
    }
