"""Boundary tests for the incident detector thresholds."""

import random
from functools import partial
from itertools import batched
from unittest.mock import patch

from civiscope.catalog import JOBS
from civiscope.plans.incidents import bunching_joins
from civiscope.streaming import incidents
from tests import brute_force
from tests.support import (
    HOUR,
    MAY_1_MS,
    MINUTE,
    SECOND,
    make_air_reading,
    column,
    make_fix,
    make_signal_report,
    write_tables,
)


def test_gridlock_alerts_on_every_third_consecutive_long_wait(spark, tmp_path):
    waits = [181, 181, 180, 181, 181, 181, 181, 200, 200]
    reports = [
        make_signal_report(cycle * HOUR, wait_sec)
        for cycle, wait_sec in enumerate(waits)
    ]
    data_dir = write_tables(tmp_path, traffic_signals=[*reversed(reports), reports[4]])
    alerts_df = JOBS["gridlock_replay"](spark, data_dir)
    assert column(alerts_df, "event_ms", "alert_no", "max_wait_sec") == [
        (MAY_1_MS + 5 * HOUR, 1, 181),
        (MAY_1_MS + 8 * HOUR, 2, 200),
    ]


def test_closely_spaced_aqi_breaches_merge_into_latest_alert(spark, tmp_path):
    readings = [make_air_reading(sec * SECOND, 301) for sec in (0, 60, 150)] + [
        make_air_reading(HOUR, 300),
        make_air_reading(HOUR, None),
    ]
    alerts_df = JOBS["aqi_emergency_replay"](
        spark, write_tables(tmp_path, air_quality=readings)
    )
    assert column(alerts_df, "event_ms", "due_ms", "breaches") == [
        (MAY_1_MS + 60 * SECOND, MAY_1_MS + 120 * SECOND, 1),
        (MAY_1_MS + 150 * SECOND, MAY_1_MS + 180 * SECOND, 2),
    ]


def test_bunching_timer(spark, tmp_path, each_bunching_method):
    bunched = [("A", 0, 0), ("B", 0, 199)]
    bunched_later = [("A", 2 * HOUR, 0), ("B", 2 * HOUR, 10)]
    routes = {
        "steady": [
            *bunched,
            *(
                ("A", offset_ms, 0)
                for offset_ms in (5 * MINUTE - 1, 5 * MINUTE, 10 * MINUTE)
            ),
        ],
        "parted": [
            *bunched,
            ("B", MINUTE, 201),
            ("B", 5 * MINUTE, 9),
            ("B", 10 * MINUTE - 1, 9),
        ],
        "stale": [*bunched, ("A", 10 * MINUTE + 1, 0)],
        "apart unseen": [
            *bunched,
            ("A", HOUR, 900),
            ("B", 71 * MINUTE, 5_000),
            *bunched_later,
        ],
        "apart seen": [
            *bunched,
            ("A", HOUR, 900),
            ("B", 70 * MINUTE, 5_000),
            *bunched_later,
        ],
    }
    fixes = [
        make_fix(*fix_args, route_id=route)
        for route, trace in routes.items()
        for fix_args in trace
    ]
    alerts_df = JOBS["bus_bunching_replay"](
        spark, write_tables(tmp_path, bus_gps=fixes)
    )
    assert column(alerts_df, "route_id", "bus_id", "since_ms", "event_ms") == [
        ("apart unseen", "B", MAY_1_MS, MAY_1_MS + 2 * HOUR),
        ("steady", "A", MAY_1_MS, MAY_1_MS + 5 * MINUTE),
        ("steady", "A", MAY_1_MS + 5 * MINUTE, MAY_1_MS + 10 * MINUTE),
    ]


def test_bunching_with_clock_skew_and_position_jumps(
    spark, tmp_path, each_bunching_method
):
    rng = random.Random(1)
    fixes = []
    for route in range(40):
        offset_ms = 0
        for _ in range(60):
            offset_ms += rng.choice([0, 0, 1, 1, 2, 3, 7, 11]) * MINUTE
            skew_ms = rng.choice([0] * 8 + [-30, -10, 10, 11]) * MINUTE
            bus = rng.randrange(2 + route % 5)
            north_m = rng.choice([0, 90, 199, 260, 9_000])
            fixes.append(
                make_fix(
                    f"B-{bus}", offset_ms + skew_ms, north_m, route_id=f"R-{route}"
                )
            )
    data_dir = write_tables(tmp_path, bus_gps=fixes)
    expected = column(brute_force.build_bunching_alerts(data_dir), "msg_id", "message")
    assert len(expected) > 100
    assert (
        column(JOBS["bus_bunching_stream"](spark, data_dir), "msg_id", "message")
        == expected
    )


def make_bunching_fixes() -> list[dict]:
    """Generate mostly bunched GPS fixes on two routes, with occasional separation and clock skew."""
    rng = random.Random(2)
    return [
        make_fix(
            f"B-{rng.choice([0, 0, 0, 1, 1, 1, 2, 2, 3])}",
            i * 20 * SECOND + rng.choice([0] * 12 + [-30, 11]) * MINUTE,
            rng.choice([0, 90, 199] * 3 + [260, 9_000]),
            route_id=f"R-{i % 2}",
        )
        for i in range(600)
    ]


def test_high_volume_routes_with_few_buses_skip_spatial_join(
    spark, live, tmp_path, sliced
):
    stream = live(partial(incidents.start_detector, name="bunching"), "bus_gps")
    fixes = make_bunching_fixes()
    with patch.object(
        bunching_joins, "in_arrival_order", side_effect=AssertionError("joined")
    ):
        for batch in batched(fixes, 300):
            stream.deliver(batch)
    expected = brute_force.build_bunching_alerts(
        write_tables(tmp_path / "whole", bus_gps=fixes)
    )
    assert len(expected) > 40
    alerts_df = incidents.read_incidents(spark, stream.output)
    assert column(alerts_df, "msg_id", "message") == column(
        expected, "msg_id", "message"
    )


def test_bunching_on_high_volume_routes(spark, tmp_path, sliced, each_bunching_method):
    data_dir = write_tables(tmp_path, bus_gps=make_bunching_fixes())
    expected = column(brute_force.build_bunching_alerts(data_dir), "msg_id", "message")
    assert (
        column(JOBS["bus_bunching_stream"](spark, data_dir), "msg_id", "message")
        == expected
    )
