"""Compare jobs that have no reference SQL against brute-force Python implementations."""

import json
import math
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import pairwise
from operator import itemgetter
from unittest.mock import patch

from civiscope.catalog import JOBS
from civiscope.feeds import AIR, BUSES, FEEDS, TRAFFIC
from civiscope.operators.skew import IN_MEMORY_ROWS_SETTING
from civiscope.plans.transit import thinning
from civiscope.streaming.evidence import export_evidence
from civiscope.streaming.incidents import read_incidents
from tests import brute_force
from tests.support import (
    HOUR,
    SECOND,
    assert_same_rows,
    column,
    make_fix,
    query,
    to_records,
    settings,
    run_reference_sql,
    write_tables,
)


def _detect_bunching_in_event_order(data_dir):
    fixes = brute_force.deduplicate(
        brute_force.read_valid_fixes(data_dir), "route_id", "bus_id"
    )
    return list(brute_force.detect_bunching(fixes))


def test_bunching_stream(spark, data_dir):
    expected = brute_force.build_bunching_alerts(data_dir)
    assert expected
    assert_same_rows(JOBS["bus_bunching_stream"](spark, data_dir), expected)


def test_bunching_replay(spark, data_dir):
    result_df = JOBS["bus_bunching_replay"](spark, data_dir)
    alerts = _detect_bunching_in_event_order(data_dir)
    assert alerts
    assert_same_rows(
        result_df,
        [{name: alert[name] for name in result_df.columns} for alert in alerts],
    )


def test_route_bunching_report(spark, odd_dir):
    def get_route_date_key(row):
        return row["route_id"], row["event_time"].date()

    alerts = brute_force.group_by(
        _detect_bunching_in_event_order(odd_dir), get_route_date_key
    )
    fixes = brute_force.group_by(
        brute_force.read_valid_fixes(odd_dir), get_route_date_key
    )
    report = to_records(JOBS["route_bunching_report"](spark, odd_dir))
    assert len(report) == len(fixes)
    for row in report:
        key = row["route_id"], row["service_date"]
        bus_hours = {(fix["bus_id"], fix["event_ms"] // HOUR) for fix in fixes[key]}
        pairs = {
            frozenset([alert["bus_id"], alert["other_bus_id"]]) for alert in alerts[key]
        }
        assert (row["bus_hours"], row["pairs"]) == (len(bus_hours), len(pairs))
        assert row["alerts"] == len(alerts[key])
        assert row["alerts_per_bus_hour"] == len(alerts[key]) / len(bus_hours)


def test_incident_stream_matches_union_of_detectors_on_decoded_log(
    spark, data_dir, tmp_path
):
    tables = {
        feed.table: brute_force.decoded(data_dir, feed)
        for feed in (AIR, BUSES, TRAFFIC)
    }
    decoded_dir = write_tables(tmp_path, **tables)
    result_df = JOBS["incident_detection_stream"](spark, data_dir)
    alerts = [
        *run_reference_sql("gridlock_stream", decoded_dir),
        *run_reference_sql("aqi_emergency_stream", decoded_dir),
        *brute_force.build_bunching_alerts(decoded_dir),
    ]
    assert len({alert["alert_type"] for alert in alerts}) == 3
    assert_same_rows(
        result_df,
        [{name: alert[name] for name in result_df.columns} for alert in alerts],
    )


def test_enrichment_preserves_fields_and_adds_route_details(spark, data_dir):
    route_columns = [
        "route_name",
        "terminal",
        "scheduled_arrival_time",
        "enrichment_status",
    ]
    unmapped_defaults = dict(
        zip(route_columns, ["UNKNOWN_ROUTE", "UNKNOWN", "00:00", "UNMAPPED_ROUTE"])
    )
    route_lookup = {
        route["route_id"]: {name: route.get(name, "SUCCESS") for name in route_columns}
        for route in run_reference_sql("route_schedule_load", data_dir)
    }
    expected = {}
    for message in query(
        data_dir, "SELECT * FROM raw_messages WHERE topic = 'bus_gps'"
    ):
        if (payload := brute_force.parse_json_object(message["payload"])) is not None:
            details = route_lookup.get(payload.get("route_id"), unmapped_defaults)
            ids = {name: payload.get(name) for name in ("bus_id", "route_id")}
            metadata = {"msg_id": message["msg_id"], "msg_key": message["msg_key"]}
            expected[message["msg_id"]] = (
                metadata | ids | details | {"payload": payload | details}
            )

    enriched = to_records(JOBS["gps_enrichment_stream"](spark, data_dir))
    assert Counter(row["msg_id"] for row in enriched) == Counter(expected.keys())
    for row in enriched:
        assert row | {"payload": json.loads(row["payload"])} == expected[row["msg_id"]]
        assert all(row["payload"].count(f'"{name}"') == 1 for name in route_columns)


def test_topic_sample(spark, data_dir):
    first_five_sql = """SELECT *, row_number() OVER (PARTITION BY topic ORDER BY msg_id) AS position
        FROM raw_messages QUALIFY position <= 5"""
    expected = {
        (message["topic"], message["position"]): message
        for message in query(data_dir, first_five_sql)
    }
    for row in to_records(JOBS["topic_sample_export"](spark, data_dir)):
        message = expected.pop((row["topic"], row["position"]))
        try:
            is_valid_json, value = True, json.loads(message["payload"] or "")
        except ValueError:
            is_valid_json, value = False, {"raw": message["payload"]}
        assert (row["msg_id"], row["readable"]) == (message["msg_id"], is_valid_json)
        assert json.loads(row["line"]) == value
        assert "\n" not in row["line"]
    assert not expected


def test_aqi_smoothing(spark, data_dir):
    expected = brute_force.smooth_aqi(query(data_dir, "SELECT * FROM _valid_air"))
    assert_same_rows(JOBS["sensor_aqi_smoothing"](spark, data_dir), expected)


def test_travel_times(spark, data_dir):
    expected = brute_force.compute_travel_times(brute_force.read_valid_fixes(data_dir))
    assert any(cell["travel_ms"] for cell in expected)
    assert_same_rows(JOBS["network_travel_times"](spark, data_dir), expected)


def assert_tracks_simplified(spark, data_dir):
    fixes = brute_force.read_valid_fixes(data_dir)
    simplified = to_records(JOBS["bus_track_thinning"](spark, data_dir))
    retained_ids = {row["msg_id"] for row in simplified}
    source_rows = [
        {name: fix[name] for name in simplified[0]}
        for fix in fixes
        if fix["msg_id"] in retained_ids
    ]
    assert_same_rows(simplified, source_rows)

    reference_count = 0
    for track in brute_force.project_tracks(fixes):
        points = list(track.values())
        retained_indices = [
            index for index, msg_id in enumerate(track) if msg_id in retained_ids
        ]
        assert (retained_indices[0], retained_indices[-1]) == (0, len(points) - 1)
        for start, end in pairwise(retained_indices):
            for point in points[start:end]:
                assert (
                    brute_force.distance_to_segment(point, points[start], points[end])
                    <= 50
                )
        reference_count += brute_force.douglas_peucker_size(points, 50)
    assert len(retained_ids) <= 1.05 * reference_count


def test_thinning_simplifies_tracks_within_tolerance(
    spark, data_dir, tiny_arrow_batches
):
    assert_tracks_simplified(spark, data_dir)


def test_thinning_reduces_long_straight_track_to_endpoints(spark, tmp_path):
    track = [make_fix("B-1", i * SECOND, north_m=i) for i in range(50_000)]
    data_dir = write_tables(tmp_path, bus_gps=track)
    for max_in_memory_rows in ("250000", "5000"):
        with settings(spark, {IN_MEMORY_ROWS_SETTING: max_in_memory_rows}):
            assert column(JOBS["bus_track_thinning"](spark, data_dir), "msg_id") == [
                1,
                50_000,
            ]


def test_in_memory_and_aggregate_thinning_match_on_winding_track(spark, tmp_path):
    track = [
        make_fix("B-1", i * SECOND, i, lon=72.9 + math.sin(i**1.1 / 300) / 300)
        for i in range(4_000)
    ]
    data_dir = write_tables(tmp_path, bus_gps=track)
    in_memory_rows = to_records(JOBS["bus_track_thinning"](spark, data_dir))
    assert_tracks_simplified(spark, data_dir)
    with settings(spark, {IN_MEMORY_ROWS_SETTING: "1500"}):
        assert_same_rows(JOBS["bus_track_thinning"](spark, data_dir), in_memory_rows)
        with patch.object(thinning, "_PLAIN_SPLITS", 0):
            bisection_ids = column(
                JOBS["bus_track_thinning"](spark, data_dir), "msg_id"
            )
    assert (
        len(in_memory_rows) / 2
        < len(set(bisection_ids))
        == len(bisection_ids)
        <= 2 * len(in_memory_rows)
    )


def test_evidence_archive_contains_all_device_messages_in_incident_window(
    spark, data_dir, tmp_path
):
    archive_dir = str(tmp_path)
    JOBS["incident_evidence_archive"](spark, data_dir, archive_dir)
    archived_df = JOBS["incident_evidence_archive"](spark, data_dir, archive_dir)
    messages = query(
        data_dir,
        """SELECT msg_id, topic, epoch_ms(epoch_ms(arrived_at)) AS arrived_at, payload,
                  strings[MAP {'bus_gps': 'bus_id', 'air_quality': 'sensor_id',
                               'traffic_signals': 'junction_id'}[topic]] AS device_id
           FROM _parsed_messages""",
    )
    messages_by_id = {message["msg_id"]: message for message in messages}
    messages_by_device = brute_force.group_by(
        messages, itemgetter("topic", "device_id")
    )
    alerts_by_message = defaultdict(list)
    evidence_by_alert = defaultdict(set)
    for alert in to_records(read_incidents(spark, archive_dir)):
        trigger_message = messages_by_id[alert["msg_id"]]
        for device_id in {trigger_message["device_id"], alert["other_bus_id"]} - {None}:
            for message in messages_by_device[trigger_message["topic"], device_id]:
                gap_sec = abs(
                    message["arrived_at"] - trigger_message["arrived_at"]
                ).total_seconds()
                if gap_sec <= 600:
                    alerts_by_message[message["msg_id"]].append(
                        (gap_sec, alert["msg_id"])
                    )
                    evidence_by_alert[alert["msg_id"]].add(message["msg_id"])
    assert_same_rows(
        archived_df,
        (
            messages_by_id[msg_id]
            | {"incidents": len(alerts), "nearest_alert_msg_id": min(alerts)[1]}
            for msg_id, alerts in alerts_by_message.items()
        ),
    )

    export_evidence(
        spark, archive_dir, max(evidence_by_alert), str(tmp_path / "export")
    )
    assert column(spark.read.json(str(tmp_path / "export")), "msg_id") == sorted(
        evidence_by_alert[max(evidence_by_alert)]
    )


def test_published_records_expire_per_topic_retention(spark, data_dir):
    def read_arrival_times(feed):
        rows = query(
            data_dir,
            f"SELECT msg_id, epoch_ms(epoch_ms(arrived_at)) t FROM {feed.table}",
        )
        return {row["msg_id"]: row["t"] for row in rows}

    def lookup_arrival_times(rows, feed):
        return itemgetter(*(row["msg_id"] for row in rows))(read_arrival_times(feed))

    advisories = run_reference_sql("health_advisory_replay", data_dir)
    summaries = run_reference_sql("ward_energy_backfill", data_dir)
    publish_times = {
        ("bus_gps_enriched", 1): lookup_arrival_times(
            brute_force.read_valid_fixes(data_dir), BUSES
        ),
        ("incidents", 30): lookup_arrival_times(
            run_reference_sql("gridlock_stream", data_dir), TRAFFIC
        )
        + lookup_arrival_times(run_reference_sql("aqi_emergency_stream", data_dir), AIR)
        + lookup_arrival_times(brute_force.build_bunching_alerts(data_dir), BUSES),
        ("health_advisories", 14): [
            datetime.fromisoformat(a["window_end"]) for a in advisories
        ],
        ("ward_energy_summary", 30): [summary["window_end"] for summary in summaries],
    }
    now = max(max(read_arrival_times(feed).values()) for feed in FEEDS)
    expected = []
    for (topic, retention_days), times in publish_times.items():
        for date, daily_times in brute_force.group_by(times, datetime.date).items():
            expired_now, expired_total = (
                sum(t < now - timedelta(retention_days - n) for t in daily_times)
                for n in (0, 7)
            )
            expected.append(
                (
                    topic,
                    date,
                    len(daily_times),
                    expired_now,
                    expired_total - expired_now,
                    len(daily_times) - expired_total,
                )
            )
    report_df = JOBS["published_topic_retention"](spark, data_dir)
    assert column(report_df, *report_df.columns) == sorted(expected)
