"""Multi-batch streaming job tests. Each step stops the job, and many inject a crash first."""

import json
import os
import time
from datetime import UTC
from functools import partial
from itertools import batched
from pathlib import Path
from unittest.mock import patch

import pytest

from civiscope.feeds import AIR, BUSES, METERS, TRAFFIC
from civiscope.operators.joins import BROADCAST_BYTES_SETTING
from civiscope.sources import log
from civiscope.streaming import (
    clock_quarantine,
    congestion,
    consumers,
    dead_letter_feed,
    health_advisories,
    incidents,
    ingest,
    positions,
    rollups,
    runner,
    silence,
    ward_energy,
    zone_status,
)
from civiscope.streaming.lateness import LATE_TOPIC
from civiscope.streaming.state import StateTable
from tests import brute_force
from tests.support import (
    DAY,
    HOUR,
    MAY_1_MS,
    MINUTE,
    SECOND,
    make_air_reading,
    assert_same_rows,
    column,
    list_data_files,
    make_fix,
    make_message,
    make_meter_reading,
    offset_to_datetime,
    query,
    settings,
    make_signal_report,
    run_reference_sql,
)


def split_into_batches(data_dir, table, count=3):
    rows = query(data_dir, f"SELECT * FROM {table} ORDER BY msg_id")
    return list(batched(rows, len(rows) // count + 1))


def deliver_in_three_batches(run, data_dir, table):
    first, second, third = split_into_batches(data_dir, table)
    run.deliver(first)
    run.deliver_through_crash(second)
    run.deliver(third)


def read_payloads(run, topic):
    return [json.loads(message["payload"]) for message in run.published(topic)]


def make_detector_run(live, name, **options):
    start = partial(incidents.start_detector, name=name)
    return live(start, incidents.DETECTORS[name].feed.table, **options)


def test_every_message_is_routed_to_exactly_one_topic(spark, live, odd_dir):
    run = live(ingest.start_ingest)
    deliver_in_three_batches(run, odd_dir, "raw_messages")
    routing_df = ingest.read_routing(spark, run.output).drop("error_reason")
    assert_same_rows(routing_df, run_reference_sql("telemetry_ingest_routing", odd_dir))


def test_valid_messages_pass_unchanged_and_invalid_messages_go_to_dlq(live):
    valid = make_message(BUSES, make_fix("B-1", 0))
    invalid = make_message(BUSES, make_fix("B-2", 0, lat=95.0))
    run = live(ingest.start_ingest)
    run.deliver([valid, invalid, {"topic": "bus_gps", "payload": '{"cut'}])
    (forwarded,) = run.published("bus_gps")
    assert (forwarded["msg_key"], forwarded["payload"]) == ("R-1", valid["payload"])
    assert [message["msg_key"] for message in run.published("dlq")] == ["B-2", None]
    assert read_payloads(run, "dlq") == [
        {
            "original_message": json.loads(invalid["payload"]),
            "error_reason": "Latitude 95.0 out of bounds [-90.0, 90.0]",
            "timestamp_failed": MAY_1_MS + 2,
            "source_topic": "bus_gps",
        },
        {
            "original_message": '{"cut',
            "error_reason": "Malformed JSON",
            "timestamp_failed": MAY_1_MS + 3,
            "source_topic": "bus_gps",
        },
    ]


def test_ward_window_is_stored_and_published_once_after_45_minute_watermark(
    spark, live
):
    def make_meter_messages(*minutes_and_kwh):
        return [
            make_message(METERS, make_meter_reading(minute * MINUTE, kwh))
            for minute, kwh in minutes_and_kwh
        ]

    run = live(ward_energy.start_ward_energy)
    run.deliver(make_meter_messages((1, 1.0), (59, 100.0)))
    assert run.published(ward_energy.TOPIC) == []
    run.deliver_through_crash(
        make_meter_messages((2, 2.0), (60, 200.0)), after_batches=2
    )
    run.deliver(make_meter_messages((3, 4.0), (105, 300.0)))

    stored = column(
        ward_energy.read_ward_energy(spark, run.output), "window_start", "total_kwh"
    )
    assert stored == [
        (offset_to_datetime(0), 3.0),
        (offset_to_datetime(45 * MINUTE), 100.0),
    ]
    assert [message["msg_key"] for message in run.published(ward_energy.TOPIC)] == [
        "W-1",
        "W-1",
    ]
    assert read_payloads(run, ward_energy.TOPIC)[0] == {
        "ward_id": "W-1",
        "window_start": "2025-05-01T00:00:00.000Z",
        "window_end": "2025-05-01T00:15:00.000Z",
        "total_kwh": 3.0,
        "avg_power_factor": 0.9,
        "peak_voltage": 230.0,
    }


def test_advisory_is_updated_and_retracted_by_late_readings(spark, live, tmp_path):
    zones_path = tmp_path / "zones.csv"
    zones_path.write_text(
        'zone,zone_name,population,number_schools\nZ-1,"Old Town, East",900,3\n'
    )
    run = live(partial(health_advisories.start_advisories, zones=str(zones_path)))

    def read_active_advisories():
        advisories_df = health_advisories.read_advisories(spark, run.output)
        return column(advisories_df, "zone_name", "population", "rolling_avg_aqi")

    run.deliver(
        make_message(AIR, row)
        for row in [make_air_reading(0, 200), make_air_reading(9 * HOUR, 10)]
    )
    assert read_active_advisories() == [("Old Town, East", 900, 200.0)] * 10
    run.deliver_through_crash(
        make_message(AIR, make_air_reading(1, aqi)) for aqi in (150, 150)
    )
    assert read_active_advisories() == [("Old Town, East", 900, 166.67)] * 10
    run.deliver([make_message(AIR, make_air_reading(2, 100))])
    assert read_active_advisories() == []

    payloads = read_payloads(run, health_advisories.TOPIC)
    assert [advisory["active"] for advisory in payloads] == [True] * 20 + [False] * 10
    assert (payloads[0]["zone"], payloads[0]["window_start"]) == (
        "Z-1",
        "2025-04-30 23:51:00",
    )


@pytest.mark.parametrize(
    ("lateness_ms", "days_kept"), [(None, 3), (2 * HOUR, 2), (HOUR, 1)]
)
def test_flagged_windows_are_rewritten_and_expired_by_day(
    spark, live, tmp_path, lateness_ms, days_kept
):
    zones_path = tmp_path / "zones.csv"
    zones_path.write_text("zone,zone_name,population,number_schools\nZ-1,Quay,900,3\n")
    start = partial(health_advisories.start_advisories, zones=str(zones_path))
    run = live(start, lateness_ms=lateness_ms)
    state_dir = Path(run.job.restart, "flagged_windows")

    run.deliver(
        make_message(AIR, make_air_reading(day * DAY + HOUR, 200)) for day in range(3)
    )
    later_readings = [
        make_air_reading(2 * DAY + HOUR + 1, 10),
        make_air_reading(2 * DAY + 2 * HOUR, 180),
    ]
    run.deliver_through_crash(make_message(AIR, row) for row in later_readings)

    advisories_df = health_advisories.read_advisories(spark, run.output)
    assert column(advisories_df, "rolling_avg_aqi") == [180.0] * 10 + [200.0] * 20
    assert (
        len({path.name for path in state_dir.glob("*/after-batch-*[1-9]/part=*")}) == 1
    )
    assert len(StateTable(spark, str(state_dir), "zone_id STRING").parts()) == days_kept


@pytest.mark.parametrize("broadcast_bytes", ["0", "1000000"])
def test_enrichment_from_csv_schedule(spark, live, tmp_path, caplog, broadcast_bytes):
    schedule_path = tmp_path / "schedule.csv"
    lines = [
        "route_id,route_name,terminal,scheduled_arrival_time",
        "R-1,Old,Old,07:00",
        ' R-1 ,"Quay, ""Süd""", Pier ,08:15',
    ]
    schedule_path.write_text("\n".join(lines), "utf-8")
    run = live(partial(positions.start_enrichment, schedule=str(schedule_path)))
    with settings(spark, {BROADCAST_BYTES_SETTING: broadcast_bytes}):
        run.deliver(
            [
                make_message(BUSES, make_fix("B-1", 0)),
                {"topic": "bus_gps", "payload": "oops"},
            ]
        )
        run.deliver_through_crash(
            [make_message(BUSES, make_fix("B-2", 0, route_id="R-9"))]
        )

    enriched_df = positions.read_enriched(spark, run.output)
    assert column(
        enriched_df, "msg_key", "route_name", "terminal", "enrichment_status"
    ) == [
        ("R-1", 'Quay, "Süd"', "Pier", "SUCCESS"),
        ("R-9", "UNKNOWN_ROUTE", "UNKNOWN", "UNMAPPED_ROUTE"),
    ]
    assert column(run.published("undecodable"), "payload") == ["oops"]
    assert "Undecodable messages" in caplog.text


def test_gridlock_across_restarts(spark, live, odd_dir):
    run = make_detector_run(live, "gridlock")
    deliver_in_three_batches(run, odd_dir, TRAFFIC.table)
    alerts_df = incidents.read_incidents(spark, run.output).drop("other_bus_id")
    assert_same_rows(alerts_df, run_reference_sql("gridlock_stream", odd_dir))


def test_gridlock_count_survives_restart_after_every_report(live):
    run = make_detector_run(live, "gridlock")
    for cycle, wait_sec in enumerate([181, -1, 181, 181]):
        run.deliver([make_signal_report(cycle, wait_sec)])
    (alert,) = read_payloads(run, incidents.TOPIC)
    assert alert == {
        "alert_type": "TRAFFIC_GRIDLOCK",
        "severity": "CRITICAL",
        "timestamp": MAY_1_MS + 3,
        "location": "Junction J-1 (Z-1)",
        "message": "Junction J-1 has exceeded 180 seconds average wait for 3 consecutive cycles.",
    }


@pytest.mark.parametrize("lateness_ms", [None, HOUR])
def test_emergency_fires_once_when_any_sensor_advances_event_time(live, lateness_ms):
    run = make_detector_run(live, "air_emergency", lateness_ms=lateness_ms)

    def read_alert_times_sec():
        return [
            (alert["timestamp"] - MAY_1_MS) / SECOND
            for alert in read_payloads(run, incidents.TOPIC)
        ]

    run.deliver(
        [
            make_air_reading(0, 301),
            make_air_reading(60 * SECOND, 400),
            make_air_reading(130 * SECOND - 1, 300, sensor_id="S-2"),
        ]
    )
    assert read_alert_times_sec() == []
    run.deliver_through_crash([make_air_reading(150 * SECOND, 500)])
    assert read_alert_times_sec() == [60]
    run.deliver(
        [
            make_air_reading(60 * SECOND, 400),
            make_air_reading(10 * MINUTE, 5, sensor_id="S-2"),
        ]
    )
    assert read_alert_times_sec() == [60, 150]


def test_bunching_across_restarts(spark, live, odd_dir, each_bunching_method):
    run = make_detector_run(live, "bunching")
    deliver_in_three_batches(run, odd_dir, BUSES.table)
    alerts_df = incidents.read_incidents(spark, run.output)
    assert_same_rows(alerts_df, brute_force.build_bunching_alerts(odd_dir))


def test_resends_are_deduplicated_across_restarts(spark, live, odd_dir):
    run = live(positions.start_resend_dedup, BUSES.table)
    deliver_in_three_batches(run, odd_dir, BUSES.table)
    fixes_df = positions.read_distinct_fixes(spark, run.output)
    assert_same_rows(fixes_df, run_reference_sql("resend_dedup_stream", odd_dir))


def test_out_of_order_fix_does_not_overwrite_latest_position(spark, live, odd_dir):
    run = live(positions.start_last_position, BUSES.table)
    first, second, third = split_into_batches(odd_dir, BUSES.table)
    run.deliver(third)
    run.deliver_through_crash(first)
    run.deliver(second)
    latest_df = positions.read_last_positions(spark, run.output)
    assert_same_rows(latest_df, run_reference_sql("bus_last_position_stream", odd_dir))


def test_sensor_silence_is_reported_while_ongoing_and_updated_on_resume(spark, live):
    def make_heartbeat(sensor_id, at_ms):
        return make_air_reading(
            0, None, sensor_id=sensor_id, arrived_at=MAY_1_MS + at_ms
        )

    def read_silence_rows():
        return column(
            silence.read_silences(spark, run.output), "sensor_id", "resumed_at"
        )

    run = live(silence.start_sensor_silence, AIR.table)
    run.deliver([make_heartbeat("S-1", 0), make_heartbeat("S-2", 2 * HOUR)])
    assert read_silence_rows() == []
    run.deliver_through_crash([make_heartbeat("S-2", 2 * HOUR + 1)])
    run.deliver([make_heartbeat("S-2", 3 * HOUR)])
    assert read_silence_rows() == [("S-1", None)]
    run.deliver([make_heartbeat("S-1", 4 * HOUR)])
    assert read_silence_rows() == [("S-1", offset_to_datetime(4 * HOUR))]
    assert len(run.published(silence.TOPIC)) == 2


@pytest.mark.parametrize("lateness_ms", [None, HOUR])
def test_late_report_merges_two_congestion_episodes(spark, live, lateness_ms):
    def read_episode_rows():
        return column(
            congestion.read_episodes(spark, run.output), "start_ms", "end_ms", "reports"
        )

    run = live(
        congestion.start_congestion_sessions, TRAFFIC.table, lateness_ms=lateness_ms
    )
    run.deliver([make_signal_report(0, 200), make_signal_report(20 * MINUTE, 200)])
    assert len(read_episode_rows()) == 2
    run.deliver_through_crash([make_signal_report(10 * MINUTE, 200)])
    assert read_episode_rows() == [(MAY_1_MS, MAY_1_MS + 20 * MINUTE, 3)]


@pytest.mark.parametrize("lateness_ms", [None, HOUR])
def test_polluted_congestion_is_updated_by_late_data_from_either_stream(
    spark, live, lateness_ms
):
    def read_flagged_windows():
        windows_df = congestion.read_polluted_congestion(spark, run.output)
        return column(windows_df, "window_start", "long_waits", "avg_aqi")

    run = live(congestion.start_congestion_pollution, lateness_ms=lateness_ms)
    run.deliver(
        [
            make_message(TRAFFIC, make_signal_report(0, 200)),
            make_message(AIR, make_air_reading(15 * MINUTE, 160)),
        ]
    )
    assert read_flagged_windows() == []
    later_messages = [
        make_message(AIR, make_air_reading(0, 170)),
        make_message(TRAFFIC, make_signal_report(15 * MINUTE, 200)),
    ]
    run.deliver_through_crash(later_messages)
    assert read_flagged_windows() == [
        (offset_to_datetime(0), 1, 170.0),
        (offset_to_datetime(15 * MINUTE), 1, 160.0),
    ]
    run.deliver([make_message(AIR, make_air_reading(1, 130))])
    assert read_flagged_windows() == [(offset_to_datetime(15 * MINUTE), 1, 160.0)]


def test_consumer_groups_progress_independently(spark, live):
    def read_progress_rows():
        progress_df = consumers.read_progress(spark, standard_run.output)
        return column(progress_df, "consumer_group", "position", "lag")

    standard_run = live(partial(consumers.start_consumer, mode="standard"), intake=1)
    standard_run.append([{"topic": "traffic_signals"}] * 7 + [{"topic": "bus_gps"}] * 3)
    standard_run.deliver_through_crash([{"topic": "traffic_signals"}] * 4)
    assert read_progress_rows() == [("standard", 5, 9), ("standard", 10, 1)]
    assert [
        message["batch_no"] for message in standard_run.published(consumers.TOPIC)
    ] == [0, 1]

    standard_run.append([{"topic": "traffic_signals"}] * 91)
    consumers.start_consumer(spark, standard_run.job, "high").awaitTermination()
    assert read_progress_rows() == [
        ("high", 100, 2),
        ("standard", 5, 9),
        ("standard", 10, 1),
    ]
    standard_run.catch_up()
    assert read_progress_rows()[3:] == [
        ("standard", n, 102 - n) for n in range(15, 101, 5)
    ]


@pytest.mark.parametrize(
    "start", [health_advisories.start_advisories, positions.start_enrichment]
)
def test_missing_lookup_file_fails_job_at_startup(spark, live, tmp_path, start):
    with pytest.raises(FileNotFoundError, match="is missing"):
        start(spark, live(start).job, str(tmp_path / "absent.csv"))
    assert not spark.streams.active


def test_restored_file_with_old_modification_time_is_processed(live):
    run = live(ingest.start_ingest)
    run.deliver([make_message(BUSES, make_fix("B-1", 0))])
    os.utime(run.append([make_message(BUSES, make_fix("B-2", 0))]), (1, 1))
    run.catch_up()
    assert [payload["bus_id"] for payload in read_payloads(run, "bus_gps")] == [
        "B-1",
        "B-2",
    ]


def test_new_partition_with_older_timestamps_is_reported_without_rescanning_log(
    spark, live
):
    run = live(partial(consumers.start_consumer, mode="standard"))
    with patch.object(log, "read_log", side_effect=AssertionError):
        run.deliver([{"topic": "traffic_signals"}] * 5)
        run.deliver(
            [{"topic": "traffic_signals", "log_partition": 1, "arrived_at": 0}] * 10
        )
    progress_df = consumers.read_progress(spark, run.output)
    assert column(progress_df, "log_partition", "position") == [(0, 5), (1, 5), (1, 10)]


def test_standard_consumer_is_rate_limited_within_one_file(spark, live):
    run = live(partial(consumers.start_consumer, mode="standard", rate=120))
    run.append({"topic": "traffic_signals", "log_partition": i % 3} for i in range(300))
    start_time = time.monotonic()
    standard_query = consumers.start_consumer(spark, run.job, "standard", rate=120)
    consumers.start_consumer(spark, run.job, "high").awaitTermination()
    assert standard_query.isActive
    standard_query.awaitTermination()
    assert time.monotonic() - start_time >= 300 / 120
    assert len(list(Path(run.output, "topics", consumers.TOPIC).iterdir())) == 1 + 10

    run.deliver_through_crash([{"topic": "traffic_signals"}] * 50)
    progress_df = consumers.read_progress(spark, run.output).where("log_partition = 0")
    expected = [
        ("high", 100),
        *(("standard", position) for position in range(5, 151, 5)),
    ]
    assert column(progress_df, "consumer_group", "position") == expected


def test_resend_behind_watermark_goes_to_late_topic_without_duplicate_alert(live):
    run = make_detector_run(live, "air_emergency", lateness_ms=HOUR)
    run.deliver(
        [
            make_air_reading(0, 400),
            make_air_reading(2 * DAY - HOUR, 450),
            make_air_reading(2 * DAY, 5),
        ]
    )
    run.deliver([make_air_reading(2 * DAY, 5)])
    run.deliver_through_crash(
        [make_air_reading(0, 400), make_air_reading(2 * DAY - HOUR, 450)]
    )
    assert column(run.published(incidents.TOPIC), "msg_id") == [1, 2]
    (late_record,) = read_payloads(run, LATE_TOPIC)
    assert (
        late_record["source_topic"],
        late_record["event_ms"],
        late_record["aqi"],
    ) == ("air_quality", MAY_1_MS, 400)


def test_report_behind_watermark_does_not_shrink_episode(spark, live):
    run = live(congestion.start_congestion_sessions, TRAFFIC.table, lateness_ms=HOUR)
    run.deliver(
        [
            *(make_signal_report(minute * MINUTE, 200) for minute in range(5)),
            make_signal_report(5 * HOUR, 200),
        ]
    )
    run.deliver([make_signal_report(0, 200), make_signal_report(4 * HOUR, 200)])
    assert column(congestion.read_episodes(spark, run.output), "reports") == [1, 1, 5]
    assert column(run.published(LATE_TOPIC), "msg_id") == [7]


def test_fix_behind_watermark_does_not_reset_bunching(live):
    run = make_detector_run(live, "bunching", lateness_ms=MINUTE)
    run.deliver([make_fix("B-1", 0), make_fix("B-2", 0), make_fix("B-2", 3 * MINUTE)])
    run.deliver([make_fix("B-1", MINUTE, north_m=900), make_fix("B-2", 5 * MINUTE)])
    assert column(run.published(incidents.TOPIC), "msg_id") == [5]
    assert column(run.published(LATE_TOPIC), "msg_id") == [4]


def breach(key: str, at_ms: int) -> dict:
    return make_air_reading(at_ms, 400, sensor_id=key)


def long_wait(key: str, at_ms: int) -> dict:
    return make_signal_report(at_ms, 200, junction_id=key)


def lone_fix(key: str, at_ms: int) -> dict:
    return make_fix("B-1", at_ms, route_id=key)


@pytest.mark.parametrize(
    ("start", "feed", "row"),
    [
        (partial(incidents.start_detector, name="air_emergency"), AIR, breach),
        (partial(incidents.start_detector, name="bunching"), BUSES, lone_fix),
        (congestion.start_congestion_sessions, TRAFFIC, long_wait),
    ],
)
def test_single_key_batch_rewrites_one_state_partition(live, start, feed, row):
    def get_written_partitions(batch_id):
        paths = Path(run.job.restart).glob(f"*/*/after-batch-*{batch_id}/part=*")
        return {path.name for path in paths} - {"part=pending"}

    run = live(start, feed.table)
    run.deliver(
        row(f"K-{key}", day * DAY + HOUR) for day in range(3) for key in range(12)
    )
    files_before = list_data_files(run.job.restart)
    run.deliver([row("K-0", 2 * DAY + 30 * MINUTE)])
    assert len(get_written_partitions(0)) >= 4 and len(get_written_partitions(1)) == 1
    assert files_before < list_data_files(run.job.restart)


def test_state_lookup_spans_midnight_and_multi_day_episodes(spark, live):
    run = live(congestion.start_congestion_sessions, TRAFFIC.table)
    multi_day_reports = [
        long_wait("J-1", at_ms) for at_ms in range(0, 3 * DAY, 10 * MINUTE)
    ]
    overnight_reports = [
        long_wait("J-2", DAY + minute * MINUTE) for minute in range(-60, 60, 10)
    ]
    run.deliver([*multi_day_reports, *overnight_reports, long_wait("J-3", 5 * DAY - 1)])
    run.deliver(
        [long_wait("J-1", 1), long_wait("J-2", DAY - HOUR), long_wait("J-3", 5 * DAY)]
    )
    episodes = column(
        congestion.read_episodes(spark, run.output), "junction_id", "reports"
    )
    assert episodes == [("J-1", 433), ("J-2", 13), ("J-3", 2)]


def test_late_breach_before_midnight_merges_into_alerted_breach_after_midnight(live):
    run = make_detector_run(live, "air_emergency")
    run.deliver([make_air_reading(DAY, 400), make_air_reading(3 * DAY, 5)])
    run.deliver([make_air_reading(DAY - MINUTE, 350), make_air_reading(HOUR, 320)])
    assert column(run.published(incidents.TOPIC), "msg_id") == [1, 4]


def test_streaming_job_expires_its_own_segments_and_continues(live):
    run = live(ingest.start_ingest, intake=1, expire=True)
    run.deliver([make_message(BUSES, make_fix("earlier run", 0))])
    for mtime, bus_id in enumerate(["expired", "at the limit", "new"], 1):
        path = run.append(
            [
                make_message(BUSES, make_fix(bus_id, 0)),
                make_message(AIR, make_air_reading(0, 1)),
            ]
        )
        os.utime(path, (mtime, mtime))
    with patch.object(runner, "wall_clock_ms", side_effect=[0, 1, DAY + 1]):
        run.catch_up()
    retained_ids = [payload["bus_id"] for payload in read_payloads(run, "bus_gps")]
    assert retained_ids == ["earlier run", "at the limit", "new"]
    assert len(run.published("air_quality")) == 3


def test_clock_skew_limits_are_inclusive_and_only_passed_messages_advance_topic_clock(
    spark, live
):
    def make_message_at(at_ms):
        return make_message(AIR, make_air_reading(at_ms, 999)) | {
            "arrived_at": MAY_1_MS
        }

    run = live(clock_quarantine.start_clock_quarantine)
    run.deliver([make_message_at(5 * MINUTE + 1), make_message_at(5 * MINUTE)])
    string_timestamp_message = {"topic": "bus_gps", "payload": '{"timestamp": "1"}'}
    run.deliver_through_crash(
        [
            make_message_at(-365 * DAY),
            make_message_at(-365 * DAY - 1),
            string_timestamp_message,
        ]
    )
    verdicts_df = clock_quarantine.read_verdicts(spark, run.output)
    assert column(verdicts_df, "msg_id", "verdict", "topic_clock_ms") == [
        (1, "FUTURE", None),
        (2, "PASSED", MAY_1_MS + 5 * MINUTE),
        (3, "PASSED", MAY_1_MS + 5 * MINUTE),
        (4, "ANCIENT", MAY_1_MS + 5 * MINUTE),
        (5, "UNTIMED", None),
    ]
    passed_df = log.read_log(spark, f"{run.output}/topics/air_quality")
    assert column(passed_df, "msg_id", "payload")[0] == (
        2,
        make_message_at(5 * MINUTE)["payload"],
    )
    assert column(run.published(clock_quarantine.TOPIC), "msg_id") == [1, 4, 5]


def test_each_dead_letter_is_reported_once_on_arrival(live):
    dead_letter = {
        "original_message": {"bus_id": "", "meter_id": "M-1"},
        "error_reason": "VOLTAGE 9",
    }
    run = live(dead_letter_feed.start_dead_letter_feed, "dead_letters")
    run.deliver([{"payload": json.dumps(dead_letter)}, {"payload": "{"}])
    run.deliver_through_crash([{"payload": '{"original_message": "text"}'}])
    assert [
        entry["line"].split(" | ")
        for entry in read_payloads(run, dead_letter_feed.TOPIC)
    ] == [
        [
            "[DLQ LOGGED] Type: Voltage Spike/Out of Bounds (Smart Meter)",
            "Device: M-1",
            "Reason: VOLTAGE 9",
        ],
        [
            "[DLQ LOGGED] Type: Other Validation Error",
            "Device: Unknown",
            "Reason: Unknown validation failure",
        ],
    ]
    assert column(run.published("undecodable"), "payload") == ["{"]


def test_correction_updates_only_its_own_hour_day_and_month_rollups(spark, live):
    def read_series(grain, since_ms=-40 * DAY, until_ms=40 * DAY):
        bounds = (
            offset_to_datetime(at_ms).replace(tzinfo=UTC)
            for at_ms in (since_ms, until_ms)
        )
        rollups_df = rollups.read_device_rollups(
            spark, run.output, "M-1", grain, *bounds
        )
        columns = (
            "period_start",
            "samples",
            "min_value",
            "max_value",
            "mean_value",
            "last_value",
        )
        return column(rollups_df.where("measure = 'kwh_reading'"), *columns)

    run = live(rollups.start_rollups)
    readings = [
        make_meter_reading(-1, 1.0),
        make_meter_reading(0, 90.0),
        make_meter_reading(HOUR, 4.0),
        make_meter_reading(DAY, 6.0),
    ]
    run.deliver(make_message(METERS, row) for row in readings)
    run.deliver_through_crash(
        [
            make_message(METERS, make_meter_reading(0, 2.0)),
            make_message(METERS, readings[2]),
        ]
    )
    assert read_series("hour", 0, HOUR) == [
        (offset_to_datetime(0), 1, 2.0, 2.0, 2.0, 2.0)
    ]
    assert read_series("day", 0, DAY) == [
        (offset_to_datetime(0), 2, 2.0, 4.0, 3.0, 4.0)
    ]
    assert read_series("month") == [
        (offset_to_datetime(-30 * DAY), 1, 1.0, 1.0, 1.0, 1.0),
        (offset_to_datetime(0), 3, 2.0, 6.0, 4.0, 6.0),
    ]
    rewritten_paths = Path(run.output, rollups.TABLE).glob("*/after-batch-*1/part=*")
    assert {path.name.partition("@")[2] for path in rewritten_paths} == {
        str(MAY_1_MS // DAY)
    }


def test_zone_status_reflects_moved_sensors_and_retracted_advisories(
    spark, live, tmp_path
):
    def read_status(zone_id):
        columns = "zone_name", "sensors", "avg_aqi", "last_advisory_end", "incidents"
        return column(
            zone_status.read_zone_status(spark, run.output, zone_id), *columns
        )

    zones_path = tmp_path / "zones.csv"
    zones_path.write_text(
        "zone,zone_name,population,number_schools\nZ-1,Old,1,1\nZ-1,Quay,1,1\n"
    )
    run = live(partial(zone_status.start_zone_status, zones=str(zones_path)))
    gridlock_messages = [
        make_message(TRAFFIC, make_signal_report(cycle, 200)) for cycle in range(6)
    ]
    run.deliver(
        [
            *gridlock_messages[:4],
            make_message(AIR, make_air_reading(0, 200)),
            make_message(AIR, make_air_reading(2 * DAY, 200)),
        ]
    )
    assert read_status("Z-1") == [
        ("Quay", 1, 200.0, offset_to_datetime(2 * DAY + 10 * MINUTE), 1)
    ]
    readings = [
        make_air_reading(2 * DAY + 1, 100),
        make_air_reading(3 * DAY, 250, zone_id="Z-2"),
    ]
    run.deliver_through_crash(
        [*gridlock_messages[4:], *(make_message(AIR, row) for row in readings)]
    )
    assert read_status("Z-1") == [("Quay", 0, None, offset_to_datetime(10 * MINUTE), 2)]
    assert read_status("Z-2") == [(None, 1, 250.0, None, 0)]
