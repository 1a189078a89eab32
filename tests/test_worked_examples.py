"""Test threshold boundaries and tie-breaking with small, hand-calculated examples."""

from datetime import date

import pytest

from civiscope.catalog import JOBS
from civiscope.feeds import BUSES
from tests.support import (
    DAY,
    HOUR,
    MAY_1_MS,
    MINUTE,
    SECOND,
    make_air_reading,
    column,
    make_fix,
    make_message,
    make_meter_reading,
    offset_to_datetime,
    to_records,
    make_signal_report,
    write_tables,
)


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **tables: to_records(
        JOBS[job](spark, write_tables(tmp_path, **tables))
    )


def test_validation_report_counts_failures_and_sole_causes_per_field(run):
    fixes = [
        make_fix("B-1", 0, lat=90.0, speed_kmh=120.0),
        make_fix("B-1", 0, lat=90.1),
        make_fix("B-2", 0, lat=90.1, speed_kmh=120.1),
    ]
    log = [
        *(make_message(BUSES, row) for row in fixes),
        {"topic": "bus_gps", "payload": "{"},
    ]
    report = run("validation_rule_report", raw_messages=log)
    assert column(report, "field", "messages", "sole_cause", "devices", "share") == [
        ("lat", 2, 1, 2, 0.5),
        ("payload", 1, 1, 0, 0.25),
        ("speed_kmh", 1, 0, 1, 0.25),
    ]


def test_capacity_report_includes_idle_minutes_and_picks_earliest_tied_peak(run):
    events = [(0, "é"), (MINUTE - 1, None), (3 * MINUTE, "abcdef"), (3 * MINUTE, "")]
    log = [
        {"topic": "bus_gps", "arrived_at": MAY_1_MS + ms, "payload": text}
        for ms, text in events
    ]
    assert run("topic_capacity_report", raw_messages=log) == [
        {
            "topic": "bus_gps",
            "messages": 4,
            "payload_bytes": 8,
            "largest_payload_bytes": 6,
            "mean_per_minute": pytest.approx(1),
            "peak_per_minute": 2,
            "peak_minute": offset_to_datetime(0),
            "retained_bytes": pytest.approx(2 * 24 * 60),
        }
    ]


def test_alert_fires_once_breach_arrives_and_event_time_reaches_deadline(run):
    def reading(sensor, event_sec, aqi, arrival_sec):
        arrived_at = MAY_1_MS + arrival_sec * SECOND
        return make_air_reading(
            round(event_sec * SECOND), aqi, sensor_id=sensor, arrived_at=arrived_at
        )

    breaches = [
        reading("A", 0, 301, 1),
        reading("B", 0, 301, 500),
        reading("C", 100, 301, 101),
    ]
    non_breaches = [
        reading("T", 129.999, 300, 130),
        reading("T", 130, 5, 140),
        reading("T", 200, 5, 200),
    ]
    alerts = run("aqi_alert_latency", air_quality=breaches + non_breaches)
    assert column(alerts, "sensor_id", "overdue_ms", "waited_for") == [
        ("A", 20 * SECOND, "CLOCK"),
        ("B", 380 * SECOND, "BREACH"),
        ("C", None, None),
    ]


def test_bunching_alert_rate_is_normalised_by_bus_hours(run):
    times = [0, 5 * MINUTE - 1, 5 * MINUTE, 10 * MINUTE]
    bunched_fixes = [make_fix(bus, at_ms) for at_ms in times for bus in ("B-1", "B-2")]
    solo_fixes = [
        make_fix("B-1", 2 * HOUR - 1),
        make_fix("B-1", 2 * HOUR),
        make_fix("B-1", DAY),
    ]
    report = run("route_bunching_report", bus_gps=bunched_fixes + solo_fixes)
    assert column(report, "bus_hours", "alerts", "pairs", "alerts_per_bus_hour") == [
        (1, 0, 0, 0.0),
        (4, 2, 1, 0.5),
    ]


def test_energy_with_zero_power_factor_is_billed_as_unrated(run):
    registers = [(100.0, 0.5), (130.0, 0.6), (137.0, 0.0)]
    readings = [
        make_meter_reading(n * HOUR, kwh, power_factor=pf)
        for n, (kwh, pf) in enumerate(registers)
    ]
    assert run("reactive_energy_billing", meter_readings=readings) == [
        {
            "meter_id": "M-1",
            "month_start": date(2025, 5, 1),
            "used_kwh": 37.0,
            "unrated_kwh": 7.0,
            "reactive_kvarh": pytest.approx(40),
            "power_factor": pytest.approx(0.6),
            "excess_kvarh": pytest.approx(40 - 30 * 0.4843221),
        }
    ]
    assert column(
        run("meter_daily_consumption", meter_readings=readings), "used_kwh"
    ) == [37.0]


def test_daily_pm25_exceedance_requires_level_above_60_and_18_measured_hours(run):
    days = [(61.0, 18), (70.0, 18), (60.0, 24), (70.0, 24), (99.0, 17)]
    readings = [
        make_air_reading(day * DAY + hour * HOUR, 5, pm25=level)
        for day, (level, hours) in enumerate(days)
        for hour in range(hours)
    ]
    assert run("pm25_compliance_report", air_quality=readings) == [
        {
            "month_start": date(2025, 5, 1),
            "zone_id": "Z-1",
            "measured_days": 5,
            "assessed_days": 4,
            "exceedance_days": 3,
            "longest_exceedance": 2,
            "worst_date": date(2025, 5, 2),
            "worst_pm25": 70.0,
        }
    ]


def test_multi_junction_jam_requires_overlapping_congestion_intervals(run):
    waits = [
        ("A", 0, 181),
        ("B", 10, 181),
        ("C", 12, 181),
        ("D", 13, 181),
        ("C", 15, 180),
    ]
    reports = [
        make_signal_report(minute * MINUTE, wait, junction_id=name)
        for name, minute, wait in waits
    ]
    jams = run("multi_junction_jams", traffic_signals=reports)
    assert column(jams, "start_ms", "end_ms", "peak_junctions", "junction_ms") == [
        (MAY_1_MS + 12 * MINUTE, MAY_1_MS + 20 * MINUTE, 3, 18 * MINUTE)
    ]


def test_boarding_hotspots_ignore_gaps_over_two_minutes_and_break_ties_by_latitude(run):
    stops = [
        (0, 10),
        (2 * MINUTE, 40),
        (4 * MINUTE, 70),
        (6 * MINUTE + 1, 99),
        (7 * MINUTE, 255),
    ]
    fixes = [
        make_fix("B-1", ms, 500 * n, occupancy_pct=pct)
        for n, (ms, pct) in enumerate(stops)
    ]
    hotspots = run("boarding_hotspots", bus_gps=fixes)
    assert column(hotspots, "position", "lat", "boarded") == [
        (1, fixes[1]["lat"], 0.3),
        (2, fixes[2]["lat"], 0.3),
    ]


def test_resend_counts_as_correction_only_for_changed_fields(run):
    reports = [
        make_signal_report(0, 10, arrived_at=MAY_1_MS),
        make_signal_report(0, 10, arrived_at=MAY_1_MS + 9),
        make_signal_report(1, 10, arrived_at=MAY_1_MS),
        make_signal_report(1, 10, arrived_at=MAY_1_MS + 4, vehicle_count=None),
        make_signal_report(2, 10),
    ]
    audit = run("resend_correction_audit", traffic_signals=reports)
    assert column(
        audit, "field", "resent_events", "corrected_events", "longest_delay_ms"
    ) == [
        ("avg_wait_sec", 2, 0, None),
        ("signal_phase", 2, 0, None),
        ("vehicle_count", 2, 1, 4),
        ("zone_id", 2, 0, None),
    ]


def test_consumer_lag_uses_latest_commit_and_counts_offsets_and_messages_separately(
    run,
):
    log = [{"topic": "t", "log_offset": offset} for offset in (5, 6, 65_535, 65_536)]
    group_offsets = [
        ("tied", 5, 1),
        ("tied", 6, 1),
        ("back", 65_535, 1),
        ("back", 5, 2),
    ]
    group_offsets += [("ahead", 70_000, 1), ("ahead", None, 2)]
    commits = [
        {
            "group_id": group,
            "topic": "t",
            "handled_offset": offset,
            "committed_at": at_ms,
        }
        for group, offset, at_ms in group_offsets
    ]
    lags = run("consumer_lag", raw_messages=log, consumer_commits=commits)
    assert column(
        lags, "group_id", "high_watermark", "lag", "waiting_messages", "rewound"
    ) == [
        ("ahead", 65_537, 0, 0, False),
        ("back", 65_537, 65_531, 3, True),
        ("tied", 65_537, 65_530, 2, False),
    ]


def test_outage_requires_two_meters_and_gap_over_two_hours_up_to_one_day(run):
    wards = {
        "too short": (HOUR, 2 * HOUR),
        "shortest": (HOUR, 2 * HOUR + 1),
        "longest": (HOUR, DAY),
        "too long": (HOUR, DAY + 1),
        "one witness": (HOUR + 1, 3 * HOUR),
    }
    readings = [
        make_meter_reading(at_ms, 1.0, ward_id=ward, meter_id=f"{ward} {name}")
        for ward, (lead_ms, gap_ms) in wards.items()
        for name, at_ms in [("a", -lead_ms), ("b", 0), ("b", gap_ms)]
    ]
    outages = run("ward_outages", meter_readings=readings)
    assert column(outages, "ward_id", "end_ms", "meters_before", "meters_after") == [
        ("longest", MAY_1_MS + DAY, 2, 1),
        ("shortest", MAY_1_MS + 2 * HOUR + 1, 2, 1),
    ]


def test_schedule_adherence_allows_five_minutes_and_breaks_ties_by_earliest_arrival(
    run,
):
    vertices = [(18.999, 72.899), (18.999, 72.901), (19.001, 72.901), (19.001, 72.899)]
    ring = [{"lat": lat, "lon": lon} for lat, lon in vertices]
    fixes = [
        make_fix("late", 8 * HOUR + 5 * MINUTE),
        make_fix("early", 8 * HOUR - 5 * MINUTE),
        make_fix("too late", DAY + 8 * HOUR + 5 * MINUTE + 1),
        make_fix("elsewhere", 2 * DAY + 8 * HOUR, north_m=500),
    ]
    adherence = run(
        "schedule_adherence",
        bus_gps=fixes,
        route_schedule=[{"route_id": "R-1", "scheduled_arrival_time": "08:00"}],
        route_fences=[{"route_id": "R-1", "fence_kind": "TERMINAL", "ring": ring}],
    )
    assert column(adherence, "service_date", "bus_id", "offset_ms", "on_time") == [
        (date(2025, 5, 1), "early", -5 * MINUTE, True),
        (date(2025, 5, 2), "too late", 5 * MINUTE + 1, False),
        (date(2025, 5, 3), None, None, False),
    ]


def test_platoon_requires_three_connected_buses_in_same_minute(run):
    offsets_m = {"C": 0, "A": 199, "B": 398, "D": 599, "E": 600}
    fixes = [make_fix(bus, 0, north_m) for bus, north_m in offsets_m.items()]
    fixes += [make_fix("F", MINUTE, 500), make_fix("G", 0, 500, route_id="R-2")]
    members = run("bus_platoons", bus_gps=fixes)
    assert column(members, "bus_id", "platoon_id", "platoon_size") == [
        ("A", "A", 3),
        ("B", "A", 3),
        ("C", "A", 3),
    ]


def test_fix_is_paired_with_last_arrived_position_within_ten_minutes(run):
    fixes = [
        make_fix("B", 0),
        make_fix("A", 10 * MINUTE, north_m=199.9),
        make_fix("A", 10 * MINUTE + 1),
        make_fix("A", 5 * MINUTE, north_m=200.1),
        make_fix("B", -5 * MINUTE),
        make_fix("C", 0, route_id="R-2"),
    ]
    observations = run("bus_pair_observations", bus_gps=fixes)
    assert column(
        observations, "msg_id", "other_msg_id", "pair_key", "age_ms", "is_near"
    ) == [
        (2, 1, "A_B", 10 * MINUTE, True),
        (4, 1, "A_B", 5 * MINUTE, False),
        (5, 4, "A_B", -10 * MINUTE, False),
    ]
