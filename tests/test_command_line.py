"""End-to-end tests for the CLI commands, from argument parsing to output files."""

import json
import threading
import time

import pytest

from civiscope.catalog import JOBS
from civiscope.cli import main
from civiscope.feeds import AIR, BUSES, METERS, TRAFFIC
from tests.support import (
    HOUR,
    MAY_1_MS,
    make_air_reading,
    list_data_files,
    make_fix,
    make_message,
    make_meter_reading,
    make_signal_report,
    write_rows,
)


@pytest.fixture
def command(spark):
    def run(*args, **options):
        flags = [
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        ]
        return main([*args, *flags], spark)

    return run


@pytest.fixture
def log(tmp_path):
    """Write a small raw message log that produces output for every streaming job."""
    messages = [
        *(make_message(TRAFFIC, make_signal_report(cycle, 200)) for cycle in range(21)),
        *(
            make_message(METERS, make_meter_reading(offset_ms, 1.0))
            for offset_ms in (0, HOUR)
        ),
        make_message(AIR, make_air_reading(0, 200)),
        make_message(AIR, make_air_reading(0, 200, sensor_id="S-2"))
        | {"arrived_at": MAY_1_MS + 3 * HOUR},
        make_message(BUSES, make_fix("B-1", 0)),
        {"topic": "bus_gps", "payload": "not\njson"},
    ]
    write_rows(tmp_path / "log.parquet", "raw_messages", messages)
    return tmp_path / "log.parquet"


def test_list_prints_every_job_with_description(capsys):
    assert main(["list"]) == 0
    lines = [
        line.split() for line in capsys.readouterr().out.splitlines() if line[0] == " "
    ]
    assert [words[0] for words in lines] == list(JOBS)
    assert all(words[-1].endswith(".") for words in lines)


def test_run_writes_job_result(spark, command, odd_dir, tmp_path):
    result_path = tmp_path / "result"
    command(
        "run",
        "zone_aqi_forecast",
        data=odd_dir,
        result=result_path,
        cutoff="2025-04-30",
    )
    first_hour = (
        spark.read.parquet(str(result_path))
        .selectExpr("unix_millis(min(hour_start))")
        .first()
    )
    assert first_hour[0] == MAY_1_MS - 24 * HOUR


def test_run_rejects_unsupported_job_option(command, capsys):
    with pytest.raises(SystemExit):
        command("run", "bus_runs", data="anywhere", cutoff="2025-05-01")
    assert "bus_runs takes no --cutoff" in capsys.readouterr().err


@pytest.mark.parametrize(
    ("words", "written"),
    [
        ("ingest --topics bus_gps", "topics/dlq"),
        ("ward-energy", "ward_energy"),
        (
            "advisories --zones {}/zone_profile.parquet --lateness 60",
            "topics/health_advisories",
        ),
        ("enrich --schedule {}/route_schedule.parquet", "topics/bus_gps_enriched"),
        ("incidents --only gridlock --echo", "topics/incidents"),
        ("consumer --mode standard", "topics/consumer_progress"),
        ("dedup --lateness 60", "topics/bus_gps_distinct"),
        ("last-position", "bus_last_position"),
        ("silences", "topics/sensor_silences"),
        ("heavy-keys", "heavy_keys"),
        ("congestion", "topics/congestion_episodes"),
        ("polluted-congestion", "topics/congested_polluted_zones"),
        (
            "clock-quarantine --expire --no-idempotence --acks 1",
            "topics/clock_quarantine",
        ),
        ("dlq-feed --duration 8", "topics/dlq_feed"),
    ],
)
def test_streaming_command_processes_backlog_and_exits(
    command, log, odd_dir, tmp_path, words, written
):
    args = [arg.format(odd_dir) for arg in words.split()]
    assert command(*args, input=log, output=tmp_path, restart=tmp_path / "restart") == 0
    assert list_data_files(tmp_path / written)


def test_incidents_exports_first_five_and_quarantines_undecodable_messages(
    command, log, tmp_path
):
    sample_path = tmp_path / "incidents.jsonl"
    command(
        "incidents",
        input=log,
        output=tmp_path,
        restart=tmp_path / "restart",
        sample=sample_path,
    )
    offsets_ms = [
        json.loads(line)["timestamp"] - MAY_1_MS
        for line in sample_path.read_text().splitlines()
    ]
    assert offsets_ms == [2, 5, 8, 11, 14]
    assert list_data_files(tmp_path / "topics" / "undecodable")


def test_stored_status_and_rollups_can_be_queried(
    command, log, odd_dir, tmp_path, capsys
):
    paths = {"input": log, "output": tmp_path}
    zones_path = f"{odd_dir}/zone_profile.parquet"
    command("zone-status", zones=zones_path, restart=tmp_path / "status", **paths)
    command("zone", "Z-1", store=tmp_path)
    assert "incidents | 7" in " ".join(capsys.readouterr().out.split())

    command("rollups", restart=tmp_path / "rollups", **paths)
    command(
        "series",
        "J-1",
        store=tmp_path,
        grain="day",
        since="2025-05-01",
        until="2025-05-02",
    )
    daily_rollups = map(json.loads, capsys.readouterr().out.splitlines())
    assert [(row["measure"], row["samples"]) for row in daily_rollups] == [
        ("avg_wait_sec", 21),
        ("vehicle_count", 21),
    ]


def test_missing_schedule_returns_error_exit_code(command, log, tmp_path, caplog):
    paths = {"input": log, "output": tmp_path, "restart": tmp_path / "restart"}
    assert command("enrich", schedule=tmp_path / "absent.csv", **paths) == 1
    assert "route schedule is missing" in caplog.text


def test_missing_input_returns_error_exit_code(command, tmp_path, caplog):
    assert command("run", "bus_runs", data=tmp_path) == 1
    assert "Path does not exist" in caplog.text


def test_progress_and_dropped_readings_are_logged(command, live, caplog):
    stream = live(start=None)
    for offset_ms in (2 * HOUR, 0):
        stream.append([make_message(METERS, make_meter_reading(offset_ms, 1.0))])
        command(
            "ward-energy",
            input=stream.job.source,
            output=stream.output,
            restart=stream.job.restart,
        )
    assert caplog.text.count("batch 0 took") == 1
    assert "dropped readings that lie behind 2025-05-01T01:15" in caplog.text


@pytest.mark.parametrize(
    "options", [{}, {"duration": 1}], ids=["caught up", "for a duration"]
)
def test_dlq_report_counts_errors_by_category(command, tmp_path, caplog, options):
    reasons = ["Speed 150", "Voltage 300", "Voltage 10"]
    dead_letters = [
        {"payload": json.dumps({"error_reason": reason})} for reason in reasons
    ]
    write_rows(
        tmp_path / "dlq.parquet", "dead_letters", [*dead_letters, {"payload": "{"}]
    )
    command(
        "dlq-report", input=tmp_path / "dlq.parquet", report_dir=tmp_path, **options
    )
    assert (tmp_path / "dlq_report.csv").read_text().splitlines() == [
        "Error Category,Count,Percentage",
        "Voltage Spike/Out of Bounds (Smart Meter),2,66.67",
        "Impossible Speed Telemetry (GPS),1,33.33",
    ]
    assert "Skipped 1 undecodable" in caplog.text


def test_dlq_report_counts_messages_arriving_within_duration(command, live, tmp_path):
    dlq_stream = live(start=None, table="dead_letters")
    dlq_stream.append([{"payload": "{}"}])
    threading.Timer(2, dlq_stream.append, [[{"payload": "{}"}]]).start()
    command("dlq-report", input=dlq_stream.job.source, report_dir=tmp_path, duration=4)
    assert (
        "Other Validation Error,2,100.00" in (tmp_path / "dlq_report.csv").read_text()
    )


def test_dlq_report_writes_nothing_for_empty_input(command, empty_dir, tmp_path):
    command(
        "dlq-report", input=f"{empty_dir}/dead_letters.parquet", report_dir=tmp_path
    )
    assert not list(tmp_path.iterdir())


def test_sample_stops_at_requested_count(command, log, tmp_path):
    sample_path = tmp_path / "sample.jsonl"
    start_time = time.monotonic()
    command(
        "sample", input=log, topic="bus_gps", count=2, timeout=300, output=sample_path
    )
    assert time.monotonic() - start_time < 300
    first, second = map(json.loads, sample_path.read_text().splitlines())
    assert (first["bus_id"], second) == ("B-1", {"raw": "not\njson"})


def test_sample_times_out_without_output_on_empty_topic(command, log, tmp_path):
    command(
        "sample", input=log, topic="quiet", timeout=1, output=tmp_path / "sample.jsonl"
    )
    assert not (tmp_path / "sample.jsonl").exists()
