"""Test platform recovery by log replay and the cutover to live streaming."""

from dataclasses import replace
from functools import partial

import pytest
from pyspark.sql.functions import col

from civiscope.feeds import AIR, BUSES, METERS, TRAFFIC
from civiscope.sources.log import read_log
from civiscope.storage.topics import TopicFolders
from civiscope.streaming import recovery
from civiscope.streaming.health_advisories import read_advisories
from civiscope.streaming.incidents import read_incidents
from civiscope.streaming.ward_energy import read_ward_energy
from tests import brute_force
from tests.support import (
    HOUR,
    make_air_reading,
    assert_same_rows,
    column,
    make_fix,
    make_message,
    make_meter_reading,
    query,
    to_records,
    make_signal_report,
    run_reference_sql,
    write_tables,
)


def test_recovery_output_matches_individual_jobs(spark, small_dir, tmp_path):
    output = str(tmp_path)
    summary = recovery.platform_recovery_replay(spark, small_dir, output)
    topic_counts = dict(column(summary, "topic", "messages"))
    routed = query(
        small_dir, "SELECT destination, count(*) AS n FROM _routed_messages GROUP BY 1"
    )
    assert all(topic_counts[row["destination"]] == row["n"] for row in routed)
    assert topic_counts["bus_gps_enriched"] == topic_counts["bus_gps"]
    feeds = (AIR, BUSES, TRAFFIC)
    valid_dir = tmp_path / "gated"
    is_valid = col("topic").isin([feed.topic for feed in feeds])
    write_tables(
        valid_dir,
        raw_messages=to_records(read_log(spark, f"{output}/topics").where(is_valid)),
    )
    decoded = {feed.table: brute_force.decoded(str(valid_dir), feed) for feed in feeds}
    decoded_dir = write_tables(tmp_path / "decoded", **decoded)
    alerts = [
        *run_reference_sql("gridlock_stream", decoded_dir),
        *run_reference_sql("aqi_emergency_stream", decoded_dir),
        *brute_force.build_bunching_alerts(decoded_dir),
    ]
    assert topic_counts["incidents"] == len(alerts) > 0
    expected = [{"other_bus_id": None} | alert for alert in alerts]
    assert_same_rows(read_incidents(spark, output), expected)
    assert_same_rows(
        read_ward_energy(spark, output),
        run_reference_sql("ward_energy_stream", small_dir),
    )
    advisories = run_reference_sql("health_advisory_stream", small_dir)
    assert_same_rows(read_advisories(spark, output), advisories)


def test_live_streaming_resumes_from_recovered_state(spark, live, odd_dir):
    lookups = {
        "zones": f"{odd_dir}/zone_profile.parquet",
        "schedule": f"{odd_dir}/route_schedule.parquet",
    }
    gridlock_msgs = [
        make_message(TRAFFIC, make_signal_report(cycle, 200)) for cycle in range(3)
    ]
    run = live(partial(recovery.start_platform, **lookups))
    run.append(
        [
            *gridlock_msgs[:2],
            make_message(METERS, make_meter_reading(0, 1.0)),
            make_message(AIR, make_air_reading(0, None)),
        ]
    )

    validation_query, *downstream_queries = recovery.start_platform(
        spark, replace(run.job, interval="1 second"), **lookups
    )
    try:
        run.append(
            [
                gridlock_msgs[2],
                make_message(METERS, make_meter_reading(HOUR, 2.0)),
                make_message(BUSES, make_fix("B-1", 0)),
            ]
        )
        for streaming_query in (validation_query, *downstream_queries):
            streaming_query.processAllAvailable()
    finally:
        for streaming_query in (validation_query, *downstream_queries):
            streaming_query.stop()

    counts = (
        TopicFolders(spark, run.output).read("topic STRING").groupBy("topic").count()
    )
    assert dict(counts.collect()) == {
        "traffic_signals": 3,
        "smart_meters": 2,
        "bus_gps": 1,
        "dlq": 1,
        "incidents": 1,
        "ward_energy_summary": 1,
        "bus_gps_enriched": 1,
    }


def test_startup_failure_leaves_no_active_queries(spark, live, odd_dir, tmp_path):
    zones = f"{odd_dir}/zone_profile.parquet"
    schedule = str(tmp_path / "absent.csv")
    with pytest.raises(FileNotFoundError):
        recovery.start_platform(spark, live(start=None).job, zones, schedule)
    assert not spark.streams.active
