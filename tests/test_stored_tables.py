"""Test that table writes are idempotent, recover from failures and touch only affected data."""

import json
from datetime import UTC
from pathlib import Path
from unittest.mock import Mock, patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from civiscope.catalog import JOBS
from civiscope.feeds import BUSES, METERS
from civiscope.plans.energy.compaction import CompactableWardTable
from civiscope.plans.energy.late_data import (
    MERGED_TABLE,
    merge_load,
    read_merged_windows,
)
from civiscope.plans.energy.ward_summary import summarise_wards
from civiscope.plans.fleet.retention import RetainedCopy
from civiscope.sources.history import read_feed, read_valid
from civiscope.storage import files
from civiscope.storage.tables import PartitionedTable
from civiscope.storage.topics import TopicFolders
from civiscope.storage.workspace import RunFolder, get_checkpoint_folder
from civiscope.streaming.state import StateTable
from civiscope.streaming.topic_retention import publish_by_day
from tests.support import (
    DAY,
    HOUR,
    MAY_1_MS,
    assert_same_rows,
    column,
    list_data_files,
    make_fix,
    make_meter_reading,
    offset_to_datetime,
    to_records,
    settings,
    run_reference_sql,
    write_tables,
)


def inject_failure(method: str):
    return patch.object(
        PartitionedTable, method, side_effect=RuntimeError("planned crash")
    )


@pytest.mark.parametrize(
    ("job", "layout"),
    [
        ("ward_energy_backfill", "ward_energy/ward=*/summary_date=*"),
        ("ward_energy_late_merge", "ward_energy_merged/ward=*/summary_date=*"),
        ("late_meter_readings", "late_meter_readings/arrival_date=*"),
        ("meter_ward_history", "meter_ward_history/bucket=*"),
        ("monthly_energy_report", "monthly_energy_report/month_start=*"),
        ("monthly_incident_report", "monthly_incident_report/month_start=*"),
        ("population_exposure_report", "population_exposure_report/month_start=*"),
        ("message_decode_archive", "message_archive/topic=*/arrival_date=*"),
    ],
)
def test_rerun_is_idempotent(spark, odd_dir, tmp_path, job, layout):
    JOBS[job](spark, odd_dir, str(tmp_path))
    assert_same_rows(
        JOBS[job](spark, odd_dir, str(tmp_path)), run_reference_sql(job, odd_dir)
    )
    assert list(tmp_path.glob(f"{layout}/*.parquet"))


def test_backfill_preserves_other_windows_in_partition_after_failure(spark, tmp_path):
    def backfill(name, *readings):
        data_dir = write_tables(tmp_path / name, meter_readings=readings)
        table = JOBS["ward_energy_backfill"](spark, data_dir, str(tmp_path / "output"))
        return column(table, "window_start", "total_kwh")

    backfill("first", make_meter_reading(0, 1.0), make_meter_reading(HOUR, 2.0))
    with inject_failure("replace_partitions"), pytest.raises(RuntimeError):
        backfill("second", make_meter_reading(HOUR, 5.0))
    expected = [(offset_to_datetime(0), 1.0), (offset_to_datetime(HOUR), 7.0)]
    assert backfill("third", make_meter_reading(HOUR, 7.0)) == expected
    assert backfill("fourth", make_meter_reading(DAY, 9.0)) == [
        *expected,
        (offset_to_datetime(DAY), 9.0),
    ]


def test_merge_upserts_and_deletes_only_affected_windows(spark, tmp_path):
    def merge(load_no, *readings):
        records = [row | {"msg_id": 10 * load_no + n} for n, row in enumerate(readings)]
        data_dir = write_tables(tmp_path / f"load-{load_no}", meter_readings=records)
        table = merge_load(read_valid(spark, data_dir, METERS), load_no, str(tmp_path))
        return column(
            read_merged_windows(table),
            "ward_id",
            "window_start",
            "total_kwh",
            "last_load",
        )

    reassigned = {"meter_id": "M-2", "ward_id": "W-2"}
    merge(
        1,
        make_meter_reading(0, 1.0),
        make_meter_reading(HOUR, 2.0),
        make_meter_reading(DAY, 3.0),
        make_meter_reading(0, 4.0, **reassigned),
    )
    unaffected_partition = (
        tmp_path / MERGED_TABLE / "ward=W-1" / "summary_date=2025-05-02"
    )
    unaffected_files = list_data_files(unaffected_partition)

    corrections = [
        make_meter_reading(0, 1.5),
        make_meter_reading(0, 4.0, **reassigned | {"ward_id": "W-3"}),
    ]
    expected = [
        ("W-1", offset_to_datetime(0), 1.5, 2),
        ("W-1", offset_to_datetime(HOUR), 2.0, 1),
        ("W-1", offset_to_datetime(DAY), 3.0, 1),
        ("W-3", offset_to_datetime(0), 4.0, 2),
    ]
    assert merge(2, *corrections) == expected
    assert merge(2, *corrections) == expected
    assert list_data_files(unaffected_partition) == unaffected_files != set()
    parquet_df = spark.read.parquet(str(tmp_path / MERGED_TABLE))
    assert (
        column(parquet_df, "ward_id", "window_start", "total_kwh", "last_load")
        == expected
    )


def test_purge_deletes_only_expired_rows_and_is_idempotent(spark, tmp_path):
    arrivals = [-DAY, HOUR - 1, HOUR, DAY]
    fixes = [make_fix("B-1", 0, arrived_at=MAY_1_MS + at_ms) for at_ms in arrivals]
    source_df = read_feed(spark, write_tables(tmp_path / "input", bus_gps=fixes), BUSES)
    retained = RetainedCopy(RunFolder(spark, str(tmp_path)), "bus_gps", source_df)
    cutoff = offset_to_datetime(HOUR).replace(tzinfo=UTC)
    unaffected_files = list_data_files(f"{retained.table.path}/arrival_date=2025-05-02")

    with inject_failure("replace_partitions"), pytest.raises(RuntimeError):
        retained.purge(cutoff)
    retained.purge(cutoff)
    assert column(retained.table.read(), "arrived_at") == [
        offset_to_datetime(HOUR),
        offset_to_datetime(DAY),
    ]
    remaining_files = list_data_files(retained.table.path)
    retained.purge(cutoff)
    assert unaffected_files < remaining_files == list_data_files(retained.table.path)
    assert source_df.count() == len(arrivals)


def test_retained_row_counts_match_purge_report(spark, odd_dir, tmp_path):
    report = JOBS["retention_purge"](spark, odd_dir, str(tmp_path))
    (store_dir,) = tmp_path.glob("retained-*")
    for row in to_records(report):
        paths = list_data_files(
            store_dir / row["stream"] / f"arrival_date={row['arrival_date']}"
        )
        assert (
            sum(pq.read_metadata(path).num_rows for path in paths) == row["kept_rows"]
        )


def test_dead_letters_are_repaired_and_replayed_only_once(spark, tmp_path):
    reading = {
        "sensor_id": "S",
        "zone": "Z",
        "pm25": 10,
        "pm10": 40.5,
        "no2": 1,
        "timestamp": 5,
    }
    originals = [reading | {"aqi": None}, reading | {"aqi": 900}, "text"]
    dlq_rows = [
        {
            "payload": json.dumps(
                {"original_message": original, "source_topic": "air_quality"}
            )
        }
        for original in originals
    ]
    data_dir = write_tables(
        tmp_path / "input", dead_letters=[*dlq_rows, dlq_rows[0] | {"msg_id": 1}]
    )
    for _ in range(2):
        report = JOBS["dlq_replay"](spark, data_dir, str(tmp_path))
        assert column(report, "status") == ["REJECTED", "REPLAYED", "UNREADABLE"]

    topics = TopicFolders(spark, str(tmp_path))
    (replayed,) = topics.read("msg_key STRING, payload STRING", "air_quality").collect()
    assert (replayed.msg_key, json.loads(replayed.payload)) == (
        "S",
        reading | {"aqi": 48},
    )
    assert_same_rows(topics.read("payload STRING", "dlq_quarantine"), dlq_rows[1:])


def test_replay_files_preserve_order_per_junction(spark, data_dir, tmp_path):
    JOBS["traffic_replay_encode"](spark, data_dir, str(tmp_path))
    last_sequence_by_key = {}
    for path in sorted(list_data_files(tmp_path)):
        for message in pq.read_table(
            path, columns=["msg_key", "sequence_no"]
        ).to_pylist():
            assert (
                message["sequence_no"]
                == last_sequence_by_key.get(message["msg_key"], 0) + 1
            )
            last_sequence_by_key[message["msg_key"]] = message["sequence_no"]
    assert last_sequence_by_key


def test_rows_with_clock_skew_are_quarantined_with_reason(spark, tmp_path):
    skews = [300_000, 300_001, -365 * DAY, -365 * DAY - 1]
    fixes = [make_fix("B-1", skew_ms, arrived_at=MAY_1_MS) for skew_ms in skews]
    JOBS["clock_skew_audit"](
        spark, write_tables(tmp_path / "input", bus_gps=fixes), str(tmp_path)
    )
    quarantine = spark.read.parquet(str(tmp_path / "clock_quarantine"))
    assert column(quarantine, "msg_id", "reason") == [(2, "FUTURE"), (4, "ANCIENT")]


def test_advisory_inputs_remain_registered_as_views(spark, odd_dir):
    JOBS["health_advisory_replay"](spark, odd_dir)
    assert spark.sql(
        "FROM valid_air_readings JOIN zone_profile_lines USING (zone_id)"
    ).count()


def test_state_table_reads_latest_run_and_prunes_old_snapshots(spark, tmp_path):
    first_run = StateTable(spark, str(tmp_path), "id BIGINT")
    for batch_id in range(4):
        first_run.save(spark.range(batch_id + 1), batch_id)
    assert (first_run.before(3).count(), first_run.latest().count()) == (3, 4)
    assert len(list(tmp_path.glob("run-*/after-batch-*"))) == 2

    second_run = StateTable(spark, str(tmp_path), "id BIGINT")
    assert second_run.before(0).count() == 0
    second_run.save(spark.range(9), 0)
    assert second_run.latest().count() == 9


def test_run_folder_refuses_to_delete_external_paths(spark, tmp_path):
    run_folder = RunFolder(spark, str(tmp_path))
    Path(run_folder.path).mkdir()
    (tmp_path / "other").mkdir()
    with pytest.raises(ValueError, match="outside"):
        run_folder.remove("../other")
    with pytest.raises(ValueError, match="did not come from"):
        run_folder.withdraw(str(tmp_path / "other"))
    run_folder.remove()
    assert [path.name for path in tmp_path.iterdir()] == ["other"]


def test_cluster_requires_configured_checkpoint_dir():
    session = Mock()
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    session.conf.get.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(session)
    session.conf.get.return_value = "hdfs:///shared"
    assert get_checkpoint_folder(session) == "hdfs:///shared"


def test_interrupted_purge_resumes_and_rerun_is_noop(spark, odd_dir, tmp_path):
    def purge():
        return JOBS["retention_purge"](spark, odd_dir, str(tmp_path))

    def fail_on_bus_commit(run_folder, child, target, original_commit=RunFolder.commit):
        if child == BUSES.table:
            raise RuntimeError("planned crash")
        return original_commit(run_folder, child, target)

    with patch.object(RunFolder, "commit", fail_on_bus_commit), pytest.raises(
        RuntimeError
    ):
        purge()
    (store_dir,) = tmp_path.glob("retained-*")
    committed_files = list_data_files(store_dir)
    assert_same_rows(purge(), run_reference_sql("retention_purge", odd_dir))
    assert committed_files < list_data_files(store_dir)
    paths_before_rerun = set(tmp_path.rglob("*"))
    assert_same_rows(purge(), run_reference_sql("retention_purge", odd_dir))
    assert set(tmp_path.rglob("*")) == paths_before_rerun


def test_retry_completes_partially_moved_segment(spark, tmp_path):
    def move_one_file_then_fail(_, source, target):
        Path(target).mkdir()
        first_file = min(list_data_files(source))
        first_file.rename(Path(target, first_file.name))
        raise OSError("planned crash")

    topics = TopicFolders(spark, str(tmp_path))
    messages = spark.range(0, 90, numPartitions=3).selectExpr("'lamps' AS topic", "id")
    with patch.object(files, "move", move_one_file_then_fail), pytest.raises(OSError):
        topics.append(messages, "first")
    for _ in range(2):
        topics.append(messages, "first")
        assert column(topics.read("id BIGINT", "lamps"), "id") == list(range(90))


def test_topic_retention_deletes_only_expired_records_after_failure(spark, tmp_path):
    topics = TopicFolders(spark, str(tmp_path))
    rows = [
        ("bus_gps_enriched", at_ms) for at_ms in (-1, HOUR - 1, HOUR, 2 * HOUR, DAY)
    ]
    retention = publish_by_day(
        spark.createDataFrame(rows, "topic STRING, stamp_ms BIGINT"), topics
    )
    unaffected_files = list_data_files(
        tmp_path / "topics" / "bus_gps_enriched" / "day-1"
    )

    failure_patch = patch.object(
        RunFolder, "withdraw", side_effect=RuntimeError("planned crash")
    )
    retention.sweep(DAY)
    with failure_patch, pytest.raises(RuntimeError):
        retention.sweep(DAY + HOUR)
    retention.sweep(DAY + HOUR)
    assert column(topics.read("stamp_ms BIGINT"), "stamp_ms") == [HOUR, 2 * HOUR, DAY]
    remaining_files = list_data_files(tmp_path)
    retention.sweep(DAY + HOUR)
    assert unaffected_files < remaining_files == list_data_files(tmp_path)
    retention.sweep(DAY + HOUR + 1)
    assert column(topics.read("stamp_ms BIGINT"), "stamp_ms") == [2 * HOUR, DAY]


def test_compaction_recovers_from_failure_and_skips_open_or_compacted_partitions(
    spark, tmp_path
):
    def append(name, *readings):
        data_dir = write_tables(tmp_path / name, meter_readings=readings)
        wards.append(summarise_wards(read_valid(spark, data_dir, METERS)))

    def compact():
        report = wards.compact(newest_ms=MAY_1_MS + 2 * DAY + 3 * HOUR // 4)
        return column(
            report, "closed", "files_before", "files_after", "rows_after", "total_kwh"
        )

    wards = CompactableWardTable(RunFolder(spark, str(tmp_path)))
    append("first", make_meter_reading(0, 1.0), make_meter_reading(DAY, 2.0))
    for name in ("second", "replayed"):
        append(
            name, make_meter_reading(DAY + HOUR, 3.0), make_meter_reading(2 * DAY, 4.0)
        )
    unaffected_files = {
        path
        for path in list_data_files(wards.table.path)
        if "=2025-05-02" not in str(path)
    }
    with inject_failure("replace_partitions"), pytest.raises(RuntimeError):
        compact()
    assert compact() == [
        (False, 2, 2, 2, 8.0),
        (True, 1, 1, 1, 1.0),
        (True, 1, 1, 2, 5.0),
    ]
    compacted_files = list_data_files(wards.table.path)
    compact()
    assert unaffected_files < compacted_files == list_data_files(wards.table.path)


def test_unchanged_state_partitions_survive_snapshot_cleanup(spark, tmp_path):
    table = StateTable(spark, str(tmp_path), "id BIGINT", part=col("id") % 2)
    table.save(spark.range(2), 0)
    for batch_id in range(1, 5):
        table.save(
            spark.range(2 * batch_id, 2 * batch_id + 1), batch_id, replacing={"0"}
        )
    assert (column(table.before(4), "id"), column(table.latest(), "id")) == (
        [1, 6],
        [1, 8],
    )
    assert len(list_data_files(tmp_path)) == 3


def test_state_write_parallelism_scales_with_shuffle_partitions(spark, tmp_path):
    table = StateTable(spark, str(tmp_path), "id BIGINT", part=col("id"))
    with settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        table.save(spark.range(30), 0)
    task_ids = {path.name.split("-")[1] for path in list_data_files(tmp_path)}
    assert len(task_ids) > spark.sparkContext.defaultParallelism
    assert column(table.latest(), "id") == list(range(30))


def test_small_summary_output_is_published_as_one_file_per_day(spark, tmp_path):
    readings = [make_meter_reading(n * HOUR, 1.0) for n in range(48)]
    data_dir = write_tables(tmp_path / "data", meter_readings=readings)
    output = tmp_path / "output"
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        report = JOBS["published_topic_retention"](spark, data_dir, str(output))
    assert column(report, "kept") == [24, 24]
    assert len(list_data_files(output)) == 2
