"""Test the physical plan properties that determine performance on large tables."""

import re

import pyarrow.parquet as pq
import pytest

from civiscope.catalog import JOBS
from civiscope.feeds import BUSES
from civiscope.operators.decoding import decode
from civiscope.operators.frames import join_aggregate
from civiscope.operators.joins import BROADCAST_BYTES_SETTING, Lookup
from civiscope.sources.history import MESSAGE_LOG, read_table
from tests.support import (
    HOUR,
    SECOND,
    make_air_reading,
    assert_same_rows,
    make_fix,
    make_meter_reading,
    to_records,
    settings,
    make_signal_report,
    run_reference_sql,
    write_tables,
)


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df):
        with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            df.explain()
        return capsys.readouterr().out

    return explain


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dir, plan_of):
    plan = plan_of(JOBS["advisory_episodes"](spark, small_dir))
    assert re.search(r"PushedFilters: .*LessThanOrEqual\(aqi,500\)", plan)
    assert "pm25" not in plan


@pytest.mark.parametrize(
    "job",
    [
        "bus_runs",
        "gps_jumps",
        "gridlock_replay",
        "meter_daily_consumption",
        "bus_dwells",
    ],
)
def test_per_device_jobs_shuffle_once(spark, small_dir, plan_of, job):
    plan = plan_of(JOBS[job](spark, small_dir))
    assert plan.count("Exchange") == 1
    assert "Python" not in plan


@pytest.mark.parametrize("job", ["bus_bunching_replay", "bus_track_thinning"])
def test_arrow_jobs_shuffle_once_without_materialising_groups(
    spark, small_dir, plan_of, job
):
    plan = plan_of(JOBS[job](spark, small_dir))
    assert (plan.count("Exchange"), plan.count("MapInArrow")) == (1, 1)
    assert "FlatMapGroups" not in plan


def test_filters_on_decoded_fields_do_not_reparse_payload(spark, small_dir, plan_of):
    fixes = decode(read_table(spark, small_dir, MESSAGE_LOG), [BUSES]).where(
        "topic = 'bus_gps'"
    )
    plan = plan_of(fixes.where(BUSES.is_valid()))
    assert plan.count(",MapType(StringType,StructType(") == 1
    assert "EqualTo(topic,bus_gps)" in plan


def test_lookup_is_broadcast_only_below_size_threshold(spark, plan_of):
    lookup_df = spark.range(100)
    df = spark.range(1_000).selectExpr("id % 7 AS id", "id AS msg_id")
    assert "Broadcast" in plan_of(Lookup.of(lookup_df, "id").join(df, "left", "msg_id"))
    with settings(spark, {BROADCAST_BYTES_SETTING: "100"}):
        assert "Broadcast" not in plan_of(
            Lookup.of(lookup_df, "id").join(df, "left", "msg_id")
        )


def test_join_with_large_aggregate_uses_skew_join_for_hot_key(spark, plan_of):
    skew_join_conf = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    df = spark.range(60_000).selectExpr(
        "IF(id % 3 = 0, -1, id % 5000) AS key", "md5(string(id))"
    )
    with settings(spark, skew_join_conf):
        joined = join_aggregate(df, df.groupBy("key").count(), ["key"])
        assert len(joined.collect()) == 60_000
        assert "skew=true" in plan_of(joined)


def count_scanned_rows(spark, action) -> int:
    """Run the action and count the rows output by its Parquet scans, using plan metrics."""
    return sum_plan_metric(spark, action, "Scan parquet", "number of output rows")


def count_shuffled_rows(spark, action) -> int:
    return sum_plan_metric(spark, action, "Exchange", "shuffle records written")


def sum_plan_metric(spark, action, node_name: str, metric_name: str) -> int:
    context = spark.sparkContext._jsc.sc()
    store = spark._jsparkSession.sharedState().statusStore()

    def to_list(scala_seq) -> list:
        return [scala_seq.apply(index) for index in range(scala_seq.size())]

    def get_last_execution_id() -> int:
        context.listenerBus().waitUntilEmpty()
        return store.executionsList().last().executionId()

    spark.range(1).collect()
    baseline_id, counts = get_last_execution_id(), {}
    action()
    for execution_id in range(baseline_id + 1, get_last_execution_id() + 1):
        values = store.executionMetrics(execution_id).mkString("\n")
        for node in to_list(store.planGraph(execution_id).allNodes()):
            for metric in (
                to_list(node.metrics()) if node.name().startswith(node_name) else ()
            ):
                if metric.name() == metric_name:
                    counts.update(
                        re.findall(
                            rf"^({metric.accumulatorId()}) -> (.*)", values, re.M
                        )
                    )
    return sum(int(count.replace(",", "")) for count in counts.values())


@pytest.mark.parametrize(
    ("job", "table", "passes"),
    [
        ("gridlock_replay", "traffic_signals", 3),
        ("sensor_aqi_smoothing", "air_quality", 3),
        ("bus_bunching_replay", "bus_gps", 3),
        ("bus_pair_observations", "bus_gps", 3),
        ("late_meter_readings", "meter_readings", 3),
        ("aqi_alert_latency", "air_quality", 2),
    ],
)
def test_scan_count_is_bounded_with_hot_keys(
    spark, sliced, tmp_path, job, table, passes
):
    """Profiling keys or IDs takes one scan; any number of later steps adds at most two more."""
    events = [("hot" if n % 2 else f"K-{n % 40}", n * 10 * SECOND) for n in range(400)]
    data_dir = write_tables(
        tmp_path,
        traffic_signals=[
            make_signal_report(at_ms, 200, junction_id=key) for key, at_ms in events
        ],
        air_quality=[
            make_air_reading(at_ms, 400, sensor_id=key) for key, at_ms in events
        ],
        bus_gps=[
            make_fix(f"B-{at_ms % 3}", at_ms, route_id=key) for key, at_ms in events
        ],
        meter_readings=[
            make_meter_reading(at_ms, 1.0, meter_id=key) for key, at_ms in events
        ],
    )
    input_rows = pq.read_metadata(f"{data_dir}/{table}.parquet").num_rows
    scanned_rows = count_scanned_rows(
        spark, lambda: JOBS[job](spark, data_dir).collect()
    )
    assert input_rows <= scanned_rows <= passes * input_rows


def count_rollup_shuffled_rows(spark, data_dir: str) -> int:
    job, result = "telemetry_rollup_stream", []
    shuffled = count_shuffled_rows(
        spark, lambda: result.extend(to_records(JOBS[job](spark, data_dir)))
    )
    assert_same_rows(result, run_reference_sql(job, data_dir))
    return shuffled


def test_rollups_shuffle_per_report_and_device_hour_not_per_measure(spark, tmp_path):
    readings = [
        make_air_reading(n // 10 * HOUR, n, sensor_id=f"S-{n % 10}") for n in range(480)
    ]
    shuffled = count_rollup_shuffled_rows(
        spark, write_tables(tmp_path, air_quality=readings)
    )
    assert len(readings) <= shuffled <= 4 * len(readings)


def test_rollups_deduplicate_repeated_corrections_before_shuffle(
    spark, sliced, tmp_path
):
    readings = [
        *(make_air_reading(0, n) for n in range(400)),
        make_air_reading(SECOND, 7, pm25=None),
    ]
    shuffled = count_rollup_shuffled_rows(
        spark, write_tables(tmp_path, air_quality=readings)
    )
    assert 0 < shuffled < 100
