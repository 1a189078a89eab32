"""Test that approximate jobs stay within their error bounds and report exact row counts."""

import math
import random
from collections import Counter
from operator import itemgetter

import numpy as np
import pyarrow.parquet as pq

from civiscope.catalog import JOBS
from civiscope.streaming import heavy_keys
from tests.brute_force import group_by
from tests.support import (
    DAY,
    HOUR,
    MAY_1_MS,
    MINUTE,
    SECOND,
    list_data_files,
    query,
    to_records,
    make_signal_report,
    write_tables,
)


def assert_is_quantile(estimate, values, quantile, rank_error):
    values = np.array(values)
    assert values.min() <= estimate <= values.max()
    assert (values <= estimate).mean() >= quantile - rank_error
    assert (values < estimate).mean() <= quantile + rank_error


def assert_are_heavy_keys(result_df, messages):
    reported = {(row["topic"], row["msg_key"]): row for row in to_records(result_df)}
    keyed_messages = (message for message in messages if message["msg_key"] is not None)
    for topic, topic_messages in group_by(keyed_messages, itemgetter("topic")).items():
        for key, count in Counter(map(itemgetter("msg_key"), topic_messages)).items():
            if row := reported.pop((topic, key), None):
                assert count >= 0.005 * len(topic_messages)
                assert abs(row["approx_messages"] - count) <= math.ceil(
                    0.0025 * len(topic_messages)
                )
                assert row["topic_messages"] == len(topic_messages)
            else:
                assert count < 0.01 * len(topic_messages)
    assert not reported


def _write_high_cardinality_data(data_dir):
    """Write more junctions and reports than the sketches can represent exactly."""
    rng = random.Random(1)
    reports = [
        make_signal_report(
            i % 2 * HOUR, int(rng.expovariate(0.001)), junction_id=f"J-{i % 25_000}"
        )
        | {"arrived_at": MAY_1_MS + int(rng.expovariate(2 / DAY))}
        for i in range(60_000)
    ]
    return write_tables(data_dir, traffic_signals=reports)


def test_active_device_counts_within_error_bounds(spark, odd_dir, tmp_path):
    exact_sql = """SELECT stream, coalesce(day, 'ALL') AS period, count(*) AS messages,
                      count(DISTINCT device) AS devices
        FROM (SELECT *, arrival::DATE::TEXT AS day FROM _device_messages)
        WHERE device <> '' GROUP BY stream, ROLLUP (day)"""
    for data_dir in (odd_dir, _write_high_cardinality_data(tmp_path)):
        expected = {
            (row["stream"], row["period"]): row for row in query(data_dir, exact_sql)
        }
        for row in to_records(JOBS["active_devices_approx"](spark, data_dir)):
            exact_row = expected.pop((row["stream"], row["period"]))
            assert row["messages"] == exact_row["messages"]
            assert abs(row["approx_devices"] - exact_row["devices"]) <= max(
                2, 0.05 * exact_row["devices"]
            )
        assert not expected


def test_wait_quantiles_within_error_bounds(spark, odd_dir, tmp_path):
    for data_dir in (odd_dir, _write_high_cardinality_data(tmp_path)):
        reports = query(
            data_dir, "SELECT *, hour(event_time) AS hour_of_day FROM _valid_traffic"
        )
        groups = group_by(reports, itemgetter("zone_id", "hour_of_day"))
        for row in to_records(JOBS["wait_quantiles_approx"](spark, data_dir)):
            group = groups.pop((row["zone_id"], row["hour_of_day"]))
            waits = [report["avg_wait_sec"] for report in group]
            assert (row["reports"], row["max_wait_sec"]) == (len(waits), max(waits))
            for percentile in (50, 90, 99):
                assert_is_quantile(
                    row[f"p{percentile}_wait_sec"], waits, percentile / 100, 0.005
                )
        assert not groups


def test_delivery_delay_quantiles_within_error_bounds(spark, odd_dir, tmp_path):
    exact_sql = """SELECT stream, list(arrived_ms - event_ms) AS delays
        FROM _device_messages WHERE event_ms IS NOT NULL GROUP BY stream"""
    for data_dir in (odd_dir, _write_high_cardinality_data(tmp_path)):
        delays_by_stream = {
            row["stream"]: np.array(row["delays"]) for row in query(data_dir, exact_sql)
        }
        for row in to_records(JOBS["delivery_delay_approx"](spark, data_dir)):
            delays = delays_by_stream.pop(row["stream"])
            assert row["messages"] == len(delays)
            assert row["over_10s"] == (delays > 10 * SECOND).sum()
            assert row["over_45min"] == (delays > 45 * MINUTE).sum()
            for name, quantile in (
                ("p50_ms", 0.5),
                ("p99_ms", 0.99),
                ("p999_ms", 0.999),
            ):
                assert_is_quantile(row[name], delays, quantile, 0.0005)
        assert not delays_by_stream


def test_heavy_keys_within_error_bounds(spark, data_dir):
    messages = query(data_dir, "SELECT topic, msg_key FROM raw_messages")
    assert_are_heavy_keys(JOBS["heavy_keys_stream_approx"](spark, data_dir), messages)


def test_heavy_keys_error_and_state_size_stay_bounded_across_restarts(spark, live):
    rng = random.Random(1)
    stream = live(heavy_keys.start_heavy_keys)
    messages = []
    for hot_key in ("early", "middle", "late"):
        keys = (
            [hot_key] * 400
            + ["steady"] * 70
            + [str(rng.random()) for _ in range(5_000)]
        )
        keys += [f"minor-{rng.randrange(600)}" for _ in range(1_500)]
        batch = [{"topic": "bus_gps", "msg_key": key} for key in keys]
        stream.deliver(batch)
        messages += batch
    assert_are_heavy_keys(heavy_keys.read_heavy_keys(spark, stream.output), messages)
    snapshots = list_data_files(f"{stream.output}/{heavy_keys.TABLE}")
    assert (
        max(pq.read_metadata(path).num_rows for path in snapshots)
        <= heavy_keys.COUNTERS + 1
    )
