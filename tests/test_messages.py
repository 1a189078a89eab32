"""Tests for validation, decoding and JSON editing, using synthetic and often malformed payloads."""

import json
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import lit

from civiscope.functions import json_values
from civiscope.operators.validation import validate
from civiscope.plans.messages.archive import decode_messages
from civiscope.plans.messages.dead_letters import count_categories, rank_categories
from civiscope.plans.messages.log_health import payload_schema_drift
from civiscope.sources import log
from civiscope.storage.kafka import Delivery
from civiscope.streaming.ingest import start_ingest
from tests.support import column, offset_to_datetime, to_records, write_tables

BUS_FIELDS = '"bus_id": "B", "route_id": "R", "timestamp": 1'
METER_FIELDS = '"meter_id": "M", "ward_id": "W", "timestamp": "2025-05-01T00:00"'
AIR_FIELDS = '"sensor_id": "S", "zone": " ", "timestamp": 0'
SIGNAL_FIELDS = '"junction_id": "J", "zone": "Z", "timestamp": 1'

NON_OBJECT_PAYLOADS = [
    None,
    "",
    "null",
    "42",
    '"text"',
    f'[{{{AIR_FIELDS}, "aqi": 1}}]',
    f'{{{AIR_FIELDS}, "aqi": 1',
    f'{{{AIR_FIELDS}, "aqi": 1,}}',
    f'{{{AIR_FIELDS}, "aqi": 1}}}}',
    f'{{{AIR_FIELDS}, "aqi": 1}} and more',
    f'{{{AIR_FIELDS}, "aqi": 1}}{{}}',
    f'{{{AIR_FIELDS}, "aqi": 1}}, {{}}',
    f'{{{AIR_FIELDS}, "aqi": 1}}, 7',
    f'{{{AIR_FIELDS}, "aqi": 1}}, "radio": {{}}',
    f'{{{AIR_FIELDS}, "aqi": 1}}],"x":[1',
    f'{{{AIR_FIELDS}, "aqi": 900}}],"closed":true}} junk',
    f'{{{AIR_FIELDS}, "aqi": 1}},"x":null}},"y":{{"z":1',
    f'{{{AIR_FIELDS}, "aqi": 1}},"x":null}}}} junk',
    f'1,"value":{{{AIR_FIELDS}, "aqi": 1}}',
    f'{{{AIR_FIELDS}, "aqi": 1, "x": "',
    f'{{{AIR_FIELDS}, "aqi": 01}}',
    f'{{{AIR_FIELDS}, "aqi": NaN}}',
    f'{{{AIR_FIELDS}, "aqi": [tru]}}',
    "{'aqi': 1}",
]

VALIDATION_CASES = [
    ("bus_gps", f'{BUS_FIELDS}, "lat": -90, "lon": 180.0, "speed_kmh": 1.2e2', None),
    (
        "bus_gps",
        f'{BUS_FIELDS}, "x": {{"lat": 1}}, "lat": 95.00, "lon": "7.5", "speed_kmh": 1.5E+7',
        "Latitude 95.00 out of bounds [-90.0, 90.0]; Longitude 7.5 out of bounds [-180.0, 180.0]; "
        "Speed 1.5E+7 km/h is impossible",
    ),
    (
        "bus_gps",
        '"bus_id": "", "route_id": null, "lon": 0, "speed_kmh": true',
        "Missing bus_id; Missing route_id; Missing timestamp; "
        "Latitude None out of bounds [-90.0, 90.0]; Speed true km/h is impossible",
    ),
    (
        "smart_meters",
        f'{METER_FIELDS}, "kwh_reading": "0.5", "voltage": 260, "power_factor": 0',
        None,
    ),
    (
        "smart_meters",
        f'{METER_FIELDS}, "kwh_reading": -10.0, "voltage": "230.5", "power_factor": null',
        "kWh reading -10.0 cannot be negative; Voltage 230.5 is out of bounds [180, 260]; "
        "Power factor None is out of bounds [0, 1]",
    ),
    (
        "smart_meters",
        f'{METER_FIELDS}, "kwh_reading": "1d", "voltage": 180, "power_factor": 1',
        "kWh reading is missing",
    ),
    ("air_quality", f'{AIR_FIELDS}, "aqi": 500.9', None),
    ("air_quality", f'{AIR_FIELDS}, "aqi": -0.5', None),
    ("air_quality", f'{AIR_FIELDS}, "aqi": "300"', None),
    ("air_quality", f'{AIR_FIELDS}, "aqi": 999, "aqi": 1', None),
    (
        "air_quality",
        f'{AIR_FIELDS}, "aqi": 501',
        "AQI reading 501 is out of range [0, 500]",
    ),
    (
        "air_quality",
        f'{AIR_FIELDS}, "aqi": "100%"',
        "AQI reading 100% is out of range [0, 500]",
    ),
    (
        "air_quality",
        f'{AIR_FIELDS}, "aqi": null',
        "AQI reading is null/missing due to sensor timeout",
    ),
    (
        "traffic_signals",
        f'{SIGNAL_FIELDS}, "avg_wait_sec": 0, "vehicle_count": "ERR"',
        None,
    ),
    (
        "traffic_signals",
        f'{SIGNAL_FIELDS}, "avg_wait_sec": -0.5',
        "avg_wait_sec cannot be negative",
    ),
    (
        "traffic_signals",
        f'{SIGNAL_FIELDS}, "avg_wait_sec": "NaN"',
        "Missing avg_wait_sec",
    ),
    ("traffic_signals", f'{SIGNAL_FIELDS}, "AVG_WAIT_SEC": 5', "Missing avg_wait_sec"),
    ("Bus_Gps", '"anything": 1', None),
]


def make_log_df(spark, topics_and_payloads):
    rows = [
        (i, offset_to_datetime(0), topic, 0, i, "key", payload)
        for i, (topic, payload) in enumerate(topics_and_payloads)
    ]
    return spark.createDataFrame(rows, log.LOG_SCHEMA)


def test_error_reason_lists_every_failure_with_raw_values(spark):
    messages_df = make_log_df(
        spark, [(topic, f"{{{fields}}}") for topic, fields, _ in VALIDATION_CASES]
    )
    reasons = column(validate(messages_df), "msg_id", "error_reason")
    assert reasons == list(enumerate(reason for _, _, reason in VALIDATION_CASES))


def test_payload_must_be_single_json_object(spark):
    messages_df = make_log_df(
        spark, [("air_quality", payload) for payload in NON_OBJECT_PAYLOADS]
    )
    assert column(validate(messages_df), "error_reason", "out_key") == (
        [("Malformed JSON", None)] * len(NON_OBJECT_PAYLOADS)
    )
    assert set(column(decode_messages(messages_df), "decoded", "device_id")) == {
        (False, None)
    }


def test_type_mismatch_nulls_only_the_affected_field(spark):
    payloads = [
        '{"sensor_id": 7, "zone": "Z", "pm25": "1.5", "pm10": 2, "aqi": 3.0, "timestamp": 1e3}',
        '{"no2": {"aqi": 1}, "pm10": [1], "pm25": 1e2, "aqi": 2147483648, "sensor_id": " s"}',
        '{"lat": 1.0, "aqi": -5, "pm25": "NaN", "timestamp": 9223372036854775807}',
    ]
    decoded_df = decode_messages(
        make_log_df(spark, [("air_quality", payload) for payload in payloads])
    )
    records = to_records(
        decoded_df.orderBy("msg_id").drop("msg_id", "topic", "arrival_date")
    )
    assert [
        {name: row[name] for name in row if row[name] is not None} for row in records
    ] == [
        {"decoded": True, "area_id": "Z", "pm10": 2.0},
        {"decoded": True, "device_id": " s", "pm25": 100.0},
        {"decoded": True, "aqi": -5},
    ]


@pytest.mark.parametrize(
    "text",
    [
        "{}",
        ' {\n"a": 1.50 }\n',
        '{"new": 1}',
        '{"new": 1, "twice": {"k": "\\\\", "k": true}}',
        '{"a": "null", "new": null, "b": null, "c\\"": {"new": [1e40, "é"]}, "d": "7", "e": 7}',
    ],
)
def test_adding_json_member_preserves_other_members(spark, text):
    original = json.loads(text)
    updated_col = json_values.with_members(
        lit(text), {"new": lit('"x"')}, lit("new" in original)
    )
    (result,) = spark.range(1).select(updated_col).first()
    members = json.loads(result, object_pairs_hook=list)
    assert len(members) == len(original | {"new": None})
    assert json.loads(result) == original | {"new": '"x"'}


def test_category_is_assigned_by_first_matching_keyword(spark):
    reasons = (
        ["Missing bus_id; Latitude 95"] * 7
        + ["avg_wait_sec cannot be NEGATIVE"] * 6
        + ["Longitude 185; Speed 150"] * 5
    )
    dlq_df = make_log_df(
        spark, [("dlq", json.dumps({"error_reason": reason})) for reason in reasons]
    )
    ranked_df = rank_categories(count_categories(dlq_df))
    assert column(ranked_df, "position", "category", "percentage") == [
        (1, "AQI Value Null/Sensor Timeout", 38.89),
        (2, "Negative Power Reading (Smart Meter)", 33.33),
        (3, "Geospatial Boundary Violation (GPS)", 27.78),
    ]


def test_percentages_round_half_to_even(spark):
    schema = "category STRING, error_count BIGINT, first_msg_id BIGINT"
    counts_df = spark.createDataFrame([("a", 1, 1), ("b", 3, 2), ("c", 796, 3)], schema)
    assert column(rank_categories(counts_df), "percentage") == [0.12, 0.38, 99.5]


def test_kafka_uri_is_parsed_into_source_options():
    assert log.kafka_options("kafka://a:9092,b:9092/x,y?startingOffsets=latest") == {
        "kafka.bootstrap.servers": "a:9092,b:9092",
        "subscribe": "x,y",
        "startingOffsets": "latest",
    }
    with pytest.raises(ValueError, match="brokers/topics"):
        log.kafka_options("kafka://a:9092")


def test_kafka_records_convert_to_and_from_log_messages(spark):
    schema = "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP"
    records = [
        (b"k", b"{}", "city.bus_gps", 1, 7, offset_to_datetime(0)),
        (None, b"\xff", "x", 1, 8, offset_to_datetime(0)),
    ]
    messages_df = log.from_kafka_records(
        spark.createDataFrame(records, schema)
    ).orderBy("msg_id")
    assert messages_df.dtypes == make_log_df(spark, []).dtypes
    assert [
        tuple(row) for row in log.to_kafka_records(messages_df, "town").collect()
    ] == [
        ("town.bus_gps", "k", "{}"),
        ("town.x", None, "\N{REPLACEMENT CHARACTER}"),
    ]
    assert log.to_kafka_records(messages_df).first().topic == "bus_gps"


def test_kafka_message_ids_stay_unique_and_ordered_when_key_changes_partition(spark):
    ordered_records = [
        ("city.bus_gps", 0, 900, offset_to_datetime(0)),
        ("city.air_quality", 0, 900, offset_to_datetime(0)),
        ("city.air_quality", 0, 901, offset_to_datetime(0)),
        ("city.air_quality", 1, 900, offset_to_datetime(0)),
        ("city.street_lights", 0, 900, offset_to_datetime(0)),
        ("city.bus_gps", 6, 0, offset_to_datetime(1)),
    ]
    schema = "topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP"
    kafka_df = spark.createDataFrame(ordered_records, schema).selectExpr(
        "*", "X'' AS key", "X'' AS value"
    )
    ids = [row.msg_id for row in log.from_kafka_records(kafka_df).collect()]
    assert ids == sorted(set(ids))


def test_producer_config_is_passed_to_kafka_writer(live):
    run = live(
        start_ingest, brokers="a:9092", delivery=Delivery(retries=3, compression="zstd")
    )
    with patch.object(DataFrameWriter, "save") as mock_save:
        run.deliver([{"topic": "bus_gps"}])
    assert mock_save.call_args.kwargs == {
        "format": "kafka",
        "kafka.bootstrap.servers": "a:9092",
        "kafka.acks": "all",
        "kafka.enable.idempotence": "true",
        "kafka.retries": "3",
        "kafka.compression.type": "zstd",
    }
    with pytest.raises(ValueError, match="Idempotence"):
        Delivery(acks="1")


def test_dead_letter_for_malformed_payload_is_valid_json(live):
    run = live(start_ingest)
    run.deliver(
        {"topic": "air_quality", "payload": payload} for payload in NON_OBJECT_PAYLOADS
    )
    dead_letters = [json.loads(message["payload"]) for message in run.published("dlq")]
    assert [
        dead_letter["original_message"] for dead_letter in dead_letters
    ] == NON_OBJECT_PAYLOADS


def test_schema_drift_counts_objects_with_duplicate_keys(spark, tmp_path):
    payloads = [
        '{"a":1,"r":{"k":1,"k":2}}',
        '{"a":"1","a":[],"s":"","t":false,"n":null}',
    ]
    messages = [
        {"topic": "lamps", "payload": payload} for payload in [*payloads, "{}", "["]
    ]
    data_dir = write_tables(tmp_path, raw_messages=messages)
    assert column(
        payload_schema_drift(spark, data_dir), "field_name", "json_type", "share"
    ) == [
        ("a", "number", 1 / 3),
        ("a", "string", 1 / 3),
        ("n", "null", 1 / 3),
        ("r", "object", 1 / 3),
        ("s", "string", 1 / 3),
        ("t", "boolean", 1 / 3),
    ]
