"""Helpers to build test inputs, run reference SQL and compare results ignoring row order."""

import json
import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from civiscope import plain_sql
from civiscope.feeds import Feed
from civiscope.sources.history import SCHEMAS

Rows = DataFrame | pa.Table | Iterable[dict]

SECOND = 1_000
MINUTE = 60_000
HOUR = 3_600_000
DAY = 86_400_000
MAY_1_MS = int(datetime(2025, 5, 1, tzinfo=UTC).timestamp()) * SECOND
DEGREES_PER_M = 180 / math.pi / 6_371_000

_RING_TYPE = "ARRAY<STRUCT<lat: DOUBLE, lon: DOUBLE>>"
_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "TIMESTAMP": pa.timestamp("ms", "UTC"),
    "RING": pa.list_(pa.struct([("lat", pa.float64()), ("lon", pa.float64())])),
}


def make_fix(bus: str, at_ms: int, north_m: float = 0, **overrides) -> dict:
    """Build a bus GPS fix `at_ms` into 1 May, `north_m` metres north of a fixed origin."""
    position = {"lat": 19 + north_m * DEGREES_PER_M, "lon": 72.9}
    measures = {"speed_kmh": 30.0, "occupancy_pct": 40, "event_ms": MAY_1_MS + at_ms}
    return {"bus_id": bus, "route_id": "R-1", **position, **measures, **overrides}


def make_meter_reading(at_ms: int, kwh: float, **overrides) -> dict:
    measures = {"kwh_reading": kwh, "voltage": 230.0, "power_factor": 0.9}
    return {
        "meter_id": "M-1",
        "ward_id": "W-1",
        **measures,
        "event_ms": MAY_1_MS + at_ms,
        **overrides,
    }


def make_air_reading(at_ms: int, aqi: int | None, **overrides) -> dict:
    measures = {"pm25": 50.0, "pm10": 80.0, "no2": 30.0, "aqi": aqi}
    return {
        "sensor_id": "S-1",
        "zone_id": "Z-1",
        **measures,
        "event_ms": MAY_1_MS + at_ms,
        **overrides,
    }


def make_signal_report(at_ms: int, wait_sec: int, **overrides) -> dict:
    ids = {"junction_id": "J-1", "zone_id": "Z-1"}
    measures = {"vehicle_count": 10, "avg_wait_sec": wait_sec, "signal_phase": "RED"}
    return {**ids, **measures, "event_ms": MAY_1_MS + at_ms, **overrides}


def make_message(feed: Feed, row: dict) -> dict:
    """Convert a row of the feed's history table to a log message with a JSON payload."""
    body = {field: row[column] for column, (field, _) in feed.fields.items()}
    return {
        "topic": feed.topic,
        "msg_key": body[feed.key_field],
        "payload": json.dumps(body),
    }


def offset_to_datetime(at_ms: int) -> datetime:
    """Convert a millisecond offset from 1 May 2025 to the naive UTC datetime used in results."""
    return datetime(2025, 5, 1) + timedelta(milliseconds=at_ms)


def write_rows(path: Path, table: str, rows: Iterable[dict], first_id: int = 1) -> None:
    """Write rows to Parquet with the table's schema. IDs and arrival times default to row order."""
    columns = (
        column.split()
        for column in SCHEMAS[table].replace(_RING_TYPE, "RING").split(",")
    )
    schema = pa.schema([(name, _ARROW_TYPES[sql_type]) for name, sql_type in columns])
    records = [
        dict.fromkeys(["msg_id", "line_no", "fence_id", "log_offset"], row_id)
        | {"arrived_at": MAY_1_MS + row_id, "log_partition": 0}
        | row
        for row_id, row in enumerate(rows, first_id)
    ]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    """Write all tables to a data directory and return its path. Omitted tables are empty."""
    folder.mkdir(exist_ok=True)
    for table in SCHEMAS:
        write_rows(folder / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)


def list_data_files(folder: Path | str) -> set[Path]:
    return set(Path(folder).rglob("*.parquet"))


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def query(data_dir: str, sql: str) -> list[dict]:
    """Run a DuckDB query on the tables in `data_dir`. It may use the library's shared views."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{file_pattern}'"
            )
        return to_records(connection.sql(plain_sql.inline_views(sql)).to_arrow_table())


def run_reference_sql(job: str, data_dir: str) -> list[dict]:
    return query(data_dir, plain_sql.load_statements()[job])


def _normalise_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def to_records(rows: Rows) -> list[dict]:
    """Convert rows to dictionaries, normalising timestamps to naive UTC."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = rows.to_pylist()
    return [
        {name: _normalise_value(value) for name, value in row.items()} for row in rows
    ]


def column(rows: Rows, *names: str) -> list:
    """Return the sorted values of one column, or sorted tuples for multiple columns."""
    selected = sorted(
        ({name: row[name] for name in names} for row in to_records(rows)), key=_sort_key
    )
    return [
        tuple(row.values()) if len(names) > 1 else row[names[0]] for row in selected
    ]


def _sort_key(row: dict) -> list:
    rounded = (
        round(value, 5) if isinstance(value, float) else value for value in row.values()
    )
    return [(value is not None, value) for value in rounded]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual: Rows, expected: Rows) -> None:
    actual, expected = to_records(actual), to_records(expected)
    if actual and expected:
        assert set(actual[0]) == set(expected[0]), (list(actual[0]), list(expected[0]))
        # Sort by float columns last, since their values may differ by rounding error.
        float_columns = {
            name for row in actual for name in row if isinstance(row[name], float)
        }
        sort_columns = sorted(actual[0], key=float_columns.__contains__)
        actual, expected = (
            sorted(
                ({name: row[name] for name in sort_columns} for row in rows),
                key=_sort_key,
            )
            for rows in (actual, expected)
        )
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_values_match, actual_row.values(), expected_row.values())
        ), f"{actual_row} instead of {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
