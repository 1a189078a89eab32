"""Schemas, range constraints, error messages and retention for the four device feeds.

Message validation, typed decoding and the validity filter on historical data all derive from
these definitions, so a change to a constraint applies everywhere.
"""

import math
import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col, isnotnull

from civiscope.functions.columns import is_non_empty
from civiscope.functions.times import DAY_MS
from civiscope.rules import MAX_AQI, MAX_SPEED_KMH


@dataclass(frozen=True)
class RangeConstraint:
    """Inclusive bounds for a measure, with the dead-letter error messages for violations.

    ``refusal`` is the default message and may contain ``%s`` for the invalid value. ``when_null``
    overrides it for missing or null values, and ``when_not_number`` for any non-numeric value.
    """

    field: str
    low: int
    high: int | None
    refusal: str
    when_null: str | None = None
    when_not_number: str | None = None
    may_be_quoted: bool = False
    truncated: bool = False

    def holds(self, value: Column) -> Column:
        """Check whether the value is finite and within bounds."""
        if self.high is None:
            return (value >= self.low) & (value < math.inf)
        return value.between(self.low, self.high)


@dataclass(frozen=True)
class Feed:
    """The JSON topic and history table for one device type.

    ``device`` and ``area`` name the table's two ID columns. ``area_field`` is the JSON field that
    maps to ``area``. Messages that pass validation are keyed by ``key_field``.
    """

    topic: str
    table: str
    device: str
    area: str
    area_field: str
    key_field: str
    measures: dict[str, str]
    limits: tuple[RangeConstraint, ...]
    retention_days: int

    @property
    def fields(self) -> dict[str, tuple[str, str]]:
        """Mapping from table column to (JSON field, SQL type), in message field order."""
        return {
            self.device: (self.device, "STRING"),
            self.area: (self.area_field, "STRING"),
            **{name: (name, sql_type) for name, sql_type in self.measures.items()},
            "event_ms": ("timestamp", "BIGINT"),
        }

    @property
    def schema(self) -> str:
        columns = ", ".join(
            f"{name} {sql_type}" for name, (_, sql_type) in self.fields.items()
        )
        return f"msg_id BIGINT, arrived_at TIMESTAMP, {columns}"

    def is_valid(self) -> Column:
        """Check whether a decoded row has both IDs, an event time and in-range measures."""
        has_required_fields = (
            is_non_empty(self.device) & is_non_empty(self.area) & isnotnull("event_ms")
        )
        range_checks = (
            constraint.holds(col(constraint.field)) for constraint in self.limits
        )
        return reduce(operator.and_, range_checks, has_required_fields)


BUSES = Feed(
    topic="bus_gps",
    table="bus_gps",
    device="bus_id",
    area="route_id",
    area_field="route_id",
    key_field="route_id",
    measures={
        "lat": "DOUBLE",
        "lon": "DOUBLE",
        "speed_kmh": "DOUBLE",
        "occupancy_pct": "INT",
    },
    limits=(
        RangeConstraint("lat", -90, 90, "Latitude %s out of bounds [-90.0, 90.0]"),
        RangeConstraint("lon", -180, 180, "Longitude %s out of bounds [-180.0, 180.0]"),
        RangeConstraint("speed_kmh", 0, MAX_SPEED_KMH, "Speed %s km/h is impossible"),
    ),
    retention_days=1,
)

METERS = Feed(
    topic="smart_meters",
    table="meter_readings",
    device="meter_id",
    area="ward_id",
    area_field="ward_id",
    key_field="meter_id",
    measures={"kwh_reading": "DOUBLE", "voltage": "DOUBLE", "power_factor": "DOUBLE"},
    limits=(
        RangeConstraint(
            "kwh_reading",
            0,
            None,
            "kWh reading %s cannot be negative",
            when_not_number="kWh reading is missing",
            may_be_quoted=True,
        ),
        RangeConstraint("voltage", 180, 260, "Voltage %s is out of bounds [180, 260]"),
        RangeConstraint(
            "power_factor", 0, 1, "Power factor %s is out of bounds [0, 1]"
        ),
    ),
    retention_days=365,
)

AIR = Feed(
    topic="air_quality",
    table="air_quality",
    device="sensor_id",
    area="zone_id",
    area_field="zone",
    key_field="sensor_id",
    measures={"pm25": "DOUBLE", "pm10": "DOUBLE", "no2": "DOUBLE", "aqi": "INT"},
    limits=(
        RangeConstraint(
            "aqi",
            0,
            MAX_AQI,
            "AQI reading %s is out of range [0, 500]",
            when_null="AQI reading is null/missing due to sensor timeout",
            may_be_quoted=True,
            truncated=True,
        ),
    ),
    retention_days=90,
)

TRAFFIC = Feed(
    topic="traffic_signals",
    table="traffic_signals",
    device="junction_id",
    area="zone_id",
    area_field="zone",
    key_field="junction_id",
    measures={"vehicle_count": "INT", "avg_wait_sec": "INT", "signal_phase": "STRING"},
    limits=(
        RangeConstraint(
            "avg_wait_sec",
            0,
            None,
            "avg_wait_sec cannot be negative",
            when_not_number="Missing avg_wait_sec",
            may_be_quoted=True,
        ),
    ),
    retention_days=7,
)

FEEDS = (BUSES, METERS, AIR, TRAFFIC)

DEAD_LETTER_TOPIC = "dlq"
DEAD_LETTER_RETENTION_DAYS = 14

# Retention periods for the feed topics, the dead-letter topic and the jobs' output topics.
TOPIC_RETENTION_MS = {
    **{feed.topic: feed.retention_days * DAY_MS for feed in FEEDS},
    DEAD_LETTER_TOPIC: DEAD_LETTER_RETENTION_DAYS * DAY_MS,
    "bus_gps_enriched": DAY_MS,
    "incidents": 30 * DAY_MS,
    "health_advisories": 14 * DAY_MS,
    "ward_energy_summary": 30 * DAY_MS,
}
