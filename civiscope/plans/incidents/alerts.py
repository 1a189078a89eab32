"""The shared alert schema and each detector's message template."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, format_string, lit

from civiscope.rules import GRIDLOCK_CYCLES, LONG_WAIT_SEC

GRIDLOCK = "TRAFFIC_GRIDLOCK"
AIR_EMERGENCY = "AQI_EMERGENCY"
BUNCHING = "BUS_BUNCHING"


def _alert_columns(
    alert_type: str, severity: str, location: Column, message: Column
) -> list[Column]:
    return [
        lit(alert_type).alias("alert_type"),
        lit(severity).alias("severity"),
        col("event_ms"),
        location.alias("location"),
        message.alias("message"),
    ]


def build_gridlock_alerts(reports: DataFrame) -> DataFrame:
    location = format_string("Junction %s (%s)", "junction_id", "zone_id")
    message = format_string(
        f"Junction %s has exceeded {LONG_WAIT_SEC} seconds average wait "
        f"for {GRIDLOCK_CYCLES} consecutive cycles.",
        "junction_id",
    )
    return reports.select(
        "msg_id", "zone_id", *_alert_columns(GRIDLOCK, "CRITICAL", location, message)
    )


def build_emergency_alerts(breaches: DataFrame) -> DataFrame:
    location = format_string("%s / %s", "zone_id", "sensor_id")
    message = format_string(
        "Air quality emergency detected in %s: AQI %d.", "zone_id", "aqi"
    )
    alert_columns = _alert_columns(AIR_EMERGENCY, "CRITICAL", location, message)
    return breaches.select("msg_id", "zone_id", *alert_columns)


def build_bunching_alerts(sightings: DataFrame) -> DataFrame:
    location = format_string("Route %s", "route_id")
    message = format_string(
        "Bus bunching detected on route %s between %s and %s with no more than %.1fm separation.",
        "route_id",
        "bus_id",
        "other_bus_id",
        "distance_m",
    )
    alert_columns = _alert_columns(BUNCHING, "WARNING", location, message)
    return sightings.select("msg_id", "other_bus_id", *alert_columns)
