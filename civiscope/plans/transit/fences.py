"""Bus geofencing jobs: corridor departures, terminal headways and schedule adherence."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, when

from civiscope.feeds import BUSES
from civiscope.functions.columns import is_true
from civiscope.functions.times import (
    DAY_MS,
    MINUTE_MS,
    floor_to,
    ms_to_timestamp,
    utc_date,
)
from civiscope.operators.frames import join_aggregate
from civiscope.operators.geofence import (
    CORRIDOR,
    TERMINAL,
    mark_inside,
    filter_valid_fences,
)
from civiscope.operators.ranking import first_per_key
from civiscope.operators.scans import Lag
from civiscope.operators.skew import HotKeys
from civiscope.operators.timeline import Timeline
from civiscope.plans.transit.schedule import route_schedule_load
from civiscope.rules import STALE_POSITION_MS
from civiscope.sources.history import ROUTE_FENCES, read_table, read_valid
from civiscope.storage.workspace import materialize

ON_TIME_MS = 5 * MINUTE_MS


def read_fences(spark: SparkSession, data_dir: str, fence_type: str) -> DataFrame:
    return filter_valid_fences(read_table(spark, data_dir, ROUTE_FENCES), fence_type)


def corridor_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return GPS fixes outside all of their route's corridors, skipping routes that have none."""
    corridors = read_fences(spark, data_dir, CORRIDOR)
    flagged = mark_inside(read_valid(spark, data_dir, BUSES), corridors, "in_corridor")
    off_route = flagged.where(~col("in_corridor"))
    return join_aggregate(
        off_route, corridors.select("route_id").distinct(), ["route_id"]
    ).select("msg_id", "bus_id", "route_id", "event_ms", "lat", "lon")


def terminal_headways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect terminal arrivals and compute the time since the route's previous arrival that day."""
    fixes = read_valid(spark, data_dir, BUSES)
    flagged = mark_inside(fixes, read_fences(spark, data_dir, TERMINAL), "at_terminal")
    bus_key = ["route_id", "bus_id"]
    order_by = ["event_ms", "msg_id"]
    event_ms = col("event_ms")
    at_terminal = col("at_terminal")
    arrivals = materialize(
        Timeline.of(flagged, bus_key, order_by, HotKeys.find(fixes, bus_key))
        .scan(outside_ms=Lag(when(~at_terminal, event_ms)))
        .rows.where(at_terminal & (event_ms - col("outside_ms") <= STALE_POSITION_MS))
        .select(
            "msg_id", *bus_key, "event_ms", floor_to("event_ms", DAY_MS).alias("day_ms")
        )
    )
    return (
        Timeline.of(arrivals, ["route_id", "day_ms"], order_by)
        .scan(previous_ms=Lag("event_ms"), previous_bus_id=Lag("bus_id"))
        .with_columns(headway_ms=event_ms - col("previous_ms"))
        .rows.select("msg_id", *bus_key, "event_ms", "headway_ms", "previous_bus_id")
    )


def schedule_adherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the at-terminal fix closest to the scheduled time for each route and service day."""
    fixes = read_valid(spark, data_dir, BUSES)
    schedule = (
        route_schedule_load(spark, data_dir)
        .select("route_id", "arrival_minute")
        .dropna()
    )
    scheduled_ms = floor_to("event_ms", DAY_MS) + col("arrival_minute") * MINUTE_MS
    at_terminal = col("at_terminal")
    with_offset = mark_inside(
        join_aggregate(fixes, schedule, ["route_id"]),
        read_fences(spark, data_dir, TERMINAL),
        "at_terminal",
    ).select(
        "route_id",
        scheduled_ms.alias("due_ms"),
        "msg_id",
        when(at_terminal, col("bus_id")).alias("bus_id"),
        when(at_terminal, col("event_ms") - scheduled_ms).alias("offset_ms"),
    )
    order_by = asc_nulls_last(F.abs("offset_ms")), "offset_ms", "msg_id"
    return first_per_key(with_offset, ["due_ms", "route_id"], *order_by).select(
        "route_id",
        utc_date("due_ms").alias("service_date"),
        ms_to_timestamp("due_ms").alias("due_at"),
        "bus_id",
        "offset_ms",
        is_true(F.abs("offset_ms") <= ON_TIME_MS).alias("on_time"),
    )
