"""Bus track analysis from consecutive GPS fixes: service runs, GPS jumps, dwells and occupancy."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, isnull, least, lit, struct, when

from civiscope.feeds import BUSES
from civiscope.functions.columns import row_count
from civiscope.functions.geo import distance_m, place, speed_kmh
from civiscope.functions.times import MINUTE_MS, hour_of_day
from civiscope.operators.medians import aggregate_with_medians
from civiscope.operators.scans import Lead, Lag, RunNumber
from civiscope.operators.timeline import Timeline
from civiscope.plans.transit.schedule import (
    UNMAPPED_ROUTE_DEFAULTS,
    route_schedule_load,
)
from civiscope.rules import MAX_SPEED_KMH, STALE_POSITION_MS, STATIONARY_KMH
from civiscope.sources.history import read_valid
from civiscope.storage.workspace import materialize

MIN_JUMP_M = 200
MIN_DWELL_MS = 2 * MINUTE_MS
MAX_FIX_DURATION_MS = 2 * MINUTE_MS
CROWDED_PCT = 80


def is_stationary(speed_col: str = "speed_kmh") -> Column:
    return col(speed_col) < STATIONARY_KMH


def occupancy(occupancy_col: str = "occupancy_pct") -> Column:
    """Return the occupancy percentage, or null for counter error codes (values outside 0-100)."""
    reported_pct = col(occupancy_col)
    return when(reported_pct.between(0, 100), reported_pct)


def compute_steps(fixes: DataFrame) -> Timeline:
    """Add ``step_m`` and ``step_ms`` from each bus's previous fix (``before``), by event time.

    ``too_fast`` flags steps with an implausible speed and ``same_route`` those within one route.
    """
    return (
        Timeline.of_events(fixes, "bus_id")
        .scan(before=Lag(struct("event_ms", "route_id", *BUSES.measures)))
        .with_columns(
            step_m=distance_m(place("before"), place()),
            step_ms=col("event_ms") - col("before.event_ms"),
            same_route=col("route_id") == col("before.route_id"),
        )
        .with_columns(too_fast=speed_kmh("step_m", "step_ms") > MAX_SPEED_KMH)
    )


def assign_service_runs(fixes: DataFrame) -> Timeline:
    """Sessionize fixes into service runs. A reporting gap or route change starts a new ``run``."""
    is_same_run = col("same_route") & (col("step_ms") <= STALE_POSITION_MS)
    return (
        compute_steps(fixes)
        .with_columns(continues=is_same_run)
        .scan(run=RunNumber("continues"))
    )


def bus_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each bus's fixes into service runs with time, distance and occupancy metrics."""
    is_same_run = col("continues")
    too_fast = col("too_fast")
    metrics = {
        "end_ms": F.max("event_ms"),
        "fixes": row_count(),
        "distance_m": F.sum(
            when(is_same_run & ~too_fast, col("step_m")).otherwise(0.0)
        ),
        "skipped_steps": count_if(is_same_run & too_fast),
        "max_speed_kmh": F.max("speed_kmh"),
        "avg_occupancy": avg(occupancy()),
    }
    return (
        assign_service_runs(read_valid(spark, data_dir, BUSES))
        .rows.groupBy("bus_id", "run", "route_id")
        .agg(
            F.min("event_ms").alias("start_ms"),
            *(metric.alias(name) for name, metric in metrics.items()),
        )
        .select("bus_id", "start_ms", "route_id", *metrics)
    )


def gps_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find GPS outliers: valid fixes implausibly far from both the previous and the next fix."""
    step_m = col("step_m")
    return (
        compute_steps(read_valid(spark, data_dir, BUSES))
        .with_columns(in_m=when(col("too_fast") & (step_m > MIN_JUMP_M), step_m))
        .scan(out_m=Lead("in_m"))
        .rows.dropna(subset=["in_m", "out_m"])
        .select("msg_id", "bus_id", "event_ms", "lat", "lon", "in_m", "out_m")
    )


def bus_dwells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the locations and intervals where buses are stationary for at least two minutes."""
    is_continuous = col("same_route") & (col("step_ms") <= MAX_FIX_DURATION_MS)
    stationary_steps = (
        compute_steps(read_valid(spark, data_dir, BUSES))
        .where(is_stationary())
        .scan(dwell=RunNumber(is_stationary("before.speed_kmh") & is_continuous))
    )
    dwell_keys = ["bus_id", "dwell", "route_id"]
    fixes = stationary_steps.rows.select(*dwell_keys, "event_ms", "lat", "lon")
    fits_in_memory = stationary_steps.hot.all_fit_in_memory
    dwells = aggregate_with_medians(
        fixes if fits_in_memory else materialize(fixes),
        dwell_keys,
        medians={"lat": "lat", "lon": "lon"},
        aggregates=[
            F.min("event_ms").alias("start_ms"),
            F.max("event_ms").alias("end_ms"),
            row_count().alias("fixes"),
        ],
        known_small=fits_in_memory,
    )
    return dwells.where(col("end_ms") - col("start_ms") >= MIN_DWELL_MS).select(
        "bus_id", "start_ms", "end_ms", "route_id", "fixes", "lat", "lon"
    )


def route_crowding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time-weighted bus occupancy by route and hour of day.

    Each fix is weighted by the time until the next, capped at ``MAX_FIX_DURATION_MS``, so buses
    that report more often do not bias the result.
    """
    until_next_ms = col("next_ms") - col("event_ms")
    duration_ms = least(until_next_ms, lit(MAX_FIX_DURATION_MS))
    occupancy_pct = occupancy()
    hourly_stats = (
        Timeline.of(
            read_valid(spark, data_dir, BUSES), ["bus_id"], ["event_ms", "msg_id"]
        )
        .scan(next_ms=Lead("event_ms"))
        .rows.where((until_next_ms > 0) & occupancy_pct.isNotNull())
        .groupBy("route_id", hour_of_day("event_ms").alias("hour_of_day"))
        .agg(
            F.sum(duration_ms).alias("observed_ms"),
            (
                F.sum(duration_ms.cast("double") * occupancy_pct) / F.sum(duration_ms)
            ).alias("avg_occupancy"),
            F.sum(when(occupancy_pct >= CROWDED_PCT, duration_ms).otherwise(0)).alias(
                "crowded_ms"
            ),
        )
    )
    route_name = when(
        isnull("line_no"), UNMAPPED_ROUTE_DEFAULTS["route_name"]
    ).otherwise(col("route_name"))
    return (
        hourly_stats.join(route_schedule_load(spark, data_dir), "route_id", "left")
        .withColumn("route_name", route_name)
        .select(
            "route_id",
            "hour_of_day",
            "route_name",
            "observed_ms",
            "avg_occupancy",
            "crowded_ms",
        )
    )
