"""Detect drifting or stuck air sensors that need maintenance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_or, col, isnotnull, isnull, median, struct

from civiscope.feeds import AIR
from civiscope.functions.columns import finite, is_non_empty, row_count
from civiscope.functions.times import HOUR_MS, floor_to, utc_date
from civiscope.operators.frames import join_aggregate
from civiscope.operators.medians import aggregate_with_medians
from civiscope.operators.scans import Lead, Lag, RunNumber
from civiscope.operators.timeline import Timeline
from civiscope.rules import POLLUTANTS
from civiscope.sources.history import read_feed
from civiscope.storage.workspace import materialize

MIN_PEERS = 3
MIN_COMPARED_HOURS = 6
MIN_PEER_RATIO = 0.8
MAX_PEER_RATIO = 1.25
MIN_STUCK_READINGS = 6


def sensor_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect drift by comparing each sensor's hourly PM2.5 with its zone's median."""
    zone_hour_keys = ["zone_id", "hour_ms"]
    hourly_levels = materialize(
        read_feed(spark, data_dir, AIR)
        .where(
            is_non_empty("sensor_id") & is_non_empty("zone_id") & isnotnull("event_ms")
        )
        .where(finite("pm25") > 0)
        .groupBy("zone_id", "sensor_id", floor_to("event_ms", HOUR_MS).alias("hour_ms"))
        .agg(avg("pm25").alias("level"))
    )
    zone_stats = aggregate_with_medians(
        hourly_levels,
        zone_hour_keys,
        medians={"typical": "level"},
        aggregates=[row_count().alias("sensors")],
    )
    is_within_tolerance = col("median_ratio").between(MIN_PEER_RATIO, MAX_PEER_RATIO)
    return (
        join_aggregate(
            hourly_levels, zone_stats.where(col("sensors") >= MIN_PEERS), zone_hour_keys
        )
        .groupBy("zone_id", "sensor_id", utc_date("hour_ms").alias("reading_date"))
        .agg(
            row_count().cast("int").alias("hours"),
            median(col("level") / col("typical")).alias("median_ratio"),
        )
        .where(col("hours") >= MIN_COMPARED_HOURS)
        .withColumn("drifting", ~is_within_tolerance)
    )


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of six or more readings in which a sensor repeats all its pollutant values."""
    readings = (
        read_feed(spark, data_dir, AIR)
        .where(is_non_empty("sensor_id"))
        .withColumns({name: finite(name) for name in POLLUTANTS})
        .dropna(subset=["event_ms", *POLLUTANTS])
    )
    values = struct(*POLLUTANTS)
    return (
        Timeline.of_events(readings, "sensor_id")
        .scan(previous_values=Lag(values), next_ms=Lead("event_ms"))
        .scan(run=RunNumber(values == col("previous_values")))
        .rows.groupBy("sensor_id", "run")
        .agg(
            F.min("event_ms").alias("start_ms"),
            F.max("event_ms").alias("end_ms"),
            row_count().alias("readings"),
            *(F.min(name).alias(name) for name in POLLUTANTS),
            bool_or(isnull("next_ms")).alias("ongoing"),
        )
        .where(col("readings") >= MIN_STUCK_READINGS)
        .drop("run")
    )
