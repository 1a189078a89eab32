"""Impact of traffic on air quality, by zone."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    covar_pop,
    explode,
    isnotnull,
    lit,
    stddev_pop,
    try_divide,
    when,
)

from civiscope.feeds import AIR, TRAFFIC
from civiscope.functions.columns import finite, is_non_empty, row_count, stable_mean
from civiscope.functions.times import HOUR_MS, MINUTE_MS, period_index
from civiscope.operators.joins import as_of_join
from civiscope.plans.traffic.junctions import is_long_wait
from civiscope.sources.history import read_feed, read_valid

MAX_READING_AGE_MS = 30 * MINUTE_MS
LAG_HOURS = [0, 1, 2, 3]
MIN_PAIRED_HOURS = 24


def congestion_air_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each long wait with its zone's latest air reading in the prior 30 minutes, if any."""
    long_waits = (
        read_valid(spark, data_dir, TRAFFIC)
        .where(is_long_wait())
        .select("msg_id", "junction_id", "zone_id", "event_ms")
    )
    readings = read_valid(spark, data_dir, AIR).select(
        "zone_id", "event_ms", "msg_id", "sensor_id", "aqi", finite("no2").alias("no2")
    )
    age_ms = col("event_ms") - col("air.event_ms")
    return (
        as_of_join(long_waits, readings, ["zone_id"], col("event_ms"), "air")
        .withColumn("air", when(age_ms <= MAX_READING_AGE_MS, col("air")))
        .select(
            *long_waits.columns,
            col("air.msg_id").alias("air_msg_id"),
            "air.sensor_id",
            "air.aqi",
            "air.no2",
            age_ms.alias("age_ms"),
        )
    )


def _compute_hourly_mean(df: DataFrame, value_col: str, name: str) -> DataFrame:
    return (
        df.where(is_non_empty("zone_id") & isnotnull("event_ms"))
        .where(finite(col(value_col).cast("double")) >= 0)
        .groupBy("zone_id", period_index("event_ms", HOUR_MS).alias("hour"))
        .agg(stable_mean(value_col).alias(name))
    )


def traffic_air_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each zone's hourly traffic with its NO2 level zero to three hours later."""
    traffic = _compute_hourly_mean(
        read_feed(spark, data_dir, TRAFFIC), "vehicle_count", "traffic"
    )
    pollution = _compute_hourly_mean(
        read_feed(spark, data_dir, AIR), "no2", "pollution"
    )
    # Spark's built-in corr fails on a constant series; the coefficient is undefined, so use null.
    stddev_product = stddev_pop("traffic") * stddev_pop("pollution")
    pearson = try_divide(covar_pop("traffic", "pollution"), stddev_product)
    both_vary = (F.min("traffic") < F.max("traffic")) & (
        F.min("pollution") < F.max("pollution")
    )
    return (
        traffic.withColumn("lag_hours", explode(lit(LAG_HOURS)))
        .withColumn("hour", col("hour") + col("lag_hours"))
        .join(pollution, ["zone_id", "hour"])
        .groupBy("zone_id", "lag_hours")
        .agg(row_count().alias("pairs"), when(both_vary, pearson).alias("correlation"))
        .where(col("pairs") >= MIN_PAIRED_HOURS)
    )
