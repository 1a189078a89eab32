"""Pollution levels: composite AQI, daily trends and smoothed time series."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    expr,
    lit,
    pmod,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from civiscope.feeds import AIR
from civiscope.functions.air_index import composite_index, dominant_pollutant
from civiscope.functions.columns import finite, row_count
from civiscope.functions.times import MINUTE_MS, period_index, utc_date
from civiscope.operators.scans import LastNonNull, Lag, RunningSum
from civiscope.operators.timeline import Timeline
from civiscope.rules import POLLUTANTS
from civiscope.sources.history import read_feed, read_valid

INDEX_TOLERANCE = 1
TREND_DAYS = 7
HALF_LIFE_MS = 10 * MINUTE_MS

# Weights up to 2**900 can be summed without overflowing a double.
_BLOCK_MS = 900 * HALF_LIFE_MS


def aqi_composite_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reading's AQI from its pollutants, to fill in or validate the reported AQI."""
    levels = {name: finite(name) for name in POLLUTANTS}
    computed = col("computed_aqi")
    reported = col("aqi")
    status = (
        when(computed.isNull(), "UNKNOWN")
        .when(reported.isNull(), "FILLED")
        .when(F.abs(computed.cast("double") - reported) <= INDEX_TOLERANCE, "MATCH")
        .otherwise("DIFFERS")
    )
    return (
        read_feed(spark, data_dir, AIR)
        .withColumn("computed_aqi", composite_index(levels))
        .select(
            "msg_id",
            computed,
            dominant_pollutant(levels).alias("dominant"),
            coalesce(reported, computed).alias("final_aqi"),
            status.alias("status"),
        )
    )


def air_quality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's daily pollutant levels and seven-day moving average AQI.

    The percentile is exact and needs little memory, as a valid AQI has only 501 possible values.
    """
    zone_window = Window.partitionBy("zone_id").orderBy(unix_date("reading_date"))
    week_window = zone_window.rangeBetween(1 - TREND_DAYS, Window.currentRow)
    p95 = expr("percentile_disc(0.95) WITHIN GROUP (ORDER BY aqi)")
    return (
        read_valid(spark, data_dir, AIR)
        .groupBy("zone_id", utc_date("event_ms").alias("reading_date"))
        .agg(
            row_count().alias("readings"),
            *(avg(finite(name)).alias(f"avg_{name}") for name in POLLUTANTS),
            avg("aqi").alias("avg_aqi"),
            p95.cast("int").alias("p95_aqi"),
        )
        .select(
            "*",
            avg("avg_aqi").over(week_window).alias("week_avg_aqi"),
            row_count().over(week_window).cast("int").alias("week_days"),
        )
    )


def _decay_since(start_ms_col: str) -> Column:
    return F.pow(0.5, (col("event_ms") - col(start_ms_col)) / HALF_LIFE_MS)


def sensor_aqi_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exponentially smooth each sensor's irregularly sampled AQI with a ten-minute half-life.

    The smoothed value lags the reading by the decayed sum of all deltas between readings. Scaling
    each delta by its time offset within a block of about six days turns that recurrence into a
    running sum. Each block carries over the previous block's final sum; older blocks are ignored
    because their weight is below 1e-270.
    """
    scale = F.pow(2.0, pmod("event_ms", lit(_BLOCK_MS)) / HALF_LIFE_MS)
    decayed_delta = zeroifnull(
        (col("previous_aqi") - col("aqi")) * _decay_since("previous_ms")
    )
    is_block_start = col("block") != period_index("previous_ms", _BLOCK_MS)
    carryover = zeroifnull(
        col("earlier.previous_trail") * _decay_since("earlier.previous_ms")
    )
    return (
        Timeline.of_events(read_valid(spark, data_dir, AIR), "sensor_id")
        .scan(previous_aqi=Lag("aqi"), previous_ms=Lag("event_ms"))
        .with_columns(block=period_index("event_ms", _BLOCK_MS))
        .keyed_by("sensor_id", "block")
        .scan(grown_trail=RunningSum(decayed_delta * scale))
        .keyed_by("sensor_id")
        .with_columns(trail=col("grown_trail") / scale)
        .scan(previous_trail=Lag("trail"))
        .scan(
            earlier=LastNonNull(
                when(is_block_start, struct("previous_trail", "previous_ms"))
            )
        )
        .with_columns(smoothed_aqi=col("aqi") + (col("trail") + carryover))
        .rows.select("sensor_id", "event_ms", "aqi", "smoothed_aqi")
    )
