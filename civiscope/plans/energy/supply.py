"""Power quality: voltage sags, swells and outages."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    explode,
    isnotnull,
    lead,
    min_by,
    when,
)

from civiscope.feeds import METERS
from civiscope.functions.columns import is_non_empty, is_finite, row_count
from civiscope.functions.times import DAY_MS, HOUR_MS, period_index
from civiscope.operators.scans import Lag, RunNumber
from civiscope.operators.timeline import Timeline
from civiscope.sources.history import read_feed, read_valid

# Ten percent either side of the nominal 230 volts.
SAG_BELOW_V = 207
SWELL_ABOVE_V = 253
MAX_EPISODE_GAP_MS = 2 * HOUR_MS

MIN_OUTAGE_MS = 2 * HOUR_MS
MAX_OUTAGE_MS = DAY_MS
MIN_CORROBORATING_SOURCES = 2


def voltage_excursions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find episodes in which a meter's voltage deviates from nominal by more than ten percent.

    Readings that would fail validation are included, since the goal is to detect voltage spikes.
    """
    readings = read_feed(spark, data_dir, METERS).where(
        is_non_empty("meter_id") & isnotnull("event_ms") & is_finite("voltage")
    )
    voltage, kind = col("voltage"), col("kind")
    is_within_max_gap = col("event_ms") - col("previous_ms") <= MAX_EPISODE_GAP_MS
    return (
        Timeline.of_events(readings, "meter_id")
        .with_columns(
            kind=when(voltage < SAG_BELOW_V, "SAG").when(
                voltage > SWELL_ABOVE_V, "SWELL"
            )
        )
        .scan(previous_kind=Lag("kind"), previous_ms=Lag("event_ms"))
        .where(kind.isNotNull())
        .scan(episode=RunNumber((kind == col("previous_kind")) & is_within_max_gap))
        .rows.groupBy("meter_id", "episode", "kind")
        .agg(
            F.min("event_ms").alias("start_ms"),
            F.max("event_ms").alias("end_ms"),
            row_count().alias("readings"),
            when(kind == "SAG", F.min(voltage))
            .otherwise(F.max(voltage))
            .alias("extreme_voltage"),
            min_by("ward_id", "event_ms").alias("ward_id"),
        )
        .select(
            "meter_id",
            "start_ms",
            "end_ms",
            "kind",
            "readings",
            "extreme_voltage",
            "ward_id",
        )
    )


def _find_ward_reporting_gaps(readings: DataFrame) -> DataFrame:
    """Find outage-length gaps. They always cross an hour boundary, so ward-hour rows suffice."""
    next_reading_ms = lead("first_ms").over(
        Window.partitionBy("ward_id").orderBy("hour")
    )
    gap_ms = col("end_ms") - col("start_ms")
    return (
        readings.groupBy("ward_id", "hour")
        .agg(F.min("event_ms").alias("first_ms"), F.max("event_ms").alias("start_ms"))
        .select("ward_id", "start_ms", next_reading_ms.alias("end_ms"))
        .where((gap_ms > MIN_OUTAGE_MS) & (gap_ms <= MAX_OUTAGE_MS))
    )


def ward_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect likely outages: gaps of two to 24 hours in which no meter in a ward reported.

    At least two meters must have reported in the preceding hour, so a single failed meter in a
    small ward is not flagged. Gaps are measured in event time, so delayed readings do not cause
    false positives either.
    """

    def count_meters_within_hour(offset_ms: Column) -> Column:
        return count_distinct(when(offset_ms.between(0, HOUR_MS), col("meter_id")))

    event_ms = col("event_ms")
    readings = read_valid(spark, data_dir, METERS).withColumn(
        "hour", period_index(event_ms, HOUR_MS)
    )
    start_hour = period_index("start_ms", HOUR_MS)
    end_hour = period_index("end_ms", HOUR_MS)
    boundary_hours = explode(array(start_hour - 1, start_hour, end_hour, end_hour + 1))
    gaps = _find_ward_reporting_gaps(readings).withColumn("hour", boundary_hours)
    return (
        readings.join(gaps, ["ward_id", "hour"])
        .groupBy("ward_id", "start_ms", "end_ms")
        .agg(
            count_meters_within_hour(col("start_ms") - event_ms).alias("meters_before"),
            count_meters_within_hour(event_ms - col("end_ms")).alias("meters_after"),
        )
        .where(col("meters_before") >= MIN_CORROBORATING_SOURCES)
    )
