"""Per-meter history: hourly register values and ward assignments over time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    max_by,
    pmod,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from civiscope.feeds import METERS
from civiscope.functions.columns import row_count
from civiscope.functions.times import HOUR_MS, floor_to, ms_to_timestamp
from civiscope.operators.scans import Lead, Lag, RunNumber
from civiscope.operators.timeline import Timeline
from civiscope.sources.history import read_valid
from civiscope.storage.tables import save_report

MAX_FILLED_GAP_MS = 6 * HOUR_MS

_HISTORY_BUCKETS = 16


def meter_hourly_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each meter's register to hour boundaries using linear interpolation.

    Values are never extrapolated, nor interpolated across resets or gaps longer than six hours.
    """
    event_ms = col("event_ms")
    kwh = col("kwh_reading")
    span_ms = col("next_ms") - event_ms
    delta_kwh = col("next_kwh") - kwh
    can_interpolate = (span_ms <= MAX_FILLED_GAP_MS) & (delta_kwh >= 0)
    first_hour_ms = floor_to(event_ms + (HOUR_MS - 1), HOUR_MS)
    range_end_ms = when(can_interpolate, col("next_ms") - 1).otherwise(event_ms)
    elapsed_ms = col("hour_ms") - event_ms
    is_on_the_hour = elapsed_ms == 0
    return (
        Timeline.of_events(read_valid(spark, data_dir, METERS), "meter_id")
        .scan(next_ms=Lead("event_ms"), next_kwh=Lead("kwh_reading"))
        .rows.where(first_hour_ms <= range_end_ms)
        .withColumn(
            "hour_ms", explode(sequence(first_hour_ms, range_end_ms, lit(HOUR_MS)))
        )
        .select(
            "meter_id",
            ms_to_timestamp("hour_ms").alias("hour_start"),
            (kwh + zeroifnull(delta_kwh * elapsed_ms / span_ms)).alias("register_kwh"),
            when(is_on_the_hour, 0).otherwise(span_ms).alias("span_ms"),
        )
    )


def meter_ward_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each meter's ward assignments as contiguous, numbered SCD Type 2 versions.

    The table is partitioned by a hash of ``meter_id``, so a rerun overwrites all of a meter's
    versions.
    """
    versions = (
        Timeline.of_events(read_valid(spark, data_dir, METERS), "meter_id")
        .scan(previous_ward=Lag("ward_id"), next_ms=Lead("event_ms"))
        .scan(stay=RunNumber(col("ward_id") == col("previous_ward")))
        .rows.groupBy("meter_id", col("stay").cast("int").alias("version"), "ward_id")
        .agg(
            F.min("event_ms").alias("valid_from_ms"),
            max_by("next_ms", "event_ms").alias("valid_to_ms"),
            row_count().alias("readings"),
        )
        .withColumn("bucket", pmod(xxhash64("meter_id"), lit(_HISTORY_BUCKETS)))
    )
    return save_report(versions, "meter_ward_history", output, "bucket").drop("bucket")
