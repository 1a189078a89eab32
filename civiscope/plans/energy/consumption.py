"""Energy consumption, derived from the deltas between each meter's cumulative readings."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    call_function,
    col,
    count_distinct,
    count_if,
    explode,
    floor,
    lit,
    max_by,
    median,
    struct,
    try_divide,
    when,
)

from civiscope.feeds import METERS
from civiscope.functions.columns import row_count
from civiscope.functions.times import hour_of_day, utc_date, utc_month
from civiscope.operators.scans import Lag
from civiscope.operators.timeline import Timeline
from civiscope.rules import MAX_USAGE_GAP_MS
from civiscope.sources.history import read_valid
from civiscope.storage.tables import save_report

WHOLE_CITY = ""
COMPLETE_DAY_HOURS = 20
MIN_COMPLETE_DAYS = 3
ANOMALY_FACTOR = 2


def with_usage(readings: DataFrame) -> DataFrame:
    """Add ``previous_kwh``, the meter's previous reading, and ``used_kwh``, the usage since then.

    Usage is 0 for a first reading, after a register reset and after a gap over ``MAX_USAGE_GAP_MS``.
    """
    delta_kwh = col("kwh_reading") - col("previous_kwh")
    is_recent = col("event_ms") - col("previous_ms") <= MAX_USAGE_GAP_MS
    return (
        Timeline.of(readings, ["meter_id"], ["event_ms", "msg_id"])
        .scan(previous_kwh=Lag("kwh_reading"), previous_ms=Lag("event_ms"))
        .rows.withColumn(
            "used_kwh", when(is_recent & (delta_kwh > 0), delta_kwh).otherwise(0.0)
        )
    )


def read_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_usage(read_valid(spark, data_dir, METERS))


def _used_wh() -> Column:
    """Round usage to integer watt-hours so peaks and thresholds don't depend on summation order."""
    return floor(col("used_kwh") * 1000 + 0.5)


def meter_daily_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each meter's daily consumption and closing reading for billing."""
    sort_key = struct("event_ms", "msg_id")
    return (
        read_usage(spark, data_dir)
        .groupBy("meter_id", utc_date("event_ms").alias("usage_date"))
        .agg(
            max_by("ward_id", sort_key).alias("ward_id"),
            F.sum("used_kwh").alias("used_kwh"),
            row_count().alias("readings"),
            count_if(col("kwh_reading") < col("previous_kwh")).alias("resets"),
            max_by("kwh_reading", sort_key).alias("closing_kwh"),
        )
    )


def monthly_energy_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the government report of monthly energy use per ward. Output is partitioned by month.

    The row with an empty ``ward_id`` is the city total, where a meter that changed ward counts once.
    """
    meter_totals = (
        read_usage(spark, data_dir)
        .groupBy("meter_id", "ward_id", utc_month("event_ms").alias("month_start"))
        .agg(
            F.sum("used_kwh").alias("kwh"),
            row_count().alias("readings"),
            F.sum("power_factor").alias("power_factors"),
            F.max("voltage").alias("voltage"),
        )
    )
    city_row_kwh = when(col("ward_id") == WHOLE_CITY, col("used_kwh"))
    city_kwh = F.max(city_row_kwh).over(Window.partitionBy("month_start"))
    report = (
        meter_totals.withColumn("ward_id", explode(array("ward_id", lit(WHOLE_CITY))))
        .groupBy("month_start", "ward_id")
        .agg(
            F.sum("kwh").alias("used_kwh"),
            count_distinct("meter_id").alias("meters"),
            (F.sum("power_factors") / F.sum("readings")).alias("avg_power_factor"),
            F.max("voltage").alias("peak_voltage"),
        )
        .withColumn("city_share", try_divide("used_kwh", city_kwh))
    )
    return save_report(report, "monthly_energy_report", output, "month_start")


def ward_peak_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each ward's daily peak hour and load factor (mean hourly usage / peak hourly usage)."""
    day = utc_date("event_ms").alias("usage_date")
    hour = hour_of_day("event_ms").alias("hour")
    return (
        read_usage(spark, data_dir)
        .groupBy("ward_id", day, hour)
        .agg(F.sum(_used_wh()).alias("wh"))
        .groupBy("ward_id", "usage_date")
        .agg(
            F.sum("wh").alias("day_wh"),
            max_by("hour", struct("wh", -col("hour"))).alias("peak_hour"),
            F.max("wh").alias("peak_wh"),
            row_count().cast("int").alias("hours_reported"),
        )
        .withColumn("load_factor", try_divide("day_wh", col("peak_wh") * 24))
    )


def meter_usage_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag complete days on which a meter used over twice or under half its median daily usage."""
    hour_bit = call_function("shiftleft", lit(1), hour_of_day("event_ms"))
    complete_days = (
        read_usage(spark, data_dir)
        .groupBy("meter_id", utc_date("event_ms").alias("usage_date"))
        .agg(
            F.sum(_used_wh()).alias("day_wh"),
            bit_count(bit_or(hour_bit)).alias("hours"),
        )
        .where(col("hours") >= COMPLETE_DAY_HOURS)
    )
    meter_window = Window.partitionBy("meter_id")
    day_wh = col("day_wh")
    median_wh = col("median_wh")
    anomaly_type = when(day_wh > median_wh * ANOMALY_FACTOR, "HIGH").when(
        day_wh < median_wh / ANOMALY_FACTOR, "LOW"
    )
    return (
        complete_days.withColumn("median_wh", median("day_wh").over(meter_window))
        .withColumn("days", row_count().over(meter_window))
        .where((col("days") >= MIN_COMPLETE_DAYS) & anomaly_type.isNotNull())
        .select(
            "meter_id", "usage_date", "day_wh", "median_wh", anomaly_type.alias("kind")
        )
    )
