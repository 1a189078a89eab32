"""Compliance with the daily PM2.5 limit, calculated using the regulatory method."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    isnotnull,
    min_by,
    row_number,
    struct,
    trunc,
    unix_date,
    when,
)

from civiscope.feeds import AIR
from civiscope.functions.columns import finite, row_count
from civiscope.functions.times import hour_of_day, utc_date
from civiscope.sources.history import read_valid
from civiscope.storage.tables import save_report

# Daily mean, in micrograms per cubic metre.
DAILY_PM25_LIMIT = 60
# A day is assessed only if at least 75% of its hours have readings.
MIN_ASSESSED_HOURS = 18


def _compute_daily_means(readings: DataFrame) -> DataFrame:
    """Average the hourly means per zone and day. The result is null for days with too few hours."""
    day = utc_date("event_ms").alias("day")
    hour = hour_of_day("event_ms").alias("hour")
    return (
        readings.where(finite("pm25") >= 0)
        .groupBy("zone_id", day, hour)
        .agg(avg("pm25").alias("pm25"))
        .groupBy("zone_id", "day")
        .agg(when(row_count() >= MIN_ASSESSED_HOURS, avg("pm25")).alias("pm25"))
    )


def pm25_compliance_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count days above the daily PM2.5 limit per zone and month. Output is partitioned by month.

    Sensors report far more often inside a plume, so the daily level averages hourly means rather
    than raw readings. ``longest_exceedance`` is measured in consecutive days within the month.
    """
    exceeds_limit = col("pm25") > DAILY_PM25_LIMIT
    # Gaps and islands: date minus row number is constant across consecutive exceedance days.
    exceedance_window = Window.partitionBy(
        "zone_id", "month_start", exceeds_limit
    ).orderBy("day")
    run_id = when(
        exceeds_limit, unix_date("day") - row_number().over(exceedance_window)
    )
    run_length = count("spell").over(
        Window.partitionBy("zone_id", "month_start", "spell")
    )
    worst_day_order = when(isnotnull("pm25"), struct(-col("pm25"), "day"))
    report = (
        _compute_daily_means(read_valid(spark, data_dir, AIR))
        .withColumn("month_start", trunc("day", "month"))
        .repartition("zone_id", "month_start")
        .withColumn("spell", run_id)
        .withColumn("spell_days", run_length)
        .groupBy("month_start", "zone_id")
        .agg(
            row_count().alias("measured_days"),
            count("pm25").alias("assessed_days"),
            count_if(exceeds_limit).alias("exceedance_days"),
            F.max("spell_days").alias("longest_exceedance"),
            min_by("day", worst_day_order).alias("worst_date"),
            F.max("pm25").alias("worst_pm25"),
        )
    )
    return save_report(report, "pm25_compliance_report", output, "month_start")
