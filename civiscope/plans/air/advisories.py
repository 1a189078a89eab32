"""Health advisories for zones whose ten-minute rolling mean AQI is unhealthy."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    min_by,
    row_number,
    session_window,
    struct,
    unix_millis,
)

from civiscope.feeds import AIR
from civiscope.functions.columns import int_divide, row_count
from civiscope.functions.times import (
    HOUR_MS,
    duration,
    floor_to,
    ms_to_timestamp,
    utc_month,
    format_utc,
)
from civiscope.operators.ranking import first_per_key
from civiscope.rules import ADVISORY_AQI, ADVISORY_SLIDE_MS, ADVISORY_WINDOW_MS
from civiscope.sources.history import ZONE_PROFILE, read_table, read_valid
from civiscope.storage.tables import save_report

READINGS_VIEW = "valid_air_readings"
ZONES_VIEW = "zone_profile_lines"


def aggregate_zone_totals(readings: DataFrame, period_ms: int) -> DataFrame:
    """Compute ``aqi_sum`` and ``readings`` per zone and period, starting at ``event_time``.

    Storing the mean as an integer sum and count keeps threshold checks and rounding exact.
    """
    period_start = ms_to_timestamp(floor_to("event_ms", period_ms)).alias("event_time")
    return readings.groupBy("zone_id", period_start).agg(
        F.sum("aqi").alias("aqi_sum"), row_count().alias("readings")
    )


def aggregate_rolling_totals(totals: DataFrame) -> DataFrame:
    """Sum ``aqi_sum`` and ``readings`` per zone and sliding ``window`` over ``event_time``."""
    window = F.window(
        "event_time", duration(ADVISORY_WINDOW_MS), duration(ADVISORY_SLIDE_MS)
    )
    return totals.groupBy("zone_id", window).agg(
        F.sum("aqi_sum").alias("aqi_sum"), F.sum("readings").alias("readings")
    )


def is_unhealthy() -> Column:
    return col("aqi_sum") > col("readings") * ADVISORY_AQI


def find_unhealthy_windows(readings: DataFrame) -> DataFrame:
    """Return the sliding windows whose mean AQI exceeds the advisory threshold.

    Readings are pre-aggregated so that only per-minute totals are expanded into ten windows.
    """
    return aggregate_rolling_totals(
        aggregate_zone_totals(readings, ADVISORY_SLIDE_MS)
    ).where(is_unhealthy())


def advisory_columns() -> list[Column]:
    """Return the advisory output columns for window totals joined with a zone profile row."""
    reading_count = col("readings")
    avg_hundredths = int_divide(col("aqi_sum") * 200 + reading_count, reading_count * 2)
    return [
        *map(col, ["line_no", "zone_id", "zone_name", "population", "number_schools"]),
        (avg_hundredths / 100).alias("rolling_avg_aqi"),
        reading_count,
        format_utc("window.start").alias("window_start"),
        format_utc("window.end").alias("window_end"),
    ]


def health_advisory_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute every advisory from historical data for auditing, once per zone profile row.

    The inputs stay registered as the temp views ``valid_air_readings`` and ``zone_profile_lines``,
    so that auditors can query the source data for an advisory.
    """
    read_valid(spark, data_dir, AIR).createOrReplaceTempView(READINGS_VIEW)
    read_table(spark, data_dir, ZONE_PROFILE).createOrReplaceTempView(ZONES_VIEW)
    windows = find_unhealthy_windows(spark.table(READINGS_VIEW))
    return windows.join(spark.table(ZONES_VIEW), "zone_id").select(advisory_columns())


def advisory_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a zone's overlapping or adjacent advisory windows into episodes with their peak AQI."""
    windows = find_unhealthy_windows(read_valid(spark, data_dir, AIR)).select(
        "zone_id",
        col("window.start").alias("opens"),
        (col("aqi_sum") / col("readings")).alias("mean"),
    )
    return (
        windows.groupBy(
            "zone_id", session_window("opens", duration(ADVISORY_WINDOW_MS))
        )
        .agg(
            col("session_window.start").alias("episode_start"),
            col("session_window.end").alias("episode_end"),
            row_count().alias("windows"),
            F.max("mean").alias("peak_avg_aqi"),
            min_by("opens", struct(-col("mean"), "opens")).alias("peak_window_start"),
        )
        .drop("session_window")
    )


def population_exposure_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rank zones by monthly person-hours of unhealthy air. Output is partitioned by month."""
    zone_profiles = read_table(spark, data_dir, ZONE_PROFILE)
    unhealthy_hours = col("unhealthy_hours")
    rank_window = Window.partitionBy("month_start").orderBy(
        desc("person_hours"), "zone_id"
    )
    report = (
        aggregate_zone_totals(read_valid(spark, data_dir, AIR), HOUR_MS)
        .groupBy(utc_month(unix_millis("event_time")).alias("month_start"), "zone_id")
        .agg(
            row_count().alias("measured_hours"),
            count_if(is_unhealthy()).alias("unhealthy_hours"),
        )
        .join(
            first_per_key(zone_profiles, ["zone_id"], desc("line_no")),
            "zone_id",
            "left",
        )
        .select(
            "month_start",
            "zone_id",
            "zone_name",
            "measured_hours",
            unhealthy_hours,
            (unhealthy_hours * col("population")).alias("person_hours"),
            (unhealthy_hours * col("number_schools")).alias("school_hours"),
        )
        .withColumn("exposure_rank", row_number().over(rank_window))
    )
    return save_report(report, "population_exposure_report", output, "month_start")
