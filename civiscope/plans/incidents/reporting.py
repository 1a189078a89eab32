"""Incident counts for government and for the bus operator."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    lit,
    min_by,
    sort_array,
    struct,
)

from civiscope.feeds import AIR, BUSES, TRAFFIC
from civiscope.functions.columns import row_count
from civiscope.functions.times import hour_of_day, utc_date, utc_month
from civiscope.plans.incidents import air_emergency, alerts, bunching, gridlock
from civiscope.sources.history import read_valid
from civiscope.storage.tables import save_report
from civiscope.storage.workspace import materialize


def _aggregate_by_device_day(
    raised_alerts: DataFrame, alert_type: str, device_col: str
) -> DataFrame:
    return raised_alerts.groupBy(
        utc_month("event_ms").alias("month_start"),
        "zone_id",
        lit(alert_type).alias("alert_type"),
        utc_date("event_ms").alias("alert_date"),
        col(device_col).alias("device_id"),
    ).agg(row_count().alias("alerts"))


def monthly_incident_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count replayed gridlock and air emergency alerts per zone and month; partition by month."""
    reports = gridlock.in_arrival_order(read_valid(spark, data_dir, TRAFFIC))
    gridlock_alerts = gridlock.with_streaks(reports).where(gridlock.raises_alert())
    breaches = air_emergency.deduplicate_breaches(read_valid(spark, data_dir, AIR))
    device_day_counts = materialize(
        _aggregate_by_device_day(
            gridlock_alerts, alerts.GRIDLOCK, TRAFFIC.device
        ).unionByName(
            _aggregate_by_device_day(
                air_emergency.detect_emergencies(breaches),
                alerts.AIR_EMERGENCY,
                AIR.device,
            )
        )
    )

    group_key = ["month_start", "zone_id", "alert_type"]
    totals = device_day_counts.groupBy(*group_key).agg(
        F.sum("alerts").alias("alerts"), count_distinct("device_id").alias("devices")
    )
    day_stats = (
        device_day_counts.groupBy(*group_key, "alert_date")
        .agg(F.sum("alerts").alias("alerts"))
        .groupBy(*group_key)
        .agg(
            row_count().cast("int").alias("alert_days"),
            min_by("alert_date", struct(-col("alerts"), "alert_date")).alias(
                "worst_date"
            ),
        )
    )
    return save_report(
        totals.join(day_stats, group_key),
        "monthly_incident_report",
        output,
        "month_start",
    )


def route_bunching_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each route's daily bunching alerts per bus-hour of service.

    ``bus_hours`` counts the clock hours in which each bus reported, to normalize for route size.
    ``pairs`` distinguishes a single recurring pair from route-wide bunching.
    """
    fixes = read_valid(spark, data_dir, BUSES)
    service_date = utc_date("event_ms").alias("service_date")
    service_hours = fixes.groupBy("route_id", service_date).agg(
        count_distinct("bus_id", hour_of_day("event_ms")).alias("bus_hours")
    )
    pair = sort_array(array("bus_id", "other_bus_id"))
    alert_counts = (
        bunching.filter_alerting_starts(bunching.find_timer_starts_by_event_time(fixes))
        .groupBy("route_id", service_date)
        .agg(row_count().alias("alerts"), count_distinct(pair).alias("pairs"))
    )
    return (
        service_hours.join(alert_counts, ["route_id", "service_date"], "left")
        .fillna(0, ["alerts", "pairs"])
        .withColumn("alerts_per_bus_hour", col("alerts") / col("bus_hours"))
    )
