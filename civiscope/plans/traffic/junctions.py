"""Junction wait-time statistics by time and location."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_percentile,
    avg,
    col,
    desc,
    greatest,
    lit,
    try_divide,
    when,
)

from civiscope.feeds import TRAFFIC
from civiscope.functions.columns import row_count, fraction_where
from civiscope.functions.times import hour_of_day, iso_weekday, utc_date
from civiscope.operators.ranking import deduplicate_by_arrival, top_n_per_key
from civiscope.rules import LONG_WAIT_SEC
from civiscope.sources.history import read_valid
from civiscope.storage.workspace import materialize

SIGNAL_PHASES = ("red", "green", "yellow")
WORST_JUNCTIONS = 3

# The relative rank error of approx_percentile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000


def is_long_wait() -> Column:
    return col("avg_wait_sec") > LONG_WAIT_SEC


def vehicle_count() -> Column:
    """Return the report's vehicle count, treating null or negative values as zero."""
    return greatest("vehicle_count", lit(0)).cast("bigint")


def _is_in_phase(name: str) -> Column:
    return col("signal_phase").rlike(rf"(?i)\A{name}\z")


def junction_weekly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each junction's traffic by weekday and hour, to support signal timing."""
    raw_count = col("vehicle_count")
    vehicle_seconds = vehicle_count().cast("double") * col("avg_wait_sec")
    return (
        read_valid(spark, data_dir, TRAFFIC)
        .groupBy(
            "junction_id",
            iso_weekday("event_ms").alias("weekday"),
            hour_of_day("event_ms").alias("hour_of_day"),
        )
        .agg(
            row_count().alias("reports"),
            avg(when(raw_count >= 0, raw_count)).alias("avg_vehicles"),
            try_divide(F.sum(vehicle_seconds), F.sum(vehicle_count())).alias(
                "weighted_wait_sec"
            ),
            fraction_where(is_long_wait()).alias("long_wait_share"),
            *(
                fraction_where(_is_in_phase(name)).alias(f"{name}_share")
                for name in SIGNAL_PHASES
            ),
        )
    )


def worst_junctions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the three junctions with the most vehicle-seconds of delay in each zone and day."""
    zone_day_key = ["zone_id", "report_date"]
    delays = materialize(
        deduplicate_by_arrival(
            read_valid(spark, data_dir, TRAFFIC), ["event_ms", "junction_id"]
        )
        .groupBy("zone_id", utc_date("event_ms").alias("report_date"), "junction_id")
        .agg(
            F.sum(vehicle_count() * col("avg_wait_sec")).alias("delay_vehicle_sec"),
            row_count().alias("reports"),
        )
    )
    totals = delays.groupBy(*zone_day_key).agg(
        F.sum("delay_vehicle_sec").alias("zone_delay")
    )
    order_by = [desc("delay_vehicle_sec"), "junction_id"]
    ranked = top_n_per_key(delays, zone_day_key, order_by, WORST_JUNCTIONS, "position")
    return ranked.join(totals, zone_day_key).select(
        *zone_day_key,
        "position",
        "junction_id",
        "delay_vehicle_sec",
        "reports",
        try_divide("delay_vehicle_sec", "zone_delay").alias("zone_share"),
    )


def wait_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 wait times per zone and hour of day, within 0.1% rank error."""
    quantiles = approx_percentile("avg_wait_sec", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY)
    return (
        read_valid(spark, data_dir, TRAFFIC)
        .groupBy("zone_id", hour_of_day("event_ms").alias("hour_of_day"))
        .agg(
            row_count().alias("reports"),
            F.max("avg_wait_sec").alias("max_wait_sec"),
            quantiles[0].alias("p50_wait_sec"),
            quantiles[1].alias("p90_wait_sec"),
            quantiles[2].alias("p99_wait_sec"),
        )
    )
