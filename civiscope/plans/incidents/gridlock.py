"""Gridlock detection: alert on every third consecutive long wait at a junction."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, when

from civiscope.feeds import TRAFFIC
from civiscope.functions.columns import int_divide, row_count
from civiscope.operators.scans import RunningMax, RunningSum
from civiscope.operators.timeline import Timeline
from civiscope.plans.traffic.junctions import is_long_wait
from civiscope.rules import GRIDLOCK_CYCLES
from civiscope.sources.history import read_valid


def with_streaks(reports: Timeline) -> DataFrame:
    """Add ``streak``, the running count of consecutive long waits, and ``run``, the streak's ID."""
    long_waits = col("long_waits")
    return (
        reports.scan(long_waits=RunningSum(is_long_wait().cast("int")))
        .scan(run=RunningMax(when(is_long_wait(), 0).otherwise(long_waits)))
        .rows.withColumn("streak", long_waits - col("run"))
    )


def in_arrival_order(reports: DataFrame) -> Timeline:
    """Order each junction's valid reports by arrival, as a streaming detector receives them."""
    return Timeline.of(reports, ["junction_id"], ["msg_id"])


def raises_alert() -> Column:
    streak = col("streak")
    return (streak > 0) & (streak % GRIDLOCK_CYCLES == 0)


def gridlock_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect historical gridlocks in event-time order, unaffected by duplicates or late arrivals."""
    reports = Timeline.of_events(read_valid(spark, data_dir, TRAFFIC), "junction_id")
    alert_no = int_divide(col("streak") - 1, GRIDLOCK_CYCLES) + 1
    return (
        with_streaks(reports)
        .where(col("streak") > 0)
        .groupBy("junction_id", "run", alert_no.cast("int").alias("alert_no"))
        .agg(
            row_count().alias("cycles"),
            F.max("event_ms").alias("event_ms"),
            max_by("zone_id", "event_ms").alias("zone_id"),
            F.min("event_ms").alias("first_ms"),
            F.max("avg_wait_sec").alias("max_wait_sec"),
        )
        .where(col("cycles") == GRIDLOCK_CYCLES)
        .select(
            "junction_id", "event_ms", "zone_id", "first_ms", "max_wait_sec", "alert_no"
        )
    )
