"""Air emergency alert latency, based on the actual arrival times of readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, timestamp_millis, when

from civiscope.feeds import AIR
from civiscope.functions.times import MINUTE_MS, arrived_ms, floor_to
from civiscope.operators.frames import join_aggregate
from civiscope.operators.scans import RunningMin
from civiscope.operators.timeline import Timeline
from civiscope.plans.incidents.air_emergency import (
    deduplicate_breaches,
    detect_emergencies,
)
from civiscope.rules import MAX_OUT_OF_ORDER_MS
from civiscope.sources.history import read_valid
from civiscope.storage.workspace import materialize


def _with_deadline_passed_time(alerts: DataFrame, readings: DataFrame) -> DataFrame:
    """Add ``passed_ms``: the earliest arrival of a reading with event time at or after the deadline.

    Readings are pre-aggregated to the earliest arrival per minute, or per timestamp in minutes that
    contain a deadline. A running minimum is then taken in descending event-time order.
    """
    deadline_ms = col("due_ms") + MAX_OUT_OF_ORDER_MS
    deadlines = alerts.select(deadline_ms.alias("at_ms")).distinct()
    deadline_bounds = deadlines.groupBy(
        floor_to("at_ms", MINUTE_MS).alias("minute_ms")
    ).agg(F.min("at_ms").alias("first_ms"), F.max("at_ms").alias("last_ms"))
    reaches_first_deadline = col("event_ms") >= col("first_ms")
    at_ms = when(reaches_first_deadline, least("event_ms", "last_ms")).otherwise(
        col("minute_ms")
    )
    bucketed_readings = readings.withColumn(
        "minute_ms", floor_to("event_ms", MINUTE_MS)
    )
    earliest_arrivals = (
        join_aggregate(bucketed_readings, deadline_bounds, ["minute_ms"], "left")
        .select(at_ms.alias("at_ms"), arrived_ms().alias("tick_ms"))
        .unionByName(deadlines, allowMissingColumns=True)
        .groupBy((-col("at_ms")).alias("backwards"))
        .agg(F.min("tick_ms").alias("tick_ms"))
    )
    watermark_timeline = Timeline.of_all(
        materialize(earliest_arrivals), ["backwards"]
    ).scan(passed_ms=RunningMin("tick_ms"))
    return alerts.join(watermark_timeline.rows, col("backwards") == -deadline_ms)


def aqi_alert_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the earliest time a streaming job could have alerted on each past air emergency.

    An alert fires once its breach has arrived and some reading has advanced the watermark to the
    due time. ``waited_for`` names the later of the two, ``BREACH`` or ``CLOCK``, to distinguish
    slow delivery from infrequent reporting. ``overdue_ms`` is negative where clock skew fired the
    alert early. Both columns and ``raised_at`` are null until the watermark reaches the due time.
    """
    readings = read_valid(spark, data_dir, AIR)
    alerts = materialize(
        detect_emergencies(deduplicate_breaches(readings, "arrived_at"))
    )
    passed_ms = col("passed_ms")
    waited_for_watermark = passed_ms >= arrived_ms()
    raised_ms = when(waited_for_watermark, passed_ms).when(
        ~waited_for_watermark, arrived_ms()
    )
    return _with_deadline_passed_time(alerts, readings).select(
        "sensor_id",
        "event_ms",
        "zone_id",
        "due_ms",
        timestamp_millis(raised_ms).alias("raised_at"),
        (raised_ms - col("due_ms")).alias("overdue_ms"),
        when(waited_for_watermark, "CLOCK")
        .when(~waited_for_watermark, "BREACH")
        .alias("waited_for"),
    )
