"""Device health metrics: message validity, reporting gaps, clock skew and delivery delays."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_percentile,
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    isnull,
    lit,
    try_subtract,
    when,
)

from civiscope.feeds import FEEDS
from civiscope.functions.columns import is_non_empty, row_count
from civiscope.functions.times import DAY_MS, MINUTE_MS, arrival_date, arrived_ms
from civiscope.operators.decoding import encoded
from civiscope.operators.frames import union_by_name
from civiscope.operators.scans import Lag
from civiscope.operators.timeline import Timeline
from civiscope.rules import MAX_OUT_OF_ORDER_MS, WARD_LATENESS_MS
from civiscope.sources.history import read_device_messages, read_feed
from civiscope.storage.tables import save_report

MAX_CLOCK_AHEAD_MS = 5 * MINUTE_MS
MAX_CLOCK_BEHIND_MS = 365 * DAY_MS
QUARANTINE_TABLE = "clock_quarantine"
WHOLE_HISTORY = "ALL"

# Log2 of the HyperLogLog bucket count, giving a standard error of about 0.6%.
_SKETCH_BITS = 15
# The quantile sketch's rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 5_000


def device_health_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each device's invalid messages, duplicate event times and longest arrival gap.

    Messages without a device id are grouped under the empty id.
    """
    messages = read_device_messages(spark, data_dir).withColumn(
        "arrived_ms", arrived_ms()
    )
    return (
        Timeline.of(messages, ["device_id", "stream"], ["arrived_ms", "msg_id"])
        .scan(previous_ms=Lag("arrived_ms"))
        .rows.groupBy("stream", "device_id")
        .agg(
            row_count().alias("messages"),
            count_if(~col("is_valid")).alias("invalid"),
            (count("event_ms") - count_distinct("event_ms")).alias("repeats"),
            F.max("arrived_at").alias("last_arrival"),
            F.max(col("arrived_ms") - col("previous_ms")).alias("longest_gap_ms"),
        )
    )


def clock_fault() -> Column:
    """Classify the event time as ``FUTURE`` or ``ANCIENT``, or null if plausible or missing."""
    event_ms = col("event_ms")
    received_ms = arrived_ms()
    is_ahead = event_ms > received_ms + MAX_CLOCK_AHEAD_MS
    is_behind = event_ms < received_ms - MAX_CLOCK_BEHIND_MS
    return when(is_ahead, "FUTURE").when(is_behind, "ANCIENT")


def clock_skew_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count, per feed and day, event times over five minutes ahead of or a year behind arrival.

    The offending rows are written to a quarantine table, as JSON with the reason.
    """
    fault = clock_fault()
    quarantine = union_by_name(
        read_feed(spark, data_dir, feed)
        .where(fault.isNotNull())
        .select(
            "msg_id",
            "arrived_at",
            encoded(feed).alias("payload"),
            fault.alias("reason"),
            lit(feed.table).alias("stream"),
        )
        for feed in FEEDS
    )
    save_report(quarantine, QUARANTINE_TABLE, output, "stream")

    skewed_device = when(
        fault.isNotNull() & is_non_empty("device_id"), col("device_id")
    )
    return (
        read_device_messages(spark, data_dir)
        .groupBy("stream", arrival_date())
        .agg(
            row_count().alias("messages"),
            count_if(isnull("event_ms")).alias("untimed"),
            count_if(fault == "FUTURE").alias("future"),
            count_if(fault == "ANCIENT").alias("ancient"),
            F.max(try_subtract("event_ms", arrived_ms())).alias("max_skew_ms"),
            count_distinct(skewed_device).alias("skewed_devices"),
        )
    )


def active_devices_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feed's distinct devices per day, and overall by merging daily HLL sketches."""
    periods = array(col("arrival_date").cast("string"), lit(WHOLE_HISTORY))
    return (
        read_device_messages(spark, data_dir)
        .where(is_non_empty("device_id"))
        .groupBy("stream", arrival_date())
        .agg(
            row_count().alias("messages"),
            hll_sketch_agg("device_id", _SKETCH_BITS).alias("sketch"),
        )
        .withColumn("period", explode(periods))
        .groupBy("stream", "period")
        .agg(
            F.sum("messages").alias("messages"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_devices"),
        )
    )


def delivery_delay_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feed's delivery delay percentiles, to evaluate the late-data thresholds."""
    delay_ms = col("delay_ms")
    quantiles = approx_percentile(delay_ms, [0.5, 0.99, 0.999], _QUANTILE_ACCURACY)
    return (
        read_device_messages(spark, data_dir)
        .where(isnotnull("event_ms"))
        .withColumn("delay_ms", try_subtract(arrived_ms(), "event_ms"))
        .groupBy("stream")
        .agg(
            row_count().alias("messages"),
            count_if(delay_ms > MAX_OUT_OF_ORDER_MS).alias("over_10s"),
            count_if(delay_ms > WARD_LATENESS_MS).alias("over_45min"),
            quantiles[0].alias("p50_ms"),
            quantiles[1].alias("p99_ms"),
            quantiles[2].alias("p999_ms"),
        )
    )
