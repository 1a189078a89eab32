"""Per-topic throughput and volume, for sizing partitions and storage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    min_by,
    octet_length,
    struct,
    timestamp_millis,
    zeroifnull,
)

from civiscope.feeds import FEEDS
from civiscope.functions.columns import row_count
from civiscope.functions.times import DAY_MS, MINUTE_MS, arrived_ms, floor_to
from civiscope.operators.decoding import by_topic
from civiscope.sources.history import MESSAGE_LOG, read_table


def topic_capacity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each topic's mean and peak throughput, and the storage needed for its retention.

    Rates cover the minutes from a topic's first message to its last. ``retained_bytes``
    extrapolates the mean rate over the retention period, and is null for topics without one.
    """
    payload_size = zeroifnull(octet_length("payload"))
    span_ms = F.max("minute_ms") - F.min("minute_ms") + MINUTE_MS
    peak_sort_key = struct(-col("messages"), "minute_ms")
    retention_ms = by_topic(
        "topic", FEEDS, lambda feed: lit(feed.retention_days * DAY_MS)
    )
    return (
        read_table(spark, data_dir, MESSAGE_LOG)
        .groupBy("topic", floor_to(arrived_ms(), MINUTE_MS).alias("minute_ms"))
        .agg(
            row_count().alias("messages"),
            F.sum(payload_size).alias("bytes"),
            F.max(payload_size).alias("most"),
        )
        .groupBy("topic")
        .agg(
            F.sum("messages").alias("messages"),
            F.sum("bytes").alias("payload_bytes"),
            F.max("most").alias("largest_payload_bytes"),
            (F.sum("messages") / span_ms * MINUTE_MS).alias("mean_per_minute"),
            F.max("messages").alias("peak_per_minute"),
            timestamp_millis(min_by("minute_ms", peak_sort_key)).alias("peak_minute"),
            (F.sum("bytes") / span_ms * retention_ms).alias("retained_bytes"),
        )
    )
