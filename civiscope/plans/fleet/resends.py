"""Audit how often devices resend events and which fields the resends correct."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, lit, when, xxhash64

from civiscope.feeds import FEEDS, Feed
from civiscope.functions.columns import is_non_empty, row_count
from civiscope.functions.times import arrived_ms
from civiscope.operators.frames import union_by_name
from civiscope.sources.history import read_feed


def _has_multiple_values(field: str) -> Column:
    """Return an aggregate that is true if the field has multiple distinct values, counting null.

    Comparing 64-bit hashes keeps strings out of the aggregation buffers, where they would force a
    sort-based aggregation.
    """
    value_hash = xxhash64(field)
    return F.min(value_hash) != F.max(value_hash)


def _audit_resends(messages: DataFrame, feed: Feed) -> DataFrame:
    fields = [feed.area, *feed.measures]
    correction_delay_ms = when(col("is_corrected"), col("delay_ms"))
    return (
        messages.where(is_non_empty(feed.device) & isnotnull("event_ms"))
        .groupBy("event_ms", feed.device)
        .agg(
            row_count().alias("versions"),
            (F.max(arrived_ms()) - F.min(arrived_ms())).alias("delay_ms"),
            *(_has_multiple_values(field).alias(field) for field in fields),
        )
        .where(col("versions") > 1)
        .unpivot("delay_ms", fields, "field", "is_corrected")
        .groupBy(lit(feed.table).alias("stream"), "field")
        .agg(
            row_count().alias("resent_events"),
            count_if("is_corrected").alias("corrected_events"),
            F.max(correction_delay_ms).alias("longest_delay_ms"),
        )
    )


def resend_correction_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per feed and field, the events that were resent with a different value.

    Events are keyed by device and event time. ``longest_delay_ms`` is the longest time between a
    corrected event's first and last versions, which indicates how long results can still change.
    """
    return union_by_name(
        _audit_resends(read_feed(spark, data_dir, feed), feed) for feed in FEEDS
    )
