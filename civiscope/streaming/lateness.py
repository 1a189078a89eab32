"""Watermark helpers for state eviction and late data handling in streaming jobs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from civiscope.feeds import Feed
from civiscope.functions import json_values
from civiscope.functions.columns import ColumnOrName, as_column
from civiscope.functions.times import duration, ms_to_timestamp
from civiscope.streaming.runner import to_topic_messages

LATE_TOPIC = "late"


def newest_ms(
    df: DataFrame, time_ms: ColumnOrName = "event_ms", known_ms: int | None = None
) -> int | None:
    """Return the maximum of the ``time_ms`` column and ``known_ms``, ignoring nulls."""
    return df.agg(greatest(F.max(time_ms), lit(known_ms))).first()[0]


def get_cutoff_ms(max_event_ms: int | None, delay_ms: int | None) -> int | None:
    """Return the maximum event time minus the delay, or None if either is unset."""
    return None if max_event_ms is None or delay_ms is None else max_event_ms - delay_ms


def since(
    df: DataFrame, cutoff_ms: int | None, time_ms: ColumnOrName = "event_ms"
) -> DataFrame:
    return df if cutoff_ms is None else df.where(as_column(time_ms) >= cutoff_ms)


def build_late_messages(
    df: DataFrame, feed: Feed, watermark_ms: int | None
) -> list[DataFrame]:
    """Convert rows older than the watermark, if one is set, to messages for the ``late`` topic.

    Their state may already be evicted, so they must not be processed against the remaining state.
    """
    if watermark_ms is None:
        return []
    payload = json_values.to_json_object(
        lit(feed.topic).alias("source_topic"), *df.columns
    )
    late_df = to_topic_messages(
        df.where(col("event_ms") < watermark_ms), LATE_TOPIC, feed.device, payload
    )
    return [late_df.select("msg_id", "topic", "msg_key", "payload")]


def with_event_time(stream: DataFrame, lateness_ms: int | None) -> DataFrame:
    """Add ``event_time`` and, if ``lateness_ms`` is set, a watermark so Spark can evict state."""
    timestamped_df = stream.withColumn("event_time", ms_to_timestamp("event_ms"))
    if lateness_ms is None:
        return timestamped_df
    return timestamped_df.withWatermark("event_time", duration(lateness_ms))
