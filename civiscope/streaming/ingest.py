"""Ingestion stage upstream of all other jobs: validate messages, then route or dead-letter them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull
from pyspark.sql.streaming import StreamingQuery

from civiscope.feeds import AIR, BUSES, DEAD_LETTER_TOPIC, FEEDS, METERS, TRAFFIC, Feed
from civiscope.operators.validation import route_messages
from civiscope.sources.history import MESSAGE_LOG
from civiscope.storage.topics import TopicFolders
from civiscope.streaming.runner import StreamJob, read_topics_stream, start_publishing

_ROUTED_SCHEMA = "msg_id BIGINT, source_topic STRING, topic STRING, msg_key STRING, error_reason STRING"


def start_ingest(spark: SparkSession, job: StreamJob, *feeds: Feed) -> StreamingQuery:
    """Publish each message from the given feeds (default: all topics) to its topic or to ``dlq``.

    Topics are created up front so that consumers can start before the first message arrives.
    """
    feeds_to_validate = feeds or FEEDS
    routed_df = route_messages(
        read_topics_stream(spark, job, *feeds), feeds_to_validate
    )
    for topic in [*(feed.topic for feed in feeds_to_validate), DEAD_LETTER_TOPIC]:
        TopicFolders(spark, job.output).create(topic)
    return start_publishing(routed_df, job)


def read_routing(spark: SparkSession, output: str) -> DataFrame:
    """Return each ingested message's destination topic and error reason, if any."""
    routed_df = (
        TopicFolders(spark, output)
        .read(_ROUTED_SCHEMA)
        .where(isnotnull("source_topic"))
    )
    return routed_df.toDF("msg_id", "topic", "destination", "out_key", "error_reason")


def _ingest(
    spark: SparkSession, data_dir: str, output: str | None, *feeds: Feed
) -> DataFrame:
    job_name = "_".join(["ingest", *(feed.topic for feed in feeds)])
    job = StreamJob.over_backlog(spark, data_dir, MESSAGE_LOG, job_name, output)
    start_ingest(spark, job, *feeds).awaitTermination()
    return read_routing(spark, job.output)


def _ingest_feed(
    spark: SparkSession, data_dir: str, output: str | None, feed: Feed
) -> DataFrame:
    routing_df = _ingest(spark, data_dir, output, feed)
    return routing_df.where(col("topic") == feed.topic).drop("topic")


def telemetry_ingest_routing(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate each message against its topic's limits and route it to that topic or the DLQ.

    Messages on unknown topics always pass validation.
    """
    return _ingest(spark, data_dir, output).drop("error_reason")


def bus_gps_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish valid bus positions keyed by route; dead-letter the rest with all error reasons."""
    return _ingest_feed(spark, data_dir, output, BUSES)


def air_quality_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish valid air readings keyed by sensor; dead-letter timeouts and out-of-range values."""
    return _ingest_feed(spark, data_dir, output, AIR)


def smart_meter_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish valid meter readings keyed by meter; dead-letter the rest with all error reasons."""
    return _ingest_feed(spark, data_dir, output, METERS)


def traffic_signal_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish valid signal reports keyed by junction; dead-letter the rest with all error reasons."""
    return _ingest_feed(spark, data_dir, output, TRAFFIC)
