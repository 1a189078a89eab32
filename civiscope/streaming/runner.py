"""Streaming job configuration, source readers and exactly-once publishing of micro-batches."""

import json
import logging
import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from civiscope.feeds import TOPIC_RETENTION_MS, Feed
from civiscope.operators.decoding import decode
from civiscope.sources import log
from civiscope.sources.history import MESSAGE_LOG, table_path
from civiscope.storage import files
from civiscope.storage.expiry import TopicExpiry
from civiscope.storage.kafka import Delivery, send_to_kafka
from civiscope.storage.topics import TopicFolders
from civiscope.storage.workspace import resolve_output_folder

UNDECODABLE_TOPIC = "undecodable"

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class StreamJob:
    """Configuration for a streaming job.

    :param source: a Parquet file or folder, or a ``kafka://`` location.
    :param output: the folder for topics and tables. Several jobs may share one.
    :param restart: the folder for this job's checkpoint and state; reuse it to resume.
    :param decoded: whether the source holds rows in a feed's history schema, not JSON messages.
    :param interval: the trigger interval. If unset, the job processes available data and stops.
    :param intake: the maximum number of files, or Kafka records, per micro-batch.
    :param lateness_ms: how long state is retained for late data. If unset, nothing is dropped.
    :param brokers: Kafka brokers that also receive every published message, at least once.
    :param namespace: the dotted prefix of the topics on those brokers.
    :param delivery: the Kafka producer configuration for those brokers.
    :param expire: whether to delete this run's segments once they exceed their topic's retention.
    :param echo: whether to print the first messages of each batch.
    """

    source: str
    output: str
    restart: str
    decoded: bool = False
    interval: str | None = None
    intake: int | None = None
    lateness_ms: int | None = None
    brokers: str | None = None
    namespace: str | None = None
    delivery: Delivery = Delivery()
    expire: bool = False
    echo: bool = False

    @classmethod
    def over_backlog(
        cls,
        spark: SparkSession,
        data_dir: str,
        table: str,
        name: str,
        output: str | None,
    ) -> "StreamJob":
        """Create a job that processes a stored table and then stops."""
        folder = resolve_output_folder(spark, name, output)
        source = table_path(data_dir, table)
        return cls(
            source, folder, f"{folder}/restart/{name}", decoded=table != MESSAGE_LOG
        )

    @property
    def progress(self) -> str:
        """The streaming checkpoint location."""
        return f"{self.restart}/progress"

    def keep_ms(self, base_retention_ms: int) -> int | None:
        """Return the state retention including allowed lateness, or None if it is unbounded."""
        return (
            None if self.lateness_ms is None else self.lateness_ms + base_retention_ms
        )


@dataclass(frozen=True)
class Batch:
    """A micro-batch. After a crash it is replayed with the same number and rows."""

    rows: DataFrame
    number: int
    job: StreamJob
    _expiry: TopicExpiry

    def publish(self, messages: DataFrame, step: int = 0) -> None:
        """Publish the batch's messages, which must have ``topic``, ``msg_key`` and ``payload``.

        Call this once per batch and ``step``. Extra columns are preserved in the topic folders.
        """
        spark, job = messages.sparkSession, self.job
        messages = messages.withColumn("batch_no", lit(self.number).cast("bigint"))
        query_id = json.loads(files.read_text(spark, f"{job.progress}/metadata"))["id"]
        segment_name = f"{self.number:012d}-{step:06d}-{query_id}"
        if job.brokers or job.echo:
            messages.persist()
        try:
            if job.echo:
                messages.select("topic", "msg_key", "payload").show(truncate=False)
            if job.brokers:
                send_to_kafka(messages, job.brokers, job.namespace, job.delivery)
            segments = TopicFolders(spark, job.output).append(messages, segment_name)
        finally:
            messages.unpersist()
        for segment in segments:
            if segment.topic == UNDECODABLE_TOPIC:
                logger.warning(
                    "Undecodable messages were set aside in %s", segment.path
                )
        now_ms = wall_clock_ms()
        self._expiry.watch(segments, now_ms, now_ms)
        self._expiry.sweep(now_ms)


def wall_clock_ms() -> int:
    return time.time_ns() // 1_000_000


def to_topic_messages(
    df: DataFrame, topic: str, key: str, payload: Column
) -> DataFrame:
    """Convert rows to messages for :meth:`Batch.publish`, keyed by column ``key``."""
    return df.withColumns(
        {"topic": lit(topic), "msg_key": col(key), "payload": payload}
    )


def start(
    stream: DataFrame,
    job: StreamJob,
    handler: Callable[[Batch], None],
    mode: str = "append",
    cached: bool = False,
) -> StreamingQuery:
    """Run ``handler`` on each micro-batch. Set ``cached`` if it rereads expensive input."""
    topics = TopicFolders(stream.sparkSession, job.output)
    expiry = TopicExpiry(topics, TOPIC_RETENTION_MS if job.expire else {})

    def run_batch(batch_df: DataFrame, batch_no: int) -> None:
        # Use one fair scheduler pool per query so that queries do not block each other.
        batch_df.sparkSession.sparkContext.setLocalProperty(
            "spark.scheduler.pool", job.restart
        )
        try:
            if cached:
                # Cache eagerly, or concurrent readers would each compute the same partitions.
                batch_df.persist().write.format("noop").mode("append").save()
            handler(Batch(batch_df, batch_no, job, expiry))
        finally:
            batch_df.unpersist()

    trigger = (
        {"processingTime": job.interval} if job.interval else {"availableNow": True}
    )
    return (
        stream.writeStream.queryName(job.restart)
        .foreachBatch(run_batch)
        .outputMode(mode)
        .trigger(**trigger)
        .option("checkpointLocation", job.progress)
        .start()
    )


def start_publishing(
    messages: DataFrame, job: StreamJob, mode: str = "append"
) -> StreamingQuery:
    """Publish a stream of messages unchanged."""
    return start(messages, job, lambda batch: batch.publish(batch.rows), mode)


def read_topics_stream(spark: SparkSession, job: StreamJob, *feeds: Feed) -> DataFrame:
    """Stream log messages for the given feeds (all by default), repartitioned for parsing."""
    if job.decoded:
        raise ValueError("This job reads JSON messages, not decoded rows")
    messages = log.read_log_stream(spark, job.source, job.intake)
    if feeds:
        messages = messages.where(col("topic").isin([feed.topic for feed in feeds]))
    return log.repartition_for_parsing(messages, job.source)


def read_feed_stream(spark: SparkSession, job: StreamJob, feed: Feed) -> DataFrame:
    """Stream a feed's rows, including invalid ones, in the schema of its history table."""
    if job.decoded:
        return log.read_file_stream(spark, job.source, feed.schema, job.intake)
    decoded_df = decode(read_topics_stream(spark, job, feed), [feed]).where("decoded")
    return decoded_df.select("msg_id", "arrived_at", *feed.fields)


def read_valid_stream(spark: SparkSession, job: StreamJob, feed: Feed) -> DataFrame:
    return read_feed_stream(spark, job, feed).where(feed.is_valid())
