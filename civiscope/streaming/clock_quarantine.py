"""Quarantine messages with invalid event times so a faulty clock cannot close windows early."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    isnotnull,
    isnull,
    lit,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from civiscope.feeds import FEEDS
from civiscope.operators.arrival_order import with_running_max
from civiscope.operators.decoding import json_object_type, parse_payloads
from civiscope.plans.fleet.devices import clock_fault
from civiscope.sources.history import MESSAGE_LOG
from civiscope.storage.topics import TopicFolders
from civiscope.streaming.runner import Batch, StreamJob, read_topics_stream, start
from civiscope.streaming.state import StateTable

TOPIC = "clock_quarantine"
PASSED, UNTIMED = "PASSED", "UNTIMED"

_SCHEMA = (
    "msg_id BIGINT, source_topic STRING, msg_key STRING, event_ms BIGINT, verdict STRING, "
    "topic_clock_ms BIGINT"
)


def start_clock_quarantine(spark: SparkSession, job: StreamJob) -> StreamingQuery:
    """Forward valid messages unchanged to their topic and quarantine the rest with a ``verdict``.

    Event time is validated against the message's own arrival time, so replays are deterministic.
    """
    clock_state = StateTable(
        spark, f"{job.restart}/clocks", "topic STRING, clock_ms BIGINT"
    )
    is_valid = col("verdict") == PASSED
    valid_event_ms = when(is_valid, col("event_ms"))

    def route_batch(batch: Batch) -> None:
        previous_clocks = clock_state.before(batch.number)
        event_times = batch.rows.select(
            "topic", valid_event_ms.alias("clock_ms")
        ).unionByName(previous_clocks)
        clock_state.save(
            event_times.groupBy("topic").agg(F.max("clock_ms").alias("clock_ms")),
            batch.number,
        )
        routing_cols = {
            "topic_clock_ms": greatest("topic_clock_ms", "clock_ms"),
            "source_topic": col("topic"),
            "topic": when(is_valid, col("topic")).otherwise(TOPIC),
        }
        with_topic_clock = with_running_max(
            batch.rows, "topic_clock_ms", valid_event_ms, ["topic"]
        )
        joined = with_topic_clock.join(broadcast(previous_clocks), "topic", "left")
        batch.publish(joined.withColumns(routing_cols).drop("clock_ms"))

    verdict = coalesce(when(isnull("event_ms"), UNTIMED), clock_fault(), lit(PASSED))
    classified = (
        parse_payloads(
            read_topics_stream(spark, job, *FEEDS),
            json_object_type({"timestamp": "BIGINT"}),
        )
        .withColumn("event_ms", col("body.timestamp"))
        .withColumn("verdict", verdict)
        .drop("body")
    )
    return start(classified, job, route_batch, cached=True)


def read_verdicts(spark: SparkSession, output: str) -> DataFrame:
    """Read each message's verdict and its topic's running max event time as seen downstream."""
    messages = TopicFolders(spark, output).read(_SCHEMA).where(isnotnull("verdict"))
    return messages.withColumnRenamed("source_topic", "topic")


def clock_quarantine_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine live messages whose timestamp is missing, five minutes ahead or a year behind."""
    job = StreamJob.over_backlog(
        spark, data_dir, MESSAGE_LOG, "clock_quarantine", output
    )
    start_clock_quarantine(spark, job).awaitTermination()
    return read_verdicts(spark, job.output)
