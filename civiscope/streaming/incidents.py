"""Streaming incident alerts: run one detector on its own feed, or all three on the message log."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery

from civiscope.concurrency import run_concurrently
from civiscope.feeds import Feed
from civiscope.functions import json_values
from civiscope.operators.decoding import by_topic, decode
from civiscope.operators.frames import union_by_name
from civiscope.sources.history import MESSAGE_LOG
from civiscope.storage.topics import TopicFolders
from civiscope.streaming import runner
from civiscope.streaming.detectors import (
    BunchingDetector,
    Detector,
    EmergencyDetector,
    GridlockDetector,
)
from civiscope.streaming.lateness import build_late_messages, since
from civiscope.streaming.runner import UNDECODABLE_TOPIC, Batch, StreamJob
from civiscope.streaming.sampling import export_sample

TOPIC = "incidents"

DETECTORS: dict[str, type[Detector]] = {
    "gridlock": GridlockDetector,
    "air_emergency": EmergencyDetector,
    "bunching": BunchingDetector,
}

_SCHEMA = (
    "msg_id BIGINT, other_bus_id STRING, alert_type STRING, severity STRING, event_ms BIGINT, "
    "location STRING, message STRING"
)


def to_messages(alerts: DataFrame) -> DataFrame:
    payload = json_values.to_json_object(
        "alert_type",
        "severity",
        col("event_ms").alias("timestamp"),
        "location",
        "message",
    )
    return runner.to_topic_messages(alerts, TOPIC, "location", payload)


def _build_detector_messages(
    detector: Detector, df: DataFrame, batch_no: int
) -> DataFrame:
    """Run the detector on a batch and return messages for its alerts and for any late rows."""
    watermark_ms = detector.horizon_ms(batch_no)
    alerts = detector.advance(since(df, watermark_ms), batch_no)
    return union_by_name(
        [to_messages(alerts), *build_late_messages(df, detector.feed, watermark_ms)]
    )


def start_detector(spark: SparkSession, job: StreamJob, name: str) -> StreamingQuery:
    """Start a query that publishes alerts from one of the ``DETECTORS``."""
    detector = DETECTORS[name](spark, job)

    def process_batch(batch: Batch) -> None:
        batch.publish(_build_detector_messages(detector, batch.rows, batch.number))

    valid_df = runner.read_valid_stream(spark, job, detector.feed).select(
        *detector.columns
    )
    return runner.start(valid_df, job, process_batch, cached=not job.decoded)


def start_incidents(spark: SparkSession, job: StreamJob) -> StreamingQuery:
    """Publish alerts from all detectors to one topic and quarantine malformed messages."""
    detectors = [detector_cls(spark, job) for detector_cls in DETECTORS.values()]
    feeds = [detector.feed for detector in detectors]
    is_malformed = ~col("decoded")

    def run_detector(detector: Detector, batch: Batch) -> DataFrame:
        valid_df = batch.rows.where(
            (col("topic") == detector.feed.topic) & ~is_malformed
        )
        return _build_detector_messages(
            detector, valid_df.select(*detector.columns), batch.number
        )

    def process_batch(batch: Batch) -> None:
        detector_outputs = run_concurrently(
            spark, *(partial(run_detector, detector, batch) for detector in detectors)
        )
        malformed_df = batch.rows.where(is_malformed).select(
            "msg_id",
            "arrived_at",
            lit(UNDECODABLE_TOPIC).alias("topic"),
            "msg_key",
            "payload",
        )
        batch.publish(union_by_name([*detector_outputs, malformed_df]))

    required_columns = sorted(
        {column for detector in detectors for column in detector.columns}
    )
    quarantine_columns = [
        when(is_malformed, col(name)).alias(name) for name in ("msg_key", "payload")
    ]
    messages = (
        decode(runner.read_topics_stream(spark, job, *feeds), feeds)
        .where(is_malformed | by_topic("topic", feeds, Feed.is_valid))
        .select(
            "topic", "decoded", "arrived_at", *required_columns, *quarantine_columns
        )
    )
    return runner.start(messages, job, process_batch, cached=True)


def read_incidents(spark: SparkSession, output: str) -> DataFrame:
    return TopicFolders(spark, output).read(_SCHEMA, TOPIC)


def export_first_incidents(spark: SparkSession, output: str, path: str) -> DataFrame:
    """Write the first five incidents published under ``output`` to ``path`` as JSON Lines."""
    topic_dir = TopicFolders(spark, output).create(TOPIC)
    return export_sample(spark, topic_dir, path, TOPIC)


def incident_detection_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    sample_file: str | None = None,
) -> DataFrame:
    """Consume the traffic, air and bus topics and publish incidents to a single topic.

    If ``sample_file`` is set, the first five incidents are also exported there as JSON Lines.
    """
    job = StreamJob.over_backlog(spark, data_dir, MESSAGE_LOG, "incidents", output)
    start_incidents(spark, job).awaitTermination()
    if sample_file:
        export_first_incidents(spark, job.output, sample_file)
    return read_incidents(spark, job.output).drop("other_bus_id")


def _detect_backlog_alerts(
    spark: SparkSession, data_dir: str, output: str | None, name: str
) -> DataFrame:
    detector_cls = DETECTORS[name]
    job = StreamJob.over_backlog(spark, data_dir, detector_cls.feed.table, name, output)
    start_detector(spark, job, name).awaitTermination()
    return read_incidents(spark, job.output).where(
        col("alert_type") == detector_cls.alert_type
    )


def gridlock_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Alert live when a junction's wait exceeds 180 seconds for three consecutive cycles."""
    return _detect_backlog_alerts(spark, data_dir, output, "gridlock").drop(
        "other_bus_id"
    )


def aqi_emergency_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Alert within two minutes of an AQI above 300, debouncing breaches to keep the latest."""
    return _detect_backlog_alerts(spark, data_dir, output, "air_emergency").drop(
        "other_bus_id"
    )


def bus_bunching_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream alerts when two buses on the same route stay within 200 metres for five minutes."""
    return _detect_backlog_alerts(spark, data_dir, output, "bunching")
