"""A streaming feed of the dead-letter queue, so operators can monitor failures in real time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, when
from pyspark.sql.streaming import StreamingQuery

from civiscope.functions import json_values
from civiscope.plans.messages.dead_letters import with_failure_details
from civiscope.sources.history import DEAD_LETTERS
from civiscope.sources.log import read_log_stream
from civiscope.storage.topics import TopicFolders
from civiscope.streaming.runner import UNDECODABLE_TOPIC, StreamJob, start_publishing

TOPIC = "dlq_feed"
LOG_LINE_FORMAT = "[DLQ LOGGED] Type: %s | Device: %s | Reason: %s"

_STRING_COLUMNS = ["source_topic", "category", "device_id", "reason", "line"]


def start_dead_letter_feed(spark: SparkSession, job: StreamJob) -> StreamingQuery:
    """Publish an entry per dead letter, keyed by device. Undecodable ones get a separate topic."""
    is_decoded = col("decoded")
    entry_json = json_values.to_json_object(*_STRING_COLUMNS)
    entries = (
        with_failure_details(read_log_stream(spark, job.source, job.intake))
        .withColumn(
            "line", format_string(LOG_LINE_FORMAT, "category", "device_id", "reason")
        )
        .select(
            "msg_id",
            "arrived_at",
            when(is_decoded, TOPIC).otherwise(UNDECODABLE_TOPIC).alias("topic"),
            when(is_decoded, col("device_id"))
            .otherwise(col("msg_key"))
            .alias("msg_key"),
            when(is_decoded, entry_json).otherwise(col("payload")).alias("payload"),
            *(when(is_decoded, col(name)).alias(name) for name in _STRING_COLUMNS),
        )
    )
    return start_publishing(entries, job)


def read_dead_letter_feed(spark: SparkSession, output: str) -> DataFrame:
    string_fields = ", ".join(f"{name} STRING" for name in _STRING_COLUMNS)
    return TopicFolders(spark, output).read(
        f"msg_id BIGINT, arrived_at TIMESTAMP, {string_fields}", TOPIC
    )


def dlq_feed_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream every dead letter with its error category, device and reason."""
    job = StreamJob.over_backlog(spark, data_dir, DEAD_LETTERS, "dlq_feed", output)
    start_dead_letter_feed(spark, job).awaitTermination()
    return read_dead_letter_feed(spark, job.output)
