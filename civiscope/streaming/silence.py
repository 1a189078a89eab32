"""Detect when air sensors stop reporting and when they resume."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit
from pyspark.sql.streaming import StreamingQuery

from civiscope.feeds import AIR
from civiscope.functions.columns import is_non_empty
from civiscope.functions.times import HOUR_MS, arrived_ms, ms_to_timestamp
from civiscope.operators.scans import Lead
from civiscope.operators.timeline import Timeline
from civiscope.storage.workspace import materialize
from civiscope.streaming import changelog
from civiscope.streaming.lateness import newest_ms
from civiscope.streaming.runner import Batch, StreamJob, read_feed_stream, start
from civiscope.streaming.state import StateTable

TOPIC = "sensor_silences"
SILENCE_THRESHOLD_MS = 2 * HOUR_MS

_SCHEMA = "sensor_id STRING, last_seen TIMESTAMP, resumed_at TIMESTAMP, zone_id STRING"
_HEARTBEAT_SCHEMA = (
    "sensor_id STRING, zone_id STRING, msg_id BIGINT, event_ms BIGINT, reported BOOLEAN"
)


def start_sensor_silence(spark: SparkSession, job: StreamJob) -> StreamingQuery:
    """Publish a silence once it exceeds two hours, and again when the sensor resumes.

    The current time is the latest arrival across all sensors, so a backfill matches a live run.
    """
    heartbeat_state = StateTable(spark, f"{job.restart}/last_signs", _HEARTBEAT_SCHEMA)

    def process_batch(batch: Batch) -> None:
        heartbeats = batch.rows.unionByName(heartbeat_state.before(batch.number))
        now_ms = newest_ms(heartbeats)
        if now_ms is None:
            return
        is_latest = isnull("next_ms")
        is_silence = col("is_silence")
        gap_ms = coalesce("next_ms", lit(now_ms)) - col("event_ms")
        silent_or_latest = materialize(
            Timeline.of_events(heartbeats, "sensor_id")
            .scan(next_ms=Lead("event_ms"))
            .with_columns(is_silence=gap_ms > SILENCE_THRESHOLD_MS)
            .rows.where(is_silence | is_latest)
        )
        latest = silent_or_latest.where(is_latest).withColumn("reported", is_silence)
        heartbeat_state.save(latest.select(*heartbeats.columns), batch.number)
        changes = silent_or_latest.where(
            is_silence & ~(is_latest & col("reported"))
        ).select(
            "sensor_id",
            ms_to_timestamp("event_ms").alias("last_seen"),
            ms_to_timestamp("next_ms").alias("resumed_at"),
            "zone_id",
            lit(True).alias("active"),
        )
        batch.publish(changelog.to_messages(changes, TOPIC, "sensor_id"))

    heartbeat_stream = (
        read_feed_stream(spark, job, AIR)
        .where(is_non_empty("sensor_id"))
        .select("sensor_id", "zone_id", "msg_id", arrived_ms().alias("event_ms"))
        .withColumn("reported", lit(False))
    )
    return start(heartbeat_stream, job, process_batch)


def read_silences(spark: SparkSession, output: str) -> DataFrame:
    return changelog.read_current_state(
        spark, output, TOPIC, _SCHEMA, ["sensor_id", "last_seen"]
    )


def sensor_silence_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Monitor the air stream for sensors that send nothing for two hours, and for their recovery."""
    job = StreamJob.over_backlog(spark, data_dir, AIR.table, "sensor_silence", output)
    start_sensor_silence(spark, job).awaitTermination()
    return read_silences(spark, job.output)
