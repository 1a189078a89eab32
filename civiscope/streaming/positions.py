"""Streaming bus positions: schedule enrichment, deduplication and last known position."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, when
from pyspark.sql.streaming import StreamingQuery

from civiscope.feeds import BUSES
from civiscope.operators.decoding import encoded
from civiscope.operators.frames import join_aggregate
from civiscope.operators.ranking import deduplicate_by_arrival
from civiscope.plans.transit.schedule import (
    UNMAPPED_ROUTE_DEFAULTS,
    clean_schedule,
    enrich_positions,
)
from civiscope.rules import STALE_POSITION_MS
from civiscope.sources.history import MESSAGE_LOG, ROUTE_SCHEDULE, table_path
from civiscope.sources.lookups import read_schedule_lines
from civiscope.storage.topics import TopicFolders
from civiscope.streaming import runner
from civiscope.streaming.lateness import with_event_time
from civiscope.streaming.runner import UNDECODABLE_TOPIC, Batch, StreamJob
from civiscope.streaming.state import StateTable

ENRICHED_TOPIC = "bus_gps_enriched"
DISTINCT_TOPIC = "bus_gps_distinct"
LAST_POSITION_TABLE = "bus_last_position"

_ENRICHED_STRING_COLUMNS = [
    "msg_key",
    "bus_id",
    "route_id",
    *UNMAPPED_ROUTE_DEFAULTS,
    "payload",
]
_FIX_SCHEMA = (
    "event_ms BIGINT, lat DOUBLE, lon DOUBLE, speed_kmh DOUBLE, occupancy_pct INT"
)


def start_enrichment(
    spark: SparkSession, job: StreamJob, schedule: str
) -> StreamingQuery:
    """Enrich bus messages from the ``schedule`` file and publish them with their original key.

    Messages that are not JSON objects are reported and quarantined in a separate topic.
    """
    routes = clean_schedule(read_schedule_lines(spark, schedule))
    topic = when(col("decoded"), ENRICHED_TOPIC).otherwise(UNDECODABLE_TOPIC)
    messages = enrich_positions(
        runner.read_topics_stream(spark, job, BUSES), routes
    ).select("msg_id", "arrived_at", topic.alias("topic"), *_ENRICHED_STRING_COLUMNS)
    return runner.start_publishing(messages, job)


def read_enriched(spark: SparkSession, output: str) -> DataFrame:
    schema = ", ".join(
        ["msg_id BIGINT", *(f"{name} STRING" for name in _ENRICHED_STRING_COLUMNS)]
    )
    return TopicFolders(spark, output).read(schema, ENRICHED_TOPIC)


def gps_enrichment_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Add route name, terminal and scheduled arrival to every bus position in the stream."""
    job = StreamJob.over_backlog(spark, data_dir, MESSAGE_LOG, "enrichment", output)
    start_enrichment(
        spark, job, table_path(data_dir, ROUTE_SCHEDULE)
    ).awaitTermination()
    return read_enriched(spark, job.output)


def start_resend_dedup(spark: SparkSession, job: StreamJob) -> StreamingQuery:
    """Publish each distinct valid GPS fix once, in the micro-batch where it first appears.

    Uses an aggregation instead of ``dropDuplicates`` because partial aggregation combines
    duplicates before the shuffle, so a burst of resends cannot skew a single task.
    """
    fixes = with_event_time(
        runner.read_valid_stream(spark, job, BUSES), job.lateness_ms
    )
    # In a stream, current_timestamp() is the micro-batch timestamp and is stable across retries.
    first_seen_df = (
        fixes.withColumn("batch_time", current_timestamp())
        .groupBy(*BUSES.fields, "event_time")
        .agg(
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
            F.min("msg_id").alias("msg_id"),
            F.min("arrived_at").alias("arrived_at"),
        )
        .where("is_new")
        .drop("is_new", "event_time")
    )
    messages = runner.to_topic_messages(
        first_seen_df, DISTINCT_TOPIC, "route_id", encoded(BUSES)
    )
    return runner.start_publishing(messages, job, "update")


def read_distinct_fixes(spark: SparkSession, output: str) -> DataFrame:
    schema = f"bus_id STRING, route_id STRING, {_FIX_SCHEMA}"
    return TopicFolders(spark, output).read(schema, DISTINCT_TOPIC)


def resend_dedup_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate resent GPS fixes in the stream. Corrections are distinct fixes and are kept."""
    job = StreamJob.over_backlog(spark, data_dir, BUSES.table, "resend_dedup", output)
    start_resend_dedup(spark, job).awaitTermination()
    return read_distinct_fixes(spark, job.output)


def _get_last_position_table(spark: SparkSession, output: str) -> StateTable:
    schema = f"route_id STRING, bus_id STRING, msg_id BIGINT, {_FIX_SCHEMA}"
    return StateTable(spark, f"{output}/{LAST_POSITION_TABLE}", schema)


def start_last_position(spark: SparkSession, job: StreamJob) -> StreamingQuery:
    """Upsert GPS fixes by route and bus, keeping the latest arrival regardless of batch order."""
    table = _get_last_position_table(spark, job.output)

    def upsert(batch: Batch) -> None:
        stored_positions = table.before(batch.number)
        fixes = batch.rows.select(*stored_positions.columns).unionByName(
            stored_positions
        )
        table.save(deduplicate_by_arrival(fixes, ["route_id", "bus_id"]), batch.number)

    return runner.start(runner.read_valid_stream(spark, job, BUSES), job, upsert)


def read_last_positions(spark: SparkSession, output: str) -> DataFrame:
    """Read stored positions. ``is_stale`` flags those over ten minutes behind the route's latest."""
    positions = _get_last_position_table(spark, output).latest()
    latest_per_route = positions.groupBy("route_id").agg(
        F.max("event_ms").alias("newest_ms")
    )
    is_stale = col("event_ms") < col("newest_ms") - STALE_POSITION_MS
    joined_df = join_aggregate(positions, latest_per_route, ["route_id"])
    return joined_df.select(*positions.columns, is_stale.alias("is_stale"))


def bus_last_position_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a table of each bus's last known position per route, updated as GPS fixes arrive."""
    job = StreamJob.over_backlog(spark, data_dir, BUSES.table, "last_position", output)
    start_last_position(spark, job).awaitTermination()
    return read_last_positions(spark, job.output)
