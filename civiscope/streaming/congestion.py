"""Streaming congestion jobs: episodes per junction, and congested, polluted 15-minute windows."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, when, window
from pyspark.sql.streaming import StreamingQuery

from civiscope.feeds import AIR, TRAFFIC
from civiscope.functions.columns import is_true
from civiscope.functions.times import DAY_MS, MINUTE_MS, duration, period_index
from civiscope.operators.frames import union_by_name
from civiscope.operators.scans import Lag, RunningMax, RunNumber
from civiscope.operators.timeline import Timeline
from civiscope.plans.traffic.junctions import is_long_wait, vehicle_count
from civiscope.rules import ADVISORY_AQI
from civiscope.sources.history import table_path
from civiscope.storage.workspace import materialize
from civiscope.streaming import changelog
from civiscope.streaming.lateness import (
    get_cutoff_ms,
    build_late_messages,
    newest_ms,
    since,
    with_event_time,
)
from civiscope.streaming.parts import (
    bucket_partition,
    day_partition,
    get_expired_partitions,
    collect_partitions,
)
from civiscope.streaming.runner import Batch, StreamJob, read_valid_stream, start
from civiscope.streaming.state import StateTable

EPISODE_TOPIC = "congestion_episodes"
EPISODE_GAP_MS = 10 * MINUTE_MS

POLLUTION_TOPIC = "congested_polluted_zones"
POLLUTION_WINDOW_MS = 15 * MINUTE_MS

_LONG_PART = "long"
_EPISODE_KEY = ["junction_id", "start_ms"]
_EPISODE_SCHEMA = (
    "junction_id STRING, start_ms BIGINT, end_ms BIGINT, reports BIGINT, max_wait_sec INT, "
    "vehicles BIGINT"
)
_POLLUTION_SCHEMA = (
    "zone_id STRING, window_start TIMESTAMP, long_waits BIGINT, max_wait_sec INT, "
    "readings BIGINT, avg_aqi DOUBLE"
)


def _episode_aggregates() -> list[Column]:
    return [
        F.min("start_ms").alias("start_ms"),
        F.max("end_ms").alias("end_ms"),
        F.sum("reports").alias("reports"),
        F.max("max_wait_sec").alias("max_wait_sec"),
        F.sum("vehicles").alias("vehicles"),
        F.max("is_new").alias("is_new"),
    ]


def merge_episodes(stored_episodes: DataFrame, long_waits: DataFrame) -> DataFrame:
    """Extend and merge stored episodes with new reports. ``is_new`` is 1 for changed episodes.

    Reports in the same ``EPISODE_GAP_MS`` period always share an episode, so they are
    pre-aggregated before the shuffle and a junction contributes at most one row per period.
    """
    reports = long_waits.select(
        "junction_id",
        col("event_ms").alias("start_ms"),
        col("event_ms").alias("end_ms"),
        lit(1).alias("reports"),
        col("avg_wait_sec").alias("max_wait_sec"),
        vehicle_count().alias("vehicles"),
        lit(1).alias("is_new"),
    )
    period = period_index("start_ms", EPISODE_GAP_MS).alias("period")
    partial_episodes = (
        reports.groupBy("junction_id", period)
        .agg(*_episode_aggregates())
        .drop("period")
    )
    intervals = materialize(
        partial_episodes.unionByName(stored_episodes.withColumn("is_new", lit(0)))
    )
    return (
        Timeline.of(intervals, ["junction_id"], ["start_ms", "is_new"])
        .scan(reached_ms=RunningMax("end_ms"))
        .scan(reached_before_ms=Lag("reached_ms"))
        .scan(
            episode=RunNumber(
                col("start_ms") - col("reached_before_ms") <= EPISODE_GAP_MS
            )
        )
        .rows.groupBy("junction_id", "episode")
        .agg(*_episode_aggregates())
        .drop("episode")
    )


def _filed_under(time_ms: Column) -> Column:
    return day_partition(bucket_partition("junction_id"), time_ms)


def _get_candidate_partitions(long_waits: DataFrame) -> set[str]:
    """Return the state partitions that may hold episodes these reports could merge into."""
    shifts_ms = (-EPISODE_GAP_MS, EPISODE_GAP_MS, EPISODE_GAP_MS + DAY_MS)
    partition_exprs = (
        _filed_under(col("event_ms") + shift_ms) for shift_ms in shifts_ms
    )
    return collect_partitions(long_waits, *partition_exprs) | {_LONG_PART}


def start_congestion_sessions(spark: SparkSession, job: StreamJob) -> StreamingQuery:
    """Publish new and updated episodes, and retract those that merge into another.

    State is partitioned by junction bucket and episode end day, with a separate partition for the
    rare episodes longer than a day, so a batch reads only the partitions its reports could affect.
    """
    is_long = col("end_ms") - col("start_ms") > DAY_MS
    partition_expr = when(is_long, _LONG_PART).otherwise(_filed_under(col("end_ms")))
    state = StateTable(
        spark, f"{job.restart}/episodes", _EPISODE_SCHEMA, partition_expr
    )

    def merge_batch(batch: Batch) -> None:
        clock_ms = state.clock_before(batch.number)
        stored_partitions = state.parts(before=batch.number)
        watermark_ms = get_cutoff_ms(clock_ms, job.lateness_ms)
        eviction_cutoff_ms = get_cutoff_ms(watermark_ms, EPISODE_GAP_MS)
        reports = since(batch.rows, watermark_ms)
        affected_partitions = (
            _get_candidate_partitions(reports) if stored_partitions else set()
        )
        stored_episodes = since(
            state.before(batch.number, affected_partitions),
            eviction_cutoff_ms,
            "end_ms",
        )
        episodes = materialize(merge_episodes(stored_episodes, reports))
        state.save(
            episodes.drop("is_new"),
            batch.number,
            newest_ms(episodes, "end_ms", clock_ms),
            replacing=affected_partitions
            | get_expired_partitions(stored_partitions, eviction_cutoff_ms),
        )
        updated = episodes.where(col("is_new") == 1).drop("is_new")
        retracted = stored_episodes.join(episodes, _EPISODE_KEY, "left_anti")
        changes = updated.withColumn("active", lit(True)).unionByName(
            retracted.withColumn("active", lit(False))
        )
        messages = changelog.to_messages(changes, EPISODE_TOPIC, "junction_id")
        batch.publish(
            union_by_name(
                [messages, *build_late_messages(batch.rows, TRAFFIC, watermark_ms)]
            )
        )

    return start(
        read_valid_stream(spark, job, TRAFFIC).where(is_long_wait()), job, merge_batch
    )


def read_episodes(spark: SparkSession, output: str) -> DataFrame:
    return changelog.read_current_state(
        spark, output, EPISODE_TOPIC, _EPISODE_SCHEMA, _EPISODE_KEY
    )


def congestion_sessions_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionize each junction's long waits into congestion episodes with a ten-minute max gap."""
    job = StreamJob.over_backlog(
        spark, data_dir, TRAFFIC.table, "congestion_sessions", output
    )
    start_congestion_sessions(spark, job).awaitTermination()
    return read_episodes(spark, job.output)


def start_congestion_pollution(
    spark: SparkSession, job: StreamJob, air_source: str | None = None
) -> StreamingQuery:
    """Publish flagged 15-minute windows by zone. ``air_source`` defaults to the job's source.

    The traffic and air streams advance independently and are unioned into one aggregation. Its
    state is a few values per zone and window, whereas a stream-stream join would buffer every row.
    """
    air_job = replace(job, source=air_source or job.source)
    long_waits = read_valid_stream(spark, job, TRAFFIC).where(is_long_wait())
    air_readings = read_valid_stream(spark, air_job, AIR)
    flagged_windows = changelog.FlaggedWindows(spark, job, POLLUTION_WINDOW_MS)

    def publish_changes(batch: Batch) -> None:
        changes = flagged_windows.changes(batch.rows, batch.number)
        flattened = changes.withColumn("window_start", col("window.start")).drop(
            "window"
        )
        batch.publish(changelog.to_messages(flattened, POLLUTION_TOPIC, "zone_id"))

    is_flagged = (col("long_waits") > 0) & is_true(col("avg_aqi") > ADVISORY_AQI)
    windows = (
        union_by_name(
            with_event_time(stream, job.lateness_ms)
            for stream in (long_waits, air_readings)
        )
        .groupBy("zone_id", window("event_time", duration(POLLUTION_WINDOW_MS)))
        .agg(
            count("avg_wait_sec").alias("long_waits"),
            F.max("avg_wait_sec").alias("max_wait_sec"),
            count("aqi").alias("readings"),
            avg("aqi").alias("avg_aqi"),
        )
        .withColumn("active", is_flagged)
    )
    return start(windows, job, publish_changes, "update", cached=True)


def read_polluted_congestion(spark: SparkSession, output: str) -> DataFrame:
    key_cols = ["zone_id", "window_start"]
    return changelog.read_current_state(
        spark, output, POLLUTION_TOPIC, _POLLUTION_SCHEMA, key_cols
    )


def congestion_pollution_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the zones that have long waits and unhealthy air in the same 15-minute window."""
    job = StreamJob.over_backlog(
        spark, data_dir, TRAFFIC.table, "congestion_pollution", output
    )
    air_source = table_path(data_dir, AIR.table)
    start_congestion_pollution(spark, job, air_source).awaitTermination()
    return read_polluted_congestion(spark, job.output)
