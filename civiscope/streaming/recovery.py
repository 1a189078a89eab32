"""Rebuild the whole platform from the retained log, then resume live processing.

Recovery runs the regular streaming jobs to the end of the log with fresh checkpoint directories.
Live processing resumes from the same offsets and state, so no data is lost or duplicated at
cutover, and an interrupted recovery resumes from its checkpoints.
"""

from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct
from pyspark.sql.streaming import StreamingQuery

from civiscope.feeds import AIR, BUSES, METERS, TRAFFIC, Feed
from civiscope.functions.columns import row_count
from civiscope.sources.history import (
    MESSAGE_LOG,
    ROUTE_SCHEDULE,
    ZONE_PROFILE,
    table_path,
)
from civiscope.storage.topics import TopicFolders
from civiscope.streaming.health_advisories import start_advisories
from civiscope.streaming.incidents import start_incidents
from civiscope.streaming.ingest import start_ingest
from civiscope.streaming.monitoring import await_all
from civiscope.streaming.positions import start_enrichment
from civiscope.streaming.runner import StreamJob
from civiscope.streaming.ward_energy import start_ward_energy

QueryStarter = Callable[[], StreamingQuery]


def _build_ingest_starter(spark: SparkSession, job: StreamJob) -> QueryStarter:
    return partial(start_ingest, spark, replace(job, restart=f"{job.restart}/ingest"))


def _build_downstream_starters(
    spark: SparkSession, job: StreamJob, zones: str, schedule: str
) -> list[QueryStarter]:
    """Build starters for downstream jobs, which read whole ingest segments to keep arrival order."""

    def build_downstream_job(name: str, *feeds: Feed) -> StreamJob:
        topic_glob = "{" + ",".join(feed.topic for feed in feeds) + "}"
        source = TopicFolders(spark, job.output).path(topic_glob)
        return replace(job, source=source, restart=f"{job.restart}/{name}", intake=None)

    return [
        partial(
            start_incidents,
            spark,
            build_downstream_job("incidents", TRAFFIC, AIR, BUSES),
        ),
        partial(
            start_advisories, spark, build_downstream_job("advisories", AIR), zones
        ),
        partial(
            start_enrichment, spark, build_downstream_job("enrichment", BUSES), schedule
        ),
        partial(start_ward_energy, spark, build_downstream_job("ward_energy", METERS)),
    ]


def _start_all_or_none(*starters: QueryStarter) -> list[StreamingQuery]:
    queries = []
    with ExitStack() as cleanup_stack:
        for start_query in starters:
            queries.append(start_query())
            cleanup_stack.callback(queries[-1].stop)
        cleanup_stack.pop_all()
    return queries


def rebuild(spark: SparkSession, job: StreamJob, zones: str, schedule: str) -> None:
    """Backfill every output to the end of the log."""
    backfill_job = replace(job, interval=None)
    await_all(_start_all_or_none(_build_ingest_starter(spark, backfill_job)))
    await_all(
        _start_all_or_none(
            *_build_downstream_starters(spark, backfill_job, zones, schedule)
        )
    )


def start_platform(
    spark: SparkSession, job: StreamJob, zones: str, schedule: str
) -> list[StreamingQuery]:
    """Backfill from the log, then start all live queries if the job has a trigger interval."""
    rebuild(spark, job, zones, schedule)
    if not job.interval:
        return []
    return _start_all_or_none(
        _build_ingest_starter(spark, job),
        *_build_downstream_starters(spark, job, zones, schedule),
    )


def platform_recovery_replay(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild every topic and summary from the retained log after state loss.

    Returns one row per rebuilt topic with its message count, distinct key count and source
    ``msg_id`` range. Summaries aggregate many messages, so their range is null.
    """
    job = StreamJob.over_backlog(spark, data_dir, MESSAGE_LOG, "platform", output)
    rebuild(
        spark,
        job,
        table_path(data_dir, ZONE_PROFILE),
        table_path(data_dir, ROUTE_SCHEDULE),
    )
    published_df = TopicFolders(spark, job.output).read(
        "topic STRING, msg_key STRING, msg_id BIGINT"
    )
    return published_df.groupBy("topic").agg(
        row_count().alias("messages"),
        count_distinct("msg_key").alias("distinct_keys"),
        F.min("msg_id").alias("first_msg_id"),
        F.max("msg_id").alias("last_msg_id"),
    )
