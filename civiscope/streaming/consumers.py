"""Two independent traffic consumers: low-latency signal control and rate-limited analytics."""

import math
import time
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from civiscope.concurrency import run_concurrently
from civiscope.feeds import TRAFFIC
from civiscope.functions import json_values
from civiscope.functions.columns import int_divide, row_count
from civiscope.operators.frames import join_aggregate, union_by_name
from civiscope.operators.scans import RowNumber
from civiscope.operators.skew import HotKeys
from civiscope.operators.timeline import Timeline
from civiscope.sources import log
from civiscope.sources.history import MESSAGE_LOG
from civiscope.storage import files
from civiscope.storage.topics import TopicFolders
from civiscope.storage.workspace import materialize
from civiscope.streaming.monitoring import await_all
from civiscope.streaming.runner import Batch, StreamJob, to_topic_messages, start
from civiscope.streaming.state import StateTable

TOPIC = "consumer_progress"

_STEP_SEC = 0.25


@dataclass(frozen=True)
class ConsumerMode:
    """A consumer's progress reporting interval and rate limit in messages per second per core."""

    report_every: int
    rate_per_core: int | None = None


MODES = {
    "high": ConsumerMode(report_every=100),
    "standard": ConsumerMode(report_every=5, rate_per_core=5_000),
}


def _select_traffic_offsets(messages: DataFrame) -> DataFrame:
    traffic = messages.where(col("topic") == TRAFFIC.topic)
    return traffic.select("log_partition", "log_offset", "msg_id")


def _get_partition_backlog(messages: DataFrame) -> DataFrame:
    return messages.groupBy("log_partition").agg(
        row_count().alias("waiting"), F.max("log_offset").alias("end_offset")
    )


class _PartitionConsumer:
    """Keeps a running message count per partition and reports progress every n-th message.

    Each batch holds the offsets of all new messages in the log. A rate-limited consumer processes
    them in timed steps, each of which takes the next range of offsets from every partition.
    """

    def __init__(
        self, spark: SparkSession, job: StreamJob, mode: str, rate: float | None
    ):
        self._spark = spark
        self._mode = mode
        self._rate = rate
        schema = "log_partition BIGINT, handled BIGINT, end_offset BIGINT"
        self._counts = StateTable(spark, f"{job.restart}/counts", schema)
        self._step_file = f"{job.restart}/messages_per_step"
        # A batch with a file limit may not include the log's end offsets, so read them up front.
        backlogs = (
            [
                _get_partition_backlog(
                    _select_traffic_offsets(log.read_log(spark, job.source))
                )
            ]
            if job.intake
            else []
        )
        self._ends_at_start = [
            materialize(backlog.drop("waiting")) for backlog in backlogs
        ]

    def handle(self, batch: Batch) -> None:
        partial_stats = [
            _get_partition_backlog(batch.rows),
            self._counts.before(batch.number),
            *self._ends_at_start,
        ]
        totals = (
            zeroifnull(F.sum(name)).alias(name) for name in ("handled", "waiting")
        )
        partition_stats = materialize(
            union_by_name(partial_stats)
            .groupBy("log_partition")
            .agg(*totals, F.max("end_offset").alias("end_offset"))
        )
        updated_stats = partition_stats.withColumn(
            "handled", col("handled") + col("waiting")
        )
        run_concurrently(
            self._spark,
            lambda: self._report(batch, partition_stats),
            lambda: self._counts.save(updated_stats.drop("waiting"), batch.number),
        )

    def _report(self, batch: Batch, partition_stats: DataFrame) -> None:
        hot_keys = HotKeys.of_sizes(partition_stats, ["log_partition"], col("waiting"))
        timeline = Timeline.of(
            batch.rows, ["log_partition"], ["log_offset", "msg_id"], hot_keys
        )
        progress = (
            join_aggregate(
                timeline.scan(number=RowNumber()).rows,
                partition_stats,
                ["log_partition"],
            )
            .withColumn("position", col("handled") + col("number"))
            .where(col("position") % MODES[self._mode].report_every == 0)
        )
        if self._rate is None:
            batch.publish(self._as_messages(progress))
            return

        pending_count = partition_stats.agg(F.sum("waiting")).first()[0] or 0
        num_steps = math.ceil(pending_count / self._messages_per_step())
        progress = materialize(progress) if num_steps > 1 else progress
        assigned_step = int_divide((col("number") - 1) * num_steps, col("waiting"))
        for step in range(num_steps):
            next_start = time.monotonic() + pending_count / num_steps / self._rate
            batch.publish(
                self._as_messages(progress.where(assigned_step == step)), step
            )
            time.sleep(max(0, next_start - time.monotonic()))

    def _messages_per_step(self) -> int:
        """Return the step size, persisted on first use so retries split identically at any rate."""
        file_exists = files.exists(self._spark, self._step_file)
        if not (file_exists and files.read_text(self._spark, self._step_file)):
            files.write_text(
                self._spark, self._step_file, str(math.ceil(self._rate * _STEP_SEC))
            )
        return int(files.read_text(self._spark, self._step_file))

    def _as_messages(self, progress: DataFrame) -> DataFrame:
        reports = progress.select(
            lit(self._mode).alias("consumer_group"),
            "log_partition",
            "log_offset",
            "position",
            (col("end_offset") - col("log_offset")).alias("lag"),
        )
        return to_topic_messages(
            reports,
            TOPIC,
            "consumer_group",
            json_values.to_json_object(*reports.columns),
        )


def start_consumer(
    spark: SparkSession, job: StreamJob, mode: str, rate: float | None = None
) -> StreamingQuery:
    """Start the ``high`` or ``standard`` consumer, which publishes its position and lag.

    Each runs as a separate query with its own checkpoint under ``job.restart``, so either can stop,
    lag or resume without affecting the other. ``rate`` overrides the mode's messages per second.
    """
    rate_per_core = MODES[mode].rate_per_core
    rate = rate or (
        rate_per_core and rate_per_core * spark.sparkContext.defaultParallelism
    )
    batch_limit = None if log.is_kafka(job.source) else job.intake
    job = replace(job, restart=f"{job.restart}/{mode}", intake=batch_limit)
    messages = _select_traffic_offsets(
        log.read_log_stream(spark, job.source, job.intake)
    )
    return start(
        messages, job, _PartitionConsumer(spark, job, mode, rate).handle, cached=True
    )


def read_progress(spark: SparkSession, output: str) -> DataFrame:
    position_fields = "log_partition BIGINT, log_offset BIGINT, position BIGINT"
    return TopicFolders(spark, output).read(
        f"consumer_group STRING, {position_fields}, lag BIGINT", TOPIC
    )


def priority_consumers_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run a high-priority and a rate-limited traffic consumer, each reporting progress and lag."""
    job = StreamJob.over_backlog(spark, data_dir, MESSAGE_LOG, "consumers", output)
    await_all([start_consumer(spark, job, mode) for mode in MODES])
    return read_progress(spark, job.output)
