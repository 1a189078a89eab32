"""Find heavy-hitter keys per topic using a fixed-size, mergeable Misra-Gries summary."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    col,
    desc,
    explode,
    isnotnull,
    isnull,
    lit,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from civiscope.operators.ranking import top_n_per_key
from civiscope.sources.history import MESSAGE_LOG
from civiscope.sources.log import read_log_stream
from civiscope.streaming.runner import Batch, StreamJob, start
from civiscope.streaming.state import StateTable

TABLE = "heavy_keys"

# Each counter underestimates the true count by less than 1/COUNTERS of the topic's messages.
COUNTERS = 400
# Given that bound, a reported key has at least 0.75% of the topic, and no key with 1% is missed.
MIN_REPORTED_SHARE = 0.0075


def _get_summary_table(spark: SparkSession, output: str) -> StateTable:
    """Return the table of per-topic counters. The null key holds each topic's exact total."""
    return StateTable(
        spark, f"{output}/{TABLE}", "topic STRING, msg_key STRING, messages BIGINT"
    )


def merge_into_summary(summary: DataFrame, messages: DataFrame) -> DataFrame:
    """Add messages to the counters, then decrement each by the largest evicted count."""
    increments = messages.where(isnotnull("msg_key")).select(
        "topic",
        explode(array("msg_key", lit(None))).alias("msg_key"),
        lit(1).alias("messages"),
    )
    merged_df = increments.unionByName(summary)
    counts = merged_df.groupBy("topic", "msg_key").agg(F.sum("messages").alias("seen"))
    # The topic total ranks first, followed by the retained counters.
    first_evicted_rank = COUNTERS + 2
    sort_order = [desc("seen"), asc_nulls_first("msg_key")]
    message_count = col("seen")
    evicted_count = when(col("place") == first_evicted_rank, message_count).otherwise(0)
    decremented_count = message_count - F.max(evicted_count).over(
        Window.partitionBy("topic")
    )
    return (
        top_n_per_key(counts, ["topic"], sort_order, first_evicted_rank, "place")
        .withColumn(
            "messages",
            when(isnull("msg_key"), message_count).otherwise(decremented_count),
        )
        .where(col("messages") > 0)
        .select(*summary.columns)
    )


def start_heavy_keys(spark: SparkSession, job: StreamJob) -> StreamingQuery:
    """Update each topic's summary per micro-batch. State size is independent of key cardinality."""
    table = _get_summary_table(spark, job.output)

    def update_summary(batch: Batch) -> None:
        table.save(
            merge_into_summary(table.before(batch.number), batch.rows), batch.number
        )

    return start(
        read_log_stream(spark, job.source, job.intake).select("topic", "msg_key"),
        job,
        update_summary,
    )


def read_heavy_keys(spark: SparkSession, output: str) -> DataFrame:
    topic_total = F.max("messages").over(Window.partitionBy("topic"))
    is_heavy = col("approx_messages") >= col("topic_messages") * MIN_REPORTED_SHARE
    return (
        _get_summary_table(spark, output)
        .latest()
        .withColumn("topic_messages", topic_total)
        .withColumnRenamed("messages", "approx_messages")
        .where(isnotnull("msg_key") & is_heavy)
    )


def heavy_keys_stream_approx(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track keys with about 1% or more of a topic's messages, using bounded streaming state."""
    job = StreamJob.over_backlog(spark, data_dir, MESSAGE_LOG, TABLE, output)
    start_heavy_keys(spark, job).awaitTermination()
    return read_heavy_keys(spark, job.output)
