"""Message log health checks: schema drift, missing offsets, hot keys and consumer lag."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_position,
    arrays_zip,
    col,
    count_if,
    desc,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    map_keys,
    shiftright,
    size,
    struct,
    when,
    zeroifnull,
)

from civiscope.functions import json_values
from civiscope.functions.columns import row_count
from civiscope.operators.decoding import parse_payloads
from civiscope.operators.ranking import first_per_key
from civiscope.operators.scans import Lag
from civiscope.operators.timeline import Timeline
from civiscope.sources.history import (
    CONSUMER_COMMITS,
    MESSAGE_LOG,
    read_for_parsing,
    read_table,
)
from civiscope.storage.workspace import materialize

PARTITION_KEY = ["topic", "log_partition"]

_OFFSET_BLOCK_BITS = 16


def _deduplicate_json_fields(names: Column, types: Column) -> Column:
    """Zip a JSON object's field names and types, keeping the first occurrence of each name."""
    fields = arrays_zip(names, types)
    unique_fields = F.filter(
        fields, lambda _, index: array_position(names, names[index]) == index + 1
    )
    return when(size(array_distinct(names)) == size(names), fields).otherwise(
        unique_fields
    )


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the top-level fields and JSON types observed in each topic.

    New firmware shows up as a new field, or an existing field's new type, with its ``first_seen``.
    """
    # Append a null sentinel field to each object to count the topic's objects in the same pass.
    fields = array_append(
        _deduplicate_json_fields(map_keys("body"), col("types")), None
    )
    field_counts = materialize(
        parse_payloads(read_for_parsing(spark, data_dir), "MAP<STRING, STRING>")
        .where(isnotnull("body"))
        .withColumn("types", json_values.member_types("payload"))
        .select("topic", "arrived_at", inline(fields).alias("field_name", "json_type"))
        .groupBy("topic", "field_name", "json_type")
        .agg(
            row_count().alias("messages"),
            F.min("arrived_at").alias("first_seen"),
            F.max("arrived_at").alias("last_seen"),
        )
    )
    message_count = col("messages")
    topic_totals = field_counts.where(isnull("field_name")).select(
        "topic", message_count.alias("objects")
    )
    return (
        field_counts.where(isnotnull("field_name"))
        .join(topic_totals, "topic")
        .withColumn("share", message_count / col("objects"))
        .select(
            "topic",
            "field_name",
            "json_type",
            "messages",
            "share",
            "first_seen",
            "last_seen",
        )
    )


def partition_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each log partition for offset gaps and key skew."""
    log = read_table(spark, data_dir, MESSAGE_LOG)
    gap_size = greatest(col("log_offset") - col("previous_offset") - 1, lit(0))
    offset_stats = (
        Timeline.of(log, PARTITION_KEY, ["log_offset", "msg_id"])
        .scan(previous_offset=Lag("log_offset"))
        .rows.groupBy(*PARTITION_KEY)
        .agg(
            row_count().alias("messages"),
            F.min("log_offset").alias("first_offset"),
            F.max("log_offset").alias("last_offset"),
            F.sum(gap_size).alias("missing_offsets"),
            count_if(gap_size > 0).alias("gaps"),
            F.max(gap_size).alias("longest_gap"),
        )
    )
    key_counts = (
        log.where(isnotnull("msg_key")).groupBy(*PARTITION_KEY, "msg_key").count()
    )
    top_keys = first_per_key(key_counts, PARTITION_KEY, desc("count"), "msg_key")
    return offset_stats.join(top_keys, PARTITION_KEY, "left").select(
        *offset_stats.columns,
        col("msg_key").alias("top_key"),
        (col("count") / col("messages")).alias("top_key_share"),
    )


def _offset_block(offset_col: str) -> Column:
    return shiftright(offset_col, _OFFSET_BLOCK_BITS)


def _get_latest_commits(commits: DataFrame) -> DataFrame:
    latest = F.max(struct("committed_at", "handled_offset"))
    return (
        commits.where(isnotnull("handled_offset"))
        .groupBy("group_id", *PARTITION_KEY)
        .agg(
            latest["handled_offset"].alias("handled_offset"),
            latest["committed_at"].alias("committed_at"),
            (F.max("handled_offset") > latest["handled_offset"]).alias("rewound"),
        )
    )


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each consumer group's lag per partition, in offsets and messages.

    Message counts are pre-aggregated by offset block. Only the block containing a group's committed
    offset is compared message by message, which avoids joining the full log once per group.
    """
    consumer_key = ["group_id", *PARTITION_KEY]
    handled_offset = col("handled_offset")
    commit_block = _offset_block("handled_offset")
    commits = _get_latest_commits(read_table(spark, data_dir, CONSUMER_COMMITS))
    log = read_table(spark, data_dir, MESSAGE_LOG).withColumn(
        "block", _offset_block("log_offset")
    )
    later_messages = when(col("block") > commit_block, col("messages")).otherwise(0)
    later_blocks_backlog = (
        log.groupBy(*PARTITION_KEY, "block")
        .agg(row_count().alias("messages"), F.max("log_offset").alias("last_offset"))
        .join(commits, PARTITION_KEY)
        .groupBy(*consumer_key)
        .agg(
            F.max("last_offset").alias("last_offset"),
            F.sum(later_messages).alias("later"),
        )
    )
    commit_block_backlog = (
        log.join(commits.withColumn("block", commit_block), [*PARTITION_KEY, "block"])
        .groupBy(*consumer_key)
        .agg(count_if(col("log_offset") > handled_offset).alias("nearby"))
    )
    last_offset = col("last_offset")
    return (
        commits.join(later_blocks_backlog, consumer_key, "left")
        .join(commit_block_backlog, consumer_key, "left")
        .select(
            *commits.columns,
            (last_offset + 1).alias("high_watermark"),
            (last_offset - least(handled_offset, last_offset)).alias("lag"),
            (col("later") + zeroifnull("nearby")).alias("waiting_messages"),
        )
    )
