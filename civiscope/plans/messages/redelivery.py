"""Replay dead letters that pass the current validation rules, repairing them where possible."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    forall,
    get_json_object,
    is_variant_null,
    isnotnull,
    isnull,
    when,
)

from civiscope.feeds import AIR, FEEDS
from civiscope.functions import json_values
from civiscope.functions.air_index import composite_index
from civiscope.functions.columns import is_finite
from civiscope.operators.decoding import json_object_type, parse_payloads
from civiscope.operators.ranking import first_per_key
from civiscope.operators.validation import validate
from civiscope.rules import POLLUTANTS
from civiscope.sources.history import DEAD_LETTERS, read_table
from civiscope.storage.topics import TopicFolders
from civiscope.storage.workspace import materialize, resolve_output_folder

QUARANTINE_TOPIC = "dlq_quarantine"


def _extract_rejected_messages(dead_letters: DataFrame) -> DataFrame:
    """Extract each dead letter's original message. ``topic`` is null if it is unreadable."""
    original_schema = json_object_type(
        {"aqi": "VARIANT", **dict.fromkeys(POLLUTANTS, "DOUBLE")}
    )
    dlq_schema = json_object_type(
        {"original_message": original_schema, "source_topic": "STRING"}
    )
    topic = col("body.source_topic")
    original = col("body.original_message")
    is_readable = topic.isin([feed.topic for feed in FEEDS]) & original.isNotNull()
    return parse_payloads(dead_letters, dlq_schema).select(
        "msg_id",
        "arrived_at",
        "msg_key",
        col("payload").alias("letter"),
        when(is_readable, topic).alias("topic"),
        get_json_object("payload", "$.original_message").alias("payload"),
        original.alias("original"),
    )


def _fill_missing_aqi(messages: DataFrame) -> DataFrame:
    """Compute a missing AQI when all three pollutant levels are present and finite."""
    levels = {name: col(f"original.{name}") for name in POLLUTANTS}
    raw_aqi = col("original.aqi")
    repaired_aqi = col("repaired_aqi")
    payload = col("payload")
    is_repairable = (
        (col("topic") == AIR.topic)
        & (raw_aqi.isNull() | is_variant_null(raw_aqi))
        & forall(array(*levels.values()), is_finite)
    )
    repaired = json_values.with_members(
        payload, {"aqi": repaired_aqi}, raw_aqi.isNotNull()
    )
    return (
        messages.withColumn(
            "repaired_aqi", when(is_repairable, composite_index(levels))
        )
        .withColumn("payload", when(repaired_aqi.isNull(), payload).otherwise(repaired))
        .drop("original")
    )


def revalidate_dead_letters(dead_letters: DataFrame) -> DataFrame:
    """Apply the current rules to each dead letter and route it to its source topic or quarantine.

    Delivery is at-least-once, so dead letters are first deduplicated by ``msg_id``.
    """
    status = (
        when(isnull("topic"), "UNREADABLE")
        .when(isnull("error_reason"), "REPLAYED")
        .otherwise("REJECTED")
    )
    is_replayed = status == "REPLAYED"
    deduplicated = first_per_key(dead_letters, ["msg_id"], "arrived_at")
    return validate(_fill_missing_aqi(_extract_rejected_messages(deduplicated))).select(
        "msg_id",
        col("topic").alias("source_topic"),
        status.alias("status"),
        "repaired_aqi",
        "arrived_at",
        when(is_replayed, col("topic")).otherwise(QUARANTINE_TOPIC).alias("topic"),
        when(is_replayed, col("out_key")).otherwise(col("msg_key")).alias("msg_key"),
        when(is_replayed, col("payload")).otherwise(col("letter")).alias("payload"),
    )


def dlq_replay(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fill in missing AQI values, revalidate dead letters and republish those that now pass.

    The rest go to a quarantine topic. Reruns are idempotent: a message already written to a topic
    under ``output`` is not appended to that topic again.
    """
    results = materialize(
        revalidate_dead_letters(read_table(spark, data_dir, DEAD_LETTERS))
    )
    topics = TopicFolders(spark, resolve_output_folder(spark, "dlq_replay", output))
    sent = topics.read("msg_id BIGINT, topic STRING, status STRING").where(
        isnotnull("status")
    )
    topics.append(results.join(sent, ["msg_id", "topic"], "left_anti"))
    return results.select("msg_id", "source_topic", "status", "repaired_aqi")
