"""Archive the JSON message log to columnar storage, and replay stored rows as messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_millis, when

from civiscope.feeds import FEEDS, TRAFFIC
from civiscope.functions.times import arrival_date
from civiscope.operators.decoding import by_topic, decode, encoded
from civiscope.operators.scans import RowNumber
from civiscope.operators.timeline import Timeline
from civiscope.sources.history import read_for_parsing, read_valid
from civiscope.storage.tables import WriteLayout, PartitionedTable
from civiscope.storage.workspace import resolve_output_folder

ARCHIVE_TABLE = "message_archive"
REPLAY_FOLDER = "traffic_replay"


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decode the four feeds' messages into wide typed rows, keeping ``raw_payload`` on failure."""
    topic = col("topic")
    measures = [
        when(topic == feed.topic, col(name)).alias(name)
        for feed in FEEDS
        for name in feed.measures
    ]
    return decode(
        messages.where(topic.isin([feed.topic for feed in FEEDS])), FEEDS
    ).select(
        "msg_id",
        topic,
        "decoded",
        by_topic("topic", FEEDS, lambda feed: col(feed.device)).alias("device_id"),
        by_topic("topic", FEEDS, lambda feed: col(feed.area)).alias("area_id"),
        timestamp_millis("event_ms").alias("event_time"),
        *measures,
        when(~col("decoded"), col("payload")).alias("raw_payload"),
        arrival_date(),
    )


def message_decode_archive(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Decode the JSON log into typed columns and archive it, partitioned by topic and arrival date.

    Only messages with a new ``msg_id`` are inserted, so reruns are idempotent and preserve messages
    that have since expired from the log.
    """
    decoded = decode_messages(read_for_parsing(spark, data_dir))
    path = f"{resolve_output_folder(spark, ARCHIVE_TABLE, output)}/{ARCHIVE_TABLE}"
    archive = PartitionedTable.like(
        decoded, path, "topic", "arrival_date", layout=WriteLayout.AS_READ
    )
    archive.append_missing(decoded, ["msg_id"])
    return archive.read().drop("raw_payload", "arrival_date")


def traffic_replay_encode(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Encode stored traffic reports as keyed JSON messages that streaming jobs can read as a log.

    Reading the files in name order gives each junction's messages in ``sequence_no`` order. An
    existing replay is never overwritten.
    """
    timeline = Timeline.of(
        read_valid(spark, data_dir, TRAFFIC), ["junction_id"], ["msg_id"]
    )
    reports = timeline.scan(sequence_no=RowNumber()).rows
    if timeline.hot:
        reports = reports.repartitionByRange("junction_id", "msg_id")
    messages = reports.sortWithinPartitions("junction_id", "msg_id").select(
        "msg_id",
        col("junction_id").alias("msg_key"),
        "sequence_no",
        encoded(TRAFFIC).alias("payload"),
        lit(TRAFFIC.topic).alias("topic"),
        "arrived_at",
    )
    path = f"{resolve_output_folder(spark, REPLAY_FOLDER, output)}/{REPLAY_FOLDER}"
    messages.write.parquet(path)
    return spark.read.schema(messages.drop("topic", "arrived_at").schema).parquet(path)
