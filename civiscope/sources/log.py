"""Read the message log from Parquet files or Kafka.

A location of the form ``kafka://host:port,host:port/topic,topic`` specifies Kafka topics and needs
Spark's Kafka connector on the classpath. Any other location is a Parquet file or directory.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    col,
    concat_ws,
    crc32,
    lit,
    make_valid_utf8,
    pmod,
    shiftleft,
    substring_index,
    unix_millis,
    when,
)

from civiscope.feeds import DEAD_LETTER_TOPIC, FEEDS

LOG_SCHEMA = (
    "msg_id BIGINT, arrived_at TIMESTAMP, topic STRING, log_partition BIGINT, log_offset BIGINT, "
    "msg_key STRING, payload STRING"
)

_KAFKA_SCHEME = "kafka://"
_KNOWN_TOPICS = [*(feed.topic for feed in FEEDS), DEAD_LETTER_TOPIC]

# Bit widths of the Kafka msg_id fields. The other 41 bits count milliseconds from 2005 to 2074.
_TOPIC_BITS = 3
_PARTITION_BITS = 8
_OFFSET_BITS = 12
_TIME_RANGE_MIDPOINT_MS = 2**41

# By default, Spark skips new files whose modification time is a week behind, e.g. restored files.
_MAX_FILE_AGE = "1000000d"


def is_kafka(location: str) -> bool:
    return location.startswith(_KAFKA_SCHEME)


def kafka_options(location: str) -> dict[str, str]:
    """Parse a Kafka location into source options. ``?name=value&...`` adds or overrides options."""
    address, _, query = location.removeprefix(_KAFKA_SCHEME).partition("?")
    brokers, _, topics = address.partition("/")
    if not brokers or not topics:
        raise ValueError(f"Expected {_KAFKA_SCHEME}brokers/topics, not {location!r}")
    return {
        "kafka.bootstrap.servers": brokers,
        "subscribe": topics,
        "startingOffsets": "earliest",
        **dict(param.split("=", 1) for param in query.split("&") if param),
    }


def _derive_msg_id(topic: Column, partition: Column, offset: Column) -> Column:
    n_known = len(_KNOWN_TOPICS)
    position = array_position(lit(_KNOWN_TOPICS), topic)
    hashed_topic_id = n_known + pmod(crc32(topic), lit(2**_TOPIC_BITS - n_known))
    topic_id = when(position > 0, position - 1).otherwise(hashed_topic_id)
    bit_fields = [
        (topic_id, _TOPIC_BITS),
        (partition, _PARTITION_BITS),
        (offset, _OFFSET_BITS),
    ]
    msg_id = unix_millis("timestamp") - _TIME_RANGE_MIDPOINT_MS
    for value, bits in bit_fields:
        msg_id = shiftleft(msg_id, bits).bitwiseOR(value.bitwiseAND(2**bits - 1))
    return msg_id


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to the log schema, stripping the dotted namespace from topic names.

    ``msg_id`` sorts by timestamp, then topic, partition and offset, so per-key order is preserved
    when a key moves to a new partition. Topics should use ``LogAppendTime`` timestamps.
    Within one millisecond, partitions are encoded modulo 256 and offsets modulo 4,096.
    """
    topic = substring_index("topic", ".", -1)
    partition = col("partition").cast("bigint")
    offset = col("offset")
    return records.select(
        _derive_msg_id(topic, partition, offset).alias("msg_id"),
        col("timestamp").alias("arrived_at"),
        topic.alias("topic"),
        partition.alias("log_partition"),
        offset.alias("log_offset"),
        make_valid_utf8(col("key").cast("string")).alias("msg_key"),
        make_valid_utf8(col("value").cast("string")).alias("payload"),
    )


def to_kafka_records(messages: DataFrame, namespace: str | None = None) -> DataFrame:
    """Convert messages to the Kafka sink schema, prefixing topics with ``namespace`` if given."""
    return messages.select(
        concat_ws(".", lit(namespace), "topic").alias("topic"),
        col("msg_key").alias("key"),
        col("payload").alias("value"),
    )


def read_log(spark: SparkSession, location: str) -> DataFrame:
    """Read all messages currently in the log as a batch DataFrame."""
    if is_kafka(location):
        options = kafka_options(location) | {"startingOffsets": "earliest"}
        return from_kafka_records(spark.read.format("kafka").options(**options).load())
    return spark.read.schema(LOG_SCHEMA).parquet(location, recursiveFileLookup=True)


def read_file_stream(
    spark: SparkSession, path: str, schema: str, intake: int | None
) -> DataFrame:
    """Stream Parquet files as they arrive, with at most ``intake`` files per micro-batch."""
    reader = spark.readStream.schema(schema)
    reader = reader.options(recursiveFileLookup=True, maxFileAge=_MAX_FILE_AGE)
    if intake:
        reader = reader.option("maxFilesPerTrigger", intake)
    return reader.parquet(path)


def read_log_stream(
    spark: SparkSession, location: str, intake: int | None = None
) -> DataFrame:
    """Stream the log, with at most ``intake`` files or Kafka records per micro-batch."""
    if not is_kafka(location):
        return read_file_stream(spark, location, LOG_SCHEMA, intake)
    reader = spark.readStream.format("kafka").options(**kafka_options(location))
    if intake:
        reader = reader.option("maxOffsetsPerTrigger", intake)
    return from_kafka_records(reader.load())


def repartition_for_parsing(messages: DataFrame, location: str) -> DataFrame:
    """Repartition messages before parsing if a Parquet log has fewer input splits than cores.

    Large logs are left unchanged because the shuffle would cost more than it saves.
    """
    spark = messages.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    if (
        is_kafka(location)
        or read_log(spark, location).rdd.getNumPartitions() >= parallelism
    ):
        return messages
    return messages.repartition(parallelism, "msg_id")
