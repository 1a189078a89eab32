"""Schemas and readers for historical tables, each a ``<name>.parquet`` file or directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from civiscope.feeds import FEEDS, Feed
from civiscope.functions.columns import is_true
from civiscope.operators.frames import union_by_name
from civiscope.sources.log import LOG_SCHEMA, repartition_for_parsing

MESSAGE_LOG = "raw_messages"
DEAD_LETTERS = "dead_letters"
CONSUMER_COMMITS = "consumer_commits"
ROUTE_SCHEDULE = "route_schedule"
ROUTE_FENCES = "route_fences"
ZONE_PROFILE = "zone_profile"

ZONE_FIELDS = "zone_id STRING, zone_name STRING, population INT, number_schools INT"

SCHEMAS = {
    **{feed.table: feed.schema for feed in FEEDS},
    MESSAGE_LOG: LOG_SCHEMA,
    DEAD_LETTERS: "msg_id BIGINT, arrived_at TIMESTAMP, msg_key STRING, payload STRING",
    CONSUMER_COMMITS: (
        "group_id STRING, topic STRING, log_partition BIGINT, handled_offset BIGINT, "
        "committed_at TIMESTAMP"
    ),
    ROUTE_SCHEDULE: (
        "line_no BIGINT, route_id STRING, route_name STRING, terminal STRING, "
        "scheduled_arrival_time STRING"
    ),
    ROUTE_FENCES: (
        "fence_id BIGINT, route_id STRING, fence_kind STRING, "
        "ring ARRAY<STRUCT<lat: DOUBLE, lon: DOUBLE>>"
    ),
    ZONE_PROFILE: f"line_no BIGINT, {ZONE_FIELDS}",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_for_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the message log with enough partitions to parallelize JSON parsing across all cores."""
    return repartition_for_parsing(
        read_table(spark, data_dir, MESSAGE_LOG), table_path(data_dir, MESSAGE_LOG)
    )


def read_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read a feed's full history, including invalid rows."""
    return read_table(spark, data_dir, feed.table)


def read_valid(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read a feed's valid rows. The filter is pushed down to the Parquet scan."""
    return read_feed(spark, data_dir, feed).where(feed.is_valid())


def read_device_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the common columns of all feed tables, with ``stream`` identifying the source feed."""
    return union_by_name(
        read_feed(spark, data_dir, feed).select(
            lit(feed.table).alias("stream"),
            "msg_id",
            "arrived_at",
            coalesce(feed.device, lit("")).alias("device_id"),
            "event_ms",
            is_true(feed.is_valid()).alias("is_valid"),
        )
        for feed in FEEDS
    )
