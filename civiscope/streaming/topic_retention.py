"""Publish the platform's topics from the stored history and apply their retention policies."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, unix_millis, zeroifnull

from civiscope.concurrency import run_concurrently
from civiscope.feeds import AIR, BUSES, FEEDS, METERS, TOPIC_RETENTION_MS
from civiscope.functions import json_values
from civiscope.functions.columns import row_count
from civiscope.functions.times import DAY_MS, arrived_ms, period_index, utc_date
from civiscope.operators.decoding import encoded
from civiscope.operators.frames import union_by_name
from civiscope.plans.air.advisories import advisory_columns, find_unhealthy_windows
from civiscope.plans.energy.ward_summary import summarise_wards
from civiscope.plans.transit.schedule import enrich_positions, route_schedule_load
from civiscope.sources.history import ZONE_PROFILE, read_feed, read_table, read_valid
from civiscope.storage import files
from civiscope.storage.expiry import TopicExpiry
from civiscope.storage.kafka import Delivery, send_to_kafka
from civiscope.storage.topics import TopicFolders
from civiscope.storage.workspace import materialize, resolve_output_folder
from civiscope.streaming import health_advisories, incidents, positions, ward_energy
from civiscope.streaming.detectors import Detector
from civiscope.streaming.lateness import newest_ms
from civiscope.streaming.runner import StreamJob, to_topic_messages

SECOND_SWEEP_AFTER_MS = 7 * DAY_MS

_DAY_PREFIX = "day-"


def _with_timestamp(messages: DataFrame, timestamp_ms: Column) -> DataFrame:
    return messages.select(
        "topic", "msg_key", "payload", timestamp_ms.alias("stamp_ms")
    )


def _build_enriched_position_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    bus_positions = read_valid(spark, data_dir, BUSES)
    messages = to_topic_messages(
        bus_positions, positions.ENRICHED_TOPIC, "route_id", encoded(BUSES)
    )
    enriched = enrich_positions(
        messages.drop(*BUSES.fields), route_schedule_load(spark, data_dir)
    )
    return _with_timestamp(enriched, arrived_ms())


def _build_incident_messages(
    kind: type[Detector], spark: SparkSession, data_dir: str
) -> DataFrame:
    valid_df = read_valid(spark, data_dir, kind.feed)
    job = StreamJob.over_backlog(
        spark, data_dir, kind.feed.table, "detector", output=None
    )
    incidents_df = kind(spark, job).advance(valid_df.select(*kind.columns), batch_no=0)
    with_arrival_time = incidents_df.hint("shuffle_hash").join(
        valid_df.select("msg_id", "arrived_at"), "msg_id"
    )
    return _with_timestamp(incidents.to_messages(with_arrival_time), arrived_ms())


def _build_advisory_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    windows = find_unhealthy_windows(read_valid(spark, data_dir, AIR))
    advisories = windows.join(read_table(spark, data_dir, ZONE_PROFILE), "zone_id")
    payload = json_values.to_json_object(
        col("zone_id").alias("zone"), *advisory_columns()
    )
    messages = to_topic_messages(
        advisories, health_advisories.TOPIC, "zone_id", payload
    )
    return _with_timestamp(messages, unix_millis("window.end"))


def _build_ward_summary_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    summaries = summarise_wards(read_valid(spark, data_dir, METERS))
    return _with_timestamp(
        ward_energy.as_messages(summaries), unix_millis("window_end")
    )


def _repartition_by_day(records: DataFrame) -> DataFrame:
    """Rebalance by topic and day, so shuffled records do not produce one file per task and day."""
    with_day = records.withColumn("day", period_index("stamp_ms", DAY_MS))
    return with_day.hint("rebalance", "topic", "day").drop("day")


def publish_by_day(records: DataFrame, topics: TopicFolders) -> TopicExpiry:
    """Publish one segment per topic and day of ``stamp_ms``, so expiring a day needs no scan."""
    expiry = TopicExpiry(topics, TOPIC_RETENTION_MS)
    segment_name = concat(lit(_DAY_PREFIX), period_index("stamp_ms", DAY_MS))
    for segment in topics.append(records, segment_name):
        start_ms = int(files.name_of(segment.path).removeprefix(_DAY_PREFIX)) * DAY_MS
        expiry.watch([segment], start_ms, start_ms + DAY_MS - 1)
    return expiry


def published_topic_retention(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    brokers: str | None = None,
    delivery: Delivery = Delivery(),
) -> DataFrame:
    """Publish positions, incidents, advisories and ward summaries, and expire them in two sweeps.

    The first sweep runs as of the latest arrival in any feed, the second a week later. The report
    counts the stored records before and after each. The topics must not exist yet, since a run
    deletes only what it wrote. ``brokers`` also receive every record and apply their own retention.
    """
    topics = TopicFolders(spark, resolve_output_folder(spark, "published", output))
    if files.exists(spark, topics.path()):
        raise FileExistsError(f"{topics.path()} holds the topics of another run")
    incident_builders = [
        partial(_build_incident_messages, detector_cls)
        for detector_cls in incidents.DETECTORS.values()
    ]
    builders = [
        _build_enriched_position_messages,
        *incident_builders,
        _build_advisory_messages,
        _build_ward_summary_messages,
    ]
    positions_df, *derived_dfs = run_concurrently(
        spark, *(partial(builder, spark, data_dir) for builder in builders)
    )
    records = positions_df.unionByName(_repartition_by_day(union_by_name(derived_dfs)))
    expiry = publish_by_day(records, topics)
    if brokers:
        send_to_kafka(topics.read(records.schema.toDDL()), brokers, None, delivery)

    def count_records(count_col: str) -> DataFrame:
        stored = topics.read("topic STRING, stamp_ms BIGINT")
        by_date = stored.groupBy("topic", utc_date("stamp_ms").alias("record_date"))
        return materialize(by_date.agg(row_count().alias(count_col)))

    arrivals = union_by_name(
        read_feed(spark, data_dir, feed).select("arrived_at") for feed in FEEDS
    )
    now_ms = newest_ms(arrivals, arrived_ms()) or 0
    counts = [count_records("published")]
    for count_col, sweep_ms in (
        ("remaining", now_ms),
        ("kept", now_ms + SECOND_SWEEP_AFTER_MS),
    ):
        expiry.sweep(sweep_ms)
        counts.append(count_records(count_col))

    published, after_first_sweep, after_second_sweep = (
        zeroifnull(F.sum(df.columns[-1])) for df in counts
    )
    return (
        union_by_name(counts)
        .groupBy("topic", "record_date")
        .agg(
            published.alias("published"),
            (published - after_first_sweep).alias("expired_first"),
            (after_first_sweep - after_second_sweep).alias("expired_second"),
            after_second_sweep.alias("kept"),
        )
    )
