"""Archive the raw messages around each incident for investigation after log retention expires."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    inline,
    isnotnull,
    lit,
    struct,
)

from civiscope.functions.times import (
    MINUTE_MS,
    arrival_date,
    arrived_ms,
    period_index,
    utc_date,
)
from civiscope.operators.decoding import by_topic, decode
from civiscope.operators.frames import union_by_name
from civiscope.operators.scans import LastNonNull, Lag, RunningSum
from civiscope.operators.timeline import Timeline
from civiscope.sources.history import MESSAGE_LOG, read_for_parsing
from civiscope.storage.tables import save_report
from civiscope.storage.workspace import materialize
from civiscope.streaming.incidents import DETECTORS, read_incidents, start_incidents
from civiscope.streaming.runner import StreamJob

EVIDENCE_TABLE = "incident_evidence"
INCIDENT_DEVICES_TABLE = "incident_devices"
EVIDENCE_WINDOW_MS = 10 * MINUTE_MS

_DEVICE_KEY = ["topic", "device_id"]


def _extract_device_messages(messages: DataFrame) -> DataFrame:
    """Return messages on the detectors' topics that have a device ID, including invalid ones."""
    feeds = [detector.feed for detector in DETECTORS.values()]
    device_id = by_topic("topic", feeds, lambda feed: col(feed.device))
    return (
        decode(messages.where(col("topic").isin([feed.topic for feed in feeds])), feeds)
        .select(
            "msg_id", "topic", device_id.alias("device_id"), "arrived_at", "payload"
        )
        .where(isnotnull("device_id"))
    )


def _get_incident_devices(incidents: DataFrame, message_log: DataFrame) -> DataFrame:
    """Return one row per incident and device, with the trigger message's topic and arrival time."""
    trigger_messages = _extract_device_messages(
        message_log.join(incidents, "msg_id", "left_semi")
    ).drop("payload")
    device_ids = explode(array_compact(array("device_id", "other_bus_id")))
    return incidents.join(trigger_messages, "msg_id").withColumn(
        "device_id", device_ids
    )


def _get_incident_change_points(incident_devices: DataFrame) -> DataFrame:
    """Return the times at which a device's in-window incident count or nearest incident changes."""

    def build_change_point(
        at_ms: Column, delta: Column, nearest_msg_id: Column = lit(None)
    ) -> Column:
        return struct(
            at_ms.alias("at_ms"), delta.alias("change"), nearest_msg_id.alias("nearest")
        )

    incident_times = incident_devices.groupBy(
        *_DEVICE_KEY, arrived_ms().alias("at_ms")
    ).agg(count("*").alias("alerts"), F.min("msg_id").alias("msg_id"))
    at_ms = col("at_ms")
    alert_count = col("alerts")
    msg_id = col("msg_id")
    wins_tie = (msg_id < col("before.msg_id")).cast("int")
    past_midpoint_ms = period_index(at_ms + col("before.at_ms") + 2 - wins_tie, 2)
    change_points = array(
        build_change_point(at_ms - EVIDENCE_WINDOW_MS, alert_count),
        build_change_point(at_ms + EVIDENCE_WINDOW_MS + 1, -alert_count),
        build_change_point(
            coalesce(past_midpoint_ms, at_ms - EVIDENCE_WINDOW_MS), lit(0), msg_id
        ),
    )
    return (
        Timeline.of(incident_times, _DEVICE_KEY, ["at_ms"])
        .scan(before=Lag(struct("at_ms", "msg_id")))
        .rows.select(*_DEVICE_KEY, inline(change_points))
        .groupBy(*_DEVICE_KEY, "at_ms")
        .agg(F.sum("change").alias("change"), F.max("nearest").alias("nearest"))
    )


def find_evidence(incident_devices: DataFrame, messages: DataFrame) -> DataFrame:
    """Return messages in their device's evidence windows, with incident count and nearest incident.

    Messages and incidents are merged into one timeline per device to avoid a pairwise range join.
    """
    period = period_index(arrived_ms(), EVIDENCE_WINDOW_MS)
    candidate_periods = explode(array(period - 1, period, period + 1)).alias("period")
    candidate_messages = materialize(
        messages.withColumns(
            {"period": period, "at_ms": arrived_ms(), "is_message": lit(1)}
        )
        .join(
            incident_devices.select(*_DEVICE_KEY, candidate_periods),
            [*_DEVICE_KEY, "period"],
            "left_semi",
        )
        .drop("period")
    )
    merged_df = union_by_name(
        [candidate_messages, _get_incident_change_points(incident_devices)]
    ).fillna(0, ["is_message", "msg_id", "change"])
    return (
        Timeline.of(merged_df, _DEVICE_KEY, ["at_ms", "is_message", "msg_id"])
        .scan(
            incidents=RunningSum("change"), nearest_alert_msg_id=LastNonNull("nearest")
        )
        .rows.where((col("is_message") == 1) & (col("incidents") > 0))
        .select(*messages.columns, "incidents", "nearest_alert_msg_id")
    )


def incident_evidence_archive(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive messages from the devices involved in each incident, within ten minutes of it.

    The messages are partitioned by topic and arrival date, alongside a table of incidents and
    their devices. A rerun overwrites the date partitions that it covers.
    """
    job = StreamJob.over_backlog(spark, data_dir, MESSAGE_LOG, "incidents", output)
    start_incidents(spark, job).awaitTermination()

    def write_archive(df: DataFrame, table_name: str) -> DataFrame:
        dated_df = df.select("*", arrival_date())
        return save_report(
            dated_df, table_name, job.output, "topic", "arrival_date"
        ).drop("arrival_date")

    message_log = read_for_parsing(spark, data_dir)
    incident_devices = write_archive(
        _get_incident_devices(read_incidents(spark, job.output), message_log),
        INCIDENT_DEVICES_TABLE,
    )
    return write_archive(
        find_evidence(incident_devices, _extract_device_messages(message_log)),
        EVIDENCE_TABLE,
    )


def export_evidence(
    spark: SparkSession,
    archive_dir: str,
    msg_id: int,
    export_dir: str,
    other_bus_id: str | None = None,
) -> None:
    """Export evidence for the incident triggered by ``msg_id`` to a new directory as JSON Lines.

    ``other_bus_id`` selects one alert when a single GPS fix triggered several bunching alerts.
    """
    incident_devices = spark.read.parquet(
        f"{archive_dir}/{INCIDENT_DEVICES_TABLE}"
    ).where(col("msg_id") == msg_id)
    if other_bus_id is not None:
        incident_devices = incident_devices.where(col("other_bus_id") == other_bus_id)
    summary = incident_devices.agg(
        F.max("topic"), F.max(arrived_ms()), collect_set("device_id")
    )
    topic, at_ms, device_ids = summary.first()
    if not device_ids:
        raise FileNotFoundError(f"{archive_dir} has no incident of message {msg_id}")
    window_bounds = lit(at_ms - EVIDENCE_WINDOW_MS), lit(at_ms + EVIDENCE_WINDOW_MS)
    (
        spark.read.parquet(f"{archive_dir}/{EVIDENCE_TABLE}")
        .where(
            (col("topic") == topic)
            & col("arrival_date").between(*map(utc_date, window_bounds))
        )
        .where(col("device_id").isin(device_ids) & arrived_ms().between(*window_bounds))
        .select("msg_id", *_DEVICE_KEY, "arrived_at", "payload")
        .orderBy("msg_id")
        .write.option("timeZone", "UTC")
        .json(export_dir)
    )
