"""A live table of each zone's current air quality, traffic, latest advisory and latest incident."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bitwise_not,
    col,
    count,
    desc,
    isnotnull,
    lit,
    struct,
    unix_millis,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from civiscope.concurrency import run_concurrently
from civiscope.feeds import AIR, TRAFFIC
from civiscope.operators.frames import union_by_name
from civiscope.operators.ranking import first_per_key
from civiscope.plans.air.advisories import (
    is_unhealthy,
    aggregate_rolling_totals,
    aggregate_zone_totals,
)
from civiscope.rules import ADVISORY_SLIDE_MS
from civiscope.sources.history import ZONE_PROFILE, table_path
from civiscope.sources.lookups import read_zone_lines
from civiscope.storage.workspace import materialize
from civiscope.streaming.detectors import Detector, EmergencyDetector, GridlockDetector
from civiscope.streaming.parts import day_partition, collect_partitions
from civiscope.streaming.runner import Batch, StreamJob, read_valid_stream, start
from civiscope.streaming.state import StateTable

TABLE = "zone_status"

_STATUS_SCHEMA = (
    "zone_id STRING, zone_name STRING, sensors BIGINT, avg_aqi DOUBLE, junctions BIGINT, "
    "max_wait_sec INT, last_advisory_end TIMESTAMP, incidents BIGINT, last_incident_ms BIGINT, "
    "last_incident STRING"
)
_DEVICE_SCHEMA = (
    "sensor_id STRING, junction_id STRING, zone_id STRING, event_ms BIGINT, msg_id BIGINT, "
    "aqi INT, avg_wait_sec INT"
)
_INCIDENT_SUMMARY_COLUMNS = [
    "zone_id",
    "incidents",
    "last_incident_ms",
    "last_incident",
]


class _LatestAdvisories:
    """Track window totals, partitioned by day, and each zone's latest unhealthy window per day.

    When late readings invalidate an advisory, only their day is read to find the previous advisory.
    """

    def __init__(self, spark: SparkSession, job: StreamJob):
        totals_schema = "zone_id STRING, end TIMESTAMP, aqi_sum BIGINT, readings BIGINT"
        advisories_schema = "zone_id STRING, day STRING, last_advisory_end TIMESTAMP"
        self._day = day_partition(lit("windows"), unix_millis("end"))
        self._totals = StateTable(
            spark, f"{job.restart}/windows", totals_schema, self._day
        )
        self._lasts = StateTable(
            spark, f"{job.restart}/last_advisories", advisories_schema
        )

    def advance(self, batch: Batch) -> DataFrame:
        minute_totals = aggregate_zone_totals(
            batch.rows.where(isnotnull(AIR.device)), ADVISORY_SLIDE_MS
        )
        batch_totals = materialize(
            aggregate_rolling_totals(minute_totals).withColumn("end", col("window.end"))
        )
        affected_partitions = collect_partitions(batch_totals, self._day)
        totals = (
            union_by_name(
                [batch_totals, self._totals.before(batch.number, affected_partitions)]
            )
            .groupBy("zone_id", "end")
            .agg(F.sum("aqi_sum").alias("aqi_sum"), F.sum("readings").alias("readings"))
        )
        self._totals.save(totals, batch.number, replacing=affected_partitions)
        updated_advisories = (
            self._totals.latest(affected_partitions)
            .where(is_unhealthy())
            .groupBy("zone_id", self._day.alias("day"))
            .agg(F.max("end").alias("last_advisory_end"))
        )
        unchanged_advisories = self._lasts.before(batch.number).where(
            ~col("day").isin(affected_partitions)
        )
        self._lasts.save(
            updated_advisories.unionByName(unchanged_advisories), batch.number
        )
        return self._lasts.latest()


def _get_status_table(spark: SparkSession, output: str) -> StateTable:
    return StateTable(spark, f"{output}/{TABLE}", _STATUS_SCHEMA)


def _aggregate_by_zone(facts: DataFrame) -> DataFrame:
    """Aggregate device readings, advisories and incident counts into one row per zone."""
    newest_first = struct(bitwise_not("last_incident_ms"), "last_incident")
    last_incident = F.min(when(col("incidents") > 0, newest_first))["last_incident"]
    return facts.groupBy("zone_id").agg(
        count(AIR.device).alias("sensors"),
        avg("aqi").alias("avg_aqi"),
        count(TRAFFIC.device).alias("junctions"),
        F.max("avg_wait_sec").alias("max_wait_sec"),
        F.max("last_advisory_end").alias("last_advisory_end"),
        zeroifnull(F.sum("incidents")).alias("incidents"),
        F.max("last_incident_ms").alias("last_incident_ms"),
        last_incident.alias("last_incident"),
    )


def start_zone_status(
    spark: SparkSession, job: StreamJob, zones: str, air_source: str | None = None
) -> StreamingQuery:
    """Maintain the status table, reading air independently from ``air_source`` or the job's source.

    ``zones`` is the zone profile path; only its zones get advisories. Late data is never dropped.
    """
    job = replace(job, lateness_ms=None)
    zone_lines = read_zone_lines(spark, zones)
    zone_names = first_per_key(zone_lines, ["zone_id"], desc("line_no"))
    advisory_end_if_profiled = when(isnotnull("line_no"), col("last_advisory_end"))
    detectors = [GridlockDetector(spark, job), EmergencyDetector(spark, job)]
    device_state = StateTable(spark, f"{job.restart}/devices", _DEVICE_SCHEMA)
    advisories = _LatestAdvisories(spark, job)
    status_table = _get_status_table(spark, job.output)

    def update_device_state(batch: Batch) -> DataFrame:
        previous_reports = device_state.before(batch.number)
        reports = batch.rows.select(*previous_reports.columns).unionByName(
            previous_reports
        )
        newest_first = desc("event_ms"), desc("msg_id")
        latest_reports = first_per_key(
            reports, [AIR.device, TRAFFIC.device], *newest_first
        )
        device_state.save(latest_reports, batch.number)
        return device_state.latest()

    def detect_incidents(detector: Detector, batch: Batch) -> DataFrame:
        feed_df = batch.rows.where(isnotnull(detector.feed.device)).select(
            *detector.columns
        )
        incidents_df = detector.advance(feed_df, batch.number)
        return incidents_df.select("zone_id", lit(1), "event_ms", "message").toDF(
            *_INCIDENT_SUMMARY_COLUMNS
        )

    def process_batch(batch: Batch) -> None:
        steps = [update_device_state, advisories.advance]
        steps += [partial(detect_incidents, detector) for detector in detectors]
        facts = run_concurrently(spark, *(partial(step, batch) for step in steps))
        facts += [
            batch.rows.select("zone_id"),
            status_table.before(batch.number).select(*_INCIDENT_SUMMARY_COLUMNS),
        ]
        summary = _aggregate_by_zone(union_by_name(facts))
        enriched = summary.join(zone_names, "zone_id", "left").withColumn(
            "last_advisory_end", advisory_end_if_profiled
        )
        status_table.save(enriched.select("zone_name", *summary.columns), batch.number)

    air_readings = read_valid_stream(
        spark, replace(job, source=air_source or job.source), AIR
    )
    return start(
        union_by_name([read_valid_stream(spark, job, TRAFFIC), air_readings]),
        job,
        process_batch,
        cached=True,
    )


def read_zone_status(
    spark: SparkSession, output: str, zone_id: str | None = None
) -> DataFrame:
    """Read the stored status of the given zone, or of all zones by default."""
    status = _get_status_table(spark, output).latest()
    return status if zone_id is None else status.where(col("zone_id") == zone_id)


def zone_status_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a live table of each zone's air quality, traffic, and latest advisory and incident."""
    job = StreamJob.over_backlog(spark, data_dir, TRAFFIC.table, "zone_status", output)
    zones, air_source = (
        table_path(data_dir, name) for name in (ZONE_PROFILE, AIR.table)
    )
    start_zone_status(spark, job, zones, air_source).awaitTermination()
    return read_zone_status(spark, job.output)
