"""Streaming health advisories for zones whose rolling mean AQI is unhealthy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from civiscope.feeds import AIR
from civiscope.operators.joins import Lookup
from civiscope.plans.air.advisories import (
    advisory_columns,
    is_unhealthy,
    aggregate_rolling_totals,
)
from civiscope.rules import ADVISORY_WINDOW_MS
from civiscope.sources.history import MESSAGE_LOG, SCHEMAS, ZONE_PROFILE, table_path
from civiscope.sources.lookups import read_zone_lines
from civiscope.streaming import changelog
from civiscope.streaming.lateness import with_event_time
from civiscope.streaming.runner import Batch, StreamJob, read_valid_stream, start

TOPIC = "health_advisories"

_SCHEMA = f"{SCHEMAS[ZONE_PROFILE]}, rolling_avg_aqi DOUBLE, window_start STRING, window_end STRING"


def start_advisories(spark: SparkSession, job: StreamJob, zones: str) -> StreamingQuery:
    """Publish each new, updated or retracted advisory. ``zones`` is the zone profile path."""
    zone_lookup = Lookup.of(read_zone_lines(spark, zones), "zone_id")
    flagged_windows = changelog.FlaggedWindows(spark, job, ADVISORY_WINDOW_MS)

    def publish(batch: Batch) -> None:
        changes = flagged_windows.changes(batch.rows, batch.number)
        advisories = zone_lookup.join(changes, "inner", spread_by="window").select(
            col("zone_id").alias("zone"), *advisory_columns(), "active"
        )
        batch.publish(changelog.to_messages(advisories, TOPIC, "zone"))

    readings = with_event_time(read_valid_stream(spark, job, AIR), job.lateness_ms)
    windows = aggregate_rolling_totals(
        readings.withColumns({"aqi_sum": col("aqi"), "readings": lit(1)})
    )
    return start(
        windows.withColumn("active", is_unhealthy()),
        job,
        publish,
        "update",
        cached=True,
    )


def read_advisories(spark: SparkSession, output: str) -> DataFrame:
    """Return the advisories still active after applying all updates and retractions."""
    return changelog.read_current_state(
        spark, output, TOPIC, _SCHEMA, ["line_no", "window_start"]
    )


def health_advisory_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream advisories, with population and schools, when a zone's 10-min mean AQI exceeds 150."""
    job = StreamJob.over_backlog(spark, data_dir, MESSAGE_LOG, "advisories", output)
    start_advisories(spark, job, table_path(data_dir, ZONE_PROFILE)).awaitTermination()
    return read_advisories(spark, job.output)
