"""Incremental incident detectors for micro-batch processing.

Each detector prepends its saved state to the micro-batch, applies the same operators as the batch
replay, and saves the updated state for the next micro-batch.
"""

from collections.abc import Sequence
from typing import ClassVar, Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    desc,
    explode,
    isnotnull,
    isnull,
    lit,
    max_by,
    sequence,
    struct,
    when,
)

from civiscope.concurrency import run_concurrently
from civiscope.feeds import AIR, BUSES, TRAFFIC, Feed
from civiscope.operators.frames import union_by_name
from civiscope.operators.ranking import first_per_key
from civiscope.operators.scans import Lead
from civiscope.plans.incidents import air_emergency, alerts, bunching, gridlock
from civiscope.plans.incidents.air_emergency import BREACH_COLUMNS, BREACH_KEY
from civiscope.plans.incidents.bus_pairs import FIX_COLUMNS
from civiscope.rules import (
    EMERGENCY_DEADLINE_MS,
    GRIDLOCK_CYCLES,
    LONG_WAIT_SEC,
    STALE_POSITION_MS,
)
from civiscope.storage.workspace import materialize
from civiscope.streaming.lateness import get_cutoff_ms, newest_ms, since
from civiscope.streaming.parts import (
    bucket_partition,
    day_partition,
    get_expired_partitions,
    collect_partitions,
)
from civiscope.streaming.runner import StreamJob
from civiscope.streaming.state import StateTable

# Sentinel that sorts before the msg_id of every real message.
_MIN_TIMESTAMP_MS = -(2**63)
_PENDING_PARTITION = "pending"


class Detector(Protocol):
    """Emits alerts of one type from selected ``columns`` of a feed's valid rows."""

    feed: ClassVar[Feed]
    columns: ClassVar[Sequence[str]]
    alert_type: ClassVar[str]

    def __init__(self, spark: SparkSession, job: StreamJob):
        """Open the detector's state under the job's checkpoint directory."""

    def horizon_ms(self, batch_no: int) -> int | None:
        """Return the batch's watermark, if any. Rows with an earlier event time are late."""

    def advance(self, df: DataFrame, batch_no: int) -> DataFrame:
        """Update state with a batch's on-time rows and return the resulting alerts."""


class GridlockDetector:
    """Tracks, per junction, the number of long waits not yet counted towards an alert."""

    feed = TRAFFIC
    columns = ("junction_id", "zone_id", "avg_wait_sec", "event_ms", "msg_id")
    alert_type = alerts.GRIDLOCK

    def __init__(self, spark: SparkSession, job: StreamJob):
        schema = "junction_id STRING, waits BIGINT"
        self._counts = StateTable(spark, f"{job.restart}/gridlock", schema)

    def horizon_ms(self, batch_no: int) -> None:
        """Return no watermark: counts follow arrival order and never expire, so no row is late."""

    def advance(self, df: DataFrame, batch_no: int) -> DataFrame:
        synthetic_ids = sequence(
            lit(_MIN_TIMESTAMP_MS + 1), col("waits") + _MIN_TIMESTAMP_MS
        )
        previous_waits = self._counts.before(batch_no).select(
            "junction_id",
            lit(LONG_WAIT_SEC + 1).alias("avg_wait_sec"),
            explode(synthetic_ids).alias("msg_id"),
        )
        reports = gridlock.in_arrival_order(union_by_name([df, previous_waits]))
        streaks = gridlock.with_streaks(reports.scan(next_id=Lead("msg_id")))
        alert_or_last_df = materialize(
            streaks.where(gridlock.raises_alert() | isnull("next_id"))
        )
        counts = alert_or_last_df.select(
            "junction_id", (col("streak") % GRIDLOCK_CYCLES).alias("waits")
        )
        self._counts.save(counts.where(col("waits") > 0), batch_no)
        return alerts.build_gridlock_alerts(
            alert_or_last_df.where(gridlock.raises_alert())
        )


class EmergencyDetector:
    """Tracks AQI breaches and the maximum event time across all sensors' valid readings.

    A deadline therefore fires even if its own sensor stops reporting. Breaches are retained for
    the job's allowed lateness, so a late duplicate does not trigger a second alert. Fired breaches
    are partitioned by sensor bucket and day, and are reread only if a new breach is close in time.
    """

    feed = AIR
    columns = BREACH_COLUMNS
    alert_type = alerts.AIR_EMERGENCY

    def __init__(self, spark: SparkSession, job: StreamJob):
        schema = (
            "sensor_id STRING, event_ms BIGINT, zone_id STRING, aqi INT, msg_id BIGINT, "
            "fired BOOLEAN, alerted BOOLEAN"
        )
        partition = when(col("fired"), self._filed_under(0)).otherwise(
            _PENDING_PARTITION
        )
        self._breaches = StateTable(
            spark, f"{job.restart}/air_emergency", schema, partition
        )
        self._lateness_ms = job.lateness_ms

    def horizon_ms(self, batch_no: int) -> int | None:
        return get_cutoff_ms(self._breaches.clock_before(batch_no), self._lateness_ms)

    def advance(self, df: DataFrame, batch_no: int) -> DataFrame:
        max_event_ms = newest_ms(df, known_ms=self._breaches.clock_before(batch_no))
        if max_event_ms is None:
            return alerts.build_emergency_alerts(df.limit(0))

        new_breaches = air_emergency.filter_breaches(df)
        affected_partitions = self._touched_parts(new_breaches, batch_no)
        breaches = self._merged(
            new_breaches, self._breaches.before(batch_no, affected_partitions)
        )
        is_due = col("event_ms") <= max_event_ms - EMERGENCY_DEADLINE_MS
        emergencies = air_emergency.detect_emergencies(
            breaches, breaches.where(is_due & ~col("fired"))
        )
        new_emergencies = materialize(emergencies.where(~col("alerted")))

        updated_state = breaches.join(
            new_emergencies.select(*BREACH_KEY, "due_ms"), BREACH_KEY, "left"
        ).select(
            *BREACH_COLUMNS,
            is_due.alias("fired"),
            (col("alerted") | isnotnull("due_ms")).alias("alerted"),
        )
        expired_partitions = get_expired_partitions(
            self._breaches.parts(before=batch_no), self.horizon_ms(batch_no)
        )
        self._breaches.save(
            updated_state,
            batch_no,
            max_event_ms,
            replacing=affected_partitions | expired_partitions,
        )
        return alerts.build_emergency_alerts(new_emergencies)

    @staticmethod
    def _filed_under(offset_ms: int) -> Column:
        return day_partition(bucket_partition("sensor_id"), col("event_ms") + offset_ms)

    def _touched_parts(self, new_breaches: DataFrame, batch_no: int) -> set[str]:
        """Return the partitions covering each pending breach from event time to deadline."""
        if not self._breaches.parts(before=batch_no):
            return set()
        pending_breaches = union_by_name(
            [new_breaches, self._breaches.before(batch_no, {_PENDING_PARTITION})]
        )
        partition_exprs = self._filed_under(0), self._filed_under(EMERGENCY_DEADLINE_MS)
        return collect_partitions(pending_breaches, *partition_exprs) | {
            _PENDING_PARTITION
        }

    @staticmethod
    def _merged(new_breaches: DataFrame, stored_breaches: DataFrame) -> DataFrame:
        return materialize(
            new_breaches.withColumns({"fired": lit(False), "alerted": lit(False)})
            .unionByName(stored_breaches)
            .groupBy(*BREACH_KEY)
            .agg(
                F.max(struct("msg_id", "zone_id", "aqi")).alias("last"),
                bool_or("fired").alias("fired"),
                bool_or("alerted").alias("alerted"),
            )
            .select(*BREACH_KEY, "last.*", "fired", "alerted")
        )


class BunchingDetector:
    """Tracks each bus's last position per route and a running timer for each pair of nearby buses.

    When allowed lateness is set, positions are evicted once they are too old to be compared with
    any GPS fix that can still be accepted. Timers never expire.
    """

    feed = BUSES
    columns = FIX_COLUMNS
    alert_type = alerts.BUNCHING

    def __init__(self, spark: SparkSession, job: StreamJob):
        def open_state_table(name: str, schema: str) -> StateTable:
            path = f"{job.restart}/{name}"
            return StateTable(
                spark, path, f"route_id STRING, {schema}", bucket_partition("route_id")
            )

        fix_schema = (
            "bus_id STRING, msg_id BIGINT, event_ms BIGINT, lat DOUBLE, lon DOUBLE"
        )
        self._positions = open_state_table("bus_positions", fix_schema)
        self._timers = open_state_table(
            "bunching_timers", "bus_a STRING, bus_b STRING, event_ms BIGINT"
        )
        self._lateness_ms = job.lateness_ms
        self._keep_ms = job.keep_ms(STALE_POSITION_MS)

    def horizon_ms(self, batch_no: int) -> int | None:
        return get_cutoff_ms(self._positions.clock_before(batch_no), self._lateness_ms)

    def advance(self, df: DataFrame, batch_no: int) -> DataFrame:
        affected_partitions = (
            collect_partitions(df, bucket_partition("route_id")) if batch_no else set()
        )
        stored_positions = self._positions.before(batch_no, affected_partitions)

        def update_timers() -> DataFrame:
            running_timers = self._timers.before(batch_no, affected_partitions)
            timer_starts = materialize(
                bunching.find_timer_starts_by_arrival(
                    df, stored_positions, running_timers
                )
            )
            self._timers.save(
                bunching.get_running_timers(timer_starts),
                batch_no,
                replacing=affected_partitions,
            )
            return timer_starts

        def update_positions() -> None:
            # Use max_by on each column to get the latest fixes without sorting the batch.
            bus_key = ["bus_id", "route_id"]
            latest_exprs = (
                max_by(name, "msg_id").alias(name)
                for name in FIX_COLUMNS
                if name not in bus_key
            )
            combined_df = union_by_name(
                [
                    df.groupBy(*bus_key).agg(*latest_exprs, lit(True).alias("is_new")),
                    stored_positions,
                ]
            )
            latest_df = first_per_key(
                combined_df, bus_key, desc("is_new"), desc("msg_id")
            )
            max_event_ms = self._positions.clock_before(batch_no)
            if self._keep_ms is not None:
                max_event_ms = newest_ms(df, known_ms=max_event_ms)
            retained_df = since(
                latest_df.drop("is_new"), get_cutoff_ms(max_event_ms, self._keep_ms)
            )
            self._positions.save(
                retained_df, batch_no, max_event_ms, replacing=affected_partitions
            )

        timer_starts, _ = run_concurrently(
            df.sparkSession, update_timers, update_positions
        )
        return alerts.build_bunching_alerts(
            bunching.filter_alerting_starts(timer_starts)
        )
