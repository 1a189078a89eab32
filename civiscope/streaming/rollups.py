"""Incrementally maintain hourly, daily and monthly rollups of every device's measures.

A correction replaces a row, so minima and maxima cannot be updated in place. The job stores the
deduplicated reports, partitioned by day. Each batch recomputes the hourly and daily rollups of the
affected dates, and their months from the stored daily rollups. No other date is read or written.
"""

from collections.abc import Mapping
from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    isnotnull,
    lit,
    map_from_arrays,
    max_by,
    struct,
    timestamp_millis,
    unix_date,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from civiscope.feeds import AIR, BUSES, FEEDS, METERS, TRAFFIC, Feed
from civiscope.functions.columns import finite
from civiscope.functions.times import (
    DAY_MS,
    HOUR_MS,
    valid_epoch_ms,
    epoch_ms,
    floor_to,
    utc_month,
)
from civiscope.operators.frames import union_by_name
from civiscope.operators.ranking import deduplicate_by_arrival
from civiscope.operators.skew import HotKeys
from civiscope.plans.transit.tracks import occupancy
from civiscope.sources.history import table_path
from civiscope.storage.workspace import materialize
from civiscope.streaming.parts import (
    parse_partition_day,
    to_epoch_day,
    day_partition,
    collect_partitions,
)
from civiscope.streaming.runner import Batch, StreamJob, read_valid_stream, start
from civiscope.streaming.state import StateTable

TABLE = "telemetry_rollups"
GRAINS = ("hour", "day", "month")
MEASURES = {
    BUSES.table: ["speed_kmh", "occupancy_pct"],
    METERS.table: ["kwh_reading", "voltage", "power_factor"],
    AIR.table: ["pm25", "pm10", "no2", "aqi"],
    TRAFFIC.table: ["vehicle_count", "avg_wait_sec"],
}

_DEVICE_KEY = ["stream", "device_id"]
_REPORT_KEY = [*_DEVICE_KEY, "event_ms"]
_SERIES_KEY = [*_DEVICE_KEY, "measure"]
_AGGREGATE_COLUMNS = ["samples", "min_value", "max_value", "total", "last_value"]
_MEASURE_INDICES = range(max(map(len, MEASURES.values())))
_MAX_DAYS_IN_MONTH = 31
_LEDGER_SCHEMA = "stream STRING, device_id STRING, event_ms BIGINT, msg_id BIGINT, values MAP<STRING, DOUBLE>"
_ROLLUP_SCHEMA = (
    "stream STRING, device_id STRING, measure STRING, grain STRING, start_ms BIGINT, "
    "samples BIGINT, min_value DOUBLE, max_value DOUBLE, total DOUBLE, last_value DOUBLE"
)


def _period_start_ms(grain: str, time_col: str) -> Column:
    if grain == "month":
        return unix_date(utc_month(time_col)).cast("bigint") * DAY_MS
    return floor_to(time_col, HOUR_MS if grain == "hour" else DAY_MS)


def _extract_measures(df: DataFrame, feed: Feed) -> DataFrame:
    """Extract a feed's measures into a ``values`` map, nulling negative and non-finite values."""

    def clean_measure(name: str) -> Column:
        value = finite(
            (occupancy() if name == "occupancy_pct" else col(name)).cast("double")
        )
        return when(value >= 0, value)

    names = MEASURES[feed.table]
    return df.where(valid_epoch_ms("event_ms").isNotNull()).select(
        lit(feed.table).alias("stream"),
        col(feed.device).alias("device_id"),
        "event_ms",
        "msg_id",
        map_from_arrays(lit(names), array(*map(clean_measure, names))).alias("values"),
    )


def _deduplicate_reports(versions: DataFrame, ledger: StateTable) -> DataFrame:
    """Return the latest version of each report, range-partitioned for writing to the ledger."""
    # Both steps share one shuffle, unless hot keys require deduplicating first to reduce skew.
    if HotKeys.find(versions, _REPORT_KEY):
        versions = deduplicate_by_arrival(versions, _REPORT_KEY)
    return deduplicate_by_arrival(
        ledger.arranged(versions, *_REPORT_KEY), ["part", *_REPORT_KEY]
    )


def _aggregate_by_device(reports: DataFrame, grain: str) -> DataFrame:
    """Aggregate to one wide row per device and period, so all measures share one grouping key."""

    def build_aggregates(index: int) -> list[Column]:
        value = col(f"value_{index}")
        last_value = max_by(value, when(isnotnull(value), col("event_ms")))
        aggregates = count(value), F.min(value), F.max(value), F.sum(value), last_value
        return [
            expr.alias(f"{name}_{index}")
            for name, expr in zip(_AGGREGATE_COLUMNS, aggregates)
        ]

    value_columns = {
        f"value_{index}": col("values")[_get_measure_name(index)]
        for index in _MEASURE_INDICES
    }
    return (
        reports.withColumns(value_columns)
        .groupBy(*_DEVICE_KEY, _period_start_ms(grain, "event_ms").alias("start_ms"))
        .agg(*(expr for index in _MEASURE_INDICES for expr in build_aggregates(index)))
        .withColumn("grain", lit(grain))
    )


def _unpivot_measures(wide_df: DataFrame) -> DataFrame:
    """Unpivot the output of :func:`_aggregate_by_device` to one row per measure with samples."""

    def build_rollup_struct(index: int) -> Column:
        aggregates = (col(f"{name}_{index}").alias(name) for name in _AGGREGATE_COLUMNS)
        return struct(_get_measure_name(index).alias("measure"), *aggregates)

    return (
        wide_df.select("*", inline(array(*map(build_rollup_struct, _MEASURE_INDICES))))
        .where(col("samples") > 0)
        .drop(
            *(
                f"{name}_{index}"
                for name in _AGGREGATE_COLUMNS
                for index in _MEASURE_INDICES
            )
        )
    )


def _get_measure_name(index: int) -> Column:
    """Return the measure name at ``index`` for each row's stream, or null if out of range."""
    name_by_stream = {
        stream: names[index] for stream, names in MEASURES.items() if index < len(names)
    }
    return coalesce(
        *(
            when(col("stream") == stream, name)
            for stream, name in name_by_stream.items()
        )
    )


def _roll_up(finer_rollups: DataFrame, grain: str) -> DataFrame:
    period_start = _period_start_ms(grain, "start_ms").alias("start_ms")
    return finer_rollups.groupBy(
        *_SERIES_KEY, lit(grain).alias("grain"), period_start
    ).agg(
        F.sum("samples").alias("samples"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
        F.sum("total").alias("total"),
        max_by("last_value", "start_ms").alias("last_value"),
    )


def _get_rollup_table(spark: SparkSession, output: str) -> StateTable:
    partition_expr = day_partition(col("grain"), "start_ms")
    return StateTable(spark, f"{output}/{TABLE}", _ROLLUP_SCHEMA, partition_expr)


def _filter_partitions_by_grain(partitions: set[str], grain: str) -> set[str]:
    return {partition for partition in partitions if partition.startswith(grain)}


def start_rollups(
    spark: SparkSession, job: StreamJob, sources: Mapping[str, str] | None = None
) -> StreamingQuery:
    """Start the rollup query for all feeds. ``sources`` overrides the job's source per feed."""

    def build_partition_expr(grain: str) -> Column:
        return day_partition(lit(grain), _period_start_ms(grain, "event_ms"))

    ledger = StateTable(
        spark, f"{job.restart}/ledger", _LEDGER_SCHEMA, build_partition_expr("day")
    )
    rollups = _get_rollup_table(spark, job.output)

    def process_batch(batch: Batch) -> None:
        day_starts = batch.rows.select(
            floor_to("event_ms", DAY_MS).alias("event_ms")
        ).distinct()
        affected_partitions = collect_partitions(
            day_starts, *map(build_partition_expr, GRAINS)
        )
        versions = batch.rows.unionByName(
            ledger.before(batch.number, affected_partitions)
        )
        ledger.save(
            _deduplicate_reports(versions, ledger),
            batch.number,
            replacing=affected_partitions,
        )

        reports = ledger.latest(affected_partitions)
        affected_months = _filter_partitions_by_grain(affected_partitions, "month")
        hourly = _unpivot_measures(
            rollups.arranged(_aggregate_by_device(reports, "hour"), *_DEVICE_KEY)
        )
        daily = materialize(_unpivot_measures(_aggregate_by_device(reports, "day")))
        epoch_days = {
            parse_partition_day(month) + n
            for month in affected_months
            for n in range(_MAX_DAYS_IN_MONTH)
        }
        unaffected_days = (
            _filter_partitions_by_grain(rollups.parts(before=batch.number), "day")
            - affected_partitions
        )
        stored_daily = rollups.before(
            batch.number,
            {day for day in unaffected_days if parse_partition_day(day) in epoch_days},
        )
        monthly = _roll_up(daily.unionByName(stored_daily), "month")
        monthly = monthly.where(
            day_partition(col("grain"), "start_ms").isin(affected_months)
        )
        daily_and_monthly = rollups.arranged(daily.unionByName(monthly), *_DEVICE_KEY)
        rollups.save(
            hourly.unionByName(daily_and_monthly),
            batch.number,
            replacing=affected_partitions,
        )

    def read_measures(feed: Feed) -> DataFrame:
        feed_job = replace(job, source=(sources or {}).get(feed.table, job.source))
        return _extract_measures(read_valid_stream(spark, feed_job, feed), feed)

    return start(
        union_by_name(map(read_measures, FEEDS)),
        job,
        process_batch,
        cached=not job.decoded,
    )


def _format_rollups(rollups: DataFrame) -> DataFrame:
    return rollups.select(
        *_SERIES_KEY,
        "grain",
        timestamp_millis("start_ms").alias("period_start"),
        "samples",
        "min_value",
        "max_value",
        (col("total") / col("samples")).alias("mean_value"),
        "last_value",
    )


def read_rollups(spark: SparkSession, output: str) -> DataFrame:
    return _format_rollups(_get_rollup_table(spark, output).latest())


def read_device_rollups(
    spark: SparkSession,
    output: str,
    device_id: str,
    grain: str,
    since: datetime,
    until: datetime,
) -> DataFrame:
    """Read a device's rollups for periods starting in ``[since, until)``."""
    table = _get_rollup_table(spark, output)
    since_ms = epoch_ms(since)
    until_ms = epoch_ms(until)
    epoch_days = range(to_epoch_day(since_ms), to_epoch_day(until_ms) + 1)
    partitions = {
        name
        for name in _filter_partitions_by_grain(table.parts(), grain)
        if parse_partition_day(name) in epoch_days
    }
    predicate = (col("device_id") == device_id) & col("start_ms").between(
        since_ms, until_ms - 1
    )
    return _format_rollups(table.latest(partitions).where(predicate))


def telemetry_rollup_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Keep hourly, daily and monthly rollups of every device's measures up to date."""
    job = StreamJob.over_backlog(spark, data_dir, BUSES.table, "rollups", output)
    sources = {feed.table: table_path(data_dir, feed.table) for feed in FEEDS}
    start_rollups(spark, job, sources).awaitTermination()
    return read_rollups(spark, job.output)
