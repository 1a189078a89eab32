"""Energy aggregates per ward and 15-minute window, in a table partitioned by ward and date."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    greatest,
    lit,
    timestamp_millis,
    when,
    window,
)

from civiscope.feeds import METERS
from civiscope.functions.text import safe_folder_name
from civiscope.functions.times import valid_epoch_ms, duration, floor_to, utc_date
from civiscope.rules import WARD_LATENESS_MS, WARD_WINDOW_MS
from civiscope.sources.history import read_valid
from civiscope.storage.tables import WriteLayout, PartitionedTable
from civiscope.storage.workspace import resolve_output_folder

TABLE_NAME = "ward_energy"
WINDOW_KEY = ("ward_id", "window_start")
WARD_PARTITION = "ward"


def measures(condition: Column | None = None) -> list[Column]:
    """Build a window's aggregates, optionally filtered. ``total_kwh`` sums register values."""
    kwh, power_factor, voltage = (
        col(name) if condition is None else when(condition, col(name))
        for name in ("kwh_reading", "power_factor", "voltage")
    )
    return [
        F.sum(kwh).alias("total_kwh"),
        avg(power_factor).alias("avg_power_factor"),
        F.max(voltage).alias("peak_voltage"),
    ]


def summarise_wards(readings: DataFrame) -> DataFrame:
    """Aggregate valid readings per ward and window, with a 45-minute watermark when streaming."""
    start_ms = col("start_ms")
    windowed = readings.withColumn(
        "start_ms", floor_to(valid_epoch_ms("event_ms"), WARD_WINDOW_MS)
    )
    group_keys = ["ward_id", start_ms]
    if readings.isStreaming:
        # The watermark starts at the Unix epoch, so clamp earlier event times to it.
        event_time = timestamp_millis(greatest(valid_epoch_ms("event_ms"), lit(0)))
        windowed = windowed.withColumn("event_time", event_time)
        windowed = windowed.withWatermark("event_time", duration(WARD_LATENESS_MS))
        group_keys.append(window("event_time", duration(WARD_WINDOW_MS)))
    return (
        windowed.where(start_ms.isNotNull())
        .groupBy(*group_keys)
        .agg(*measures())
        .select(
            "ward_id",
            timestamp_millis(start_ms).alias("window_start"),
            timestamp_millis(start_ms + WARD_WINDOW_MS).alias("window_end"),
            "total_kwh",
            "avg_power_factor",
            "peak_voltage",
            utc_date(start_ms).alias("summary_date"),
        )
    )


def with_ward_partition(summaries: DataFrame) -> DataFrame:
    return summaries.withColumn(WARD_PARTITION, safe_folder_name("ward_id"))


def ward_table(
    summaries: DataFrame, folder: str, name: str = TABLE_NAME
) -> PartitionedTable:
    """Return the table under ``folder`` for the output of :func:`with_ward_partition`."""
    path = f"{folder}/{name}"
    return PartitionedTable.like(
        summaries, path, WARD_PARTITION, "summary_date", layout=WriteLayout.TINY
    )


def backfill(readings: DataFrame, folder: str) -> DataFrame:
    """Upsert the window aggregates of ``readings`` and return the full table."""
    summaries = with_ward_partition(summarise_wards(readings))
    table = ward_table(summaries, folder)
    table.upsert(summaries, WINDOW_KEY)
    return table.read().drop(WARD_PARTITION)


def ward_energy_backfill(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild the ward energy table from the full meter history.

    Late readings are included. The job is idempotent: a rerun, even after a crash, creates no
    duplicate windows.
    """
    return backfill(
        read_valid(spark, data_dir, METERS),
        resolve_output_folder(spark, TABLE_NAME, output),
    )
