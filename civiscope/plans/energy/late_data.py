"""Late-arriving meter readings: detection, reconciliation and incremental merge."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, isnull, lit, when

from civiscope.feeds import METERS
from civiscope.functions.columns import is_true, row_count
from civiscope.functions.times import arrival_date, floor_to, ms_to_timestamp, utc_date
from civiscope.operators.arrival_order import with_running_max
from civiscope.operators.frames import join_aggregate, union_by_name
from civiscope.operators.ranking import deduplicate_by_arrival
from civiscope.operators.scans import RunningMin
from civiscope.operators.timeline import Timeline
from civiscope.plans.energy import ward_summary
from civiscope.rules import WARD_LATENESS_MS, WARD_WINDOW_MS
from civiscope.sources.history import read_valid
from civiscope.storage.tables import PartitionedTable, save_report
from civiscope.storage.workspace import materialize, resolve_output_folder

MERGED_TABLE = "ward_energy_merged"
LEDGER_TABLE = "ward_energy_ledger"
SECOND_LOAD_FROM = datetime(2025, 5, 1, 12, 7, tzinfo=UTC)


def _window_start_ms() -> Column:
    return floor_to("event_ms", WARD_WINDOW_MS)


def with_lateness(readings: DataFrame) -> DataFrame:
    """Add the global ``watermark_ms`` at each reading's arrival, and ``missed_by_ms``.

    A reading is late if ``missed_by_ms >= 0``. The watermark includes the current reading, which
    is safe because a reading that advances the watermark cannot be behind it.
    """
    return (
        with_running_max(readings, "watermark_ms", col("event_ms"))
        .withColumn("watermark_ms", col("watermark_ms") - WARD_LATENESS_MS)
        .withColumn("window_start", ms_to_timestamp(_window_start_ms()))
        .withColumn(
            "missed_by_ms", col("watermark_ms") - (_window_start_ms() + WARD_WINDOW_MS)
        )
    )


def late_meter_readings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the readings that arrived after their 15-minute window closed.

    The full records are also written to a side table, partitioned by arrival date, so they can be
    merged later.
    """
    lateness_columns = ["window_start", "watermark_ms", "missed_by_ms"]
    readings = read_valid(spark, data_dir, METERS)
    late_readings = (
        with_lateness(readings)
        .where(col("missed_by_ms") >= 0)
        .select(*readings.columns, *lateness_columns, arrival_date())
    )
    report = save_report(late_readings, "late_meter_readings", output, "arrival_date")
    return report.select("msg_id", "meter_id", "ward_id", "event_ms", *lateness_columns)


def _find_window_closing_arrivals(readings: DataFrame) -> DataFrame:
    """Return each window's ``start_ms`` and the ``msg_id`` of the reading that closed it, if any.

    The allowed lateness is a multiple of the window size, so a window is closed by the first
    arrival in any window starting at least that long after its end. One row per window is
    therefore enough to find it.
    """
    start_ms = col("start_ms")
    first_arrivals = materialize(
        readings.groupBy("start_ms").agg(F.min("msg_id").alias("opened_by"))
    )
    shifted_arrivals = first_arrivals.withColumn(
        "start_ms", start_ms - (WARD_WINDOW_MS + WARD_LATENESS_MS)
    )
    combined = union_by_name(
        [shifted_arrivals, first_arrivals.drop("opened_by")]
    ).withColumns({"backwards": -start_ms, "is_asked": isnull("opened_by").cast("int")})
    return (
        Timeline.of_all(combined, ["backwards", "is_asked"])
        .scan(closed_by=RunningMin("opened_by"))
        .rows.where(isnull("opened_by"))
        .select("start_ms", "closed_by")
    )


def ward_energy_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the live ward summaries with the full history for windows with late readings."""
    readings = read_valid(spark, data_dir, METERS).withColumn(
        "start_ms", _window_start_ms()
    )
    is_on_time = ~is_true(col("msg_id") > col("closed_by"))
    live_peak = F.max(when(is_on_time, col("voltage")))
    return (
        join_aggregate(readings, _find_window_closing_arrivals(readings), ["start_ms"])
        .groupBy("ward_id", ms_to_timestamp("start_ms").alias("window_start"))
        .agg(
            row_count().alias("readings"),
            count_if(~is_on_time).alias("late_readings"),
            F.sum("kwh_reading").alias("full_kwh"),
            F.sum(when(is_on_time, col("kwh_reading"))).alias("live_kwh"),
            (~F.max("voltage").eqNullSafe(live_peak)).alias("peak_missed"),
        )
        .where(col("late_readings") > 0)
    )


def merge_load(readings: DataFrame, load_no: int, folder: str) -> PartitionedTable:
    """Merge one load of valid readings into the ward table under ``folder``.

    Corrections replace earlier readings, so sums and peaks cannot be updated in place. Instead,
    each load is written to a ledger table, from which the affected ward-days are recomputed. Both
    writes overwrite partitions, so a load is idempotent and can be retried after a crash. A
    ward-day with no remaining readings is left as an empty partition.
    """
    load = deduplicate_by_arrival(readings, ["meter_id", "event_ms"]).withColumns(
        {"summary_date": utc_date("event_ms"), "load_no": lit(load_no)}
    )
    ledger = PartitionedTable.like(
        load, f"{folder}/{LEDGER_TABLE}", "summary_date", "load_no"
    )
    ledger.replace_partitions(load)

    summaries = ward_summary.with_ward_partition(
        _get_affected_ward_days(ledger.read(), load_no)
    )
    table = ward_summary.ward_table(summaries, folder, MERGED_TABLE)
    table.replace_or_empty_partitions(summaries, marks_empty=col("readings") == 0)
    return table


def read_merged_windows(table: PartitionedTable) -> DataFrame:
    return table.read().drop(*table.partitions)


def _get_affected_ward_days(ledger: DataFrame, load_no: int) -> DataFrame:
    """Recompute all windows of the ward-days in which the load adds or replaces a reading."""
    is_in_load = col("load_no") == load_no
    is_counted = col("is_counted")
    affected_dates = ledger.where(is_in_load).select("summary_date").distinct()
    # Window partitions are bounded: one version per load for a reading, 96 windows for a ward-day.
    by_reading = Window.partitionBy("event_ms", "meter_id")
    by_ward_day = Window.partitionBy("ward_id", "summary_date")
    should_store = (col("readings") > 0) | (F.max("readings").over(by_ward_day) == 0)
    return (
        ledger.join(affected_dates, "summary_date", "left_semi")
        .withColumns(
            {
                "is_counted": col("msg_id") == F.max("msg_id").over(by_reading),
                "is_touched": bool_or(is_in_load).over(by_reading),
            }
        )
        .groupBy(
            "ward_id",
            "summary_date",
            ms_to_timestamp(_window_start_ms()).alias("window_start"),
        )
        .agg(
            *ward_summary.measures(is_counted),
            count_if(is_counted).alias("readings"),
            F.max(when(is_counted, col("load_no"))).alias("last_load"),
            bool_or("is_touched").alias("is_touched"),
        )
        .withColumn(
            "is_written", bool_or("is_touched").over(by_ward_day) & should_store
        )
        .where("is_written")
        .drop("is_touched", "is_written")
    )


def ward_energy_late_merge(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: datetime = SECOND_LOAD_FROM,
) -> DataFrame:
    """Write the ward table as of ``cutoff``, then merge in the readings that arrived later.

    Readings are deduplicated to the latest arrival per meter and event time, so the result matches
    a full recompute. ``last_load`` identifies the windows with a reading from the second load.
    """
    readings = read_valid(spark, data_dir, METERS)
    folder = resolve_output_folder(spark, MERGED_TABLE, output)
    merge_load(readings.where(col("arrived_at") < cutoff), 1, folder)
    return read_merged_windows(
        merge_load(readings.where(col("arrived_at") >= cutoff), 2, folder)
    )
