"""Air emergencies: AQI threshold breaches, with those close in time collapsed into the latest."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from civiscope.feeds import AIR
from civiscope.functions.columns import row_count
from civiscope.operators.joins import as_of_join
from civiscope.operators.ranking import deduplicate_by_arrival
from civiscope.rules import EMERGENCY_AQI, EMERGENCY_DEADLINE_MS, EMERGENCY_DUE_MS
from civiscope.sources.history import read_valid
from civiscope.storage.workspace import materialize

BREACH_KEY = ["sensor_id", "event_ms"]
BREACH_COLUMNS = [*BREACH_KEY, "zone_id", "aqi", "msg_id"]


def filter_breaches(readings: DataFrame, *extra_columns: str) -> DataFrame:
    return readings.where(col("aqi") > EMERGENCY_AQI).select(
        *BREACH_COLUMNS, *extra_columns
    )


def deduplicate_breaches(readings: DataFrame, *extra_columns: str) -> DataFrame:
    """Return breaches in valid readings, keeping the latest arrival per sensor and event time."""
    return materialize(
        deduplicate_by_arrival(filter_breaches(readings, *extra_columns), BREACH_KEY)
    )


def detect_emergencies(
    breaches: DataFrame, due_breaches: DataFrame | None = None
) -> DataFrame:
    """Return each sensor's latest breach as of each of its breach deadlines.

    The ``breaches`` column counts the deadlines that matched a row, and ``due_ms`` is their
    earliest alert due time. ``due_breaches`` holds the breaches whose deadlines have been reached,
    and defaults to all breaches.
    """
    deadlines = (breaches if due_breaches is None else due_breaches).select(
        *BREACH_KEY, "msg_id"
    )
    deadline_ms = col("event_ms") + EMERGENCY_DEADLINE_MS
    return (
        as_of_join(deadlines, breaches, ["sensor_id"], deadline_ms, "latest")
        .select("latest.*", (col("event_ms") + EMERGENCY_DUE_MS).alias("due_ms"))
        .groupBy(*breaches.columns)
        .agg(F.min("due_ms").alias("due_ms"), row_count().alias("breaches"))
    )


def aqi_emergency_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every air emergency in the stored history, with the number of breaches it covers."""
    return detect_emergencies(
        deduplicate_breaches(read_valid(spark, data_dir, AIR))
    ).drop("msg_id")
