"""Dead-letter queue (DLQ) analysis: rejection reasons, failing devices and error bursts."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    count_distinct,
    desc,
    isnotnull,
    lit,
    max_by,
    nullif,
    row_number,
    timestamp_millis,
    when,
)

from civiscope.feeds import AIR, BUSES, METERS
from civiscope.functions.columns import row_count
from civiscope.functions.times import HOUR_MS, arrived_ms, period_index
from civiscope.operators.decoding import json_object_type, parse_payloads
from civiscope.sources.history import DEAD_LETTERS, read_table

UNKNOWN_REASON = "Unknown validation failure"
UNKNOWN_DEVICE = "Unknown"
UNKNOWN_TOPIC = "unknown"

# Report categories and the keywords matched against the error reason. The first match wins.
CATEGORIES = {
    "AQI Value Null/Sensor Timeout": ("null", "missing"),
    "Geospatial Boundary Violation (GPS)": ("latitude", "longitude"),
    "Impossible Speed Telemetry (GPS)": ("speed",),
    "Negative Power Reading (Smart Meter)": ("kwh", "negative"),
    "Voltage Spike/Out of Bounds (Smart Meter)": ("voltage",),
}
OTHER_CATEGORY = "Other Validation Error"

MIN_BURST_LETTERS = 5
BURST_FACTOR = 3
BURST_BASELINE_HOURS = 24


def _reason() -> Column:
    return coalesce("body.error_reason", lit(UNKNOWN_REASON))


def _category() -> Column:
    """Map the ``reason`` column to a category, or to null if the payload cannot be decoded."""
    matches = [
        when(col("reason").rlike("(?iu)" + "|".join(keywords)), category)
        for category, keywords in CATEGORIES.items()
    ]
    return when(isnotnull("body"), coalesce(*matches, lit(OTHER_CATEGORY)))


def with_failure_details(dead_letters: DataFrame) -> DataFrame:
    """Add the ``source_topic``, ``device_id``, ``reason``, ``category`` and ``decoded`` columns."""
    id_fields = {feed.device: "STRING" for feed in (BUSES, AIR, METERS)}
    error_fields = {"error_reason": "STRING", "source_topic": "STRING"}
    device_ids = (
        nullif(f"body.original_message.{name}", lit("")) for name in id_fields
    )
    detail_cols = {
        "decoded": isnotnull("body"),
        "source_topic": col("body.source_topic"),
        "device_id": coalesce(*device_ids, lit(UNKNOWN_DEVICE)),
        "reason": _reason(),
    }
    parsed = parse_payloads(
        dead_letters,
        json_object_type(
            {"original_message": json_object_type(id_fields), **error_fields}
        ),
    )
    return (
        parsed.withColumns(detail_cols).withColumn("category", _category()).drop("body")
    )


def count_categories(dead_letters: DataFrame) -> DataFrame:
    """Count batch or streaming dead letters by category, which is null for undecodable payloads."""
    return (
        parse_payloads(dead_letters, json_object_type({"error_reason": "STRING"}))
        .withColumn("reason", _reason())
        .groupBy(_category().alias("category"))
        .agg(row_count().alias("error_count"), F.min("msg_id").alias("first_msg_id"))
    )


def rank_categories(counts: DataFrame) -> DataFrame:
    """Compute each category's ``percentage`` and ``position``, breaking ties by first occurrence."""
    total = F.sum("error_count").over(Window.partitionBy())
    percentage = col("error_count").cast("decimal(20, 0)") * 100 / total
    rank_window = Window.orderBy(desc("error_count"), "first_msg_id")
    return counts.where(isnotnull("category")).select(
        "category",
        "error_count",
        bround(percentage, 2).cast("double").alias("percentage"),
        row_number().over(rank_window).alias("position"),
    )


def dlq_device_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize dead letters per bus, sensor and meter, including the latest failure reason."""
    return (
        with_failure_details(read_table(spark, data_dir, DEAD_LETTERS))
        .where("decoded")
        .groupBy("device_id")
        .agg(
            row_count().alias("failures"),
            count_distinct("msg_id").alias("distinct_letters"),
            F.min("arrived_at").alias("first_at"),
            F.max("arrived_at").alias("last_at"),
            max_by("reason", "msg_id").alias("last_reason"),
        )
    )


def dlq_error_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hours in which a topic's dead letters exceed three times the trailing 24-hour rate."""
    dead_letters = read_table(spark, data_dir, DEAD_LETTERS)
    hourly_counts = (
        parse_payloads(dead_letters, json_object_type({"source_topic": "STRING"}))
        .groupBy(
            coalesce("body.source_topic", lit(UNKNOWN_TOPIC)).alias("source_topic"),
            period_index(arrived_ms(), HOUR_MS).alias("hour"),
        )
        .agg(
            count_distinct("msg_id").alias("letters"),
            count_distinct(nullif("msg_key", lit(""))).alias("devices"),
        )
    )
    topic_window = Window.partitionBy("source_topic").orderBy("hour")
    baseline_window = topic_window.rangeBetween(-BURST_BASELINE_HOURS, -1)
    error_count = col("letters")
    is_burst = error_count * BURST_BASELINE_HOURS > col("prior_letters") * BURST_FACTOR
    return hourly_counts.select(
        "source_topic",
        timestamp_millis(col("hour") * HOUR_MS).alias("hour_start"),
        error_count,
        coalesce(F.sum(error_count).over(baseline_window), lit(0)).alias(
            "prior_letters"
        ),
        "devices",
    ).where((error_count >= MIN_BURST_LETTERS) & is_burst)
